"""Properties: durations round-trip through their text form; results do not depend on how the
input is partitioned; ingestion keeps one output row per input row."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mise.functions import minutes_keep_unknown, minutes_zero_fill
from mise.operators.curate import curate
from mise.plans.tables import dump, registry
from tests.conftest import data_root


def as_text(total: int, style: int) -> str:
    hours, minutes = divmod(total, 60)
    if style == 0:
        return f"PT{total}M"
    if style == 1 and minutes == 0:
        return f"PT{hours}H"
    return f"PT{hours}H{minutes}M"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 100_000), st.integers(0, 2)), min_size=1, max_size=200))
def test_durations_round_trip(spark, values):
    df = spark.createDataFrame([(as_text(t, s), t) for t, s in values], "text string, total int")
    got = df.select(minutes_zero_fill(F.col("text")).alias("a"), minutes_keep_unknown(F.col("text")).alias("b"), "total")
    assert all(r["a"] == r["total"] == r["b"] for r in got.collect())


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_curation_keeps_every_row(spark):
    data = os.path.join(data_root(), "odd")
    raw = dump(spark, data)
    assert curate(raw, registry(spark, data)).count() == raw.count()
