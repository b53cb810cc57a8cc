"""Frequent values of a stream stay within their error bounds, whatever arrives first and after restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from mise.schemas import CHANGES_SCHEMA, PAYLOAD_FIELDS
from mise.session import fresh_folder
from mise.streaming.frequent import frequent_values, stream_frequent_values


def messages(names, start):
    """Updates of names, made up for the test; every tenth clears the yield, every fifteenth has no payload."""
    at = dt.datetime(2019, 3, 1)
    payload = lambda i, name: None if i % 15 == 0 else tuple(name if f == "name" else "" if f == "recipeYield" and i % 10 == 0 else None for f in PAYLOAD_FIELDS)
    return [(start + i, "u", "update", at, at, at.date(), payload(i, name)) for i, name in enumerate(names)]


@pytest.mark.parametrize("order", ["common first", "common last", "mixed"])
def test_bounds_hold_in_any_order(spark, order):
    share, error = 0.1, 0.04
    rare = [f"dish {i}" for i in range(1500)] + [f"pair {i // 2}" for i in range(400)]
    common = ["Stew"] * 400 + ["stew"] * 330 + ["Stew "] * 190 + ["Soup"] * 130
    names = common + rare if order == "common first" else rare + common
    if order == "mixed":
        random.Random(5).shuffle(names)
    rows = messages(names, 0)
    base = fresh_folder(spark, "frequent")
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        for part in (half[: len(half) // 3], half[len(half) // 3 :]):
            spark.createDataFrame(part, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream_frequent_values(spark, f"{base}/in", f"{base}/state", f"{base}/ckpt", error, max_files_per_trigger=1).awaitTermination()
    got = {(r.field, r.value): (r.occurrences, r.total) for r in frequent_values(spark, f"{base}/state", share, error).collect()}
    true = Counter((f, v) for r in rows if r[6] for f, v in zip(PAYLOAD_FIELDS, r[6]) if v is not None)
    totals = Counter()
    for (field, _), n in true.items():
        totals[field] += n
    assert {k for k, n in true.items() if n >= share * totals[k[0]]} <= set(got)
    for key, (occurrences, total) in got.items():
        assert total == totals[key[0]] and true[key] >= (share - error) * total
        assert true[key] - error * total <= occurrences <= true[key]
    state = spark.read.parquet(f"{base}/state")
    assert max(r["count"] for r in state.groupBy("batch", "field").count().collect()) <= 2 / error + 1


def test_no_values(spark):
    base = fresh_folder(spark, "frequent-none")
    at = dt.datetime(2019, 3, 1)
    spark.createDataFrame([(1, "u", "delete", at, at, at.date(), None)], CHANGES_SCHEMA).write.parquet(f"{base}/in")
    stream_frequent_values(spark, f"{base}/in", f"{base}/state", f"{base}/ckpt").awaitTermination()
    assert frequent_values(spark, f"{base}/state").count() == 0
