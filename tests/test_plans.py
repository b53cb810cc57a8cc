"""Physical plans have the shape the operators promise: pruned scans, pushed filters, no
Python evaluation, and the expected number of shuffles."""

from __future__ import annotations

import os
import re

from mise.operators import changes as ch
from mise.operators.curate import curate
from mise.plans.tables import changes, dump, registry
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data():
    return os.path.join(data_root(), "sf0.01")


def test_curation_is_one_scan_without_python(spark):
    p = plan(curate(dump(spark, data()), registry(spark, data())))
    assert p.count("recipe_dump.parquet") == 1
    assert "SortMergeJoin" not in p  # the small registry travels to the rows
    assert "EvalPython" not in p


def test_current_state_is_aggregation_only(spark):
    p = plan(ch.current_recipes(changes(spark, data())))
    assert "Window" not in p
    assert p.count("Exchange") == 2


def test_sequential_operators_window_within_time_chunks(spark):
    p = plan(ch.recipe_versions(changes(spark, data())))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p)
    assert windows
    for partition, order in windows:
        # Event-level windows are per (url, chunk); per-url windows run over chunk summaries,
        # ordered by chunk.
        assert "chunk" in partition or "chunk" in order
    assert any("url" in partition and "chunk" in partition for partition, _ in windows)
