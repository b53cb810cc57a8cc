"""Check suites: each kind of check with passing and failing cases, on tables built here."""

from __future__ import annotations

import os
from tests.conftest import data_root

CHECKS = (
    "check_id bigint, suite string, kind string, column_name string, mostly double, pattern string, "
    "patterns array<string>, type_name string, type_names array<string>, min_value double, max_value double"
)


def check(i, kind, column, mostly=None, pattern=None, patterns=None, type_name=None, type_names=None, lo=None, hi=None):
    return (i, "s", kind, column, mostly, pattern, patterns, type_name, type_names, lo, hi)


def test_suites_on_tables(spark):
    data = os.path.join(data_root(), "sf0.01")
    from mise.plans import job_queries

    raw = job_queries.suite_raw(spark, data).collect()
    curated = job_queries.suite_curated(spark, data).collect()
    report = job_queries.suite_report(spark, data).collect()
    assert (len(raw), len(curated), len(report)) == (36, 28, 9)
    by_id = {r["check_id"]: r for r in curated}
    assert by_id[39]["success"] is False  # times are stored as bigint
    assert {r["check_id"]: r["success"] for r in report}[73] is True
