"""Stores compared by digests of key ranges: the same answer, from the ranges that differ alone."""

from __future__ import annotations

from mise.operators.ranges import differing_ranges, range_starts, ranged_diff, rows_of_ranges, store_in_ranges
from mise.operators.reconcile import table_diff
from mise.session import fresh_folder

SCHEMA = "url string, name string, minutes int"


def stored(spark, rows, starts, root):
    table = spark.createDataFrame(rows, SCHEMA)
    store_in_ranges(table, root, "url", starts or range_starts(table, "url", 8))
    return table


def test_only_differing_ranges_are_read(spark):
    rows = [(f"u{i:03}", "dish", i) for i in range(400)]
    changed = [r for r in rows if r[0] != "u017"] + [("u399", None, 1), ("u300", "dish", 300)]
    root = fresh_folder(spark, "ranges-test")
    starts = range_starts(spark.createDataFrame(rows, SCHEMA), "url", 8)
    assert len(starts) == 7
    a, b = stored(spark, rows, starts, f"{root}/a"), stored(spark, changed, starts, f"{root}/b")
    assert differing_ranges(spark, f"{root}/a", f"{root}/b") == ([0, 7], [0, 7])
    assert all("key_range=0/" in f or "key_range=7/" in f for f in rows_of_ranges(spark, f"{root}/a", [0, 7], a.schema).inputFiles())
    assert sorted(map(repr, ranged_diff(spark, f"{root}/a", f"{root}/b", a.schema).collect())) == sorted(map(repr, table_diff(a, b).collect()))


def test_nulls_moves_and_missing_ranges(spark):
    """A value that moves to a neighbouring column, a NULL against '', and ranges on one side only."""
    ours = [(None, "x", 1), ("a", "", None), ("b", None, 2), ("z", "only here", 3)]
    theirs = [(None, "x", 1), (None, "x", 1), ("a", None, None), ("b", None, 2)]
    root = fresh_folder(spark, "ranges-odd")
    a, b = stored(spark, ours, ["b", "c"], f"{root}/a"), stored(spark, theirs, ["b", "c"], f"{root}/b")
    got = ranged_diff(spark, f"{root}/a", f"{root}/b", a.schema).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, table_diff(a, b).collect())) and len(got) == 3
    assert ranged_diff(spark, f"{root}/a", f"{root}/a", a.schema).count() == 0


def test_empty_stores(spark):
    root = fresh_folder(spark, "ranges-empty")
    for side in "ab":
        store_in_ranges(spark.createDataFrame([], SCHEMA), f"{root}/{side}", "url", [])
    assert ranged_diff(spark, f"{root}/a", f"{root}/b", SCHEMA).count() == 0
