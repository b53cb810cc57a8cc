"""Reconciliation operators and site routing on rows built here (NULLs and repeats included)."""

from __future__ import annotations

from mise.operators import reconcile
from mise.operators.curate import site_rows
from tests.rows import raw, raw_row

SCHEMA = "a string, b bigint"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_set_operations_treat_nulls_as_equal(spark):
    left = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("y", None), ("z", 3)], SCHEMA)
    right = spark.createDataFrame([("x", 1), (None, 2), ("y", None), ("w", 4), ("w", 4)], SCHEMA)
    assert rows(reconcile.intersect_rows(left, right)) == rows(left.intersect(right))
    assert rows(reconcile.except_rows(left, right)) == [("z", 3)]
    assert rows(reconcile.table_diff(left, right)) == [("A", "z", 3), ("B", "w", 4)]
    assert reconcile.union_all([left, right]).count() == 10
    assert rows(reconcile.union_distinct([left, right])) == rows(left.union(right).distinct())


def test_routing_gives_every_site_a_table(spark):
    df = raw(spark, [raw_row("http://ranch.example/a/"), raw_row("https://www.pantry.example/b.html"), raw_row("http://blog.ranch.example/c")])
    assert {h: site_rows(df, h).count() for h in ("ranch.example", "pantry.example", "hearth.example")} == {"ranch.example": 1, "pantry.example": 1, "hearth.example": 0}
    assert site_rows(df, "hearth.example").columns == df.columns


def test_numbering_and_top_values(spark, tmp_path):
    from pyspark.sql import functions as F

    from mise.operators.ordering import numbered, write_in_order
    from mise.operators.profile import top_values

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), (None, 3)], SCHEMA)
    ranked = numbered(df, [F.col("b").desc(), F.col("a").asc_nulls_last()])
    assert sorted(map(tuple, ranked.collect())) == [(1, None, 3), (2, "a", 2), (3, "b", 2), (4, "c", 1)]
    many = numbered(spark.range(1000, numPartitions=5).select((-F.col("id")).alias("v")), [F.col("v")])
    write_in_order(many, str(tmp_path / "ordered"))
    import pyarrow.parquet as pq

    files = sorted((tmp_path / "ordered").glob("part-*"))
    assert [p for f in files for p in pq.read_table(f)["position"].to_pylist()] == list(range(1, 1001))
    assert all(r.position == r.v + 1000 for r in many.collect())
    top = top_values(df, [F.col("b").desc(), F.col("a").asc()], 2).collect()
    assert [tuple(r) for r in top] == [(1, None, 3), (2, "a", 2)]
