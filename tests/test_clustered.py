"""Snapshots stored along a curve: nothing is lost, and filters skip most of the files."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mise.session import fresh_folder
from mise.sources import clustered

SCHEMA = "execution_date date, cookTime bigint, datePublished date, description string, image string, ingredients string, name string, prepTime bigint, recipeYield string, url string"


def made_up(spark, n, days=(7,), seed=1):
    rng, rows = random.Random(seed), []
    for i in range(n):
        host = rng.choice(["ranch", "ranch", "pantry", "larder", "skillet"])
        time = rng.choice([None, rng.randint(0, 300)])
        rows.append((dt.date(2019, 10, rng.choice(days)), time, dt.date(2003, 1, 1) + dt.timedelta(days=rng.randint(0, 5000)), rng.choice(["", None]), None, "x", "n", time, "4", f"http://{host}.example/{i % 900}"))
    rows += [(dt.date(2019, 10, days[0]), *[None] * 9)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def same(a, b):
    count = lambda table: sorted((repr(tuple(r)) for r in table.select(*a.columns).collect()))
    return count(a) == count(b)


def test_rows_come_back_as_they_were(spark):
    table, root = made_up(spark, 800, days=(7, 14, 21)), fresh_folder(spark, "clustered")
    clustered.write_clustered(table, root)
    assert same(table, clustered.read_clustered(spark, root))
    clustered.write_clustered(clustered.read_clustered(spark, root), root)
    assert same(table, clustered.read_clustered(spark, root))
    want = {(r.execution_date, r.n, r.u) for r in table.groupBy("execution_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("url").alias("u")).collect()}
    found = clustered.stored_dates(spark, root).collect()
    assert {tuple(r)[:3] for r in found} == want and all(1 <= r.files <= 20 for r in found)


def test_a_date_is_replaced_as_a_whole_and_an_unfinished_write_does_not_count(spark):
    old, new, root = made_up(spark, 60, days=(7, 14)), made_up(spark, 40, days=(14,), seed=2), fresh_folder(spark, "clustered")
    clustered.write_clustered(old, root)
    new.write.partitionBy("execution_date").parquet(f"{root}/rows/left-by-a-stopped-run")
    assert same(old, clustered.read_clustered(spark, root))
    clustered.write_clustered(new, root)
    assert same(old.where("execution_date = DATE '2019-10-07'").union(new), clustered.read_clustered(spark, root))


def test_a_filter_on_any_key_skips_most_stretches_of_rows(spark):
    root = fresh_folder(spark, "clustered")
    clustered.write_clustered(made_up(spark, 40_000), root, file_rows=4000, group_bytes=8192)
    files = [r.file.removeprefix("file:") for r in clustered.read_clustered(spark, root).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]
    assert 5 <= len(files) <= 20
    groups = []
    for metadata in map(pq.read_metadata, files):
        names = [metadata.schema.column(i).name for i in range(metadata.num_columns)]
        groups += [{n: metadata.row_group(g).column(i).statistics for i, n in enumerate(names)} for g in range(metadata.num_row_groups)]
    assert len(groups) >= 30
    for column, value in (("site_host", "larder.example"), ("datePublished", dt.date(2006, 5, 5)), ("total_minutes", 100)):
        read = sum(g[column].has_min_max and g[column].min <= value <= g[column].max for g in groups)
        assert 0 < read < len(groups) / 2, (column, read, len(groups))
