"""Rows in one total order over all tasks: numbered, and written so that files read in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.session import fresh_folder


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place in the order, from 1 without gaps.

    Spark sorts into ranges; a row's place is its place in its range plus the rows of the ranges
    before, so only one count per range is ever brought together.
    """
    spark = df.sparkSession
    stored = fresh_folder(spark, "ordered")
    # A task's share of these ids counts up from 0 in the low 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df.orderBy(*order).select(F.struct("*").alias("row"), F.spark_partition_id().alias("range"), place.alias("place")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    return rows.join(starts, "range").select((F.col("start") + F.col("place") + 1).alias(name), "row.*")


def write_in_order(df: DataFrame, path: str, by: str = "position") -> DataFrame:
    """Write ``df`` so that its files, read in the order of their names, list the rows by ``by``; return
    what was written."""
    df.orderBy(by).write.parquet(path)
    return df.sparkSession.read.parquet(path)
