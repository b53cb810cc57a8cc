"""Comparing stored tables by digests of key ranges, so that equal ranges are never read.

Tables to be compared are stored in the same ranges of a key column, one folder per range, with a digest of
each range beside them. A digest covers a range's distinct rows in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.operators.reconcile import table_diff

RANGE = "key_range"


def range_starts(table: DataFrame, key: str, ranges: int) -> list[str]:
    """Keys at which ``ranges`` ranges of about equally many distinct keys begin (the first has no start)."""
    keys = table.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(ranges, key)
    starts = keys.groupBy(F.spark_partition_id()).agg(F.min(key).alias("start")).orderBy("start").collect()
    return [r["start"] for r in starts[1:]]


def store_in_ranges(table: DataFrame, root: str, key: str, starts: list[str]) -> None:
    """Write ``table`` to ``<root>/rows``, a folder per range, and the ranges' digests to ``<root>/digests``.
    Rows without a key are in the first range."""
    spark = table.sparkSession
    number = F.size(F.filter(F.array(*[F.lit(s) for s in starts]).cast("array<string>"), lambda s: s <= F.col(key)))
    table.withColumn(RANGE, F.when(F.col(key).isNull(), 0).otherwise(number)).hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(f"{root}/rows")
    # NULLs are skipped by the hash, so each column's is told from a value by a flag.
    marked = [x for c in table.columns for x in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)").alias(f"h{seed}") for seed in (1, 2)]
    rows = spark.read.schema(table.withColumn(RANGE, F.lit(0)).schema).parquet(f"{root}/rows").select(RANGE, *hashes).distinct()
    rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("rows"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).coalesce(1).write.parquet(f"{root}/digests")


def differing_ranges(spark: SparkSession, a_root: str, b_root: str) -> tuple[list[int], list[int]]:
    """Per store, the ranges it holds whose digest the other store lacks."""
    a, b = (spark.read.parquet(f"{root}/digests") for root in (a_root, b_root))
    only = lambda x, y: sorted(r[RANGE] for r in x.join(y, x.columns, "left_anti").select(RANGE).collect())
    return only(a, b), only(b, a)


def rows_of_ranges(spark: SparkSession, root: str, ranges: list[int], schema: T.StructType) -> DataFrame:
    """The rows of some ranges of a store; no other range's files are opened."""
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/rows/{RANGE}={n}" for n in ranges])


def ranged_diff(spark: SparkSession, a_root: str, b_root: str, schema: T.StructType) -> DataFrame:
    """Distinct rows found in exactly one of two stores of tables with this schema, as ``table_diff`` gives
    them, from the ranges that differ alone."""
    in_a, in_b = differing_ranges(spark, a_root, b_root)
    return table_diff(rows_of_ranges(spark, a_root, in_a, schema), rows_of_ranges(spark, b_root, in_b, schema))
