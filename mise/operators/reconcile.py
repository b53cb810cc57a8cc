"""Reconciling tables: unions, intersections, differences and two-sided diffs.

Rows are compared on all columns with NULL equal to NULL. Every operation is one grouping of the
tagged rows (one shuffle), never a pairing of rows, so a value repeated across a third of the
rows is combined map-side like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: list[DataFrame]) -> DataFrame:
    """All rows of all tables, matched by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def union_distinct(tables: list[DataFrame]) -> DataFrame:
    """Distinct rows found in any of the tables."""
    return union_all(tables).distinct()


def _sides(a: DataFrame, b: DataFrame) -> DataFrame:
    cols = a.columns
    flags = lambda in_a: (F.lit(in_a).alias("_a"), F.lit(not in_a).alias("_b"))
    tagged = a.select(*cols, *flags(True)).unionByName(b.select(*cols, *flags(False)))
    return tagged.groupBy(*cols).agg(F.bool_or("_a").alias("_a"), F.bool_or("_b").alias("_b"))


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in both tables."""
    return _sides(a, b).where(F.col("_a") & F.col("_b")).select(*a.columns)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that ``b`` does not have."""
    return _sides(a, b).where(~F.col("_b")).select(*a.columns)


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in exactly one table, tagged with ``side`` 'A' or 'B'. Multiplicity is
    ignored: a row repeated on one side only is not a difference."""
    return _sides(a, b).where(F.col("_a") != F.col("_b")).select(F.when(F.col("_a"), "A").otherwise("B").alias("side"), *a.columns)
