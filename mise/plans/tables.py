"""Loading the warehouse tables a query reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mise.session import table_path

# Defaults of the named queries: the latest stored snapshot date and the keyword list.
DEFAULT_DATE = dt.date(2019, 11, 11)
DEFAULT_EARLIER_DATE = dt.date(2019, 11, 4)
DEFAULT_KEYWORDS = "beef"
DEFAULT_SITE = "pantry.example"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "recipe_dump")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "recipe_changes")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "recipe_snapshots")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "site_registry")


def checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quality_checks")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "report_requests")


def snapshot_of(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Curated rows of one stored date, without the date column (the filter prunes the scan)."""
    from pyspark.sql import functions as F

    return history(spark, data_dir).where(F.col("execution_date") == F.lit(run_date)).drop("execution_date")
