"""The lake: dated Parquet snapshots, headed CSV reports and the validation log.

A snapshot of run date D lives in ``<root>/execution_date=D/``. Jobs read and write that leaf
folder, so each date is replaced or kept on its own, and a reader that loads ``<root>`` discovers
``execution_date`` as a date column whose filters prune folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotExistsError(FileExistsError):
    """Raised when a run date already has output and overwriting was not asked for."""


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A run date from a date, a datetime (its calendar date, no zone conversion) or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def dated_folder(root: str, run_date, column: str = "execution_date") -> str:
    """``<root>/execution_date=YYYY-MM-DD`` with or without a trailing slash on root."""
    return f"{root.rstrip('/')}/{column}={as_date(run_date).isoformat()}"


def _write(writer, path: str, fmt: str, overwrite: bool) -> None:
    mode = "overwrite" if overwrite else "errorifexists"
    try:
        writer.mode(mode).format(fmt).save(path)
    except Exception as exc:  # Spark raises an AnalysisException for an existing path
        if not overwrite and "already exists" in str(exc).lower():
            raise SnapshotExistsError(f"{path} already exists; pass overwrite=True to replace it") from exc
        raise


def write_snapshot(
    df: DataFrame,
    root: str,
    run_date,
    overwrite: bool = False,
    partition_by: list[str] | None = None,
    max_files: int | None = None,
) -> str:
    """Write ``df`` as the Parquet snapshot of ``run_date``; only that date's folder is touched.

    Fails when the date exists unless ``overwrite``. ``max_files`` caps the file count with a
    round-robin shuffle (which keeps upstream parallelism, unlike ``coalesce``). Partitioned
    writes are rebalanced by the partition columns: AQE groups each value's rows into few tasks
    but splits a value that holds a large share of the rows over many.
    """
    path = dated_folder(root, run_date)
    out = df
    if max_files:
        out = out.repartition(max_files)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _write(writer, path, "parquet", overwrite)
    return path


def read_snapshot(spark: SparkSession, root: str, run_date, by_folder: bool = True) -> DataFrame:
    """The rows of one run date, without the date column.

    With ``by_folder`` the root is a lake of ``execution_date=D`` folders and only the date's
    folder is listed and read. Otherwise the root is one dataset with an ``execution_date``
    column, and the date filter is pushed into the Parquet scan.
    """
    day = as_date(run_date)
    if by_folder:
        return spark.read.option("basePath", root).parquet(dated_folder(root, day)).drop("execution_date")
    return spark.read.parquet(root).where(F.col("execution_date") == F.lit(day)).drop("execution_date")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot, with ``execution_date`` recovered from the folder names."""
    return spark.read.parquet(root)


def write_csv_report(df: DataFrame, root: str, run_date, overwrite: bool = False) -> str:
    """Write a small report as exactly one headed CSV under ``execution_date=D`` (even when empty)."""
    path = dated_folder(root, run_date)
    _write(df.coalesce(1).write.option("header", True), path, "csv", overwrite)
    return path


def read_csv_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headed CSV report back: typed by ``schema`` and failing on malformed lines, or,
    without a schema, with every column as text."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", False).csv(path)
    return reader.option("mode", "FAILFAST").schema(schema).csv(path)


def append_log(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a Parquet log table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
