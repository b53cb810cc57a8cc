"""Merging several archive dumps into one curated snapshot, the newest dump deciding for each page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.operators.audit import host_audit, report_sites
from mise.operators.curate import curated_columns
from mise.operators.reconcile import union_all
from mise.plans.validation import CURATED_SUITE, RAW_SUITE, validation_run
from mise.schemas import CURATED_SCHEMA, RECIPE_FIELDS
from mise.session import fresh_folder
from mise.sources.dump import with_date_parsed
from mise.sources.lake import as_date, write_snapshot
from mise.sources.registry import RULES, TITLE, registered, with_site

MOST_FILES = 20


def newest_rows(dumps: dict[str, DataFrame]) -> DataFrame:
    """Rows of all dumps (oldest first), with the name of their dump. Of a url that several dumps hold, only
    the rows of the last one stay; repeats within a dump and rows without a url stay."""
    tagged = union_all([rows.select(*RECIPE_FIELDS, F.lit(name).alias("dump"), F.lit(age).alias("age")) for age, (name, rows) in enumerate(dumps.items())])
    newest = tagged.where(F.col("url").isNotNull()).groupBy("url").agg(F.max("age").alias("newest"))
    return tagged.join(newest, "url", "left").where(F.col("url").isNull() | (F.col("age") == F.col("newest"))).select(*RECIPE_FIELDS, "dump")


def merge_dumps(
    spark: SparkSession,
    dumps: dict[str, DataFrame],
    registry: DataFrame,
    run_date,
    lake_root: str,
    quarantine_root: str,
    checks: DataFrame,
    validation_log: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write the merged dumps as the curated snapshot of ``run_date`` and return its rows.

    Rows on missing or unregistered hosts go to ``quarantine_root`` unchanged, with their host and dump.
    A date that exists fails the job and stays as it is, unless ``overwrite``. The raw suite is
    evaluated on the merged rows, the curated suite on the written ones.
    """
    staged = fresh_folder(spark, "merged-dumps")
    newest_rows(dumps).write.parquet(staged)
    merged = spark.read.parquet(staged)
    hosted = with_site(merged, registry)
    curated = hosted.where(registered()).select("dump", *curated_columns())
    path = write_snapshot(curated, lake_root, run_date, overwrite=overwrite, max_files=MOST_FILES)
    write_snapshot(hosted.where(~registered()).drop(RULES, TITLE), quarantine_root, run_date, overwrite=overwrite)
    report_sites(host_audit(merged, registry))
    written = spark.read.schema(T.StructType([T.StructField("dump", T.StringType()), *CURATED_SCHEMA.fields])).parquet(path)
    tables = [(with_date_parsed(merged.drop("dump")), RAW_SUITE), (written.drop("dump"), CURATED_SUITE)]
    validation_run(tables, checks, f"merge-{as_date(run_date)}", dt.datetime.now(dt.timezone.utc), validation_log)
    return written
