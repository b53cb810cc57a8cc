"""Report jobs: the keyword difficulty report of one date, many requested reports in one pass,
and the report straight from a raw dump."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions import keywords_valid, parse_keywords
from mise.operators import report
from mise.operators.curate import curate_registered
from mise.operators.quality import evaluate_suite, load_suites
from mise.plans.validation import CURATED_SUITE, REPORT_SUITE, record_run
from mise.schemas import REPORT_SCHEMA
from mise.session import fresh_folder
from mise.sources.lake import as_date, read_csv_report, read_snapshot, write_csv_report


def difficulty_report_job(
    spark: SparkSession,
    lake_root: str,
    run_date,
    keywords: str,
    report_root: str,
    checks: DataFrame | None = None,
    validation_log: str | None = None,
    overwrite: bool = False,
    run_name: str | None = None,
    by_folder: bool = True,
) -> DataFrame:
    """Average total minutes per difficulty for the keyword recipes of one run date.

    The keyword list is validated before anything is read; only the snapshot of the date is
    read (a partition filter); the report is written as exactly one headed CSV under
    ``<report_root>/execution_date=D``, even when empty. The curated suite is evaluated on the
    input and the report suite on the written report. Returns the
    report as written. ``by_folder`` tells whether ``lake_root`` is a lake of date folders or
    one dataset with an ``execution_date`` column.
    """
    parse_keywords(keywords)
    rows = read_snapshot(spark, lake_root, run_date, by_folder=by_folder)
    result = report.difficulty_report(rows, keywords)
    path = write_csv_report(result, report_root, run_date, overwrite=overwrite)
    written = read_csv_report(spark, path, REPORT_SCHEMA)
    if checks is not None:
        defs = load_suites(checks, [CURATED_SUITE, REPORT_SUITE])
        tables = {CURATED_SUITE: rows, REPORT_SUITE: written}
        results = reduce(DataFrame.unionByName, [evaluate_suite(t, checks, suite, defs[suite]) for suite, t in tables.items()])
        record_run(
            results,
            run_name or f"report-{as_date(run_date)}",
            dt.datetime.now(dt.timezone.utc),
            validation_log,
        )
    return written


def report_requests_job(
    spark: SparkSession,
    requests: DataFrame,
    history: DataFrame,
    report_root: str | None = None,
    rejected_path: str | None = None,
) -> DataFrame:
    """Answer every requested report in one pass over the snapshot history.

    Malformed keyword lists are rejected (listed with the reason at ``rejected_path``) without
    failing the batch. With ``report_root``, each valid request is written as one headed CSV under
    ``<report_root>/execution_date=D/request_id=R``, even when empty. A batch replaces the folders of
    its own requests and leaves all others as they are.
    """
    answers = report.requests_report(requests, history)
    if rejected_path:
        report.rejected_requests(requests).coalesce(1).write.mode("overwrite").option("header", True).csv(rejected_path)
    if not report_root:
        return answers
    # A request without matching rows has one row of NULLs here, so that its folder gets a file too.
    asked = requests.where(keywords_valid(F.col("keywords"))).select("request_id", "execution_date")
    stored = fresh_folder(spark, "report-answers")
    asked.join(answers, "request_id", "left").write.parquet(stored)
    dated = spark.read.parquet(stored)
    # Hash-partitioning by the folder keys puts each request's rows in one task, so each folder
    # receives exactly one file.
    (
        dated.repartition("execution_date", "request_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("execution_date", "request_id")
        .csv(report_root)
    )
    return dated.where(F.col("difficulty").isNotNull()).select(*answers.columns)


def report_from_dump(raw: DataFrame, registry: DataFrame, keywords: str) -> DataFrame:
    """Curate a raw dump (rows on NULL or unregistered hosts left out) and report on it, in one
    scan and one small shuffle."""
    parse_keywords(keywords)
    return report.difficulty_report(curate_registered(raw, registry), keywords)
