"""Ingestion: turn one raw archive dump into the curated snapshot of a run date.

The dump is parsed once (JSON is row text and cannot be column-pruned) and staged as Parquet in
the shared work folder; the host audit, the raw check suite and the curation then read the
staged columns they need. The audit is its own action and runs before anything is written, so
an unregistered host fails the job with nothing in the lake. All sites' rules are applied in
one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mise.operators.audit import check_hosts, host_audit
from mise.operators.curate import curate, curated_columns
from mise.plans.validation import CURATED_SUITE, RAW_SUITE, validation_run
from mise.schemas import CURATED_SCHEMA
from mise.session import fresh_folder
from mise.sources.dump import read_dump_json, with_date_parsed
from mise.sources.lake import dated_folder, write_snapshot
from mise.sources.registry import HOST, RULES, TITLE, registered, with_site


def stage_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """Parse a JSON dump once and stage it as Parquet in a fresh folder of the shared work
    folder (scratch space, not the lake)."""
    raw = read_dump_json(spark, dump_path)
    path = fresh_folder(spark, "dump-stage")
    raw.write.parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def keep_raw(raw: DataFrame, raw_root: str | None, run_date, overwrite: bool) -> None:
    """After a successful run, keep the parsed dump as the raw layer ``<raw_root>/execution_date=D``
    (columnar, reusable for re-curation and profiling without parsing JSON again)."""
    if raw_root is not None:
        write_snapshot(raw, raw_root, run_date, overwrite=overwrite)


def _validate(spark, pairs, checks, run_date, validation_log, run_name):
    if checks is None:
        return None
    name = run_name or f"ingest-{run_date}"
    return validation_run(pairs, checks, name, dt.datetime.now(dt.timezone.utc), validation_log)


def ingest_recipes(
    spark: SparkSession,
    dump_path: str,
    registry: DataFrame,
    run_date,
    lake_root: str,
    checks: DataFrame | None = None,
    validation_log: str | None = None,
    overwrite: bool = False,
    run_name: str | None = None,
    max_files: int | None = None,
    raw_root: str | None = None,
) -> DataFrame:
    """Curate a JSON dump into ``<lake_root>/execution_date=D`` and return the written rows.

    Fails with ``UnregisteredHostError`` (writing nothing) when a row's host is NULL or not a
    registered host, and with ``SnapshotExistsError`` when the date exists and ``overwrite`` is
    off. Overwriting replaces only that date. The raw suite is evaluated on the read table and
    the curated suite on the written one; results go to the validation log. With ``raw_root``
    the parsed dump is also kept as the raw layer under the same date, once the run succeeded.
    """
    raw = stage_dump(spark, dump_path)
    check_hosts(host_audit(raw, registry))
    curated = curate(raw, registry)
    path = write_snapshot(curated, lake_root, run_date, overwrite=overwrite, max_files=max_files)
    keep_raw(raw, raw_root, run_date, overwrite)
    written = spark.read.schema(CURATED_SCHEMA).parquet(path)
    _validate(
        spark,
        [(with_date_parsed(raw), RAW_SUITE), (written, CURATED_SUITE)],
        checks,
        run_date,
        validation_log,
        run_name,
    )
    return written


def ingest_recipes_quarantine(
    spark: SparkSession,
    dump_path: str,
    registry: DataFrame,
    run_date,
    lake_root: str,
    quarantine_root: str,
    host_counts_root: str,
    overwrite: bool = False,
    raw_root: str | None = None,
) -> DataFrame:
    """Curate a dump without aborting: rows on NULL or unregistered hosts are written unchanged,
    with their host, to ``<quarantine_root>/execution_date=D``; the other rows are curated into
    the lake. Rows per host (and registered hosts with no rows) go to ``host_counts_root``."""
    raw = stage_dump(spark, dump_path)
    hosted = with_site(raw, registry)
    write_snapshot(hosted.where(~registered()).drop(RULES, TITLE), quarantine_root, run_date, overwrite=overwrite)
    write_snapshot(host_audit(raw, registry).coalesce(1), host_counts_root, run_date, overwrite=overwrite)
    path = write_snapshot(hosted.where(registered()).select(*curated_columns()), lake_root, run_date, overwrite=overwrite)
    keep_raw(raw, raw_root, run_date, overwrite)
    return spark.read.schema(CURATED_SCHEMA).parquet(path)


def ingest_by_host(
    spark: SparkSession,
    dump_path: str,
    registry: DataFrame,
    run_date,
    lake_root: str,
    overwrite: bool = False,
    raw_root: str | None = None,
) -> DataFrame:
    """Curate a dump into ``<lake_root>/execution_date=D/url_domain=HOST`` (same audit and
    failure as ``ingest_recipes``) and return the written rows with ``url_domain``."""
    raw = stage_dump(spark, dump_path)
    check_hosts(host_audit(raw, registry))
    path = write_snapshot(curate(raw, registry, keep_host=True), lake_root, run_date, overwrite=overwrite, partition_by=[HOST])
    keep_raw(raw, raw_root, run_date, overwrite)
    schema = T.StructType(CURATED_SCHEMA.fields + [T.StructField(HOST, T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def snapshot_folder(lake_root: str, run_date) -> str:
    """Where ``ingest_recipes`` writes the snapshot of a date."""
    return dated_folder(lake_root, run_date)
