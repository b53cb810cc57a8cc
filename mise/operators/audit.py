"""Host audit: compare a dump's hosts with the site registry.

One aggregation counts rows per host (partial counts are combined map-side, so a host holding a
third of all rows costs no more than any other), and the per-host counts, one row per distinct
host, are compared with the registry.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions import host_of
from mise.session import fresh_folder

log = logging.getLogger(__name__)

PRESENT, ABSENT, UNREGISTERED = "present", "absent", "unregistered"


class UnregisteredHostError(ValueError):
    """Raised when a dump has rows whose host is NULL or not exactly a registered host. ``table`` is the
    path of a table of these hosts with their row counts."""

    def __init__(self, hosts: list, table: str):
        self.hosts, self.table = hosts, table
        names = ", ".join("NULL" if h is None else repr(h) for h in hosts)
        super().__init__(f"rows on unregistered hosts: {names} (with row counts in {table})")


def rows_per_host(raw: DataFrame) -> DataFrame:
    """Dump rows per url host (NULL url gives its own NULL group)."""
    return raw.groupBy(host_of(F.col("url")).alias("host")).agg(F.count(F.lit(1)).alias("rows"))


def host_audit(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per host that is registered or occurs in the dump: present, absent or
    unregistered, with its row count and rule set."""
    counts = rows_per_host(raw)
    reg = registry.select(F.col("host").alias("reg_host"), "rules")
    # The registry side is small; the host counts are one row per distinct host.
    joined = counts.join(reg, counts["host"].eqNullSafe(reg["reg_host"]) & counts["host"].isNotNull(), "full_outer")
    status = (
        F.when(F.col("reg_host").isNull(), F.lit(UNREGISTERED))
        .when(F.col("rows").isNull(), F.lit(ABSENT))
        .otherwise(F.lit(PRESENT))
    )
    return joined.select(
        F.when(F.col("reg_host").isNotNull(), F.col("reg_host")).otherwise(F.col("host")).alias("host"),
        status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("rules"),
    )


def active_sites(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered sites with at least one dump row whose host equals theirs exactly."""
    # Distinct hosts are few; their partial aggregation runs before any row leaves its task.
    hosts = raw.select(host_of(F.col("url")).alias("host")).where(F.col("host").isNotNull()).distinct()
    return registry.select("host", "rules").join(hosts, "host", "left_semi")


def report_sites(audit: DataFrame) -> None:
    """Log the rows of every registered site, with a warning for sites without any."""
    for site in audit.where(F.col("status") != UNREGISTERED).orderBy("host").toLocalIterator():
        if site["status"] == ABSENT:
            log.warning("registered site %s has no rows", site["host"])
        else:
            log.info("registered site %s has %d rows", site["host"], site["rows"])


def check_hosts(audit: DataFrame) -> None:
    """Raise ``UnregisteredHostError`` naming every unregistered host; log the registered ones.

    This is an action over the audit table, one row per distinct host, run before anything is written
    to the lake. The offenders are kept as a table in the work folder, so they outlive the error.
    """
    spark = audit.sparkSession
    bad = audit.where(F.col("status") == UNREGISTERED).select("host", "rows")
    if not bad.isEmpty():
        path = fresh_folder(spark, "unregistered-hosts")
        bad.write.parquet(path)
        hosts = spark.read.parquet(path).select("host").orderBy(F.col("host").asc_nulls_first())
        raise UnregisteredHostError([r["host"] for r in hosts.toLocalIterator()], path)
    report_sites(audit)
