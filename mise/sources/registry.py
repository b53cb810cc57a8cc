"""The site registry: which hosts are known and which cleaning rules each one takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import host_of

ZERO_FILL = "zero_fill"
KEEP_UNKNOWN = "keep_unknown"

# The columns that ``with_site`` adds: the row's host, and its site's rule set and title pattern.
HOST, RULES, TITLE = "url_domain", "site_rules", "site_title"


def title_pattern(marker: Column) -> Column:
    """Regex for a title after a marker in free text: the marker's words separated by any white
    space, white space, then the longest run of ASCII letters, digits, '_' and white space."""
    words = F.transform(F.split(F.trim(marker), r"\s+"), lambda w: F.concat(F.lit(r"\Q"), w, F.lit(r"\E")))
    return F.concat(F.array_join(words, r"\s+"), F.lit(r"\s+([A-Za-z0-9_\s]+)"))


def with_site(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """``rows`` with the host of their url and what the registry says of it; the two site columns are
    NULL where the host is not exactly a registered one. An unknown rule set fails the job."""
    known = F.col("rules").isin(ZERO_FILL, KEEP_UNKNOWN)
    refused = F.raise_error(F.concat(F.lit("unknown rule set of site "), F.col("host"), F.lit(": "), F.coalesce("rules", F.lit("NULL"))))
    sites = (
        registry.where(F.col("host").isNotNull())
        .dropDuplicates(["host"])
        .select(
            F.col("host").alias("site_host"),
            F.when(known, F.col("rules")).otherwise(refused.cast("string")).alias(RULES),
            title_pattern(F.col("name_marker")).alias(TITLE),
        )
    )
    hosted = rows.withColumn(HOST, host_of(F.col("url")))
    return hosted.join(sites, hosted[HOST] == sites["site_host"], "left").drop("site_host")


def registered() -> Column:
    """Whether a row of ``with_site`` is on a registered host."""
    return F.col(RULES).isNotNull()
