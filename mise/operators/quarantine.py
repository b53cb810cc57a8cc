"""Row-level defects of a raw dump, for a quarantine table kept apart from the trusted rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import duration_matches, publish_date
from mise.sources.registry import HOST, RULES, TITLE, registered, with_site


def reasons() -> Column:
    """Sorted, duplicate-free defect codes of a raw row of ``with_site`` (empty for a clean row)."""
    c = F.col
    url = c("url")

    def present(col: str) -> Column:
        return c(col).isNotNull() & (c(col) != "")

    codes = [
        F.when(url.isNull() | (url == ""), F.lit("no_url")),
        F.when(present("url") & ~registered(), F.lit("unknown_host")),
        F.when(present("datePublished") & publish_date(c("datePublished")).isNull(), F.lit("bad_date")),
        F.when(present("cookTime") & ~duration_matches(c("cookTime")), F.lit("bad_cook_time")),
        F.when(present("prepTime") & ~duration_matches(c("prepTime")), F.lit("bad_prep_time")),
        F.when(c("name").isNull() | (c("name") == ""), F.lit("blank_name")),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def tagged(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """The raw rows with their defect codes in ``reasons``."""
    return with_site(raw, registry).withColumn("reasons", reasons()).drop(HOST, RULES, TITLE)


def defects(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows with at least one defect, with their defect codes."""
    bad = tagged(raw, registry).where(F.size("reasons") > 0)
    return bad.select("url", "name", "datePublished", "cookTime", "prepTime", "reasons")


def write_split(raw: DataFrame, registry: DataFrame, trusted_path: str, quarantine_path: str) -> DataFrame:
    """Write the trusted rows and the quarantined rows (raw, with their defect codes) apart and
    return the quarantined rows as written. The tags are deterministic, so each output is one
    filtered scan of the (columnar) input that recomputes them; no tagged copy is staged."""
    rows = tagged(raw, registry)
    rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(trusted_path)
    rows.where(F.size("reasons") > 0).write.parquet(quarantine_path)
    return raw.sparkSession.read.parquet(quarantine_path).select("url", "name", "datePublished", "cookTime", "prepTime", "reasons")
