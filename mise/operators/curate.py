"""Curation: apply each registered site's cleaning rules to its rows.

The registry is joined to the rows by host, so the rules travel as columns: one projection cleans the
rows of all sites in one scan, and neither the plan nor the driver grows with the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import first_line, minutes_keep_unknown, minutes_zero_fill, publish_date, title_from_url
from mise.schemas import CURATED_SCHEMA
from mise.sources.registry import HOST, KEEP_UNKNOWN, RULES, TITLE, ZERO_FILL, with_site


def title_after_marker(text: Column, pattern: Column) -> Column:
    """The title that ``pattern`` (see ``title_pattern``) finds in a text; NULL when absent or empty."""
    found = F.call_function("regexp_extract", text, pattern, F.lit(1))
    return F.when(found != "", found)


def backfilled_name(name: Column, description: Column, url: Column, image: Column, pattern: Column) -> Column:
    """A non-blank name is kept; a blank or NULL one is filled from the description marker, then
    the page URL, then the image URL."""
    return F.when(name.isNotNull() & (name != ""), name).otherwise(
        F.coalesce(title_after_marker(description, pattern), title_from_url(url), title_from_url(image))
    )


def curated_columns() -> list[Column]:
    """The nine curated columns of a raw row of ``with_site``, by the rules of its site (NULL times for
    hosts that are not registered)."""
    c = F.col
    zero_fill, keep_unknown = c(RULES) == ZERO_FILL, c(RULES) == KEEP_UNKNOWN

    def times(name: str) -> Column:
        return F.when(zero_fill, minutes_zero_fill(c(name))).when(keep_unknown, minutes_keep_unknown(c(name)))

    name = backfilled_name(c("name"), c("description"), c("url"), c("image"), c(TITLE))
    exprs = {
        "cookTime": times("cookTime"),
        "datePublished": publish_date(c("datePublished")),
        "description": c("description"),
        "image": c("image"),
        "ingredients": c("ingredients"),
        "name": F.when(keep_unknown, name).otherwise(c("name")),
        "prepTime": times("prepTime"),
        "recipeYield": F.when(keep_unknown, first_line(c("recipeYield"))).otherwise(c("recipeYield")),
        "url": c("url"),
    }
    return [exprs[f.name].cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields]


def curate(raw: DataFrame, registry: DataFrame, keep_host: bool = False) -> DataFrame:
    """Curated rows of a raw table, one per input row. Rows of unregistered hosts get NULL times; audit
    or quarantine them first, or use ``curate_registered``."""
    return with_site(raw, registry).select(*curated_columns(), *([F.col(HOST)] if keep_host else []))


def curate_registered(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Curated rows of a raw table, without those of NULL and unregistered hosts."""
    return with_site(raw, registry).where(F.col(RULES).isNotNull()).select(*curated_columns())


def site_rows(raw: DataFrame, host: str) -> DataFrame:
    """The raw rows of one site, by exact host."""
    from mise.functions import host_of

    return raw.where(host_of(F.col("url")) == F.lit(host))


def keep_unknown_rows(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw rows of keep_unknown sites with their names backfilled and yields cut to a first line."""
    c = F.col
    name = backfilled_name(c("name"), c("description"), c("url"), c("image"), c(TITLE))
    return with_site(raw, registry).where(c(RULES) == KEEP_UNKNOWN).select(
        "url", name.alias("name"), first_line(c("recipeYield")).alias("recipeYield")
    )
