"""Duplicate detection in the dump: repeated rows, repeated urls, shared images and titles,
and groups of pages that are the same recipe.

Distinct counts per key are computed as two explicit aggregations (first by (key, value), then
by key), so partial aggregation collapses a hot key, such as a placeholder image shared by a
third of all rows, on every task before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions import host_of, title_key
from mise.operators.graph import connected_components
from mise.schemas import RECIPE_FIELDS


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equal to NULL, exact text)."""
    return raw.distinct()


def duplicate_urls(raw: DataFrame) -> DataFrame:
    """urls in two or more rows: copies (rows) and versions (distinct rows among them)."""
    from mise.operators.snapshots import row_digest

    # Rows are compared by a digest of their exact encoding, so only url and 32 bytes move.
    digested = raw.where(F.col("url").isNotNull()).select("url", row_digest(RECIPE_FIELDS).alias("digest"))
    versions = digested.groupBy("url", "digest").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("url")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def image_reuse(raw: DataFrame) -> DataFrame:
    """Images used by two or more distinct urls: pages (distinct urls) and rows."""
    img, url = F.col("image"), F.col("url")
    per_page = (
        raw.where(img.isNotNull() & (img != "") & url.isNotNull())
        .groupBy("image", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_page.groupBy("image")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("pages") >= 2)
    )


def title_duplicates(raw: DataFrame) -> DataFrame:
    """Title keys held by two or more distinct urls, with the number of pages and hosts."""
    keyed = raw.select(title_key(F.col("name")).alias("title_key"), "url").where(
        F.col("title_key").isNotNull() & F.col("url").isNotNull()
    )
    pages = keyed.distinct().withColumn("host", host_of(F.col("url")))
    per_host = pages.groupBy("title_key", "host").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_host.groupBy("title_key")
        .agg(F.sum("n").cast("bigint").alias("pages"), F.count(F.lit(1)).alias("hosts"))
        .where(F.col("pages") >= 2)
    )


def all_known_urls(dump: DataFrame, snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct url of the three sources, with where it occurs."""

    def tagged(df: DataFrame, i: int) -> DataFrame:
        flags = [F.lit(j == i).alias(n) for j, n in enumerate(["in_dump", "in_snapshots", "in_changes"])]
        return df.select("url", *flags).where(F.col("url").isNotNull())

    u = tagged(dump, 0).union(tagged(snapshots, 1)).union(tagged(changes, 2))
    return u.groupBy("url").agg(
        F.bool_or("in_dump").alias("in_dump"),
        F.bool_or("in_snapshots").alias("in_snapshots"),
        F.bool_or("in_changes").alias("in_changes"),
    )


def recipe_groups(raw: DataFrame, placeholder_suffix: str = "placeholder.jpg") -> DataFrame:
    """Pages linked by a shared image (not blank, not a placeholder) or an equal title key,
    grouped transitively. One row per url in a group of two or more: the group's least url and
    its size.

    The graph is bipartite (url nodes and image/title nodes), so a value shared by many pages
    adds one edge per page instead of one per pair of pages.
    """
    url, img = F.col("url"), F.col("image")
    by_image = raw.where(
        url.isNotNull() & img.isNotNull() & (img != "") & ~img.endswith(placeholder_suffix)
    ).select(url.alias("url"), F.concat(F.lit("1"), img).alias("attr"))
    by_title = raw.select("url", title_key(F.col("name")).alias("k")).where(
        F.col("url").isNotNull() & F.col("k").isNotNull()
    ).select("url", F.concat(F.lit("2"), F.col("k")).alias("attr"))
    links = by_image.union(by_title).distinct()
    # Only values shared by two or more pages connect anything.
    shared = links.groupBy("attr").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= 2)
    edges = links.join(shared.select("attr"), "attr").select(
        F.concat(F.lit("0"), F.col("url")).alias("u"), F.col("attr").alias("v")
    )
    comp = connected_components(edges)
    pages = comp.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("url"), F.expr("substring(component, 2)").alias("group_id")
    )
    sizes = pages.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return pages.join(sizes.where(F.col("size") >= 2), "group_id").select("url", "group_id", "size")
