"""Per-site monitoring across the dump, the snapshot history and the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions import host_of, publish_date
from mise.operators.changes import dedupe_events
from mise.schemas import RECIPE_FIELDS


def site_freshness(dump: DataFrame, history: DataFrame, changes: DataFrame, registry: DataFrame, recent_days: int = 30) -> DataFrame:
    """Per registered site: its latest publication date in the dump, the latest snapshot date
    holding one of its recipes, its recipes (distinct urls) on the latest stored date, and how
    many of those changed in the last ``recent_days`` days of the change stream.

    Each input is reduced to one row per host or per url before any join, so the joins move
    small tables; the latest dates are single-row aggregates used as scalars.
    """
    published = dump.select(host_of(F.col("url")).alias("host"), publish_date(F.col("datePublished")).alias("d")).groupBy(
        "host"
    ).agg(F.max("d").alias("last_published"))
    hosted = history.select("execution_date", "url", host_of(F.col("url")).alias("host"))
    last_seen = hosted.groupBy("host").agg(F.max("execution_date").alias("last_snapshot"))
    latest_day = history.agg(F.max("execution_date")).first()[0]
    latest_urls = hosted.where(F.col("execution_date") == F.lit(latest_day)).select("host", "url").distinct()
    events = dedupe_events(changes, ["url", "changed_at"])
    newest = events.agg(F.max("changed_at")).first()[0]
    recent = (
        events.where(F.col("changed_at") >= F.lit(newest) - F.expr(f"INTERVAL {int(recent_days)} DAYS"))
        .select("url")
        .distinct()
        .withColumn("recent", F.lit(True))
        if newest is not None
        else events.select("url").where(F.lit(False)).withColumn("recent", F.lit(True))
    )
    per_site = latest_urls.join(recent, "url", "left").groupBy("host").agg(
        F.count(F.lit(1)).alias("snapshot_recipes"), F.count("recent").alias("recently_changed")
    )
    sites = registry.select("host")
    out = sites.join(published, "host", "left").join(last_seen, "host", "left").join(per_site, "host", "left")
    return out.select(
        "host",
        "last_published",
        "last_snapshot",
        F.coalesce("snapshot_recipes", F.lit(0)).cast("bigint").alias("snapshot_recipes"),
        F.coalesce("recently_changed", F.lit(0)).cast("bigint").alias("recently_changed"),
        F.when(F.col("snapshot_recipes") > 0, F.col("recently_changed") / F.col("snapshot_recipes")).cast("double").alias(
            "changed_share"
        ),
    )


def snapshot_stream_audit(rows: DataFrame, recipes: DataFrame) -> DataFrame:
    """Curated snapshot ``rows`` against the curated ``recipes`` that the change stream gives for the same
    moment: per url only_stream, only_snapshot, differs or same, and the columns in which no snapshot
    row of the url holds the stream's value."""
    names = sorted(f for f in RECIPE_FIELDS if f != "url")
    stored = rows.select("url", F.struct(*names).alias("stored"))
    streamed = recipes.select("url", F.struct(*names).alias("streamed"))
    equal = [F.bool_or(F.col(f"stored.{n}").eqNullSafe(F.col(f"streamed.{n}"))).alias(n) for n in names]
    by_url = stored.join(streamed, "url", "full_outer").groupBy("url").agg(
        F.bool_or(F.col("stored").isNotNull()).alias("is_stored"), F.bool_or(F.col("streamed").isNotNull()).alias("is_streamed"), *equal
    )
    both = F.col("is_stored") & F.col("is_streamed")
    differing = F.when(both, F.array_compact(F.array(*[F.when(~F.col(n), n) for n in names]))).otherwise(F.array().cast("array<string>"))
    status = F.when(~F.col("is_stored"), "only_stream").when(~F.col("is_streamed"), "only_snapshot").when(F.size("differing_columns") > 0, "differs").otherwise("same")
    return by_url.withColumn("differing_columns", differing).select("url", status.alias("status"), "differing_columns")
