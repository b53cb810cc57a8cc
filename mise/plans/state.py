"""Recipe state kept from the change stream.

The stored current-state table keeps, per url, the associative summary of all events applied so
far (see ``mise.operators.changes``). Each merge writes a new numbered version under the table's
root, so a reader never sees a half-written state, and re-merging the same events gives the same
state.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions import difficulty_of, has_time, total_minutes
from mise.operators import changes as ch
from mise.operators.curate import curate_registered, curated_columns
from mise.operators.trends import daily_difficulty
from mise.schemas import PAYLOAD_FIELDS, RECIPE_FIELDS
from mise.sources.lake import as_date, write_snapshot
from mise.sources.registry import with_site


def latest_state(spark: SparkSession, state_root: str) -> tuple[DataFrame | None, int]:
    """The newest version of a stored state table and its number (None, 0 when there is none)."""
    try:
        versions = spark.read.parquet(state_root)
    except Exception as exc:  # a root that does not exist yet holds no version
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None, 0
        raise
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version"), int(newest)


def merge_changes(spark: SparkSession, changes: DataFrame, state_root: str) -> DataFrame:
    """Merge change events into the stored state and return the present recipes.

    The new state is written as version n + 1 of ``state_root``; rerunning with events already
    merged leaves the state as it was.
    """
    previous, version = latest_state(spark, state_root)
    merged = ch.merge_state(previous, changes)
    path = f"{state_root.rstrip('/')}/version={version + 1}"
    merged.write.mode("errorifexists").parquet(path)
    return ch.finalize_state(spark.read.parquet(path))


def difficulty_from_changes(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Current difficulty of every present recipe on a registered site with a known time."""
    return difficulty_of_recipes(ch.current_recipes(changes), registry)


def difficulty_of_recipes(present: DataFrame, registry: DataFrame) -> DataFrame:
    """Difficulty of raw recipe states (url and the eight raw fields, e.g. from the change
    stream's current state): times by the rules of each recipe's registered site; recipes of
    unregistered hosts and recipes with no known time are left out."""
    curated = curate_registered(present.select(*RECIPE_FIELDS), registry)
    c = F.col
    return curated.where(has_time(c("cookTime"), c("prepTime"))).select(
        "url",
        total_minutes(c("cookTime"), c("prepTime")).alias("total_cook_time"),
        difficulty_of(total_minutes(c("cookTime"), c("prepTime"))).alias("difficulty"),
    )


def apply_changes_to_snapshot(
    spark: SparkSession,
    history: DataFrame,
    changes: DataFrame,
    registry: DataFrame,
    base_date,
    new_date,
    lake_root: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Roll the curated snapshot of ``base_date`` forward to ``new_date``.

    The state of every url is built from all events that landed before the new date, each landing
    with its first copy. What landed before the base date is in the snapshot already, so a url only
    changes where an event that landed since decides its state: a field whose last value is new, a
    new last delete, or a new last create. A redelivered or late older message decides nothing that a
    later one had set. A url created since, or unknown to the base snapshot, is rebuilt from its
    events and curated by its site's rules. Otherwise each base row keeps its curated values except
    for the fields that changed, which are cleaned by the site's rules. Rows of unregistered hosts are
    left out. With ``lake_root`` the result is written as the snapshot of ``new_date``.
    """
    base_day, new_day = as_date(base_date), as_date(new_date)
    base = history.where(F.col("execution_date") == F.lit(base_day)).select(*RECIPE_FIELDS)
    events = ch.dedupe_events(changes.where(F.col("arrival_date") < F.lit(new_day)), [*ch.STATE_COLUMNS, "arrival_date"])
    c = F.col
    # An event that decides the whole state but not the state before the base date is a new one.
    before = ch.combine_summaries(ch.event_summaries(events.where(c("arrival_date") < F.lit(base_day))), ["url"])
    summary = ch.combine_summaries(ch.event_summaries(events), ["url"])
    old = before.select("url", *[c(k).alias(f"old_{k}") for k in ["last_k", "reset_k", *[f"{f}_k" for f in PAYLOAD_FIELDS]]])
    both = summary.join(old, "url", "left")
    is_new = lambda k: c(k).isNotNull() & ~c(k).eqNullSafe(c(f"old_{k}"))
    fields = [ch.field_value(f, c(f), c(f"{f}_k"), c("reset_k")) for f in PAYLOAD_FIELDS]
    touched = both.where(is_new("last_k") | is_new("reset_k") | reduce(or_, [is_new(f"{f}_k") for f in PAYLOAD_FIELDS])).select(
        "url",
        (c("last_type") != ch.DELETE).alias("present"),
        is_new("reset_k").alias("rebuilt"),
        *fields,
        *[(is_new(f"{f}_k") & (c("reset_k").isNull() | (c(f"{f}_k") >= c("reset_k")))).alias(f"{f}_set") for f in PAYLOAD_FIELDS],
    )
    base_urls = base.select("url").distinct().withColumn("in_base", F.lit(True))
    t = touched.join(base_urls, "url", "left")
    rebuilt = t.where(c("present") & (c("rebuilt") | c("in_base").isNull())).select(*RECIPE_FIELDS)
    rebuilt_rows = curate_registered(rebuilt, registry)
    updates = t.where(c("present") & ~c("rebuilt") & c("in_base").isNotNull())
    joined = base.alias("b").join(updates.alias("u"), "url")
    # A raw view of each updated row: the new raw value where an update set the field, else the
    # current value. Curating it cleans the set fields by the site's rules (a blank new name is
    # backfilled from the row's current text); unset fields keep their curated value.
    raw_view = joined.select(
        "url",
        *[
            F.when(c(f"u.{f}_set"), c(f"u.{f}")).otherwise(c(f"b.{f}").cast("string")).alias(f)
            for f in PAYLOAD_FIELDS
        ],
        *[c(f"b.{f}").alias(f"old_{f}") for f in PAYLOAD_FIELDS],
        *[c(f"u.{f}_set").alias(f"{f}_set") for f in PAYLOAD_FIELDS],
    )
    cleaned = dict(zip(RECIPE_FIELDS, curated_columns()))
    updated = with_site(raw_view, registry).select(
        *[
            c("url") if f == "url" else F.when(c(f"{f}_set"), cleaned[f]).otherwise(c(f"old_{f}")).alias(f)
            for f in RECIPE_FIELDS
        ]
    )
    untouched = base.join(touched.select("url"), "url", "left_anti")
    typed = [c(f).cast(base.schema[f].dataType).alias(f) for f in RECIPE_FIELDS]
    result = untouched.unionByName(updated.select(*typed)).unionByName(rebuilt_rows.select(*typed))
    result = result.select(*RECIPE_FIELDS)
    if lake_root is None:
        return result
    path = write_snapshot(result, lake_root, new_day, overwrite=overwrite)
    return spark.read.parquet(path).select(*RECIPE_FIELDS)


def extend_difficulty_history(spark: SparkSession, changes: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Add the days that ``root`` lacks to the stored daily difficulty levels and return all of them. A day
    is never changed by what lands later, so the days already written stay as they are."""
    levels = daily_difficulty(changes, registry)
    stored = latest_day(spark, root)
    new = levels if stored is None else levels.where(F.col("execution_date") > F.lit(stored))
    new.repartition("execution_date").write.mode("append").partitionBy("execution_date").parquet(root)
    return spark.read.parquet(root).select(*levels.columns)


def latest_day(spark: SparkSession, root: str):
    """The last day stored under ``root``; None if there is none."""
    try:
        return spark.read.parquet(root).agg(F.max("execution_date")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
