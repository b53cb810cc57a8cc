"""Following things over time: check results over runs, and difficulty levels over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.functions import difficulty_of, has_time, total_minutes
from mise.functions.difficulty import LEVELS
from mise.operators import changes as ch
from mise.operators.curate import curated_columns
from mise.schemas import PAYLOAD_FIELDS
from mise.sources.registry import registered, with_site


def validation_trend(log: DataFrame) -> DataFrame:
    """Every check's result in every run of a validation log, beside its result before and the number of
    results in a row with the same success. A log row that was appended twice counts once."""
    c = F.col
    once = log.groupBy("run_name", "run_time", "check_id").agg(*[F.first(x).alias(x) for x in ("suite", "kind", "column_name", "success", "evaluated", "unexpected")])
    share = F.when(c("evaluated") != 0, c("unexpected") / c("evaluated"))
    runs = Window.partitionBy("check_id").orderBy("run_time", "run_name")
    turned = F.when(c("success") == c("previous_success"), 0).otherwise(1)
    results = (
        once.withColumn("unexpected_share", share)
        .withColumn("previous_success", F.lag("success").over(runs))
        .withColumn("previous_unexpected_share", F.lag("unexpected_share").over(runs))
        .withColumn("turned", turned)
        .withColumn("spell", F.sum("turned").over(runs))
    )
    streak = F.row_number().over(Window.partitionBy("check_id", "spell").orderBy("run_time", "run_name"))
    return results.withColumn("streak", streak.cast("bigint")).select(
        "run_name", "run_time", "check_id", "suite", "kind", "column_name", "success", "unexpected_share", "previous_success",
        "previous_unexpected_share", "streak",
    )


def state_spells(changes: DataFrame) -> DataFrame:
    """The raw state of every url on each day that one of its events landed, as known by then, with
    ``day``, the next such day ``until`` (NULL for the last) and ``present``."""
    c = F.col
    events = ch.dedupe_events(changes, [*ch.STATE_COLUMNS, "arrival_date"])
    summaries = ch.event_summaries(events.withColumn("url", F.struct("url", c("arrival_date").alias("day"))))
    daily = ch.combine_summaries(summaries, ["url"]).select("url.url", "url.day", *[x for x in summaries.columns if x != "url"])
    days = Window.partitionBy("url").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    known = daily.select(
        "url",
        "day",
        F.lead("day").over(days).alias("until"),
        F.max_by("last_type", "last_k").over(so_far).alias("last_type"),
        F.max("reset_k").over(so_far).alias("reset_k"),
        *[F.max_by(f, f"{f}_k").over(so_far).alias(f) for f in PAYLOAD_FIELDS],
        *[F.max(f"{f}_k").over(so_far).alias(f"{f}_k") for f in PAYLOAD_FIELDS],
    )
    fields = [ch.field_value(f, c(f), c(f"{f}_k"), c("reset_k")) for f in PAYLOAD_FIELDS]
    return known.select("url", "day", "until", (c("last_type") != ch.DELETE).alias("present"), *fields)


def daily_difficulty(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """For every day from the first landing to the last: the recipes available per difficulty level and
    their mean total minutes, as known on that day.

    A recipe enters a level on the day its state became known and leaves it on the day the next one
    did, so a day's figures are running sums of entries and leavings, however long a state lasted.
    """
    c = F.col
    known = with_site(state_spells(changes).where("present"), registry).where(registered())
    timed = known.select(*curated_columns(), "day", "until").where(has_time(c("cookTime"), c("prepTime")))
    timed = timed.select("day", "until", total_minutes(c("cookTime"), c("prepTime")).cast("bigint").alias("total"))
    move = lambda day, sign: F.struct(c(day).alias("day"), F.lit(sign).alias("sign"))
    moves = timed.select("total", difficulty_of(c("total")).alias("difficulty"), F.explode(F.array(move("day", 1), move("until", -1))).alias("m"))
    net = moves.where("m.day IS NOT NULL").groupBy("difficulty", "m.day").agg(
        F.sum("m.sign").alias("recipes"), F.sum(c("m.sign") * c("total")).alias("minutes")
    )
    span = changes.agg(F.min("arrival_date").alias("first"), F.max("arrival_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, LEVELS))).alias("difficulty"))
    so_far = Window.partitionBy("difficulty").orderBy("day")
    totals = days.join(net, ["day", "difficulty"], "left").select(
        c("day").alias("execution_date"), "difficulty", F.sum("recipes").over(so_far).alias("recipes"), F.sum("minutes").over(so_far).alias("minutes")
    )
    return totals.where("recipes > 0").select("execution_date", "difficulty", "recipes", (c("minutes") / c("recipes")).alias("avg_total_cooking_time"))
