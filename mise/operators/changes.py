"""The change stream: deduplication, recipe state, versions, sessions and activity counts.

Events are keyed per url and ordered by (changed_at, event_id). One popular url may carry a large
share of all events, so nothing here sends all of a url's events to one task:

* the current state of every url is a single aggregation whose partial step combines events
  map-side (``state_summary``); the combine is associative and, for the state it yields,
  idempotent, so a stored state is merged with new events by the same aggregation;
* sequential operators (versions, gaps, sessions) cut each url's events into time chunks, work
  within a chunk with window functions, and carry what precedes a chunk from a small table of
  per-chunk summaries (a two-level prefix scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.schemas import PAYLOAD_FIELDS

CREATE, UPDATE, DELETE = "create", "update", "delete"
EVENT_COLUMNS = ["event_id", "url", "change_type", "changed_at", "arrived_at", "arrival_date", "payload"]
# What recipe state needs of an event.
STATE_COLUMNS = ["url", "change_type", "changed_at", "payload"]


def dedupe_events(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: the copy that arrived first (copies with equal arrival are equal).

    ``columns`` names the columns the caller needs; only those travel through the shuffle, so
    counting queries do not move the payloads.
    """
    cols = [c for c in (columns or changes.columns) if c != "event_id"]
    first = changes.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("arrived_at")).alias("e"))
    return first.select("event_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def order_key() -> Column:
    """The order of a url's events: (changed_at, event_id)."""
    return F.struct(F.col("changed_at").alias("changed_at"), F.col("event_id").alias("event_id"))


# ---------------------------------------------------------------------------------------------
# Recipe state as an associative summary

def event_summaries(events: DataFrame) -> DataFrame:
    """Each event as a one-event state summary (see ``combine_summaries``)."""
    k = order_key()
    t = F.col("change_type")
    resets = t.isin(CREATE, DELETE)
    cols = [
        F.col("url"),
        k.alias("last_k"),
        t.alias("last_type"),
        F.when(resets, k).alias("reset_k"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("changed_at").alias("first_changed_at"),
    ]
    for f in PAYLOAD_FIELDS:
        v = F.col("payload").getField(f)
        cols += [v.alias(f), F.when(v.isNotNull(), k).alias(f"{f}_k")]
    return events.select(*cols)


def combine_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Combine state summaries per key. The result is again a summary, so combining is
    associative; apart from the event count ``n`` it is also idempotent, so re-applying the
    same events leaves the state (fields, presence, last change) unchanged."""
    aggs = [
        F.max("last_k").alias("last_k"),
        F.max_by("last_type", "last_k").alias("last_type"),
        F.max("reset_k").alias("reset_k"),
        F.sum("n").cast("bigint").alias("n"),
        F.min("first_changed_at").alias("first_changed_at"),
    ]
    for f in PAYLOAD_FIELDS:
        aggs += [F.max_by(f, f"{f}_k").alias(f), F.max(f"{f}_k").alias(f"{f}_k")]
    return summaries.groupBy(*keys).agg(*aggs)


def field_value(f: str, value: Column, value_k: Column, reset_k: Column) -> Column:
    """A field's value: the last value set at or after the last create or delete."""
    return F.when(value_k.isNotNull() & (reset_k.isNull() | (value_k >= reset_k)), value).alias(f)


def finalize_state(summary: DataFrame) -> DataFrame:
    """Present recipes of a per-url summary, with their eight fields and last change time."""
    c = F.col
    return summary.where(c("last_type") != DELETE).select(
        "url",
        *[field_value(f, c(f), c(f"{f}_k"), c("reset_k")) for f in PAYLOAD_FIELDS],
        c("last_k.changed_at").alias("last_changed_at"),
    )


def state_summary(changes: DataFrame, until=None) -> DataFrame:
    """Per-url state summary of deduplicated events (those with changed_at <= ``until``)."""
    if until is not None:  # all copies of an event changed at the same time, so the scan can filter
        changes = changes.where(F.col("changed_at") <= F.lit(until).cast("timestamp"))
    return combine_summaries(event_summaries(dedupe_events(changes, STATE_COLUMNS)), ["url"])


def merge_state(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """A stored per-url summary merged with new change events (idempotent)."""
    new = event_summaries(dedupe_events(changes, STATE_COLUMNS))
    if previous is not None:
        new = previous.select(*new.columns).unionByName(new)
    return combine_summaries(new, ["url"])


def current_recipes(changes: DataFrame, until=None) -> DataFrame:
    """What is available now (or at ``until``): one row per present url."""
    return finalize_state(state_summary(changes, until))


# ---------------------------------------------------------------------------------------------
# Sequential operators: two-level scans over time chunks

def _chunked(events: DataFrame, chunk: str) -> DataFrame:
    return events.withColumn("chunk", F.date_trunc(chunk, F.col("changed_at")))


def with_previous_time(events: DataFrame, chunk: str = "hour") -> DataFrame:
    """Deduplicated events with ``prev_changed_at``, the changed_at of the url's previous event."""
    ev = _chunked(events, chunk)
    w = Window.partitionBy("url", "chunk").orderBy("changed_at", "event_id")
    ev = ev.withColumn("prev_in_chunk", F.lag("changed_at").over(w))
    last = ev.groupBy("url", "chunk").agg(F.max("changed_at").alias("chunk_last"))
    carry = last.select(
        "url", "chunk", F.lag("chunk_last").over(Window.partitionBy("url").orderBy("chunk")).alias("carry")
    )
    return ev.join(carry, ["url", "chunk"]).withColumn(
        "prev_changed_at", F.coalesce(F.col("prev_in_chunk"), F.col("carry"))
    ).drop("prev_in_chunk", "carry")


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def change_gaps(changes: DataFrame, chunk: str = "hour") -> DataFrame:
    """Per url with two or more events: the number of gaps and their mean, min and max seconds."""
    ev = with_previous_time(dedupe_events(changes, ["url", "changed_at"]), chunk)
    gaps = ev.where(F.col("prev_changed_at").isNotNull()).select(
        "url", _seconds_between(F.col("changed_at"), F.col("prev_changed_at")).alias("gap")
    )
    return gaps.groupBy("url").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_s"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
    )


def edit_sessions(changes: DataFrame, gap_seconds: int = 1800, chunk: str = "hour") -> DataFrame:
    """Editing sessions per url: a new session starts at the first event and after any quiet gap
    longer than ``gap_seconds``. One row per session with its first and last change and size."""
    ev = with_previous_time(dedupe_events(changes, ["url", "changed_at"]), chunk)
    starts = ev.withColumn(
        "starts",
        (
            F.col("prev_changed_at").isNull()
            | (_seconds_between(F.col("changed_at"), F.col("prev_changed_at")) > gap_seconds)
        ).cast("int"),
    )
    w = Window.partitionBy("url", "chunk").orderBy("changed_at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("in_chunk", F.sum("starts").over(w))
    per_chunk = starts.groupBy("url", "chunk").agg(F.sum("starts").alias("chunk_starts"))
    before = per_chunk.select(
        "url",
        "chunk",
        F.coalesce(
            F.sum("chunk_starts").over(
                Window.partitionBy("url").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("before"),
    )
    numbered = starts.join(before, ["url", "chunk"]).withColumn("session", F.col("before") + F.col("in_chunk"))
    return numbered.groupBy("url", "session").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select("url", "session_start", "session_end", "events")


def recipe_versions(changes: DataFrame, chunk: str = "hour", fields: list[str] | None = None) -> DataFrame:
    """The state of a recipe right after each of its events, with validity intervals.

    ``version`` numbers a url's events from 1; ``valid_to`` is the next event's changed_at;
    ``present`` is false after a delete, when the fields are NULL.
    """
    keep = fields or ["cookTime", "prepTime", "name", "recipeYield"]
    ev = _chunked(dedupe_events(changes, STATE_COLUMNS), chunk)
    sums = event_summaries(ev).withColumn("chunk", F.date_trunc(chunk, F.col("last_k.changed_at")))
    chunk_sum = combine_summaries(sums, ["url", "chunk"])
    before = Window.partitionBy("url").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_sum.select(
        "url",
        "chunk",
        F.max("reset_k").over(before).alias("in_reset_k"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("in_n"),
        F.lead("first_changed_at").over(Window.partitionBy("url").orderBy("chunk")).alias("next_chunk_first"),
        *[F.max_by(f, f"{f}_k").over(before).alias(f"in_{f}") for f in keep],
        *[F.max(f"{f}_k").over(before).alias(f"in_{f}_k") for f in keep],
    )
    k = order_key()
    w = Window.partitionBy("url", "chunk").orderBy("changed_at", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    t = F.col("change_type")
    inner = ev.select(
        "url",
        "chunk",
        "event_id",
        "changed_at",
        "change_type",
        F.row_number().over(w).alias("pos"),
        F.lead("changed_at").over(w).alias("next_in_chunk"),
        F.max(F.when(t.isin(CREATE, DELETE), k)).over(upto).alias("cur_reset_k"),
        *[F.last(F.col("payload").getField(f), ignorenulls=True).over(upto).alias(f"cur_{f}") for f in keep],
        *[F.max(F.when(F.col("payload").getField(f).isNotNull(), k)).over(upto).alias(f"cur_{f}_k") for f in keep],
    )
    j = inner.join(carry, ["url", "chunk"])
    c = F.col
    reset = F.coalesce(c("cur_reset_k"), c("in_reset_k"))
    out = [
        "url",
        (c("in_n") + c("pos")).cast("int").alias("version"),
        "event_id",
        (c("change_type") != DELETE).alias("present"),
        c("changed_at").alias("valid_from"),
        F.coalesce(c("next_in_chunk"), c("next_chunk_first")).alias("valid_to"),
    ]
    for f in keep:
        best = F.when(c(f"cur_{f}_k").isNotNull(), c(f"cur_{f}")).otherwise(c(f"in_{f}"))
        best_k = F.coalesce(c(f"cur_{f}_k"), c(f"in_{f}_k"))
        out.append(field_value(f, best, best_k, reset))
    return j.select(*out)


def change_diff(changes: DataFrame, chunk: str = "hour") -> DataFrame:
    """One row per update event and field whose value it changed: event_id, url, changed_at, field, old_value
    and new_value. The old value is NULL if the recipe had none, as after a delete.

    Every event is spread into what it does to each field: creates and deletes set all of them, updates
    those they carry. The value before an event is then that of the field's last row.
    """
    events = _chunked(dedupe_events(changes, STATE_COLUMNS), chunk)
    is_update = F.col("change_type") == UPDATE
    sets = F.array(*[F.struct(F.lit(f).alias("field"), F.col("payload").getField(f).alias("value")) for f in PAYLOAD_FIELDS])
    kept = events.select("event_id", "url", "changed_at", "chunk", is_update.alias("is_update"), F.explode(sets).alias("x")).select("*", "x.*").drop("x")
    kept = kept.where(~F.col("is_update") | F.col("value").isNotNull())
    inside = Window.partitionBy("url", "field", "chunk").orderBy("changed_at", "event_id")
    kept = kept.withColumn("before", F.lag(F.struct("value")).over(inside))
    last = kept.groupBy("url", "field", "chunk").agg(F.max_by(F.struct("value"), order_key()).alias("last"))
    carried = last.select("url", "field", "chunk", F.lag("last").over(Window.partitionBy("url", "field").orderBy("chunk")).alias("carried"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("url", "field", "chunk")]
    diffs = kept.where("is_update").alias("k").join(carried.alias("c"), same).select(
        "event_id", "k.url", "changed_at", "k.field", F.coalesce("before", "carried")["value"].alias("old_value"), F.col("value").alias("new_value")
    )
    return diffs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------------------------------------
# Activity counts

def changes_per_day(changes: DataFrame) -> DataFrame:
    """Deduplicated events and distinct urls per (arrival_date, change_type)."""
    ev = dedupe_events(changes, ["url", "change_type", "arrival_date"])
    per_url = ev.groupBy("arrival_date", "change_type", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("arrival_date", "change_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("recipes")
    )


def late_changes(changes: DataFrame, allowed_lag_seconds: int = 86_400) -> DataFrame:
    """Events that landed more than the allowed lag after they happened."""
    ev = dedupe_events(changes, ["url", "changed_at", "arrived_at"])
    lag_us = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("changed_at"))
    return ev.where(lag_us > F.lit(allowed_lag_seconds * 1_000_000)).select(
        "event_id", "url", "changed_at", "arrived_at", F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )


def hot_recipes(changes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` urls with the most events (ties by url), ranked 1..n."""
    ev = dedupe_events(changes, ["url", "changed_at"])
    per_url = ev.groupBy("url").agg(F.count(F.lit(1)).alias("events"), F.max("changed_at").alias("last_changed_at"))
    from mise.operators.profile import top_values

    return top_values(per_url, [F.col("events").desc(), F.col("url").asc()], n)


def redelivery_report(changes: DataFrame) -> DataFrame:
    """Per arrival_date: all rows landing that day and how many were redeliveries (a copy of an
    event_id that had already landed)."""
    w = Window.partitionBy("event_id").orderBy("arrived_at")
    ranked = changes.select("arrival_date", F.row_number().over(w).alias("copy"))
    return ranked.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("copy") > 1).alias("redelivered")
    )


def field_change_frequency(changes: DataFrame) -> DataFrame:
    """Per payload field: updates that set it and updates that cleared it (''). Only two flags per
    field travel to where the copies of an event meet."""
    value = lambda f: F.col("payload").getField(f)
    flags = [x for f in PAYLOAD_FIELDS for x in (value(f).isNotNull().alias(f"{f}_set"), (value(f) == "").alias(f"{f}_cleared"))]
    updates = changes.where(F.col("change_type") == UPDATE).select("event_id", *flags)
    names = updates.columns[1:]
    per_event = updates.groupBy("event_id").agg(*[F.bool_or(n).alias(n) for n in names])
    counts = per_event.agg(*[F.count_if(n).alias(n) for n in names])
    fields = [F.struct(F.lit(f).alias("field"), F.col(f"{f}_set").alias("updates"), F.col(f"{f}_cleared").alias("cleared")) for f in PAYLOAD_FIELDS]
    return counts.select(F.inline(F.array(*fields))).where(F.col("updates") > 0)


def orphan_changes(changes: DataFrame, dump: DataFrame) -> DataFrame:
    """urls with updates or deletes but no create event and no dump row."""
    ev = dedupe_events(changes, ["url", "change_type", "changed_at"])
    ud = F.col("change_type").isin(UPDATE, DELETE)
    per_url = ev.groupBy("url").agg(
        F.count_if(ud).alias("events"),
        F.min(F.when(ud, F.col("changed_at"))).alias("first_changed_at"),
        F.bool_or(F.col("change_type") == CREATE).alias("created"),
    ).where((F.col("events") > 0) & ~F.col("created"))
    known = dump.select("url").where(F.col("url").isNotNull())
    return per_url.join(known, "url", "left_anti").select("url", "events", "first_changed_at")
