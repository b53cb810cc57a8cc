"""Streaming jobs over change messages that land as files in an incoming folder.

Both jobs keep their progress in a checkpoint folder (on shared storage on a cluster), so a
restart resumes after the last committed micro-batch, and both make a replayed micro-batch
harmless, so a batch re-run after a failure neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise.operators.changes import dedupe_events
from mise.schemas import CHANGES_SCHEMA


def read_change_stream(spark: SparkSession, incoming: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Change messages as a stream, files taken oldest first (arrival order)."""
    return (
        spark.readStream.schema(CHANGES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(incoming)
    )


def _lake_exists(spark: SparkSession, lake_root: str) -> bool:
    try:
        spark.read.parquet(lake_root).schema
        return True
    except Exception as exc:  # no file written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc).lower():
            return False
        raise


def land_batch(events: DataFrame, lake_root: str) -> None:
    """Append the first copy of each event to the lake. Events that the lake holds for the same arrival
    dates are left out, so a batch that runs again after a failure adds nothing twice; only the ids of
    those dates are read."""
    spark = events.sparkSession
    first = dedupe_events(events).select(*[f.name for f in CHANGES_SCHEMA.fields])
    days = first.agg(F.min("arrival_date").alias("low"), F.max("arrival_date").alias("high")).first()
    if days["low"] is None:
        return
    if _lake_exists(spark, lake_root):
        stored = spark.read.parquet(lake_root).where(F.col("arrival_date").between(F.lit(days["low"]), F.lit(days["high"])))
        first = first.join(stored.select("event_id"), "event_id", "left_anti")
    first.write.mode("append").partitionBy("arrival_date").parquet(lake_root)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Of a stream of messages: the ids seen for the first time in a micro-batch, with their earliest
    arrival. The state keeps three times per event, not the event; a later copy changes the time of its
    last sighting and is thereby told from a new event."""
    seen = stream.select("event_id", "arrived_at", F.current_timestamp().alias("seen_at"))
    known = seen.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"), F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    return known.where(F.col("first") == F.col("last")).select("event_id", "arrived_at")


def stream_changes_to_lake(
    spark: SparkSession,
    incoming: str,
    lake_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Land change messages in a Parquet table partitioned by arrival_date, one row per
    event_id (its earliest arrival), however late a redelivery lands.

    A micro-batch finds its new events in the streaming state, then reads them from the incoming files
    of their arrival times, so its cost follows its own size and not the lake's. With
    ``available_now`` the query processes what has landed and stops; otherwise it keeps running with
    the default trigger.
    """

    def land(new: DataFrame, _batch_id: int) -> None:
        new = new.persist()
        span = new.agg(F.min("arrived_at").alias("low"), F.max("arrived_at").alias("high")).first()
        if span["low"] is not None:
            files = spark.read.schema(CHANGES_SCHEMA).parquet(incoming)
            near = files.where(F.col("arrived_at").between(F.lit(span["low"]), F.lit(span["high"])))
            land_batch(near.join(new, ["event_id", "arrived_at"], "left_semi"), lake_root)
        new.unpersist()

    arrivals = first_arrivals(read_change_stream(spark, incoming, max_files_per_trigger))
    writer = arrivals.writeStream.outputMode("update").foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts_stream(
    spark: SparkSession,
    lake_root: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts of events per UTC hour of change time and change type, from the lake that
    ``stream_changes_to_lake`` fills with one row per event.

    The state holds hour windows only. They stay open, since an event may land at any time. Each
    micro-batch emits the windows whose counts changed (update mode); they are appended to ``sink``
    with the batch id, and ``final_hourly_counts`` reads the latest count per window.
    """
    events = read_change_stream(spark, lake_root, max_files_per_trigger)
    counts = events.groupBy(F.window("changed_at", "1 hour").alias("w"), "change_type").agg(
        F.count(F.lit(1)).alias("events")
    )

    def emit(df: DataFrame, batch_id: int) -> None:
        df.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "change_type",
            "events",
            F.lit(batch_id).alias("batch_id"),
        ).write.mode("append").parquet(sink)

    writer = counts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every (hour, type) window emitted so far. Counts only grow, so a
    replayed batch's duplicate rows change nothing."""
    return (
        spark.read.parquet(sink)
        .groupBy("window_start", "window_end", "change_type")
        .agg(F.max("events").alias("events"))
        .select("window_start", "window_end", "change_type", "events")
    )
