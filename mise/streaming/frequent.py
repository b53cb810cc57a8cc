"""The commonest values of every field in arriving change messages, within bounded memory.

The state holds a limited number of counters per field. A value that finds no room among them is dropped
and the others are lowered by as much, so a counter is never too high and never too low by more than a
fixed share of all values seen, whatever the order in which they arrive.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise.schemas import PAYLOAD_FIELDS
from mise.streaming.changes import read_change_stream

STATE_SCHEMA = "field string, value string, occurrences bigint"


def batch_counters(messages: DataFrame, error: float) -> DataFrame:
    """Counters of one batch: the values that make up more than ``error`` of their field's values, and per
    field one row with value NULL that counts them all."""
    payload = messages.select("payload.*")
    totals = payload.agg(*[F.count(f).alias(f) for f in PAYLOAD_FIELDS]).first()
    values = payload.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PAYLOAD_FIELDS])).alias("v"))
    counts = values.select("v.*").where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    floor = F.element_at(F.create_map(*[F.lit(x) for f in PAYLOAD_FIELDS for x in (f, error * totals[f])]), F.col("field"))
    all_values = messages.sparkSession.createDataFrame([(f, None, totals[f]) for f in PAYLOAD_FIELDS], STATE_SCHEMA)
    return counts.where(F.col("occurrences") > floor).unionByName(all_values)


def merged_counters(states: DataFrame, error: float) -> DataFrame:
    """Counters of several states or batches together, at most 1 / ``error`` per field. Each window below
    holds one field's counters only, whose number is limited."""
    room = math.ceil(1 / error)
    summed = states.groupBy("field", "value").agg(F.sum("occurrences").alias("occurrences"))
    counted = F.col("value").isNotNull()
    field = Window.partitionBy("field", counted)
    ranked = summed.withColumn("place", F.row_number().over(field.orderBy(F.col("occurrences").desc(), "value")))
    first_without_room = F.coalesce(F.max(F.when(counted & (F.col("place") == room + 1), F.col("occurrences"))).over(field), F.lit(0))
    lowered = ranked.withColumn("occurrences", F.col("occurrences") - first_without_room)
    return lowered.where(~counted | (F.col("occurrences") > 0)).select("field", "value", "occurrences")


def stream_frequent_values(
    spark: SparkSession,
    incoming: str,
    state_root: str,
    checkpoint: str,
    error: float = 0.001,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the counters up to date with the messages landing in ``incoming``.

    Micro-batch n reads the state ``batch=n-1`` and writes ``batch=n``. One that runs again after a failure
    replaces its own state, so nothing is lost or counted twice. Half of the allowed error is spent within
    batches, half between them.
    """

    def absorb(messages: DataFrame, batch_id: int) -> None:
        states = batch_counters(messages, error / 2)
        if batch_id > 0:
            states = states.unionByName(spark.read.schema(STATE_SCHEMA).parquet(f"{state_root}/batch={batch_id - 1}"))
        merged_counters(states, error / 2).coalesce(1).write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")

    stream = read_change_stream(spark, incoming, max_files_per_trigger).select("payload")
    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def frequent_values(spark: SparkSession, state_root: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values that make up ``share`` of their field's non-NULL values or more, by the latest state.

    None of them is missing, and none below ``share - error`` is listed. ``occurrences`` is at most the true
    number and at most ``error`` of the field's ``total`` below it; ``total`` is exact.
    """
    states = spark.read.schema(f"{STATE_SCHEMA}, batch bigint").parquet(state_root)
    latest = states.where(F.col("batch") == F.lit(states.agg(F.max("batch")).first()[0]))
    totals = latest.where(F.col("value").isNull()).select("field", F.col("occurrences").alias("total"))
    counters = latest.where(F.col("value").isNotNull()).join(totals, "field")
    return counters.where(F.col("occurrences") >= (share - error) * F.col("total")).select("field", "value", "occurrences", "total")
