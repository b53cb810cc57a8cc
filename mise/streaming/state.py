"""Recipe state kept current from the change stream.

Each micro-batch is reduced to one state summary per url (see ``mise.operators.changes``) and
appended to a summary log. Combining summaries is associative and idempotent, so the current
state is the combine of the whole log; a replayed micro-batch appends summaries that change
nothing, and a micro-batch costs writes in proportion to its own size, not to the state's.
``compact_state`` folds the log into one summary per url when it has grown.

Copies of one event (redeliveries) are expected to carry the same content, as the batch
deduplication assumes for copies that land together; the batch path
(``mise.operators.changes.current_recipes``) keeps the earliest copy explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mise.operators import changes as ch
from mise.streaming.changes import read_change_stream


def append_batch_summaries(batch: DataFrame, log_root: str) -> None:
    """Append one micro-batch's per-url summaries to the summary log."""
    summaries = ch.combine_summaries(ch.event_summaries(ch.dedupe_events(batch, ch.STATE_COLUMNS)), ["url"])
    summaries.write.mode("append").parquet(log_root)


def stream_recipe_state(
    spark: SparkSession,
    incoming: str,
    log_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-url summary log up to date with the messages landing in ``incoming``."""
    writer = (
        read_change_stream(spark, incoming, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: append_batch_summaries(df, log_root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_state(spark: SparkSession, log_root: str) -> DataFrame:
    """Present recipes with their fields, from the summary log."""
    return ch.finalize_state(ch.combine_summaries(spark.read.parquet(log_root), ["url"]))


def compact_state(spark: SparkSession, log_root: str, compacted_root: str) -> str:
    """Fold the summary log into one summary per url, written to a new folder that can serve
    as the log from then on."""
    ch.combine_summaries(spark.read.parquet(log_root), ["url"]).write.mode("errorifexists").parquet(compacted_root)
    return compacted_root


def current_difficulty(spark: SparkSession, log_root: str, registry: DataFrame) -> DataFrame:
    """Difficulty of every present recipe from the summary log (see ``difficulty_of_recipes``)."""
    from mise.plans.state import difficulty_of_recipes

    return difficulty_of_recipes(current_state(spark, log_root), registry)
