"""Streaming jobs: restarts resume without loss or repeats; counts match the batch answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mise.operators.changes import dedupe_events
from mise.schemas import CHANGES_SCHEMA
from mise.session import fresh_folder
from mise.streaming.changes import final_hourly_counts, hourly_counts_stream, land_batch, stream_changes_to_lake
from tests.test_changes import make_events


def land_in_parts(spark, rows, folder, parts):
    """Write rows as several files, oldest arrivals first."""
    ordered = sorted(rows, key=lambda r: r[4])
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_lake_stream_restarts_without_loss_or_repeats(spark):
    rows = make_events(seed=23)
    base = fresh_folder(spark, "stream")
    incoming, lake, ckpt = f"{base}/in", f"{base}/lake", f"{base}/ckpt"
    land_in_parts(spark, rows[: len(rows) // 2], incoming, 3)
    stream_changes_to_lake(spark, incoming, lake, ckpt, max_files_per_trigger=1).awaitTermination()
    land_in_parts(spark, rows[len(rows) // 2 :], incoming, 3)
    stream_changes_to_lake(spark, incoming, lake, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(lake)
    assert got.count() == got.select("event_id").distinct().count() == len({r[0] for r in rows})
    want = dedupe_events(spark.createDataFrame(rows, CHANGES_SCHEMA))
    cols = ["event_id", "arrived_at", "arrival_date"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_the_earliest_copy_stays_across_batches_of_a_month(spark):
    """An event lands twice in one file, again in a later batch and again months later."""
    at = lambda month, day, hour: dt.datetime(2019, month, day, hour)
    copy = lambda event_id, arrived: (event_id, "u", "delete", at(1, 1, 0), arrived, arrived.date(), None)
    base = fresh_folder(spark, "copies")
    batches = [[copy(1, at(1, 2, 5)), copy(1, at(1, 2, 3)), copy(2, at(1, 2, 4))], [copy(1, at(1, 9, 1)), copy(3, at(1, 9, 2))], [copy(2, at(6, 1, 1)), copy(3, at(6, 1, 1))]]
    for batch in batches:
        spark.createDataFrame(batch, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream_changes_to_lake(spark, f"{base}/in", f"{base}/lake", f"{base}/ckpt").awaitTermination()
    landed = {(r.event_id, r.arrived_at) for r in spark.read.parquet(f"{base}/lake").collect()}
    assert landed == {(1, at(1, 2, 3)), (2, at(1, 2, 4)), (3, at(1, 9, 2))}


def test_replayed_batch_is_harmless(spark):
    rows = make_events(seed=29)[:50]
    lake = f"{fresh_folder(spark, 'replay')}/lake"
    batch = spark.createDataFrame(rows, CHANGES_SCHEMA)
    land_batch(batch, lake)
    land_batch(batch, lake)
    assert spark.read.parquet(lake).count() == len({r[0] for r in rows})


def test_hourly_counts_match_batch(spark):
    rows = make_events(seed=31)
    base = fresh_folder(spark, "hourly")
    incoming, lake, sink, ckpt = f"{base}/in", f"{base}/lake", f"{base}/sink", f"{base}/ckpt"
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        land_in_parts(spark, half, incoming, 2)
        stream_changes_to_lake(spark, incoming, lake, f"{base}/landing", max_files_per_trigger=1).awaitTermination()
        hourly_counts_stream(spark, lake, sink, ckpt).awaitTermination()
    got = {(r["window_start"], r["change_type"]): r["events"] for r in final_hourly_counts(spark, sink).collect()}
    ev = dedupe_events(spark.createDataFrame(rows, CHANGES_SCHEMA))
    want = {
        (r["h"], r["change_type"]): r["n"]
        for r in ev.groupBy(F.date_trunc("hour", "changed_at").alias("h"), "change_type").count().withColumnRenamed("count", "n").collect()
    }
    assert got == want
    assert all(isinstance(k[0], dt.datetime) for k in got)


def test_state_log_stream_matches_batch_state(spark):
    from mise.operators.changes import current_recipes
    from mise.streaming.state import compact_state, current_state, stream_recipe_state

    rows = make_events(seed=37)
    base = fresh_folder(spark, "state-stream")
    incoming, log, ckpt = f"{base}/in", f"{base}/log", f"{base}/ckpt"
    land_in_parts(spark, rows[: len(rows) // 2], incoming, 2)
    stream_recipe_state(spark, incoming, log, ckpt, max_files_per_trigger=1).awaitTermination()
    land_in_parts(spark, rows[len(rows) // 2 :], incoming, 2)
    stream_recipe_state(spark, incoming, log, ckpt, max_files_per_trigger=1).awaitTermination()
    want = sorted(map(tuple, current_recipes(spark.createDataFrame(rows, CHANGES_SCHEMA)).collect()), key=repr)
    assert sorted(map(tuple, current_state(spark, log).collect()), key=repr) == want
    compacted = compact_state(spark, log, f"{base}/compacted")
    assert sorted(map(tuple, current_state(spark, compacted).collect()), key=repr) == want
