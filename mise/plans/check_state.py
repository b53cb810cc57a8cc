"""Check results that follow a growing table: each date adds what its own rows bring.

Under one root folder lie, for every batch of dates added, the ids of its events, how often each checked
value occurred on each date, and what each date adds to each check. Results are sums over dates, so a new
date needs its own events and these tables only. A batch counts from the moment its last table is written;
what a run that stopped has left behind is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators.changes import CREATE, dedupe_events
from mise.operators.quality import SUCCESS, load_checks, partial_results
from mise.schemas import PAYLOAD_FIELDS
from mise.session import fresh_folder
from mise.sources.dump import with_date_parsed


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _repeated(n: Column) -> Column:
    """How many of ``n`` equal values are repeated ones: all, or none if there is only one."""
    return F.when(n > 1, n).otherwise(0)


def _newly_repeated(values: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(arrival_date, column_name, repeated): by how many the repeated values of a column grow on a date."""
    if earlier is not None:
        touched = earlier.join(values.select("column_name", "value").distinct(), ["column_name", "value"], "left_semi")
        before = touched.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
        values = values.unionByName(before.withColumn("arrival_date", F.lit(None).cast("date")))
    so_far = F.sum("n").over(Window.partitionBy("column_name", "value").orderBy(F.col("arrival_date").asc_nulls_first()))
    grown = values.withColumn("total", so_far).withColumn("repeated", _repeated(F.col("total")) - _repeated(F.col("total") - F.col("n")))
    return grown.where("arrival_date IS NOT NULL").groupBy("arrival_date", "column_name").agg(F.sum("repeated").alias("repeated"))


def add_created_recipes(spark: SparkSession, changes: DataFrame, checks: DataFrame, suite: str, root: str) -> DataFrame:
    """Add the dates after the last stored one to the state under ``root`` and return all results.

    The checked table holds one raw recipe row for every create event, on the date that its first copy
    landed. Only messages of new dates are read.
    """
    stored = _read(spark, f"{root}/results")
    created = changes.where((F.col("change_type") == CREATE) & F.col("arrival_date").isNotNull())
    ids = values = None
    if stored is not None:
        state = stored.agg(F.max("arrival_date").alias("last"), F.collect_set("batch").alias("batches")).first()
        created = created.where(F.col("arrival_date") > F.lit(state["last"]))
        ids, values = (_read(spark, f"{root}/{name}").where(F.col("batch").isin(state["batches"])).drop("batch") for name in ("events", "values"))
    events = dedupe_events(created, ["url", "arrival_date", "payload"])
    if ids is not None:
        events = events.join(ids, "event_id", "left_anti")
    folder = fresh_folder(spark, "created-recipes")
    raw = events.select("event_id", "arrival_date", "url", *[F.col("payload").getField(f).alias(f) for f in PAYLOAD_FIELDS])
    with_date_parsed(raw).write.parquet(folder)
    rows = spark.read.parquet(folder)
    if rows.isEmpty():
        return results_by_date(stored) if stored is not None else _nothing(spark)

    batch = f"batch={uuid.uuid4().hex}"
    rows.select("event_id").write.parquet(f"{root}/events/{batch}")
    added, unique = partial_results(rows.drop("event_id"), load_checks(checks, suite), ["arrival_date"])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.sha2(F.col(c).cast("string"), 256).alias("value")) for c in unique or ["url"]])
    counts = rows.select("arrival_date", F.explode(cells).alias("x")).where("x.value IS NOT NULL").groupBy("arrival_date", "x.column_name", "x.value").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{root}/values/{batch}")
    repeated = _newly_repeated(spark.read.parquet(f"{root}/values/{batch}"), values)
    unexpected = F.when(F.col("kind") == "unique", F.coalesce("repeated", F.lit(0))).otherwise(F.col("unexpected"))
    added = added.join(repeated, ["arrival_date", "column_name"], "left").withColumn("unexpected", unexpected).drop("repeated")
    added.coalesce(1).write.parquet(f"{root}/results/{batch}")
    return results_by_date(spark.read.parquet(f"{root}/results"))


def results_by_date(added: DataFrame) -> DataFrame:
    """Per date and check: the check's result on all rows up to that date, from what each date added."""
    so_far = Window.partitionBy("check_id").orderBy("arrival_date")
    totals = added.select(
        "arrival_date", "check_id", "kind", "column_name", "mostly", "min_value", "max_value", "static_success",
        F.sum("evaluated").over(so_far).alias("evaluated"), F.sum("unexpected").over(so_far).alias("unexpected"), F.min("minimum").over(so_far).alias("minimum"),
    )
    return totals.select("arrival_date", "check_id", "kind", "column_name", "evaluated", "unexpected", F.expr(SUCCESS).alias("success"))


def _nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "arrival_date date, check_id long, kind string, column_name string, evaluated long, unexpected long, success boolean")
