"""How columns change from one snapshot date to the next, and sites from one day to another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions import host_of
from mise.operators.changes import dedupe_events
from mise.schemas import RECIPE_FIELDS


def _measure(name: str, kind: T.DataType) -> Column:
    """A number that tells how large a value is: a text's length, a date's day, or the number itself."""
    value = F.col(name)
    if isinstance(kind, T.StringType):
        return F.char_length(value).cast("double")
    return (F.unix_date(value) if isinstance(kind, T.DateType) else value).cast("double")


def value_histograms(history: DataFrame, columns: list[str] = RECIPE_FIELDS) -> DataFrame:
    """(execution_date, column_name, measure, n): how often each size of value occurs on a date; NULL values
    have a NULL measure. Histograms of parts of a date add up to that of the date."""
    kinds = {f.name: f.dataType for f in history.schema}
    sizes = F.array(*[F.struct(F.lit(c).alias("column_name"), _measure(c, kinds[c]).alias("measure")) for c in columns])
    rows = history.where(F.col("execution_date").isNotNull()).select("execution_date", F.explode(sizes).alias("x"))
    return rows.groupBy("execution_date", "x.column_name", "x.measure").agg(F.count(F.lit(1)).alias("n"))


def snapshot_drift(histograms: DataFrame) -> DataFrame:
    """Per date but the first, and column: ``shift``, the greatest difference between the shares of values up
    to any size on this date and on the one before, and the shares of NULL on both. ``shift`` is NULL if
    either date has no values."""
    days = histograms.select("execution_date").distinct()
    following = days.select("execution_date", F.lead("execution_date").over(Window.orderBy("execution_date")).alias("next")).where("next IS NOT NULL")
    now = histograms.join(following.select(F.col("next").alias("execution_date")), "execution_date")
    before = histograms.join(following, "execution_date").drop("execution_date").withColumnRenamed("next", "execution_date")
    both = now.withColumn("previous", F.lit(0)).unionByName(before.withColumnRenamed("n", "previous").withColumn("n", F.lit(0)))
    counts = both.groupBy("execution_date", "column_name", "measure").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))

    column = Window.partitionBy("execution_date", "column_name")
    known = lambda c: F.when(F.col("measure").isNotNull(), F.col(c))
    share = lambda c: F.sum(known(c)).over(column.orderBy("measure")) / F.nullif(F.sum(known(c)).over(column), F.lit(0))
    apart = counts.withColumn("apart", F.abs(share("n") - share("previous")))
    missing = lambda c: F.coalesce(F.sum(F.when(F.col("measure").isNull(), F.col(c))), F.lit(0)) / F.sum(c)
    return apart.groupBy("execution_date", "column_name").agg(
        F.max("apart").alias("shift"), missing("n").alias("null_share"), missing("previous").alias("previous_null_share")
    )


def cheapest_cuts(counts: np.ndarray) -> list[int]:
    """Where to cut a series of daily counts into stretches, so that the total cost is least.

    A stretch of d days with s events costs s * ln(d / s), which is low for many events in few days, and
    each cut costs 2 * ln(number of days). Among equal costs, fewer cuts win, then earlier ones.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for first in range(n - 1, -1, -1):
        ends = np.arange(first + 1, n + 1)
        events = sums[ends] - sums[first]
        with np.errstate(divide="ignore", invalid="ignore"):
            stretch = np.where(events > 0, events * np.log((ends - first) / events), 0.0)
        total = stretch + np.where(ends < n, 2 * np.log(n) + cost[ends], 0.0)
        number = cuts[ends] + (ends < n)
        least = total.min()
        good = np.flatnonzero(total <= least + 1e-9 * max(1.0, abs(least)))
        best = good[np.argmin(number[good])]
        cost[first], cuts[first], following[first] = total[best], number[best], ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def host_count_breaks(changes: DataFrame) -> DataFrame:
    """The days from which a site's daily number of changes stays higher or lower: host, break_date, and the
    events per day of the stretches before and after. Days without changes count as 0; a redelivered change
    counts on the day it first landed. Rows without a host are left out."""
    span = changes.agg(F.min("arrival_date").alias("first"), F.max("arrival_date").alias("last")).first()
    schema = "host string, break_date date, mean_before double, mean_after double"
    if span["first"] is None:
        return changes.sparkSession.createDataFrame([], schema)
    first, days = span["first"], (span["last"] - span["first"]).days + 1
    events = dedupe_events(changes, ["url", "arrival_date"])
    daily = events.where("arrival_date IS NOT NULL").groupBy(host_of(F.col("url")).alias("host"), F.datediff("arrival_date", F.lit(first)).alias("day"))
    series = daily.agg(F.count(F.lit(1)).alias("n")).where("host IS NOT NULL").groupBy("host").agg(F.collect_list(F.struct("day", "n")).alias("counts"))

    def breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, listed in zip(batch["host"], batch["counts"]):
                counts = np.zeros(days)
                for x in listed:
                    counts[x["day"]] = x["n"]
                ends = [0, *cheapest_cuts(counts), days]
                means = [counts[a:b].mean() for a, b in zip(ends, ends[1:])]
                rows += [(host, first + pd.Timedelta(days=at), a, b) for at, a, b in zip(ends[1:-1], means, means[1:])]
            yield pd.DataFrame(rows, columns=["host", "break_date", "mean_before", "mean_after"])

    return series.mapInPandas(breaks, schema)
