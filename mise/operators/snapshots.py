"""Operations over the snapshot history: dates, reconciliation and change between dates.

Rows are compared on the nine curated columns with NULL equal to NULL, by grouping on them
(one shuffle), never by pairing rows. Consecutive stored dates are numbered once over the small
table of distinct dates; the numbering joins back by broadcast when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.functions import difficulty_of, has_time, total_minutes
from mise.operators import reconcile
from mise.schemas import RECIPE_FIELDS


def row_digest(columns: list[str]):
    """SHA-256 of a row's exact JSON encoding (NULL fields left out, '' kept), so rows can be
    compared through a shuffle with 32 bytes instead of their full text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def snapshot_dates(history: DataFrame) -> DataFrame:
    """Rows and distinct urls per stored date."""
    per_url = history.groupBy("execution_date", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("execution_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("url").alias("urls")
    )


def rows_per_host_per_date(history: DataFrame) -> DataFrame:
    """Rows and distinct recipes (urls) per site host on every stored date. Distinct urls are
    counted in two aggregations, so a host holding most rows is combined map-side."""
    from mise.functions import host_of

    per_url = history.groupBy("execution_date", host_of(F.col("url")).alias("host"), "url").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_url.groupBy("execution_date", "host").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("url").alias("recipes")
    )


def _on(history: DataFrame, day) -> DataFrame:
    return history.where(F.col("execution_date") == F.lit(day)).select(*RECIPE_FIELDS)


def snapshot_diff(history: DataFrame, date_a, date_b) -> DataFrame:
    """Distinct rows found on exactly one of two dates, tagged 'A' or 'B'."""
    return reconcile.table_diff(_on(history, date_a), _on(history, date_b))


def snapshot_intersect(history: DataFrame, date_a, date_b) -> DataFrame:
    """Distinct rows found on both dates."""
    return reconcile.intersect_rows(_on(history, date_a), _on(history, date_b))


def snapshot_new_rows(history: DataFrame, date_a, date_b) -> DataFrame:
    """Distinct rows of date B that date A does not have."""
    return reconcile.except_rows(_on(history, date_b), _on(history, date_a))


def date_index(history: DataFrame) -> DataFrame:
    """(execution_date, idx) numbering the stored dates 0, 1, 2, ... in order."""
    dates = history.select("execution_date").distinct()
    return dates.select("execution_date", (F.row_number().over(Window.orderBy("execution_date")) - 1).alias("idx"))


def _indexed(history: DataFrame) -> DataFrame:
    return history.join(date_index(history), "execution_date")


def recipe_lifespans(history: DataFrame) -> DataFrame:
    """Per url: first and last stored date holding it, the number of dates, and whether it is
    missing on some stored date in between."""
    indexed = _indexed(history.select("execution_date", "url").distinct())
    return indexed.groupBy("url").agg(
        F.min("execution_date").alias("first_seen"),
        F.max("execution_date").alias("last_seen"),
        F.count(F.lit(1)).alias("dates"),
        ((F.max("idx") - F.min("idx") + 1) > F.count(F.lit(1))).alias("gaps"),
    )


def churn_per_date(history: DataFrame) -> DataFrame:
    """Per stored date after the first: urls added, removed, changed (different sets of distinct
    rows) and kept, compared with the previous stored date."""
    digested = history.select("execution_date", "url", row_digest(RECIPE_FIELDS).alias("digest")).distinct()
    idx = date_index(history)
    rows = digested.join(idx, "execution_date")
    new = rows.select(F.col("idx").alias("pair"), F.lit(True).alias("is_new"), F.lit(False).alias("is_old"), "url", "digest")
    old = rows.select((F.col("idx") + 1).alias("pair"), F.lit(False).alias("is_new"), F.lit(True).alias("is_old"), "url", "digest")
    # The pair after the last date has no date and falls out at the end.
    both = new.union(old).where(F.col("pair") >= 1)
    per_row = both.groupBy("pair", "url", "digest").agg(F.bool_or("is_new").alias("n"), F.bool_or("is_old").alias("o"))
    per_url = per_row.groupBy("pair", "url").agg(
        F.bool_or("n").alias("on_new"), F.bool_or("o").alias("on_old"), F.bool_or(F.col("n") != F.col("o")).alias("differs")
    )
    counts = per_url.groupBy("pair").agg(
        F.count_if(F.col("on_new") & ~F.col("on_old")).alias("added"),
        F.count_if(F.col("on_old") & ~F.col("on_new")).alias("removed"),
        F.count_if(F.col("on_new") & F.col("on_old") & F.col("differs")).alias("changed"),
        F.count_if(F.col("on_new") & F.col("on_old") & ~F.col("differs")).alias("kept"),
    )
    return counts.join(idx, counts["pair"] == idx["idx"]).select(
        "execution_date", "added", "removed", "changed", "kept"
    )


def difficulty_transitions(history: DataFrame) -> DataFrame:
    """urls whose difficulty differs between consecutive stored dates. A url whose rows on a
    date disagree on the level has no level on that date."""
    c = F.col
    levels = (
        history.where(has_time(c("cookTime"), c("prepTime")))
        .select("execution_date", "url", difficulty_of(total_minutes(c("cookTime"), c("prepTime"))).alias("level"))
        .groupBy("execution_date", "url")
        .agg(F.min("level").alias("lo"), F.max("level").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("execution_date", "url", F.col("lo").alias("level"))
    )
    lv = levels.join(date_index(history), "execution_date")
    cur = lv.alias("cur")
    prev = lv.select("url", (F.col("idx") + 1).alias("idx"), F.col("level").alias("prev_level"))
    return (
        cur.join(prev, ["url", "idx"])
        .where(F.col("prev_level") != F.col("level"))
        .select("url", "execution_date", F.col("prev_level").alias("from_difficulty"), F.col("level").alias("to_difficulty"))
    )
