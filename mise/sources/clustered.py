"""Snapshots stored so that questions about a site, a time of publication or a cooking time read little.

The rows of a date are sorted along a curve that keeps rows together that are alike in all three: each of
them is cut into 16 parts of about equally many rows, and the bits of the parts' numbers take turns in the
sort key. Parquet keeps the least and greatest value of each stretch of rows, so a filter on any of the
three skips most stretches.

Every write goes to a folder of its own, and one last row in the table of versions puts it in force. A
write that stops half-way leaves all dates as they were.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions import has_time, host_of, total_minutes
from mise.session import ensure_checkpoint_dir

MAX_FILES = 20
FILE_ROWS = 500_000
# Parquet's stretches of rows are made small, so that a filter can skip many in each file.
GROUP_BYTES = 16 << 20
BITS = 4
# Kept beside the snapshot's own columns for filters.
KEYS = ("site_host", "total_minutes")


def _interleaved(numbers: list[Column]) -> Column:
    """One number in which the bits of several take turns, the highest first."""
    bits = [F.shiftleft(F.shiftright(n, b).bitwiseAND(F.lit(1)), b * len(numbers) + i) for b in range(BITS) for i, n in enumerate(reversed(numbers))]
    return sum(bits[1:], bits[0])


def _along_curve(history: DataFrame) -> DataFrame:
    """``history`` with the filter columns and ``curve``, each row's place on its date's curve."""
    parts = 1 << BITS
    total = F.when(has_time(F.col("cookTime"), F.col("prepTime")), total_minutes(F.col("cookTime"), F.col("prepTime")))
    rows = history.withColumns({"site_host": host_of(F.col("url")), "total_minutes": total})
    cuts = [i / parts for i in range(1, parts)]
    ends = rows.groupBy("execution_date").agg(
        F.percentile_approx(F.unix_date("datePublished"), cuts).alias("days"), F.percentile_approx("total_minutes", cuts).alias("minutes")
    )
    # Sites in the order of their names; a large one fills several parts.
    sites = rows.groupBy("execution_date", "site_host").agg(F.count(F.lit(1)).alias("n"))
    by_name = Window.partitionBy("execution_date").orderBy("site_host")
    place = (F.sum("n").over(by_name) - F.col("n") / 2) / F.sum("n").over(Window.partitionBy("execution_date"))
    sites = sites.select("execution_date", "site_host", F.floor(place * parts).cast("int").alias("site"))
    both = rows.alias("r").join(ends.alias("e"), F.col("r.execution_date").eqNullSafe(F.col("e.execution_date")))
    both = both.join(sites.alias("s"), F.col("r.execution_date").eqNullSafe(F.col("s.execution_date")) & F.col("r.site_host").eqNullSafe(F.col("s.site_host")))
    part = lambda ends, value: F.coalesce(F.size(F.filter(ends, lambda end: end < value)), F.lit(0))
    curve = _interleaved([F.col("site"), part("days", F.unix_date("datePublished")), part("minutes", F.col("total_minutes"))])
    return both.select("r.*", curve.alias("curve"))


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/versions")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_clustered(history: DataFrame, root: str, file_rows: int = FILE_ROWS, group_bytes: int = GROUP_BYTES) -> None:
    """Store the rows of ``history`` by execution_date, in place of what ``root`` holds for these dates, in
    at most ``MAX_FILES`` files each. No row is changed, and repeated rows stay."""
    spark = history.sparkSession
    ensure_checkpoint_dir(spark)
    placed = _along_curve(history)
    wanted = F.least(F.ceil(F.count(F.lit(1)) / file_rows), F.lit(MAX_FILES))
    shares = [i / MAX_FILES for i in range(1, MAX_FILES)]
    files = placed.groupBy("execution_date").agg(wanted.alias("files"), F.percentile_approx("curve", shares).alias("ends")).checkpoint()
    same = F.col("p.execution_date").eqNullSafe(F.col("f.execution_date"))
    file = F.floor(F.size(F.filter("ends", lambda end: end < F.col("curve"))) * F.col("files") / MAX_FILES)
    dealt = placed.alias("p").join(files.alias("f"), same).select("p.*", file.alias("file"))
    version = uuid.uuid4().hex
    total = files.agg(F.coalesce(F.sum("files"), F.lit(1))).first()[0]
    in_order = dealt.repartitionByRange(total, "execution_date", "file").sortWithinPartitions("execution_date", "curve").drop("curve", "file")
    in_order.write.option("parquet.block.size", group_bytes).partitionBy("execution_date").parquet(f"{root}/rows/{version}")

    before = _versions(spark, root)
    number = (before.agg(F.max("number")).first()[0] if before is not None else 0) + 1
    dates = files.select("execution_date", F.lit(version).alias("version"), F.lit(number).alias("number"))
    dates.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def read_clustered(spark: SparkSession, root: str, keys: bool = False) -> DataFrame:
    """All stored rows in force, with ``site_host`` and ``total_minutes`` too if ``keys`` is set. Filters on
    these, on datePublished and on execution_date are answered from a part of the files."""
    newest = _versions(spark, root).groupBy("execution_date").agg(F.max_by("version", "number").alias("version"))
    in_force: dict[str, list] = {}
    for r in newest.collect():  # one short row per date
        in_force.setdefault(r["version"], []).append(r["execution_date"])
    tables = []
    for version, dates in in_force.items():
        rows = spark.read.parquet(f"{root}/rows/{version}")
        known = F.col("execution_date").isin([d for d in dates if d is not None])
        tables.append(rows.where(known | F.col("execution_date").isNull() if None in dates else known))
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found if keys else found.drop(*KEYS)


def stored_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date: its rows, distinct urls and files."""
    rows = read_clustered(spark, root).select("execution_date", "url", F.col("_metadata.file_path").alias("file"))
    per_url = rows.groupBy("execution_date", "url").agg(F.count(F.lit(1)).alias("n"))
    counts = per_url.groupBy("execution_date").agg(F.sum("n").alias("rows"), F.count("url").alias("urls"))
    files = rows.groupBy("execution_date", "file").agg(F.count(F.lit(1))).groupBy("execution_date").agg(F.count(F.lit(1)).cast("int").alias("files"))
    return counts.alias("c").join(files.alias("f"), F.col("c.execution_date").eqNullSafe(F.col("f.execution_date"))).select("c.*", "files")
