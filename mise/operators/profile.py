"""Column profiles of the raw dump and of curated snapshots.

Each profile is one scan. Several columns are profiled together by unpivoting them into
(column_name, value) pairs, never by one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions import decimal_value, duration_matches, host_of, is_whole_number, publish_date

# A well-formed URL (searched for in the value, case-sensitive).
URL_SHAPE = r"^(https?)://(?:[^/$.?#]|\S).\S*$"

DURATION_COLUMNS = ["cookTime", "prepTime"]


def _pairs(df: DataFrame, columns: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, keeping ``extra`` columns."""
    keep = extra or []
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"),
    ).select(*keep, "p.column_name", "p.value")


def cast_failures(raw: DataFrame) -> DataFrame:
    """Counts of publication dates that are not dates and yields that are not whole numbers."""
    d, y = F.col("datePublished"), F.col("recipeYield")
    return raw.agg(
        F.count_if(d.isNotNull() & publish_date(d).isNull()).alias("bad_dates"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.count_if(y.isNotNull() & ~is_whole_number(y)).alias("bad_yields"),
        F.count_if(y.isNull()).alias("null_yields"),
    )


def publish_date_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest parsed publication date per host and, as host '*', overall.

    The overall row is an aggregate of the (small) per-host rows, so it exists even for an
    empty dump and costs no second scan.
    """
    df = raw.select(host_of(F.col("url")).alias("host"), publish_date(F.col("datePublished")).alias("d"))
    per_host = df.groupBy("host").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count("d").alias("dated")
    )
    overall = per_host.agg(
        F.lit("*").alias("host"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.coalesce(F.sum("dated"), F.lit(0)).cast("bigint").alias("dated"),
    )
    return per_host.unionByName(overall)


def url_format_violations(raw: DataFrame, columns: tuple[str, ...] = ("url", "image")) -> DataFrame:
    """Per URL column: checked (non-NULL), bad (not well formed; '' is bad) and NULL counts.

    One global aggregation over the scan, stacked into one row per column (so every column has
    its row, even for an empty dump)."""
    aggs = []
    structs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(URL_SHAPE)).alias(f"b{i}"),
            F.count_if(v.isNull()).alias(f"n{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("checked"),
                F.col(f"b{i}").alias("bad"),
                F.col(f"n{i}").alias("nulls"),
            )
        )
    return raw.agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value of a column (exact text, NULL its own group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def duration_conformance(raw: DataFrame, by_host: bool = False) -> DataFrame:
    """Per duration column (and host): how many non-NULL values are well-formed durations."""
    extra = ["host"] if by_host else []
    df = raw.withColumn("host", host_of(F.col("url"))) if by_host else raw
    pairs = _pairs(df, DURATION_COLUMNS, extra).where(F.col("value").isNotNull())
    return pairs.groupBy(*extra, "column_name", duration_matches(F.col("value")).alias("matches")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _site_durations(raw: DataFrame, host: str) -> DataFrame:
    site = raw.where(host_of(F.col("url")) == F.lit(host))
    return _pairs(site, DURATION_COLUMNS)


def duration_values_by_conformance(raw: DataFrame, host: str) -> DataFrame:
    """For one host, the sorted distinct duration texts split by whether they are well formed.

    Values are made distinct by a shuffle first, so the final per-class arrays hold each text once.
    """
    values = _site_durations(raw, host).where(F.col("value").isNotNull()).select("value").distinct()
    return values.groupBy(duration_matches(F.col("value")).alias("matches")).agg(
        F.array_sort(F.collect_list("value")).alias("value_list")
    )


def duration_value_frequencies(raw: DataFrame, host: str) -> DataFrame:
    """For one host, how often each duration text occurs over both duration columns."""
    return _site_durations(raw, host).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))


def blank_names(raw: DataFrame) -> DataFrame:
    """Rows whose name is exactly ''."""
    return raw.where(F.col("name") == "").select("url", "name", "description", "image")


def uncastable_yields(raw: DataFrame) -> DataFrame:
    """Rows whose yield is present, not '', and not a whole number."""
    y = F.col("recipeYield")
    return raw.where(y.isNotNull() & (y != "") & ~is_whole_number(y)).select("url", "recipeYield")


def keyword_count(raw: DataFrame, term: str) -> DataFrame:
    """Rows whose lower-cased ingredients contain the term, and all rows."""
    t = term.lower()
    return raw.agg(
        F.count_if(F.coalesce(F.lower(F.col("ingredients")).contains(t), F.lit(False))).alias("matches"),
        F.count(F.lit(1)).alias("total"),
    )


def recipes_per_year(raw: DataFrame) -> DataFrame:
    """Rows and distinct urls per (host, publication year), for rows with a parsed date."""
    df = raw.select(
        host_of(F.col("url")).alias("host"), F.year(publish_date(F.col("datePublished"))).alias("year"), "url"
    ).where(F.col("year").isNotNull())
    return df.groupBy("host", "year").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls"))


def approx_distinct_urls(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct urls per host with mergeable HLL sketches (about 0.8% relative
    error at lgK=14, and exact small counts, which the sketch keeps as a list of coupons)."""
    df = raw.select(host_of(F.col("url")).alias("host"), "url")
    return df.groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("url"), lg_config_k)).cast("bigint").alias("approx_urls")
    )


def describe(rows: DataFrame, skip: tuple[str, ...] = ("execution_date", "datePublished")) -> DataFrame:
    """Summary statistics per column: count of non-NULL values, and for numeric columns mean,
    sample standard deviation, min and max; for text columns mean and standard deviation of the
    values that read fully as decimal numbers. Also the number of distinct non-NULL values, for which
    only digests of the values are moved."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    cols = [f for f in rows.schema.fields if f.name not in skip]
    aggs = []
    structs = []
    for i, f in enumerate(cols):
        c = F.col(f.name)
        is_num = isinstance(f.dataType, numeric)
        v = c.cast("double") if is_num else decimal_value(c)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            (F.min(v) if is_num else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(v) if is_num else F.lit(None).cast("double")).alias(f"hi{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"a{i}").cast("double").alias("mean"),
                F.col(f"s{i}").cast("double").alias("stddev"),
                F.col(f"lo{i}").cast("double").alias("min"),
                F.col(f"hi{i}").cast("double").alias("max"),
            )
        )
    digests = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.md5(F.col(f.name).cast("string")).alias("value")) for f in cols])
    values = rows.select(F.explode(digests).alias("x")).select("x.*").where("value IS NOT NULL").distinct()
    distinct = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    stats = rows.agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return stats.join(distinct, "column_name", "left").fillna(0, ["distinct_values"])


def top_values(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a list of sort Columns, ties included in it), with a
    1-based rank. Each task keeps only its own top ``n`` before they are merged."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)
