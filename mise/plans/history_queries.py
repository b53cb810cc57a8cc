"""Named queries over the curated snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.operators import drift, profile, ranges, report, snapshots
from mise.plans import reference_sql as _sql
from mise.plans.tables import DEFAULT_DATE, DEFAULT_EARLIER_DATE, DEFAULT_KEYWORDS, history, snapshot_of
from mise.schemas import RECIPE_FIELDS
from mise.session import fresh_folder
from mise.sources import clustered


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored date with its rows and distinct urls."""
    return snapshots.snapshot_dates(history(spark, data_dir))


def clustered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot history stored anew along a curve over site, publication date and total time; what each
    date holds there."""
    root = fresh_folder(spark, "clustered-snapshots")
    clustered.write_clustered(history(spark, data_dir), root)
    return clustered.stored_dates(spark, root)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column's values shifted from one stored date to the next."""
    return drift.snapshot_drift(drift.value_histograms(history(spark, data_dir)))


def rows_per_host_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct recipes per site host on every stored date."""
    return snapshots.rows_per_host_per_date(history(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str, date_a=DEFAULT_EARLIER_DATE, date_b=DEFAULT_DATE) -> DataFrame:
    """Rows on only one of two dates."""
    return snapshots.snapshot_diff(history(spark, data_dir), date_a, date_b)


def ranged_diff(spark: SparkSession, data_dir: str, date_a=DEFAULT_EARLIER_DATE, date_b=DEFAULT_DATE, parts: int = 64) -> DataFrame:
    """Rows on only one of two dates, found by digests of ranges of urls: of two dates stored this way, only
    the ranges that differ are read."""
    root = fresh_folder(spark, "ranges")
    a, b = (snapshot_of(spark, data_dir, day) for day in (date_a, date_b))
    starts = ranges.range_starts(a, "url", parts)
    ranges.store_in_ranges(a, f"{root}/a", "url", starts)
    ranges.store_in_ranges(b, f"{root}/b", "url", starts)
    return ranges.ranged_diff(spark, f"{root}/a", f"{root}/b", a.schema)


def snapshot_intersect(spark: SparkSession, data_dir: str, date_a=DEFAULT_EARLIER_DATE, date_b=DEFAULT_DATE) -> DataFrame:
    """Rows unchanged between two dates."""
    return snapshots.snapshot_intersect(history(spark, data_dir), date_a, date_b)


def snapshot_new_rows(spark: SparkSession, data_dir: str, date_a=DEFAULT_EARLIER_DATE, date_b=DEFAULT_DATE) -> DataFrame:
    """Rows of the later date that the earlier one lacks."""
    return snapshots.snapshot_new_rows(history(spark, data_dir), date_a, date_b)


def recipe_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date per url, and whether it skipped a date."""
    return snapshots.recipe_lifespans(history(spark, data_dir))


def churn_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes added, removed, changed and kept per stored date."""
    return snapshots.churn_per_date(history(spark, data_dir))


def difficulty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes whose difficulty moved between consecutive dates."""
    return snapshots.difficulty_transitions(history(spark, data_dir))


def describe_snapshot(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Summary statistics per column of one date."""
    return profile.describe(snapshot_of(spark, data_dir, run_date))


def difficulty_report_by_host(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The keyword report per host."""
    return report.difficulty_report_by_host(snapshot_of(spark, data_dir, run_date), keywords)


def difficulty_rollup(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Averages per host and difficulty with subtotals and a grand total."""
    return report.difficulty_rollup(snapshot_of(spark, data_dir, run_date))


def difficulty_trend(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The keyword report for every stored date."""
    return report.difficulty_trend(history(spark, data_dir), keywords)


def approx_time_quantiles(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Approximate quartiles and 99th percentile of total minutes per difficulty."""
    return report.time_quantiles(snapshot_of(spark, data_dir, run_date))


def difficulty_report_sql(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The keyword report as one parameterised SQL statement over a temporary view."""
    from mise.functions import parse_keywords

    parse_keywords(keywords)
    snapshot_of(spark, data_dir, run_date).select(*RECIPE_FIELDS).createOrReplaceTempView("curated_snapshot")
    return report.difficulty_report_sql(spark, "curated_snapshot", keywords)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters.

_ROW = "cookTime, datePublished, description, image, ingredients, name, prepTime, recipeYield, url"
_DATES = """(SELECT execution_date, (row_number() OVER (ORDER BY execution_date) - 1) AS idx
             FROM (SELECT DISTINCT execution_date FROM recipe_snapshots))"""
_TOTAL = "(coalesce(cookTime, 0) + coalesce(prepTime, 0))"
_TIMED = "(cookTime IS NOT NULL OR prepTime IS NOT NULL)"


def _side(day: str) -> str:
    return f"(SELECT DISTINCT {_ROW} FROM recipe_snapshots WHERE execution_date = DATE '{day}')"


SNAPSHOT_DATES_SQL = """
SELECT execution_date, count(*) AS rows, count(DISTINCT url) AS urls FROM recipe_snapshots GROUP BY 1
"""

SNAPSHOT_DIFF_SQL = f"""
SELECT 'A' AS side, * FROM (SELECT * FROM {_side('2019-11-04')} EXCEPT SELECT * FROM {_side('2019-11-11')})
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM {_side('2019-11-11')} EXCEPT SELECT * FROM {_side('2019-11-04')})
"""

RANGED_DIFF_SQL = SNAPSHOT_DIFF_SQL

SNAPSHOT_INTERSECT_SQL = f"SELECT * FROM {_side('2019-11-04')} INTERSECT SELECT * FROM {_side('2019-11-11')}"

SNAPSHOT_NEW_ROWS_SQL = f"SELECT * FROM {_side('2019-11-11')} EXCEPT SELECT * FROM {_side('2019-11-04')}"

RECIPE_LIFESPANS_SQL = f"""
SELECT u.url, min(u.execution_date) AS first_seen, max(u.execution_date) AS last_seen, count(*) AS dates,
       (max(d.idx) - min(d.idx) + 1) > count(*) AS gaps
FROM (SELECT DISTINCT url, execution_date FROM recipe_snapshots) u JOIN {_DATES} d USING (execution_date)
GROUP BY u.url
"""

CHURN_PER_DATE_SQL = f"""
WITH d AS {_DATES},
pairs AS (SELECT p.execution_date AS prev, c.execution_date AS cur FROM d p JOIN d c ON c.idx = p.idx + 1),
sets AS (
  SELECT execution_date, url,
         list_sort(list(DISTINCT {{'c': cookTime, 'dp': datePublished, 'de': description, 'im': image,
                                  'ig': ingredients, 'n': name, 'p': prepTime, 'y': recipeYield}})) AS rows
  FROM recipe_snapshots GROUP BY 1, 2
)
SELECT pairs.cur AS execution_date,
  (SELECT count(*) FROM sets a WHERE a.execution_date = pairs.cur
     AND NOT EXISTS (SELECT 1 FROM sets b WHERE b.execution_date = pairs.prev AND b.url = a.url)) AS added,
  (SELECT count(*) FROM sets b WHERE b.execution_date = pairs.prev
     AND NOT EXISTS (SELECT 1 FROM sets a WHERE a.execution_date = pairs.cur AND a.url = b.url)) AS removed,
  (SELECT count(*) FROM sets a JOIN sets b ON b.url = a.url
     WHERE a.execution_date = pairs.cur AND b.execution_date = pairs.prev AND a.rows IS DISTINCT FROM b.rows) AS changed,
  (SELECT count(*) FROM sets a JOIN sets b ON b.url = a.url
     WHERE a.execution_date = pairs.cur AND b.execution_date = pairs.prev AND a.rows IS NOT DISTINCT FROM b.rows) AS kept
FROM pairs
"""

DIFFICULTY_TRANSITIONS_SQL = f"""
WITH d AS {_DATES},
lv AS (
  SELECT execution_date, url, min(level) AS lo, max(level) AS hi FROM (
    SELECT execution_date, url,
    CASE WHEN {_TOTAL} < 30 THEN 'easy' WHEN {_TOTAL} < 60 THEN 'medium' ELSE 'hard' END AS level
    FROM recipe_snapshots WHERE {_TIMED}
  ) GROUP BY 1, 2 HAVING min(level) = max(level)
),
x AS (SELECT lv.url, lv.execution_date, lv.lo AS level, d.idx FROM lv JOIN d USING (execution_date))
SELECT cur.url, cur.execution_date, prev.level AS from_difficulty, cur.level AS to_difficulty
FROM x cur JOIN x prev ON prev.url = cur.url AND prev.idx = cur.idx - 1
WHERE prev.level <> cur.level
"""

_LEVELLED = f"""
SELECT *, {_TOTAL} AS total,
       CASE WHEN {_TOTAL} < 30 THEN 'easy' WHEN {_TOTAL} < 60 THEN 'medium' ELSE 'hard' END AS difficulty
FROM recipe_snapshots WHERE {_TIMED}
"""

_HOST = _sql.host("url")

DIFFICULTY_REPORT_SQL_SQL = f"""
SELECT difficulty, avg(total)::DOUBLE AS avg_total_cooking_time FROM ({_LEVELLED})
WHERE execution_date = DATE '2019-11-11' AND contains(lower(ingredients), 'beef') GROUP BY 1
"""

DIFFICULTY_REPORT_BY_HOST_SQL = f"""
SELECT {_HOST} AS host, difficulty, avg(total)::DOUBLE AS avg_total_cooking_time, count(*) AS recipes
FROM ({_LEVELLED}) WHERE execution_date = DATE '2019-11-11' AND contains(lower(ingredients), 'beef') GROUP BY 1, 2
"""

DIFFICULTY_ROLLUP_SQL = f"""
SELECT {_HOST} AS host, difficulty, (GROUPING({_HOST}) + GROUPING(difficulty))::INTEGER AS level,
       avg(total)::DOUBLE AS avg_total_cooking_time, count(*) AS recipes
FROM ({_LEVELLED}) WHERE execution_date = DATE '2019-11-11'
GROUP BY ROLLUP ({_HOST}, difficulty)
"""

DIFFICULTY_TREND_SQL = f"""
SELECT execution_date, difficulty, avg(total)::DOUBLE AS avg_total_cooking_time, count(*) AS recipes
FROM ({_LEVELLED}) WHERE contains(lower(ingredients), 'beef') GROUP BY 1, 2
"""

_DECIMAL = r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"


def _describe_text(c: str) -> str:
    v = _DECIMAL.format(c=c)
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
        f"NULL::DOUBLE AS min, NULL::DOUBLE AS max, count(DISTINCT {c}) AS distinct_values FROM snap"
    )


def _describe_number(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, count(DISTINCT {c}) AS distinct_values FROM snap"
    )


DESCRIBE_SNAPSHOT_SQL = (
    "WITH snap AS (SELECT * FROM recipe_snapshots WHERE execution_date = DATE '2019-11-11') "
    + " UNION ALL ".join(
        [_describe_number(c) for c in ("cookTime", "prepTime")]
        + [_describe_text(c) for c in ("description", "image", "ingredients", "name", "recipeYield", "url")]
    )
)

ROWS_PER_HOST_PER_DATE_SQL = f"""
SELECT execution_date, {_HOST} AS host, count(*) AS rows, count(DISTINCT url) AS recipes
FROM recipe_snapshots GROUP BY 1, 2
"""
