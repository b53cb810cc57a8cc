"""Named queries that run whole jobs: reports, validation, state from changes, learning.

Jobs that write put their output in a fresh folder below the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions import difficulty_of, has_time, host_of, minutes_of, total_minutes
from mise.operators import changes as ch
from mise.operators import learn, matching, mining, monitoring, neighbours, ordering, quality, report, similarity, suites, trends
from mise.operators.curate import curate_registered
from mise.operators.keywords import write_index
from mise.plans import reference_sql as _sql
from mise.plans import check_state, merge, reports, state
from mise.plans.tables import (
    DEFAULT_DATE,
    DEFAULT_KEYWORDS,
    changes,
    checks,
    dump,
    history,
    registry,
    requests,
    snapshot_of,
    table,
)
from mise.plans.validation import CURATED_SUITE, RAW_SUITE, REPORT_SUITE, validation_run as run_suites
from mise.session import fresh_folder, table_path
from mise.sources.dump import with_date_parsed

DEFAULT_RUN_NAME = "nightly"
DEFAULT_RUN_TIME = dt.datetime(2019, 11, 11, 6, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_ROLL_TO = dt.date(2019, 11, 18)


def difficulty_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The keyword report of one date, written as one CSV, with its input and output validated."""
    out = fresh_folder(spark, "difficulty-report")
    return reports.difficulty_report_job(
        spark,
        table_path(data_dir, "recipe_snapshots"),
        run_date,
        keywords,
        f"{out}/report",
        checks=checks(spark, data_dir),
        validation_log=f"{out}/validation_log",
        by_folder=False,
    )


def report_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested keyword report, answered in one pass over the snapshots."""
    out = fresh_folder(spark, "report-requests")
    return reports.report_requests_job(
        spark, requests(spark, data_dir), history(spark, data_dir), f"{out}/reports", f"{out}/rejected"
    )


def report_from_dump(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Curate the dump and report on it in one job."""
    return reports.report_from_dump(dump(spark, data_dir), registry(spark, data_dir), keywords)


def merge_dumps(spark: SparkSession, data_dir: str, run_date=DEFAULT_ROLL_TO, names=("recipe_dump", "registered_dump")) -> DataFrame:
    """Several dumps, oldest first, merged into one curated snapshot; the newest decides for each page."""
    out = fresh_folder(spark, "merge")
    dumps = {name: table(spark, data_dir, name) for name in names}
    sites, suites_table = registry(spark, data_dir), checks(spark, data_dir)
    return merge.merge_dumps(spark, dumps, sites, run_date, f"{out}/lake", f"{out}/quarantine", suites_table, f"{out}/validation_log")


def suite_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw suite on the dump with publication dates converted."""
    return quality.evaluate_suite(with_date_parsed(dump(spark, data_dir)), checks(spark, data_dir), RAW_SUITE)


def suite_curated(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """The curated suite on one stored date."""
    return quality.evaluate_suite(snapshot_of(spark, data_dir, run_date), checks(spark, data_dir), CURATED_SUITE)


def suite_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The report suite on the keyword report of one date."""
    from mise.operators.report import difficulty_report as report_of

    table = report_of(snapshot_of(spark, data_dir, run_date), keywords)
    return quality.evaluate_suite(table, checks(spark, data_dir), REPORT_SUITE)


def check_suite(spark: SparkSession, data_dir: str, suite: str = RAW_SUITE) -> DataFrame:
    """One suite on its default table (the raw suite on the dump with dates converted)."""
    tables = {
        RAW_SUITE: lambda: with_date_parsed(dump(spark, data_dir)),
        CURATED_SUITE: lambda: snapshot_of(spark, data_dir, DEFAULT_DATE),
    }
    if suite == REPORT_SUITE:
        return suite_report(spark, data_dir)
    return quality.evaluate_suite(tables[suite](), checks(spark, data_dir), suite)


def curated_suite_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated suite on every stored snapshot date, from one grouped aggregation.

    Follows data quality over time without one scan per date."""
    return quality.evaluate_suite_by(history(spark, data_dir), checks(spark, data_dir), CURATED_SUITE, ["execution_date"])


def check_state_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw suite on all recipes created up to each landing date, from state that every date extends."""
    root = fresh_folder(spark, "check-state")
    return check_state.add_created_recipes(spark, changes(spark, data_dir), checks(spark, data_dir), RAW_SUITE, root)


def failing_checks_by_site(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Which sites' rows break the curated suite's checks on one date, and how often."""
    return suites.failing_checks_by_site(snapshot_of(spark, data_dir, run_date), quality.load_checks(checks(spark, data_dir), CURATED_SUITE))


def suggest_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictest check suite that every stored snapshot date meets."""
    return suites.suggest_suite(history(spark, data_dir))


def schema_checks(spark: SparkSession, data_dir: str, suite: str = CURATED_SUITE) -> DataFrame:
    """Presence and type checks of a suite answered from the snapshot table's schema."""
    table = history(spark, data_dir).drop("execution_date")
    return quality.schema_checks(spark, table, checks(spark, data_dir), suite)


def validation_run(
    spark: SparkSession,
    data_dir: str,
    run_name: str = DEFAULT_RUN_NAME,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    run_date=DEFAULT_DATE,
    keywords: str = DEFAULT_KEYWORDS,
) -> DataFrame:
    """The three suites on their tables as one run, appended to a validation log."""
    from mise.operators.report import difficulty_report as report_of

    snapshot = snapshot_of(spark, data_dir, run_date)
    pairs = [
        (with_date_parsed(dump(spark, data_dir)), RAW_SUITE),
        (snapshot, CURATED_SUITE),
        (report_of(snapshot, keywords), REPORT_SUITE),
    ]
    log = f"{fresh_folder(spark, 'validation')}/log"
    return run_suites(pairs, checks(spark, data_dir), run_name, run_time, log)


def current_recipes_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All change events merged into a stored current-state table; the present recipes."""
    root = f"{fresh_folder(spark, 'recipe-state')}/state"
    return state.merge_changes(spark, changes(spark, data_dir), root)


def difficulty_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current difficulty of every present recipe, from the change stream."""
    return state.difficulty_from_changes(changes(spark, data_dir), registry(spark, data_dir))


def apply_changes_to_snapshot(spark: SparkSession, data_dir: str, base_date=DEFAULT_DATE, new_date=DEFAULT_ROLL_TO) -> DataFrame:
    """The stored snapshot of the base date rolled forward with the changes landed since."""
    lake = f"{fresh_folder(spark, 'rolled-snapshots')}/lake"
    return state.apply_changes_to_snapshot(
        spark, history(spark, data_dir), changes(spark, data_dir), registry(spark, data_dir), base_date, new_date, lake
    )


def frequent_ingredient_sets(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Ingredient word sets of up to three words found in many recipes."""
    return mining.frequent_sets(dump(spark, data_dir), min_support, 3)


def ingredient_cooccurrence(spark: SparkSession, data_dir: str, min_baskets: int = 50) -> DataFrame:
    """Ingredient word pairs found together in many recipes."""
    return mining.cooccurring_pairs(dump(spark, data_dir), min_baskets)


def near_duplicate_recipes(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Page pairs with nearly equal ingredient word sets."""
    return similarity.near_duplicates(dump(spark, data_dir), threshold)


def similar_recipes(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE, k: int = 10) -> DataFrame:
    """What to cook next: for every recipe of a date, the others with the most similar ingredients."""
    return neighbours.similar_recipes(snapshot_of(spark, data_dir, run_date), k)


def matched_recipes(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """Pages of the dump and of a stored date that are the same recipe, found without their addresses."""
    dumped = matching.recipe_keys(dump(spark, data_dir), minutes_of)
    stored = matching.recipe_keys(snapshot_of(spark, data_dir, run_date), lambda minutes: minutes)
    pairs = matching.matched_recipes(dumped, stored)
    return pairs.select(F.col("a").alias("dump_url"), F.col("b").alias("snapshot_url"), "probability")


def _curated_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_registered(table(spark, data_dir, "registered_dump"), registry(spark, data_dir))


def impute_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted total minutes where a site left both times unknown."""
    return learn.impute_total_time(_curated_dump(spark, data_dir))


def difficulty_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted difficulty from text where both times are unknown."""
    return learn.difficulty_classifier(_curated_dump(spark, data_dir))


def recipe_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Recipes clustered into themes by their ingredient words."""
    return learn.recipe_clusters(dump(spark, data_dir), k)


def ingredient_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of ingredient words learned from recipes."""
    return learn.ingredient_embeddings(dump(spark, data_dir))


def validation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-quality check followed over successive runs, read back from the validation log."""
    return trends.validation_trend(table(spark, data_dir, "validation_log"))


def keyword_report_matrix(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """The difficulty report of one date for every ingredient word at once."""
    return report.keyword_matrix(snapshot_of(spark, data_dir, run_date))


def keyword_index(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """The keyword index of one date, stored and read back: ingredient words and the pages they are on."""
    return write_index(snapshot_of(spark, data_dir, run_date), fresh_folder(spark, "keyword-index"), run_date)


def daily_difficulty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes available per difficulty level on every day of the change stream, stored by day."""
    root = f"{fresh_folder(spark, 'difficulty-history')}/levels"
    return state.extend_difficulty_history(spark, changes(spark, data_dir), registry(spark, data_dir), root)


def recipe_catalogue(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """The numbered alphabetical catalogue of one date, written in reading order."""
    c = F.col
    total = F.when(has_time(c("cookTime"), c("prepTime")), total_minutes(c("cookTime"), c("prepTime")).cast("bigint"))
    recipes = snapshot_of(spark, data_dir, run_date).select("name", "url", total.alias("total_cook_time")).distinct()
    order = [F.lower("name").asc_nulls_last(), *[c(x).asc_nulls_last() for x in recipes.columns]]
    catalogue = ordering.numbered(recipes.withColumn("difficulty", difficulty_of(c("total_cook_time"))), order)
    return ordering.write_in_order(catalogue, f"{fresh_folder(spark, 'catalogue')}/recipes")


def snapshot_stream_audit(spark: SparkSession, data_dir: str, run_date=DEFAULT_DATE) -> DataFrame:
    """A stored date checked against the change stream as it stood at the end of that day (UTC)."""
    sites = registry(spark, data_dir)
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    streamed = ch.current_recipes(changes(spark, data_dir).where(F.col("changed_at") < F.lit(end)))
    stored = snapshot_of(spark, data_dir, run_date)
    known = stored.join(sites.select("host"), host_of(F.col("url")) == F.col("host"), "left_semi")
    return monitoring.snapshot_stream_audit(known, curate_registered(streamed, sites))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters.



_TOTAL = "(coalesce(cookTime, 0) + coalesce(prepTime, 0))"

DIFFICULTY_REPORT_SQL = f"""
SELECT {_sql.level(_TOTAL)} AS difficulty, avg({_TOTAL})::DOUBLE AS avg_total_cooking_time
FROM recipe_snapshots
WHERE execution_date = DATE '2019-11-11' AND (cookTime IS NOT NULL OR prepTime IS NOT NULL)
  AND contains(lower(ingredients), 'beef')
GROUP BY 1
"""

REPORT_FROM_DUMP_SQL = f"""
SELECT {_sql.level(_TOTAL)} AS difficulty, avg({_TOTAL})::DOUBLE AS avg_total_cooking_time
FROM ({_sql.curated_dump()})
WHERE (cookTime IS NOT NULL OR prepTime IS NOT NULL) AND contains(lower(ingredients), 'beef')
GROUP BY 1
"""

REPORT_REQUESTS_BATCH_SQL = f"""
WITH req AS (
  SELECT request_id, execution_date,
         list_filter(string_split_regex(lower(keywords), '[,|]'), lambda t: t <> '') AS terms
  FROM report_requests WHERE regexp_full_match(keywords, '\\w+(?:[,|]\\w+)*[,|]?')
), s AS (
  SELECT execution_date, lower(ingredients) AS ing, {_TOTAL} AS total, {_sql.level(_TOTAL)} AS difficulty
  FROM recipe_snapshots WHERE cookTime IS NOT NULL OR prepTime IS NOT NULL
)
SELECT req.request_id, s.difficulty, avg(s.total)::DOUBLE AS avg_total_cooking_time, count(*) AS recipes
FROM req JOIN s ON s.execution_date = req.execution_date
WHERE EXISTS (SELECT 1 FROM unnest(req.terms) AS t(x) WHERE contains(s.ing, t.x))
GROUP BY 1, 2
"""

CURRENT_RECIPES_FROM_CHANGES_SQL = f"""
WITH st AS ({_sql.state_after_each_event()})
SELECT url, cookTime, datePublished, description, image, ingredients, name, prepTime, recipeYield,
       changed_at AS last_changed_at
FROM st QUALIFY rn = max(rn) OVER (PARTITION BY url) AND present
"""

DIFFICULTY_FROM_CHANGES_SQL = f"""
WITH st AS ({_sql.state_after_each_event()}),
cur AS (SELECT * FROM st QUALIFY rn = max(rn) OVER (PARTITION BY url) AND present),
timed AS (
  SELECT cur.url,
    CASE WHEN cookTime IS NULL OR cookTime = '' THEN (CASE WHEN r.rules = 'keep_unknown' THEN NULL ELSE 0 END) ELSE {_sql.minutes('cookTime')} END AS c,
    CASE WHEN prepTime IS NULL OR prepTime = '' THEN (CASE WHEN r.rules = 'keep_unknown' THEN NULL ELSE 0 END) ELSE {_sql.minutes('prepTime')} END AS p
  FROM cur JOIN site_registry r ON {_sql.host('cur.url')} = r.host
)
SELECT url, (coalesce(c, 0) + coalesce(p, 0))::INTEGER AS total_cook_time, {_sql.level('(coalesce(c, 0) + coalesce(p, 0))')} AS difficulty
FROM timed WHERE c IS NOT NULL OR p IS NOT NULL
"""

VALIDATION_TREND_SQL = """
WITH one AS (
  SELECT run_name, run_time, check_id, any_value(suite) AS suite, any_value(kind) AS kind, any_value(column_name) AS column_name,
         any_value(success) AS success, any_value(unexpected) / nullif(any_value(evaluated), 0)::DOUBLE AS unexpected_share
  FROM validation_log GROUP BY run_name, run_time, check_id
), prev AS (
  SELECT *, lag(success) OVER w AS previous_success, lag(unexpected_share) OVER w AS previous_unexpected_share
  FROM one WINDOW w AS (PARTITION BY check_id ORDER BY run_time, run_name)
), spells AS (
  SELECT *, count(*) FILTER (success IS DISTINCT FROM previous_success) OVER (PARTITION BY check_id ORDER BY run_time, run_name) AS spell FROM prev
)
SELECT run_name, run_time, check_id, suite, kind, column_name, success, unexpected_share, previous_success, previous_unexpected_share,
       row_number() OVER (PARTITION BY check_id, spell ORDER BY run_time, run_name) AS streak
FROM spells
"""

RECIPE_CATALOGUE_SQL = f"""
WITH r AS (
  SELECT DISTINCT name, url, CASE WHEN cookTime IS NOT NULL OR prepTime IS NOT NULL THEN {_TOTAL} END AS total_cook_time
  FROM recipe_snapshots WHERE execution_date = DATE '2019-11-11'
)
SELECT row_number() OVER (ORDER BY lower(name) NULLS LAST, name NULLS LAST, url, total_cook_time NULLS LAST) AS position, name, url, total_cook_time,
       CASE WHEN total_cook_time IS NOT NULL THEN {_sql.level('total_cook_time')} END AS difficulty
FROM r
"""
