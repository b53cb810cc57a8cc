"""Named queries over the raw dump: hosts, profiles, text and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.operators import amounts, audit, dependencies, duplicates, patterns, profile, text
from mise.operators.curate import keep_unknown_rows
from mise.plans import reference_sql as _sql
from mise.plans.tables import DEFAULT_KEYWORDS, DEFAULT_SITE, dump, registry
from mise.session import fresh_folder


def rows_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows per url host."""
    return audit.rows_per_host(dump(spark, data_dir))


def host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump hosts against the registry: present, absent or unregistered."""
    return audit.host_audit(dump(spark, data_dir), registry(spark, data_dir))


def active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sites with rows in the dump."""
    return audit.active_sites(dump(spark, data_dir), registry(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and yields that do not convert."""
    return profile.cast_failures(dump(spark, data_dir))


def publish_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest publication date per host and overall."""
    return profile.publish_date_range(dump(spark, data_dir))


def url_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed page and image URLs, in one pass."""
    return profile.url_format_violations(dump(spark, data_dir))


def column_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pattern per formatted column, learned from its values, to be used in checks."""
    return patterns.column_patterns(dump(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of columns that determine another column of the dump nearly always."""
    return dependencies.column_dependencies(dump(spark, data_dir))


def distinct_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw yield texts with their row counts."""
    return profile.value_counts(dump(spark, data_dir), "recipeYield")


def duration_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed and malformed duration values per duration column."""
    return profile.duration_conformance(dump(spark, data_dir))


def duration_conformance_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration conformance per host."""
    return profile.duration_conformance(dump(spark, data_dir), by_host=True).select(
        "host", "column_name", "matches", "rows"
    )


def duration_values_by_conformance(spark: SparkSession, data_dir: str, host: str = DEFAULT_SITE) -> DataFrame:
    """One site's distinct duration texts, split by conformance."""
    return profile.duration_values_by_conformance(dump(spark, data_dir), host)


def duration_value_frequencies(spark: SparkSession, data_dir: str, host: str = DEFAULT_SITE) -> DataFrame:
    """One site's duration texts with their counts over both columns."""
    return profile.duration_value_frequencies(dump(spark, data_dir), host)


def blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose name is ''."""
    return profile.blank_names(dump(spark, data_dir))


def uncastable_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose yield is present but not a whole number."""
    return profile.uncastable_yields(dump(spark, data_dir))


def keyword_count(spark: SparkSession, data_dir: str, term: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows whose ingredients mention the term, and all rows."""
    return profile.keyword_count(dump(spark, data_dir), term)


def recipes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct urls per host and publication year."""
    return profile.recipes_per_year(dump(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct urls per host."""
    return profile.approx_distinct_urls(dump(spark, data_dir))


def mention_only_recipes(spark: SparkSession, data_dir: str, term: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows mentioning the term outside their ingredients only."""
    return text.mention_only_recipes(dump(spark, data_dir), term)


def mention_only_terms(spark: SparkSession, data_dir: str, term: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Ingredient words among mention-only rows."""
    return text.mention_only_terms(dump(spark, data_dir), term)


def ingredient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ingredient line."""
    return text.ingredient_lines(dump(spark, data_dir))


def ingredient_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient lines as quantity, unit and ingredient, to scale recipes and write shopping lists."""
    return amounts.ingredient_amounts(dump(spark, data_dir))


def ingredient_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient words per row."""
    return text.ingredient_tokens(dump(spark, data_dir))


def top_ingredient_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most common ingredient lines."""
    return text.top_ingredient_lines(dump(spark, data_dir), n)


def ingredient_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf weights of ingredient words per url."""
    return text.ingredient_tfidf(dump(spark, data_dir))


def dedupe_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dump rows."""
    return duplicates.dedupe_rows(dump(spark, data_dir))


def duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """urls in several rows, with their number of versions."""
    return duplicates.duplicate_urls(dump(spark, data_dir))


def image_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images shared by several pages."""
    return duplicates.image_reuse(dump(spark, data_dir))


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles published on several pages."""
    return duplicates.title_duplicates(dump(spark, data_dir))


def duplicate_recipe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages linked by shared images or titles, grouped transitively."""
    return duplicates.recipe_groups(dump(spark, data_dir))


def backfill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and yields of keep_unknown sites, with blank names filled."""
    return keep_unknown_rows(dump(spark, data_dir), registry(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows with the row-level defects that stop them from being trusted; the trusted and
    the quarantined rows are written apart, and the quarantined ones are returned."""
    from mise.operators.quarantine import write_split

    out = fresh_folder(spark, "quarantine")
    return write_split(dump(spark, data_dir), registry(spark, data_dir), f"{out}/trusted", f"{out}/quarantined")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what the queries return.

_HOST = _sql.host("url")
_URL_SHAPE = r"^(https?)://(?:[^/$.?#]|\S).\S*$"

ROWS_PER_HOST_SQL = f"SELECT {_HOST} AS host, count(*) AS rows FROM recipe_dump GROUP BY 1"

HOST_AUDIT_SQL = f"""
WITH c AS (SELECT {_HOST} AS host, count(*) AS n FROM recipe_dump GROUP BY 1)
SELECT coalesce(r.host, c.host) AS host,
       CASE WHEN r.host IS NULL THEN 'unregistered' WHEN c.n IS NULL THEN 'absent' ELSE 'present' END AS status,
       coalesce(c.n, 0)::BIGINT AS rows, r.rules
FROM c FULL OUTER JOIN site_registry r ON c.host = r.host
"""

ACTIVE_SITES_SQL = f"SELECT host, rules FROM site_registry WHERE host IN (SELECT {_HOST} FROM recipe_dump WHERE url IS NOT NULL)"

CAST_FAILURES_SQL = f"""
SELECT count(*) FILTER (WHERE datePublished IS NOT NULL AND {_sql.publish_date('datePublished')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE datePublished IS NULL) AS null_dates,
       count(*) FILTER (WHERE recipeYield IS NOT NULL AND NOT {_sql.whole_number('recipeYield')}) AS bad_yields,
       count(*) FILTER (WHERE recipeYield IS NULL) AS null_yields
FROM recipe_dump
"""

PUBLISH_DATE_RANGE_SQL = f"""
WITH d AS (SELECT {_HOST} AS host, {_sql.publish_date('datePublished')} AS pd FROM recipe_dump)
SELECT host, min(pd) AS first_date, max(pd) AS last_date, count(pd) AS dated FROM d GROUP BY host
UNION ALL
SELECT '*', min(pd), max(pd), count(pd) FROM d
"""

URL_FORMAT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS checked,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{_URL_SHAPE}')) AS bad,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM recipe_dump"""
    for c in ("url", "image")
)

DISTINCT_YIELDS_SQL = "SELECT recipeYield, count(*) AS rows FROM recipe_dump GROUP BY 1"

_DURATIONS = f"""
SELECT {_HOST} AS host, 'cookTime' AS column_name, cookTime AS v FROM recipe_dump
UNION ALL SELECT {_HOST}, 'prepTime', prepTime FROM recipe_dump
"""

DURATION_CONFORMANCE_SQL = f"""
SELECT column_name, {_sql.duration_ok('v')} AS matches, count(*) AS rows
FROM ({_DURATIONS}) WHERE v IS NOT NULL GROUP BY 1, 2
"""

DURATION_CONFORMANCE_BY_HOST_SQL = f"""
SELECT host, column_name, {_sql.duration_ok('v')} AS matches, count(*) AS rows
FROM ({_DURATIONS}) WHERE v IS NOT NULL GROUP BY 1, 2, 3
"""

DURATION_VALUES_BY_CONFORMANCE_SQL = f"""
SELECT {_sql.duration_ok('v')} AS matches, list_sort(list(DISTINCT v)) AS value_list
FROM ({_DURATIONS}) WHERE v IS NOT NULL AND host = 'pantry.example' GROUP BY 1
"""

DURATION_VALUE_FREQUENCIES_SQL = f"""
SELECT v AS value, count(*) AS rows FROM ({_DURATIONS}) WHERE host = 'pantry.example' GROUP BY 1
"""

BLANK_NAMES_SQL = "SELECT url, name, description, image FROM recipe_dump WHERE name = ''"

UNCASTABLE_YIELDS_SQL = f"""
SELECT url, recipeYield FROM recipe_dump
WHERE recipeYield IS NOT NULL AND recipeYield <> '' AND NOT {_sql.whole_number('recipeYield')}
"""

KEYWORD_COUNT_SQL = """
SELECT count(*) FILTER (WHERE contains(lower(ingredients), 'beef')) AS matches, count(*) AS total FROM recipe_dump
"""

RECIPES_PER_YEAR_SQL = f"""
SELECT host, year(pd)::INTEGER AS year, count(*) AS rows, count(DISTINCT url) AS urls
FROM (SELECT {_HOST} AS host, {_sql.publish_date('datePublished')} AS pd, url FROM recipe_dump)
WHERE pd IS NOT NULL GROUP BY 1, 2
"""

MENTION_ONLY_RECIPES_SQL = """
SELECT url, name, description, ingredients FROM recipe_dump
WHERE ingredients IS NOT NULL AND NOT contains(lower(ingredients), 'beef')
  AND (coalesce(contains(lower(name), 'beef'), false) OR coalesce(contains(lower(description), 'beef'), false))
"""

INGREDIENT_LINES_SQL = """
SELECT url, generate_subscripts(l, 1)::INTEGER AS line_no, unnest(l) AS line
FROM (SELECT url, string_split(ingredients, chr(10)) AS l FROM recipe_dump WHERE ingredients IS NOT NULL)
"""

TOP_INGREDIENT_LINES_SQL = f"""
WITH per_row AS (
  SELECT DISTINCT rid, line FROM (
    SELECT rid, lower({_sql.trim_ws('unnest(string_split(ingredients, chr(10)))')}) AS line
    FROM (SELECT row_number() OVER () AS rid, ingredients FROM recipe_dump WHERE ingredients IS NOT NULL)
  ) WHERE line <> ''
), counts AS (SELECT line, count(*) AS rows FROM per_row GROUP BY line)
SELECT row_number() OVER (ORDER BY rows DESC, line)::INTEGER AS rank, line, rows
FROM counts ORDER BY rows DESC, line LIMIT 20
"""

DEDUPE_DUMP_SQL = "SELECT DISTINCT * FROM recipe_dump"

DUPLICATE_URLS_SQL = """
SELECT url, sum(n)::BIGINT AS copies, count(*) AS versions FROM (
  SELECT cookTime, datePublished, description, image, ingredients, name, prepTime, recipeYield, url, count(*) AS n
  FROM recipe_dump WHERE url IS NOT NULL
  GROUP BY cookTime, datePublished, description, image, ingredients, name, prepTime, recipeYield, url
) GROUP BY url HAVING sum(n) >= 2
"""

IMAGE_REUSE_SQL = """
SELECT image, count(DISTINCT url) AS pages, count(*) AS rows FROM recipe_dump
WHERE image IS NOT NULL AND image <> '' AND url IS NOT NULL GROUP BY image HAVING count(DISTINCT url) >= 2
"""

_TITLE_KEY = rf"nullif(lower(regexp_replace({_sql.trim_ws('name')}, '\s+', ' ', 'g')), '')"

TITLE_DUPLICATES_SQL = f"""
WITH k AS (SELECT DISTINCT {_TITLE_KEY} AS title_key, url FROM recipe_dump WHERE url IS NOT NULL)
SELECT title_key, count(*) AS pages, count(DISTINCT {_HOST}) AS hosts FROM k
WHERE title_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

BACKFILL_NAMES_SQL = f"""
SELECT d.url,
  CASE WHEN d.name IS NOT NULL AND d.name <> '' THEN d.name ELSE coalesce(
    {_sql.marker_title('d.description', 'r.name_marker')}, {_sql.title_from_url('d.url')}, {_sql.title_from_url('d.image')}) END AS name,
  CASE WHEN d.recipeYield IS NULL OR d.recipeYield = '' THEN NULL ELSE split_part(d.recipeYield, chr(10), 1) END AS recipeYield
FROM recipe_dump d JOIN site_registry r ON {_sql.host('d.url')} = r.host AND r.rules = 'keep_unknown'
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT url, name, datePublished, cookTime, prepTime, list_sort(list_filter([
    CASE WHEN url IS NULL OR url = '' THEN 'no_url' END,
    CASE WHEN url IS NOT NULL AND url <> '' AND NOT coalesce({_HOST} IN (SELECT host FROM site_registry), false) THEN 'unknown_host' END,
    CASE WHEN datePublished IS NOT NULL AND datePublished <> '' AND {_sql.publish_date('datePublished')} IS NULL THEN 'bad_date' END,
    CASE WHEN cookTime IS NOT NULL AND cookTime <> '' AND NOT {_sql.duration_ok('cookTime')} THEN 'bad_cook_time' END,
    CASE WHEN prepTime IS NOT NULL AND prepTime <> '' AND NOT {_sql.duration_ok('prepTime')} THEN 'bad_prep_time' END,
    CASE WHEN name IS NULL OR name = '' THEN 'blank_name' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM recipe_dump
) WHERE len(reasons) > 0
"""
