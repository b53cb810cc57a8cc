"""Named queries over the change stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mise.operators import changes as ch
from mise.operators import drift, duplicates
from mise.plans import reference_sql as _sql
from mise.plans.tables import changes, dump, history

DEFAULT_INSTANT = dt.datetime(2019, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def recipes_as_of(spark: SparkSession, data_dir: str, instant=DEFAULT_INSTANT) -> DataFrame:
    """The state of every recipe at an instant (UTC)."""
    return ch.current_recipes(changes(spark, data_dir), until=instant)


def recipe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every recipe with its validity interval."""
    return ch.recipe_versions(changes(spark, data_dir))


def recipe_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new value of every field that an update changed."""
    return ch.change_diff(changes(spark, data_dir))


def host_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a site's daily number of changes rose or fell for good."""
    return drift.host_count_breaks(changes(spark, data_dir))


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and recipes per landing day and change type."""
    return ch.changes_per_day(changes(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str, allowed_lag_seconds: int = 86_400) -> DataFrame:
    """Events that landed more than a day after they happened."""
    return ch.late_changes(changes(spark, data_dir), allowed_lag_seconds)


def hot_recipes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most frequently changed recipes."""
    return ch.hot_recipes(changes(spark, data_dir), n)


def edit_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Editing sessions separated by quiet gaps."""
    return ch.edit_sessions(changes(spark, data_dir), gap_seconds)


def change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive changes per recipe."""
    return ch.change_gaps(changes(spark, data_dir))


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes that no create and no dump row accounts for."""
    return ch.orphan_changes(changes(spark, data_dir), dump(spark, data_dir))


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often updates set and clear each field."""
    return ch.field_change_frequency(changes(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered messages per landing day."""
    return ch.redelivery_report(changes(spark, data_dir))


def site_freshness(spark: SparkSession, data_dir: str, recent_days: int = 30) -> DataFrame:
    """Per registered site: latest publication, latest snapshot, and recent change activity."""
    from mise.operators.monitoring import site_freshness as freshness
    from mise.plans.tables import registry

    return freshness(dump(spark, data_dir), history(spark, data_dir), changes(spark, data_dir), registry(spark, data_dir), recent_days)


def all_known_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every url of the dump, the snapshots and the change stream."""
    return duplicates.all_known_urls(dump(spark, data_dir), history(spark, data_dir), changes(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters.



_EV = f"({_sql.dedup_changes()})"
_US = "epoch_us"

CHANGES_PER_DAY_SQL = f"""
SELECT arrival_date, change_type, count(*) AS events, count(DISTINCT url) AS recipes FROM {_EV} GROUP BY 1, 2
"""

LATE_CHANGES_SQL = f"""
SELECT event_id, url, changed_at, arrived_at, ((epoch_us(arrived_at) - epoch_us(changed_at)) // 1000000)::BIGINT AS delay_seconds
FROM {_EV} WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 86400000000
"""

HOT_RECIPES_SQL = f"""
SELECT (row_number() OVER (ORDER BY events DESC, url))::INTEGER AS rank, url, events, last_changed_at FROM (
  SELECT url, count(*) AS events, max(changed_at) AS last_changed_at FROM {_EV} GROUP BY url
) ORDER BY events DESC, url LIMIT 20
"""

REDELIVERY_REPORT_SQL = """
SELECT arrival_date, count(*) AS rows, count(*) FILTER (WHERE rn > 1) AS redelivered
FROM (SELECT arrival_date, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS rn FROM recipe_changes)
GROUP BY 1
"""

FIELD_CHANGE_FREQUENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(payload.{f}) AS updates, count(*) FILTER (WHERE payload.{f} = '') AS cleared
        FROM {_EV} WHERE change_type = 'update' HAVING count(payload.{f}) > 0"""
    for f in ["cookTime", "datePublished", "description", "image", "ingredients", "name", "prepTime", "recipeYield"]
)

ORPHAN_CHANGES_SQL = f"""
SELECT url, count(*) FILTER (WHERE change_type IN ('update', 'delete')) AS events,
       min(changed_at) FILTER (WHERE change_type IN ('update', 'delete')) AS first_changed_at
FROM {_EV} GROUP BY url
HAVING count(*) FILTER (WHERE change_type IN ('update', 'delete')) > 0
   AND count(*) FILTER (WHERE change_type = 'create') = 0
   AND url NOT IN (SELECT url FROM recipe_dump WHERE url IS NOT NULL)
"""

CHANGE_GAPS_SQL = f"""
SELECT url, count(*) AS gaps, avg(g) AS mean_gap_s, min(g) AS min_gap_s, max(g) AS max_gap_s FROM (
  SELECT url, (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER (PARTITION BY url ORDER BY changed_at, event_id))) / 1e6 AS g
  FROM {_EV}
) WHERE g IS NOT NULL GROUP BY url
"""

EDIT_SESSIONS_SQL = f"""
SELECT url, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS events FROM (
  SELECT url, changed_at, sum(starts) OVER (PARTITION BY url ORDER BY changed_at, event_id ROWS UNBOUNDED PRECEDING) AS s
  FROM (
    SELECT url, changed_at, event_id,
      CASE WHEN lag(changed_at) OVER w IS NULL OR epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) > 1800000000
           THEN 1 ELSE 0 END AS starts
    FROM {_EV} WINDOW w AS (PARTITION BY url ORDER BY changed_at, event_id)
  )
) GROUP BY url, s
"""

_FIELDS = "cookTime, datePublished, description, image, ingredients, name, prepTime, recipeYield"


def _final_state(where: str = "") -> str:
    return f"""
    WITH st AS ({_sql.state_after_each_event(where)})
    SELECT url, {_FIELDS}, changed_at AS last_changed_at FROM st
    QUALIFY rn = max(rn) OVER (PARTITION BY url) AND present
    """


RECIPES_AS_OF_SQL = _final_state("WHERE changed_at <= TIMESTAMPTZ '2019-07-01 00:00:00+00'")

RECIPE_VERSIONS_SQL = f"""
WITH st AS ({_sql.state_after_each_event()})
SELECT url, rn::INTEGER AS version, event_id, present, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY url ORDER BY rn) AS valid_to, cookTime, prepTime, name, recipeYield
FROM st
"""

ALL_KNOWN_URLS_SQL = """
SELECT url, bool_or(s = 0) AS in_dump, bool_or(s = 1) AS in_snapshots, bool_or(s = 2) AS in_changes FROM (
  SELECT url, 0 AS s FROM recipe_dump UNION ALL SELECT url, 1 FROM recipe_snapshots UNION ALL SELECT url, 2 FROM recipe_changes
) WHERE url IS NOT NULL GROUP BY url
"""

SITE_FRESHNESS_SQL = f"""
WITH pub AS (SELECT {_sql.host('url')} AS host, max({_sql.publish_date('datePublished')}) AS last_published FROM recipe_dump GROUP BY 1),
seen AS (SELECT {_sql.host('url')} AS host, max(execution_date) AS last_snapshot FROM recipe_snapshots GROUP BY 1),
latest AS (SELECT DISTINCT {_sql.host('url')} AS host, url FROM recipe_snapshots
           WHERE execution_date = (SELECT max(execution_date) FROM recipe_snapshots)),
ev AS ({_sql.dedup_changes()}),
recent AS (SELECT DISTINCT url FROM ev WHERE changed_at >= (SELECT max(changed_at) FROM ev) - INTERVAL 30 DAYS),
per AS (SELECT host, count(*) AS n, count(r.url) AS c FROM latest LEFT JOIN recent r USING (url) GROUP BY host)
SELECT s.host, pub.last_published, seen.last_snapshot, coalesce(per.n, 0)::BIGINT AS snapshot_recipes,
       coalesce(per.c, 0)::BIGINT AS recently_changed,
       CASE WHEN per.n > 0 THEN per.c / per.n END::DOUBLE AS changed_share
FROM site_registry s LEFT JOIN pub USING (host) LEFT JOIN seen USING (host) LEFT JOIN per USING (host)
"""
