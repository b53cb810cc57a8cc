"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from mise.plans import change_queries, dump_queries, history_queries, job_queries
from tests.compare import assert_same_rows
from tests.conftest import duckdb_rows

CASES = [
    (dump_queries.rows_per_host, dump_queries.ROWS_PER_HOST_SQL),
    (dump_queries.host_audit, dump_queries.HOST_AUDIT_SQL),
    (dump_queries.active_sites, dump_queries.ACTIVE_SITES_SQL),
    (dump_queries.cast_failures, dump_queries.CAST_FAILURES_SQL),
    (dump_queries.publish_date_range, dump_queries.PUBLISH_DATE_RANGE_SQL),
    (dump_queries.url_format_violations, dump_queries.URL_FORMAT_VIOLATIONS_SQL),
    (dump_queries.distinct_yields, dump_queries.DISTINCT_YIELDS_SQL),
    (dump_queries.duration_conformance, dump_queries.DURATION_CONFORMANCE_SQL),
    (dump_queries.duration_conformance_by_host, dump_queries.DURATION_CONFORMANCE_BY_HOST_SQL),
    (dump_queries.duration_values_by_conformance, dump_queries.DURATION_VALUES_BY_CONFORMANCE_SQL),
    (dump_queries.duration_value_frequencies, dump_queries.DURATION_VALUE_FREQUENCIES_SQL),
    (dump_queries.blank_names, dump_queries.BLANK_NAMES_SQL),
    (dump_queries.uncastable_yields, dump_queries.UNCASTABLE_YIELDS_SQL),
    (dump_queries.keyword_count, dump_queries.KEYWORD_COUNT_SQL),
    (dump_queries.recipes_per_year, dump_queries.RECIPES_PER_YEAR_SQL),
    (dump_queries.mention_only_recipes, dump_queries.MENTION_ONLY_RECIPES_SQL),
    (dump_queries.ingredient_lines, dump_queries.INGREDIENT_LINES_SQL),
    (dump_queries.top_ingredient_lines, dump_queries.TOP_INGREDIENT_LINES_SQL),
    (dump_queries.dedupe_dump, dump_queries.DEDUPE_DUMP_SQL),
    (dump_queries.duplicate_urls, dump_queries.DUPLICATE_URLS_SQL),
    (dump_queries.image_reuse, dump_queries.IMAGE_REUSE_SQL),
    (dump_queries.title_duplicates, dump_queries.TITLE_DUPLICATES_SQL),
    (dump_queries.backfill_names, dump_queries.BACKFILL_NAMES_SQL),
    (dump_queries.quarantine_bad_rows, dump_queries.QUARANTINE_BAD_ROWS_SQL),
]


def _extra_cases():
    found = []
    for mod in (history_queries, change_queries, job_queries):
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    found.append((fn, getattr(mod, name)))
    return found


ALL = CASES + _extra_cases()


@pytest.mark.parametrize("query,sql", ALL, ids=[q.__name__ for q, _ in ALL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    df = query(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, sql)
    assert sorted(cols) == sorted(df.columns)
    assert_same_rows(df, cols, rows)
