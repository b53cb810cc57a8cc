"""Curated rows of registered hosts equal the DuckDB statement of the site rules."""

from __future__ import annotations

import os

import pytest

from mise.operators.curate import curate_registered
from mise.plans import reference_sql
from mise.plans.tables import dump, registry
from tests.compare import assert_same_rows
from tests.conftest import data_root, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_rows_match_reference(spark, folder):
    data = os.path.join(data_root(), folder)
    cols, rows = duckdb_rows(data, reference_sql.curated_dump())
    assert_same_rows(curate_registered(dump(spark, data), registry(spark, data)), cols, rows)
