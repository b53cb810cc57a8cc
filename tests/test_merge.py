"""Merged dumps: the newest dump decides for each page, and everything else stays."""

from __future__ import annotations

import logging
import os

import pytest

from mise.plans.merge import merge_dumps
from mise.session import fresh_folder
from mise.sources.lake import SnapshotExistsError
from tests.conftest import data_root
from tests.rows import raw, raw_row, registry

DAY = "2019-11-18"
RANCH = "http://ranch.example/"


def run(spark, dumps, out, **options):
    checks = spark.read.parquet(os.path.join(data_root(), "sf0.001", "quality_checks.parquet"))
    return merge_dumps(spark, dumps, registry(spark), DAY, f"{out}/lake", f"{out}/quarantine", checks, f"{out}/log", **options)


def test_the_newest_dump_decides(spark, caplog):
    old = raw(spark, [raw_row(f"{RANCH}1", name="old"), raw_row(f"{RANCH}2", name="only"), raw_row(f"{RANCH}2", name="only"), raw_row(None, name="lost"), raw_row("http://x.example/1")])
    new = raw(spark, [raw_row(f"{RANCH}1", name="new"), raw_row(f"{RANCH}1", name="newer"), raw_row(None, name="lost")])
    out = fresh_folder(spark, "merge-test")
    with caplog.at_level(logging.INFO):
        merged = run(spark, {"first": old, "second": new.select(*reversed(new.columns))}, out)
    assert sorted((r.dump, r.name, r.cookTime) for r in merged.collect()) == [("first", "only", 10), ("first", "only", 10), ("second", "new", 10), ("second", "newer", 10)]
    kept_out = spark.read.parquet(f"{out}/quarantine/execution_date={DAY}").collect()
    assert sorted((r.dump, r.url or "", r.url_domain or "") for r in kept_out) == [("first", "", ""), ("first", "http://x.example/1", "x.example"), ("second", "", "")]
    assert "ranch.example has 4 rows" in caplog.text and "pantry.example has no rows" in caplog.text
    assert {r.suite for r in spark.read.parquet(f"{out}/log").collect()} == {"recipes_raw", "recipes_curated"}
    assert len([f for f in os.listdir(f"{out}/lake/execution_date={DAY}".removeprefix("file:")) if f.endswith(".parquet")]) <= 20
    with pytest.raises(SnapshotExistsError):
        run(spark, {"first": old}, out)
    assert run(spark, {"first": old}, out, overwrite=True).count() == 3


def test_empty_dumps(spark):
    assert run(spark, {"first": raw(spark, []), "second": raw(spark, [])}, fresh_folder(spark, "merge-empty")).count() == 0
