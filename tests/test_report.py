"""The difficulty report, its job (one CSV per date) and its keyword rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from mise.functions import InvalidKeywordsError
from mise.plans.reports import difficulty_report_job, report_requests_job
from mise.session import fresh_folder
from mise.sources.lake import SnapshotExistsError, write_snapshot

SCHEMA = "cookTime bigint, ingredients string, url string"


def rows(spark, times, ingredients="beef"):
    return spark.createDataFrame([(c, ingredients, f"http://ranch.example/{i}") for i, c in enumerate(times)], SCHEMA)


def times(spark, pairs, ingredients="beef"):
    return spark.createDataFrame(
        [(c, p, ingredients, f"http://ranch.example/{i}") for i, (c, p) in enumerate(pairs)],
        "cookTime bigint, prepTime bigint, ingredients string, url string",
    )


def as_dict(df):
    return {r["difficulty"]: r["avg_total_cooking_time"] for r in df.collect()}


def test_requests_keep_each_others_reports(spark, tmp_path):
    days = [dt.date(2019, 11, 4), dt.date(2019, 11, 11)]
    history = times(spark, [(10, 0), (50, 0)]).crossJoin(spark.createDataFrame([(d,) for d in days], "execution_date date"))
    ask = lambda rows: spark.createDataFrame(rows, "request_id long, keywords string, execution_date date")
    root = tmp_path / "reports"
    report_requests_job(spark, ask([(1, "beef", days[0]), (2, "nothing", days[0]), (3, "a b", days[0])]), history, str(root))
    answers = report_requests_job(spark, ask([(4, "beef,", days[1]), (5, "Beef", days[1])]), history, str(root))
    assert {(r.request_id, r.difficulty, r.recipes) for r in answers.collect()} == {(i, level, 1) for i in (4, 5) for level in ("easy", "medium")}
    folders = {str(p.relative_to(root)) for p in root.glob("*/*")}
    assert folders == {f"execution_date={days[0]}/request_id={i}" for i in (1, 2)} | {f"execution_date={days[1]}/request_id={i}" for i in (4, 5)}
    assert all(len(list((root / f).glob("*.csv"))) == 1 for f in folders)


def test_report_job_writes_one_csv_even_when_empty(spark):
    root = fresh_folder(spark, "report-test")
    lake, out = f"{root}/lake", f"{root}/reports"
    day = dt.date(2019, 11, 11)
    write_snapshot(times(spark, [(None, None), (None, None)]), lake, day)
    report = difficulty_report_job(spark, lake, day, "beef", out)
    assert report.count() == 0
    folder = f"{out}/execution_date=2019-11-11"
    csvs = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(csvs) == 1
    with open(os.path.join(folder, csvs[0])) as fh:
        assert fh.readline().strip() == "difficulty,avg_total_cooking_time"
    with pytest.raises(SnapshotExistsError):
        difficulty_report_job(spark, lake, day, "beef", out)
    again = difficulty_report_job(spark, lake, day, "beef", out, overwrite=True)
    assert again.count() == 0


def test_keywords_checked_before_reading(spark):
    with pytest.raises(InvalidKeywordsError):
        difficulty_report_job(spark, "/nonexistent/lake", dt.date(2019, 11, 11), "beef carrot", "/nonexistent/out")
