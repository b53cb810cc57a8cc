"""Edge cases on small rows built here: empty tables, NULL-only groups, ties and short inputs."""

from __future__ import annotations

import datetime as dt

from mise.operators import changes as ch
from mise.operators import duplicates, profile, text
from mise.schemas import CHANGES_SCHEMA, RAW_SCHEMA
from tests.rows import raw, raw_row


def test_profiles_of_an_empty_dump(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert [tuple(r) for r in profile.cast_failures(empty).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in profile.keyword_count(empty, "beef").collect()] == [(0, 0)]
    assert [tuple(r) for r in profile.publish_date_range(empty).collect()] == [("*", None, None, 0)]
    assert profile.duration_conformance(empty).count() == 0
    assert text.top_ingredient_lines(empty).count() == 0


def test_null_hosts_form_their_own_group(spark):
    df = raw(spark, [raw_row(None, date="2010-01-02"), raw_row(None, date="bad"), raw_row("http://ranch.example/a/")])
    got = {r["host"]: (r["first_date"], r["dated"]) for r in profile.publish_date_range(df).collect()}
    assert got[None] == (dt.date(2010, 1, 2), 1)
    assert got["*"] == (dt.date(2010, 1, 2), 2)
    per_year = {(r["host"], r["year"]): (r["rows"], r["urls"]) for r in profile.recipes_per_year(df).collect()}
    assert per_year[(None, 2010)] == (1, 0)


def test_top_lines_with_ties_and_few_lines(spark):
    df = raw(
        spark,
        [
            raw_row("u1", ingredients="B\n a \na"),
            raw_row("u2", ingredients="b\n\n c"),
            raw_row("u2", ingredients="b\n\n c"),
        ],
    )
    got = [tuple(r) for r in text.top_ingredient_lines(df, n=10).collect()]
    assert got == [(1, "b", 3), (2, "c", 2), (3, "a", 1)]


def test_title_keys_ignore_case_and_spacing(spark):
    df = raw(
        spark,
        [
            raw_row("http://ranch.example/1/", name="Smoky  Stew"),
            raw_row("https://pantry.example/2.html", name=" smoky stew "),
            raw_row("https://pantry.example/2.html", name="SMOKY STEW"),
            raw_row("http://ranch.example/3/", name="   "),
            raw_row("http://ranch.example/4/", name="   "),
            raw_row(None, name="smoky stew"),
        ],
    )
    got = [tuple(r) for r in duplicates.title_duplicates(df).collect()]
    assert got == [("smoky stew", 2, 2)]


def test_image_reuse_ignores_blank_images_and_null_urls(spark):
    df = raw(
        spark,
        [
            raw_row("a", image="i.jpg"),
            raw_row("b", image="i.jpg"),
            raw_row("b", image="i.jpg"),
            raw_row(None, image="i.jpg"),
            raw_row("a", image=""),
            raw_row("c", image=""),
        ],
    )
    assert [tuple(r) for r in duplicates.image_reuse(df).collect()] == [("i.jpg", 2, 3)]


def test_hot_recipes_break_ties_by_url(spark):
    t = dt.datetime(2019, 5, 1)
    rows = [
        (i, url, "update", t + dt.timedelta(hours=i), t + dt.timedelta(hours=i), (t + dt.timedelta(hours=i)).date(), None)
        for i, url in enumerate(["b", "a", "b", "a", "c"])
    ]
    got = [(r["rank"], r["url"], r["events"]) for r in ch.hot_recipes(spark.createDataFrame(rows, CHANGES_SCHEMA), n=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_describe_counts_and_numbers(spark):
    df = spark.createDataFrame([(1, " 4 "), (3, "x"), (None, "4.5"), (None, None)], "cookTime bigint, recipeYield string")
    got = {r["column_name"]: r for r in profile.describe(df).collect()}
    assert (got["cookTime"]["count"], got["cookTime"]["mean"], got["cookTime"]["min"], got["cookTime"]["max"]) == (2, 2.0, 1.0, 3.0)
    assert (got["recipeYield"]["count"], got["recipeYield"]["mean"], got["recipeYield"]["distinct_values"]) == (3, 4.25, 3)
    assert got["recipeYield"]["min"] is None


def test_url_columns_always_have_a_row(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert sorted(tuple(r) for r in profile.url_format_violations(empty).collect()) == [("image", 0, 0, 0), ("url", 0, 0, 0)]
