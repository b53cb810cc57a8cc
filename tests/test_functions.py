"""Column expressions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mise.functions import (
    InvalidKeywordsError,
    difficulty_of,
    first_line,
    host_of,
    is_whole_number,
    minutes_keep_unknown,
    minutes_zero_fill,
    parse_keywords,
    publish_date,
    title_from_url,
    title_key,
    word_tokens,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_hosts(spark):
    urls = [
        "http://user@www.ranch.example:80/a",
        "https://www.pantry.example/archives/1.html",
        "ranch.example/cooking/1/",
        "HTTPS://RANCH.example/x",
        "http://blog.ranch.example/x?y=1",
        "ftp://x",
        "",
        None,
        "https://pantry.example#frag/x",
    ]
    assert one_column(spark, urls, host_of) == [
        "ranch.example",
        "pantry.example",
        "ranch.example",
        "HTTPS",
        "blog.ranch.example",
        "ftp",
        "",
        None,
        "pantry.example#frag",
    ]


def test_minutes(spark):
    """An hour run counts 60 each, a minute run 1, wherever they stand; other units and cases count 0."""
    cases = {"PT": 0, "PT4M": 4, "PT3H": 180, "PT3H4M": 184, "PT4M3H": 184, "7H and 8H": 420, "PT2.5H": 300, "PT9S": 0, "pt4m": 0, "x": 0, " PT4M ": 4, "P2DT1H": 60}
    assert one_column(spark, list(cases), minutes_zero_fill) == list(cases.values())
    assert one_column(spark, list(cases), minutes_keep_unknown) == list(cases.values())
    assert one_column(spark, ["", None], minutes_zero_fill) == [0, 0]
    assert one_column(spark, ["", None], minutes_keep_unknown) == [None, None]


def test_publish_dates(spark):
    values = ["2012-02-30", "2012-2-3", " 2013-04-01 ", "2013-04-01T10:00", "2013-04-01 noon", "n/a", "", "03/04/2012", "2013-04-01x", None]
    assert one_column(spark, values, publish_date) == [
        None,
        dt.date(2012, 2, 3),
        dt.date(2013, 4, 1),
        dt.date(2013, 4, 1),
        dt.date(2013, 4, 1),
        None,
        None,
        None,
        None,
        None,
    ]


def test_titles_from_urls(spark):
    values = [
        "http://a.example/leek-and-pea-soup.html",
        "http://a.example/rye-bread/",
        "http://a.example/img/bean_stew1.jpg",
        "http://a.example/12.html",
        "http://a.example/img/.jpg",
        "http://a.example/7-bean-soup.html",
        "http://a.example/soup.1",
        "no-slash",
        None,
    ]
    assert one_column(spark, values, title_from_url) == [
        "Leek And Pea Soup",
        "Rye Bread",
        "Bean Stew",
        None,
        None,
        " Bean Soup",
        "Soup",
        None,
        None,
    ]


def test_first_lines(spark):
    assert one_column(spark, ["4", "Serves 4\nChill\nMore", "", "\nlead", None], first_line) == ["4", "Serves 4", None, "", None]


def test_whole_numbers(spark):
    values = ["4", " 4 ", "+4", "-4", "4.5", "", "Serves 4", "4-6", "99999999999", None]
    assert one_column(spark, values, is_whole_number) == [True, True, True, True, False, False, False, False, False, False]


def test_title_keys(spark):
    assert one_column(spark, ["  Smoky  Beef\tStew ", "", "   ", None, "ABC"], title_key) == ["smoky beef stew", None, None, None, "abc"]


def test_word_tokens(spark):
    got = one_column(spark, ["1 cup Jalapeño, diced\n2 of the Onions", "", None], word_tokens)
    assert got == [["cup", "jalapeo", "diced", "onions"], [], None]


def test_keyword_lists():
    assert parse_keywords("beef") == ["beef"]
    assert parse_keywords("Beef") == ["beef"]
    assert parse_keywords("beef,") == ["beef"]
    assert parse_keywords("beef,carrot|Pork") == ["beef", "carrot", "pork"]
    for bad in ["beef#carrot", "beef carrot", "", "|beef", "beef,,carrot"]:
        with pytest.raises(InvalidKeywordsError):
            parse_keywords(bad)


def test_difficulty_bounds(spark):
    assert one_column(spark, [0, 29, 30, 59, 60, None], difficulty_of, "int") == ["easy", "easy", "medium", "medium", "hard", None]
