"""Small tables built by the tests. Every title, text and URL is invented for the tests."""

from __future__ import annotations

from mise.schemas import RAW_SCHEMA

REGISTRY_SCHEMA = "host string, rules string, name_marker string, registered_on date"


def registry(spark):
    import datetime as dt

    return spark.createDataFrame(
        [
            ("ranch.example", "zero_fill", None, dt.date(2012, 3, 1)),
            ("pantry.example", "keep_unknown", "Pantry Notes:", dt.date(2012, 3, 1)),
            ("hearth.example", "zero_fill", None, dt.date(2019, 11, 20)),
        ],
        REGISTRY_SCHEMA,
    )


def raw_row(url, cook="PT10M", prep="PT5M", name="Dish", description="A dish", image="", ingredients="1 beef", date="2013-04-01", yld="4"):
    return (cook, date, description, image, ingredients, name, prep, yld, url)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
