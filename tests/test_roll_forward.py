"""Rolling a stored snapshot forward with the changes that landed since (rows made up here)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mise.operators.monitoring import snapshot_stream_audit
from mise.plans.state import apply_changes_to_snapshot, difficulty_from_changes, extend_difficulty_history
from mise.schemas import CHANGES_SCHEMA, PAYLOAD_FIELDS, RECIPE_FIELDS
from tests.rows import registry

BASE, NEW = dt.date(2019, 11, 11), dt.date(2019, 11, 18)
HISTORY = (
    "execution_date date, cookTime bigint, datePublished date, description string, image string, "
    "ingredients string, name string, prepTime bigint, recipeYield string, url string"
)
R1, R2, R3, R4 = (f"http://ranch.example/cooking/{i}/dish-{i}/" for i in range(1, 5))
P2 = "https://www.pantry.example/archives/leek-soup.html"
P5 = "https://pantry.example/archives/oat-bread.html"
R6 = "http://ranch.example/cooking/6/rye-cake/"
X7 = "http://crumbs.example/x"


def payload(**fields):
    return {f: fields.get(f) for f in PAYLOAD_FIELDS}


def event(eid, url, kind, day, hour, body=None, arrive_day=None):
    changed = dt.datetime(2019, 11, day, hour)
    arrived = dt.datetime(2019, 11, arrive_day or day, hour, 30)
    return (eid, url, kind, changed, arrived, arrived.date(), body)


def test_roll_forward(spark):
    d = dt.date(2010, 1, 1)
    history = spark.createDataFrame(
        [
            (BASE, 10, d, "desc", "img", "1 beef", "A", 5, "4", R1),
            (BASE, None, d, "Pantry Notes: Leek Soup, again", "img", "leeks", "B", 20, "2", P2),
            (BASE, 1, d, "desc", "img", "x", "C", 1, "1", R3),
            (BASE, 1, d, "desc", "img", "x", "D", 1, "1", R4),
            (dt.date(2019, 11, 4), 99, d, "old", "img", "x", "old", 99, "1", R1),
        ],
        HISTORY,
    )
    changes = spark.createDataFrame(
        [
            event(1, R1, "update", 12, 8, payload(cookTime="PT1H")),
            event(2, P2, "update", 12, 9, payload(name="", recipeYield="Serves 2\nmore")),
            event(3, R4, "delete", 13, 9),
            event(4, P5, "create", 13, 10, payload(cookTime="", prepTime="PT30M", name="", datePublished="2019-01-02")),
            event(5, R6, "update", 14, 10, payload(cookTime="PT2H")),
            event(6, R3, "update", 17, 10, payload(name="late"), arrive_day=19),
            event(7, X7, "create", 14, 11, payload(name="x")),
            event(1, R1, "update", 12, 8, payload(cookTime="PT1H"), arrive_day=15),
        ],
        CHANGES_SCHEMA,
    )
    out = {r["url"]: r for r in apply_changes_to_snapshot(spark, history, changes, registry(spark), BASE, NEW).collect()}
    assert set(out) == {R1, P2, R3, P5, R6}
    assert (out[R1]["cookTime"], out[R1]["prepTime"], out[R1]["name"]) == (60, 5, "A")
    assert (out[P2]["name"], out[P2]["recipeYield"], out[P2]["prepTime"]) == ("Leek Soup", "Serves 2", 20)
    assert out[R3]["name"] == "C"
    assert (out[P5]["cookTime"], out[P5]["prepTime"], out[P5]["name"], out[P5]["datePublished"]) == (
        None,
        30,
        "Oat Bread",
        dt.date(2019, 1, 2),
    )
    assert (out[R6]["cookTime"], out[R6]["prepTime"], out[R6]["name"]) == (120, 0, None)


def test_older_changes_that_land_late_set_nothing(spark):
    """An update lands again in the window, and an older one lands for the first time; a newer name has
    long been in the snapshot. A field that only the late one sets is taken over."""
    history = spark.createDataFrame([(BASE, 10, None, "d", "img", "1 beef", "Newer", 5, "4", R1)], HISTORY)
    changes = spark.createDataFrame(
        [
            event(1, R1, "update", 2, 8, payload(name="Old")),
            event(2, R1, "update", 5, 8, payload(name="Newer")),
            event(1, R1, "update", 2, 8, payload(name="Old"), arrive_day=13),
            event(3, R1, "update", 3, 8, payload(name="Late", cookTime="PT1H"), arrive_day=14),
        ],
        CHANGES_SCHEMA,
    )
    (row,) = apply_changes_to_snapshot(spark, history, changes, registry(spark), BASE, NEW).collect()
    assert (row["name"], row["cookTime"], row["prepTime"]) == ("Newer", 60, 5)


def test_daily_levels_know_what_had_landed(spark, tmp_path):
    day = lambda d: dt.date(2019, 11, d)
    events = [
        event(1, R1, "create", 1, 1, payload(cookTime="PT20M")),
        event(2, R2, "create", 1, 2, payload(cookTime="PT40M")),
        event(3, R1, "update", 2, 1, payload(cookTime="PT2H"), arrive_day=4),
        event(1, R1, "create", 1, 1, payload(cookTime="PT20M"), arrive_day=5),
        event(4, R2, "delete", 3, 1),
        event(5, X7, "create", 1, 1, payload(cookTime="PT1H")),
    ]
    want = {(day(1), "easy", 1, 20.0), (day(2), "easy", 1, 20.0), (day(3), "easy", 1, 20.0), (day(1), "medium", 1, 40.0), (day(2), "medium", 1, 40.0)}
    want |= {(day(4), "hard", 1, 120.0), (day(5), "hard", 1, 120.0)}
    root = str(tmp_path / "levels")
    first = spark.createDataFrame([e for e in events if e[5] < day(4)], CHANGES_SCHEMA)
    assert {tuple(r) for r in extend_difficulty_history(spark, first, registry(spark), root).collect()} == {w for w in want if w[0] < day(4)}
    whole = spark.createDataFrame(events, CHANGES_SCHEMA)
    assert sorted(map(tuple, extend_difficulty_history(spark, whole, registry(spark), root).collect())) == sorted(want)


def test_snapshot_against_stream(spark):
    columns = "cookTime bigint, name string, url string"
    fill = lambda rows: spark.createDataFrame(rows, columns).select("*", *[F.lit(None).cast("string").alias(c) for c in RECIPE_FIELDS if c not in ("cookTime", "name", "url")])
    stored = fill([(1, "a", "same"), (1, "a", "same"), (2, "b", "twice"), (1, "c", "twice"), (1, None, "old"), (5, "x", "differs")])
    streamed = fill([(1, "a", "same"), (1, "b", "twice"), (1, None, "new"), (6, None, "differs")])
    found = {r.url: (r.status, r.differing_columns) for r in snapshot_stream_audit(stored, streamed).collect()}
    assert found == {"same": ("same", []), "twice": ("same", []), "old": ("only_snapshot", []), "new": ("only_stream", []), "differs": ("differs", ["cookTime", "name"])}


def test_difficulty_from_changes(spark):
    changes = spark.createDataFrame(
        [
            event(1, R1, "create", 1, 1, payload(cookTime="PT20M", prepTime="")),
            event(2, P2, "create", 1, 1, payload(cookTime="", prepTime="")),
            event(3, P5, "create", 1, 1, payload(cookTime="PT1H", prepTime=None)),
            event(4, R4, "create", 1, 1, payload(cookTime="PT1H")),
            event(5, R4, "delete", 2, 1),
            event(6, X7, "create", 1, 1, payload(cookTime="PT1H")),
        ],
        CHANGES_SCHEMA,
    )
    got = {r["url"]: (r["total_cook_time"], r["difficulty"]) for r in difficulty_from_changes(changes, registry(spark)).collect()}
    assert got == {R1: (20, "easy"), P5: (60, "hard")}
