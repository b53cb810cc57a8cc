"""Following tables over time, each compared with a plain version on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from mise.operators.changes import change_diff
from mise.operators.drift import cheapest_cuts, host_count_breaks, snapshot_drift, value_histograms
from mise.plans.check_state import add_created_recipes
from mise.schemas import PAYLOAD_FIELDS
from mise.session import fresh_folder
from tests.test_quality import CHECKS, check

FIELDS = ", ".join(f"{f}: string" for f in PAYLOAD_FIELDS)
EVENTS = f"event_id long, url string, change_type string, changed_at timestamp, arrived_at timestamp, arrival_date date, payload struct<{FIELDS}>"
START = dt.datetime(2019, 3, 1)


def made_up_events(rng, n, urls=6, days=8):
    """Change messages in random order, some landing again later."""
    rows = []
    for i in range(n):
        kind = rng.choice(["create", "update", "update", "delete"])
        changed = START + dt.timedelta(minutes=rng.randint(0, days * 1440 - 1))
        value = lambda: rng.choice(["", "4", "Stew", "PT5M", "2019-01-05", "n/a"])
        payload = None
        if kind != "delete":
            payload = tuple(value() if kind == "create" or rng.random() < 0.4 else None for _ in PAYLOAD_FIELDS)
        for late in [0] + [rng.randint(1, 4000)] * (rng.random() < 0.2):
            arrived = changed + dt.timedelta(minutes=late)
            rows.append((i, f"http://site{i % 2}.example/{rng.randint(1, urls) if not late else rows[-1][1][-1]}", kind, changed, arrived, arrived.date(), payload))
    rng.shuffle(rows)
    return rows


def landed_once(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[4]):
        first.setdefault(r[0], r)
    return list(first.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_change_diff_replays_every_recipe(spark, seed):
    rows = made_up_events(random.Random(seed), 400)
    state, want = {}, []
    for event_id, url, kind, changed, _, _, payload in sorted(landed_once(rows), key=lambda r: (r[3], r[0])):
        for i, field in enumerate(PAYLOAD_FIELDS):
            new, old = payload[i] if payload else None, state.get((url, field))
            if kind != "update":
                state[url, field] = new
            elif new is not None:
                if new != old:
                    want.append((event_id, url, changed, field, old, new))
                state[url, field] = new
    got = change_diff(spark.createDataFrame(rows, EVENTS))
    assert got.columns == ["event_id", "url", "changed_at", "field", "old_value", "new_value"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_a_new_date_is_added_without_the_messages_of_earlier_ones(spark):
    payload = ("PT5M", "2019-01-05", "", "", "", "Stew", "", "4")
    event = lambda i, day, url: (i, url, "create", START, dt.datetime(2019, 3, day), dt.date(2019, 3, day), payload)
    checks = spark.createDataFrame([check(1, "unique", "url")], CHECKS)
    root = fresh_folder(spark, "state")
    add_created_recipes(spark, spark.createDataFrame([event(1, 2, "a"), event(2, 2, "b")], EVENTS), checks, "s", root)
    later = [event(3, 5, "a"), event(2, 5, "b")]  # a second page a, and the message on b once more
    got = add_created_recipes(spark, spark.createDataFrame(later, EVENTS), checks, "s", root)
    assert sorted((r.arrival_date.day, r.evaluated, r.unexpected) for r in got.collect()) == [(2, 2, 0), (5, 3, 2)]


SNAPSHOT = "execution_date date, cookTime bigint, datePublished date, description string, image string, ingredients string, name string, prepTime bigint, recipeYield string, url string"


def snapshots(spark, dates):
    """Dated rows from lists of (cookTime, name, url); the other columns are the same everywhere."""
    rows = [(dt.date(2019, 10, day), cook, dt.date(2010, 1, 1), "d", None, "", name, cook, "4", url) for day, listed in dates.items() for cook, name, url in listed]
    return spark.createDataFrame(rows, SNAPSHOT)


def test_drift_names_the_shifted_column(spark):
    host = "http://ranch.example/"
    table = snapshots(spark, {
        7: [(10, "abc", host), (20, "ab", host), (None, None, host), (40, "a", host)],
        14: [(10, "xyz", host), (20, "xy", host), (None, None, host), (40, "é", host)] * 3,
        21: [(20, "xyz", host), (50, "xy", host), (60, "a", host), (70, None, host)],
    })
    got = {(r.execution_date.day, r.column_name): (r["shift"], r.null_share, r.previous_null_share) for r in snapshot_drift(value_histograms(table)).collect()}
    assert len(got) == 18
    assert got[14, "cookTime"] == got[14, "name"] == (0, 0.25, 0.25)
    assert got[21, "cookTime"][1:] == (0, 0.25)
    shares = lambda values, x: sum(v <= x for v in values) / len(values)
    assert got[21, "cookTime"][0] == pytest.approx(max(abs(shares([10, 20, 40], x) - shares([20, 50, 60, 70], x)) for x in range(80)))
    assert got[21, "name"][0] == 0 and got[21, "image"] == (None, 1, 1) and got[21, "url"] == (0, 0, 0)


def plain_cuts(counts):
    n, best = len(counts), None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            cost = 2 * math.log(n) * k
            for a, b in zip(ends, ends[1:]):
                s = sum(counts[a:b])
                cost += s * math.log((b - a) / s) if s else 0
            if best is None or cost < best[0] - 1e-9:
                best = (cost, list(cuts))
    return best[1]


def test_breaks_are_the_cheapest_of_all_splits():
    rng = random.Random(4)
    for _ in range(60):
        levels = [rng.choice([0, 1, 4, 20]) for _ in range(3)]
        counts = [max(0, level + rng.randint(-1, 1)) for level in levels for _ in range(rng.randint(1, 4))]
        assert cheapest_cuts(np.array(counts)) == plain_cuts(counts), counts


def test_planted_breaks_are_found_and_steady_sites_give_none(spark):
    rng, rows = random.Random(5), []
    for day in range(60):
        for site, n in (("steady", 10), ("grown", 4 if day < 25 else 15), ("quiet", 6 if day < 40 else 0)):
            for _ in range(n + rng.randint(-1, 1) * (n > 0)):
                at = START + dt.timedelta(days=day)
                rows.append((len(rows), f"http://{site}.example/1", "delete", at, at, at.date(), None))
    rows += [(r[0], r[1], r[2], r[3], START + dt.timedelta(days=59), (START + dt.timedelta(days=59)).date(), None) for r in rows[:200]]
    got = {(r.host, r.break_date): (r.mean_before, r.mean_after) for r in host_count_breaks(spark.createDataFrame(rows, EVENTS)).collect()}
    day = lambda n: (START + dt.timedelta(days=n)).date()
    assert set(got) == {("grown.example", day(25)), ("quiet.example", day(40))}
    assert got["quiet.example", day(40)][1] == 0 and got["grown.example", day(25)][1] > 10
    assert host_count_breaks(spark.createDataFrame([], EVENTS)).count() == 0
