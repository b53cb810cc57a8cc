"""Change-stream operators against a plain one-event-at-a-time simulation, on events built here
(a hot url with events spread over many time chunks, redeliveries, updates before creates)."""

from __future__ import annotations

import datetime as dt
import random

from mise.operators import changes as ch
from mise.plans.state import merge_changes
from mise.schemas import CHANGES_SCHEMA, PAYLOAD_FIELDS
from mise.session import fresh_folder

T0 = dt.datetime(2019, 3, 1, 8, 0, 0)


def make_events(seed=5, n=400):
    """Made-up change messages for the tests."""
    rnd = random.Random(seed)
    urls = ["http://ranch.example/hot"] * 6 + [f"http://ranch.example/r{i}" for i in range(12)]
    out = []
    for eid in range(1, n + 1):
        url = rnd.choice(urls)
        kind = rnd.choices(["create", "update", "delete"], [2, 6, 1])[0]
        changed = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5), microseconds=rnd.randint(0, 999999))
        arrived = changed + dt.timedelta(minutes=rnd.randint(0, 3000))
        if kind == "create":
            payload = {f: rnd.choice([None, "", f"{f}-{eid}"]) for f in PAYLOAD_FIELDS}
        elif kind == "update":
            payload = {f: rnd.choice([None, None, None, "", f"{f}-{eid}"]) for f in PAYLOAD_FIELDS}
        else:
            payload = None
        row = (eid, url, kind, changed, arrived, arrived.date(), payload)
        out.append(row)
        if rnd.random() < 0.1:
            later = arrived + dt.timedelta(hours=rnd.randint(1, 48))
            out.append((eid, url, kind, changed, later, later.date(), payload))
    return out


def simulate(rows, until=None):
    """Apply events one by one, per url, in (changed_at, event_id) order."""
    first = {}
    for r in sorted(rows, key=lambda r: r[4]):
        first.setdefault(r[0], r)
    events = sorted(first.values(), key=lambda r: (r[1], r[3], r[0]))
    if until is not None:
        events = [e for e in events if e[3] <= until]
    states, versions = {}, []
    for eid, url, kind, changed, *_rest, payload in events:
        s = states.setdefault(url, {"present": False, "fields": {f: None for f in PAYLOAD_FIELDS}, "n": 0})
        if kind == "create":
            s["fields"] = {f: payload[f] for f in PAYLOAD_FIELDS}
            s["present"] = True
        elif kind == "update":
            for f in PAYLOAD_FIELDS:
                if payload[f] is not None:
                    s["fields"][f] = payload[f]
            s["present"] = True
        else:
            s["fields"] = {f: None for f in PAYLOAD_FIELDS}
            s["present"] = False
        s["n"] += 1
        s["last"] = changed
        versions.append((url, s["n"], eid, s["present"], changed, dict(s["fields"])))
    return states, versions, events


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGES_SCHEMA)


def test_current_state_matches_simulation(spark):
    rows = make_events()
    states, _, _ = simulate(rows)
    got = {r["url"]: r for r in ch.current_recipes(frame(spark, rows)).collect()}
    want = {u: s for u, s in states.items() if s["present"]}
    assert set(got) == set(want)
    for u, s in want.items():
        assert {f: got[u][f] for f in PAYLOAD_FIELDS} == s["fields"]
        assert got[u]["last_changed_at"] == s["last"]


def test_as_of_matches_simulation(spark):
    rows = make_events(seed=9)
    until = T0 + dt.timedelta(days=2)
    states, _, _ = simulate(rows, until)
    got = {r["url"]: r for r in ch.current_recipes(frame(spark, rows), until=until).collect()}
    assert set(got) == {u for u, s in states.items() if s["present"]}


def test_versions_cross_time_chunks(spark):
    rows = make_events(seed=11)
    _, versions, _ = simulate(rows)
    got = ch.recipe_versions(frame(spark, rows), chunk="hour").collect()
    got = {(r["url"], r["version"]): r for r in got}
    assert len(got) == len(versions)
    by_url = {}
    for v in versions:
        by_url.setdefault(v[0], []).append(v)
    for url, vs in by_url.items():
        for i, (u, n, eid, present, changed, fields) in enumerate(vs):
            r = got[(u, n)]
            assert r["event_id"] == eid and r["present"] == present and r["valid_from"] == changed
            assert r["valid_to"] == (vs[i + 1][4] if i + 1 < len(vs) else None)
            for f in ["cookTime", "prepTime", "name", "recipeYield"]:
                assert r[f] == fields[f], (u, n, f)


def test_gaps_and_sessions_cross_time_chunks(spark):
    rows = make_events(seed=13)
    _, _, events = simulate(rows)
    per_url = {}
    for e in events:
        per_url.setdefault(e[1], []).append(e[3])
    gaps = {r["url"]: r for r in ch.change_gaps(frame(spark, rows), chunk="hour").collect()}
    sessions = ch.edit_sessions(frame(spark, rows), gap_seconds=1800, chunk="hour").collect()
    want_sessions = []
    for url, ts in per_url.items():
        diffs = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        if diffs:
            assert gaps[url]["gaps"] == len(diffs)
            assert abs(gaps[url]["max_gap_s"] - max(diffs)) < 1e-6
            assert abs(gaps[url]["min_gap_s"] - min(diffs)) < 1e-6
        start = ts[0]
        count = 1
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 1800:
                want_sessions.append((url, start, a, count))
                start, count = b, 1
            else:
                count += 1
        want_sessions.append((url, start, ts[-1], count))
    got_sessions = sorted((r["url"], r["session_start"], r["session_end"], r["events"]) for r in sessions)
    assert got_sessions == sorted(want_sessions)


def test_state_merge_is_idempotent(spark):
    rows = make_events(seed=17)
    root = f"{fresh_folder(spark, 'state')}/state"
    half = [r for r in rows if r[0] <= 200]
    merge_changes(spark, frame(spark, half), root)
    once = sorted(map(tuple, merge_changes(spark, frame(spark, rows), root).collect()), key=repr)
    twice = sorted(map(tuple, merge_changes(spark, frame(spark, rows), root).collect()), key=repr)
    direct = sorted(map(tuple, ch.current_recipes(frame(spark, rows)).collect()), key=repr)
    assert once == twice == direct


def test_redeliveries_and_orphans(spark):
    rows = make_events(seed=19)
    report = {r["arrival_date"]: r for r in ch.redelivery_report(frame(spark, rows)).collect()}
    assert sum(r["rows"] for r in report.values()) == len(rows)
    assert sum(r["redelivered"] for r in report.values()) == len(rows) - len({r[0] for r in rows})
