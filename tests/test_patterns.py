"""Patterns learned from made-up values."""

from __future__ import annotations

import random
import re

from mise.operators.patterns import FORMATTED, MAX_LENGTH, column_patterns, joined, learn_patterns

SCHEMA = ", ".join(f"{c} string" for c in FORMATTED)


def made_up_rows(rng, n):
    """Durations, dates and addresses of a made-up site, about one in fifty of them broken."""
    for _ in range(n):
        number, slug = rng.randint(1, 500), "-".join(rng.choices(["beef", "leek", "soup", "hot", "oat"], k=rng.randint(2, 4)))
        time = rng.choice([f"PT{number}M", f"PT{number}H", f"PT{number}H{number}M"])
        url = rng.choice([f"http://www.ranch.example/r/{number}/{slug}/", f"https://pantry.example/{slug}.html"])
        row = [time, None if number % 7 == 0 else time, f"20{rng.randint(10, 19)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"https://static.ranch.example/img/{slug}.jpg", url]
        yield tuple(rng.choice(["", "soon", "12 o'clock", "?"]) if rng.random() < 0.02 else v for v in row)


def test_patterns_match_new_values_and_no_other_columns(spark):
    rng = random.Random(1)
    learned = learn_patterns(spark.createDataFrame(list(made_up_rows(rng, 1500)), SCHEMA))
    later = list(made_up_rows(rng, 500))
    for c in FORMATTED:
        assert len(learned[c]) <= MAX_LENGTH
        for i, other in enumerate(FORMATTED):
            values = [r[i] for r in later if r[i]]
            share = sum(bool(re.fullmatch(learned[c], v)) for v in values) / len(values)
            alike = c == other or {c, other} == {"cookTime", "prepTime"}
            assert share >= 0.9 if alike else share <= 0.01, (c, other, learned[c])


def test_the_pattern_of_durations_accepts_the_well_formed_ones_only(spark):
    rows = [(time, *r[1:]) for r in made_up_rows(random.Random(2), 900) for time in [r[0]]]
    pattern = learn_patterns(spark.createDataFrame(rows, SCHEMA))["cookTime"]
    assert all(re.fullmatch(pattern, v) for v in ("PT5M", "PT120M", "PT2H", "PT1H30M"))
    assert not any(re.fullmatch(pattern, v) for v in ("PT5", "5M", "pt5m", "PT5M ", "PT1H30", "PTM", "PT1H30M5S", "12 o'clock"))


def test_counts_and_columns_without_values(spark):
    rows = [("PT5M", None, "x.y", "", "a+b")] * 3 + [("", None, "x.y", None, "a+b"), ("PT5M\n", None, "xzy", None, "a+b")]
    got = {r.column_name: r for r in column_patterns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[c]["values"] for c in FORMATTED] == [4, 0, 5, 0, 5]
    assert got["prepTime"].matched == got["image"].matched == 0 and got["url"].matched == 5
    assert re.fullmatch(got["url"].pattern, "a+b") and got["url"].pattern.count("+") == 1
    assert {r.matched for r in column_patterns(spark.createDataFrame([], SCHEMA)).collect()} == {0}


def test_joined_shapes_match_each_of_them_and_nothing_else():
    rng = random.Random(3)
    for _ in range(300):
        shapes = {tuple(rng.choices("abc", k=rng.randint(0, 4))) for _ in range(rng.randint(1, 6))}
        texts = {"".join(s) for s in shapes}
        pattern = joined(list(shapes))
        for _ in range(60):
            text = "".join(rng.choices("abc", k=rng.randint(0, 5)))
            assert bool(re.fullmatch(pattern, text)) == (text in texts), (pattern, text)
