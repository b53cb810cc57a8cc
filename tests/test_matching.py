"""Recipes are found again by their traits when all addresses changed."""

from __future__ import annotations

import datetime as dt
import os
import random

from mise.functions import minutes_of
from mise.operators.matching import matched_recipes, recipe_keys
from mise.plans import job_queries
from mise.plans.tables import dump, snapshot_of
from tests.conftest import data_root
from tests.rows import raw, raw_row

FOODS = ["beef", "rice", "leek", "cod", "oats", "plum", "kale", "corn"]
STYLES = ["Smoky", "Quick", "Rustic", "Zesty", "Summer", "Peppery"]


def made_up_recipes(count, seed):
    """Recipes invented for the test: (title, date, image, ingredients, cooking time)."""
    draw = random.Random(seed)
    for i in range(count):
        food = draw.choice(FOODS)
        day = dt.date(2010, 1, 1) + dt.timedelta(days=draw.randrange(1500))
        image = "http://a.example/none.jpg" if i % 5 == 0 else f"http://a.example/{i}.jpg"
        yield f"{draw.choice(STYLES)} {food} {draw.choice(['Stew', 'Bake', 'Salad'])}", day.isoformat(), image, f"2 {food}\n1 {draw.choice(FOODS)}", f"PT{5 * draw.randrange(1, 20)}M"


def rows(recipes, site, change):
    out = []
    for i, (title, day, image, food, cook) in enumerate(recipes):
        if change and i % 7 == 0:
            title = ""
        if change and i % 6 == 1:
            image = "http://a.example/none.jpg"
        title = title.upper() if change else title
        out.append(raw_row(f"http://{site}.example/{i}", cook=cook, name=title, date=day, image=image, ingredients=food, description=f"{site} {i}"))
    return out


def test_planted_recipes_are_found_again(spark):
    shared, ours, theirs = (list(made_up_recipes(n, seed)) for n, seed in ((200, 1), (100, 2), (150, 3)))
    left = raw(spark, rows(shared + ours, "old", False))
    right = raw(spark, rows(shared + theirs, "new", True))
    found = matched_recipes(recipe_keys(left, minutes_of), recipe_keys(right, minutes_of)).collect()
    right_pairs = [r for r in found if r.a.split("/")[-1] == r.b.split("/")[-1] and int(r.a.split("/")[-1]) < 200]
    assert len(right_pairs) >= 180 and len(right_pairs) >= 0.9 * len(found)
    assert len({r.a for r in found}) == len({r.b for r in found}) == len(found)
    assert all(0.5 <= r.probability <= 1 for r in found)


def test_empty_and_blank_tables(spark):
    blank = recipe_keys(raw(spark, [(None,) * 8 + (url,) for url in ("u", "v", None)]), minutes_of)
    assert matched_recipes(blank, blank).count() == 0
    assert matched_recipes(blank.limit(0), blank).count() == 0


def test_stored_recipes_are_found_in_the_dump(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    found = job_queries.matched_recipes(spark, data_dir).collect()
    urls = lambda pages: {r.url for r in pages.select("url").distinct().collect()}
    shared = urls(dump(spark, data_dir)) & urls(snapshot_of(spark, data_dir))
    right = [r for r in found if r.dump_url == r.snapshot_url]
    assert len(right) >= 0.9 * len(found) and len(right) >= 0.9 * len(shared)
