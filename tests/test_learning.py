"""Learned models meet their held-out quality laws on the largest test tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from mise.operators import learn
from mise.operators.curate import curate_registered
from mise.plans.tables import dump, registry, table
from tests.conftest import data_root


def curated(spark):
    data = os.path.join(data_root(), "sf0.1")
    return curate_registered(table(spark, data, "registered_dump"), registry(spark, data))


def planted(spark, n=600):
    """Made-up recipes whose time follows one word of their name."""
    rng = random.Random(4)
    minutes = {"toast": 10, "soup": 45, "roast": 150}
    rows = []
    for i in range(n):
        dish = rng.choice(list(minutes))
        rows.append((f"http://ranch.example/{i}", f"{rng.choice(['red', 'old', 'warm'])} {dish}", "good", "salt\noil", "4", minutes[dish] + rng.randint(-5, 5), None))
    return spark.createDataFrame(rows, "url string, name string, description string, ingredients string, recipeYield string, cookTime int, prepTime int")


@pytest.mark.parametrize("rows", [curated, planted])
def test_time_model_beats_the_median(spark, rows):
    model, median = learn.time_model_quality(rows(spark))
    assert model < (0.5 if rows is planted else 1) * median


@pytest.mark.parametrize("rows", [curated, planted])
def test_level_model_beats_the_majority(spark, rows):
    accuracy, majority = learn.level_model_quality(rows(spark))
    assert accuracy > (0.95 if rows is planted else majority)


def test_vectors_are_trained_in_several_tasks(spark, monkeypatch):
    """Words that only occur together end up closer than words that never do."""
    monkeypatch.setattr(learn, "RECIPES_IN_TASK", 500)
    rng = random.Random(5)
    themes = [["flour", "yeast", "butter", "sugar"], ["beef", "pepper", "onion", "stock"]]
    rows = [(f"u{i}", "\n".join(rng.sample(themes[i % 2], 3))) for i in range(3000)]
    found = learn.ingredient_embeddings(spark.createDataFrame(rows, "url string, ingredients string"), size=8)
    v = {r["word"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in found.collect()}
    assert v["flour"] @ v["yeast"] > v["flour"] @ v["beef"] and v["beef"] @ v["onion"] > v["sugar"] @ v["onion"]


def test_predictions_cover_unknown_urls(spark):
    rows = curated(spark).cache()
    unknown = learn.unknown_time_urls(rows).select("url").distinct().count()
    minutes = learn.impute_total_time(rows).collect()
    levels = learn.difficulty_classifier(rows).collect()
    assert len(minutes) == len(levels) == unknown > 0
    assert all(r["predicted_minutes"] >= 0 for r in minutes)
    assert {r["difficulty"] for r in levels} <= {"easy", "medium", "hard"}


def test_clusters_and_vectors(spark):
    raw = dump(spark, os.path.join(data_root(), "sf0.01"))
    clusters = learn.recipe_clusters(raw, k=4).collect()
    assert {r["cluster"] for r in clusters} <= set(range(4))
    assert len({r["url"] for r in clusters}) == len(clusters)
    vectors = learn.ingredient_embeddings(raw, size=8).collect()
    assert vectors and all(len(r["vector"]) == 8 for r in vectors)
