"""Similar recipes: exact similarities, and nearly the best choice that a full comparison would make."""

from __future__ import annotations

import random

from mise.operators.neighbours import similar_recipes

WORDS = ["beef", "rice", "leek", "cod", "oats", "plum", "kale", "corn", "sage", "lime", "figs", "tofu", "miso", "dill", "peas", "ham"]


def best(sets, k):
    """Per url, its k most similar others by comparing all."""
    out = {}
    for url, words in sets.items():
        offers = [(-len(words & other) / len(words | other), name) for name, other in sets.items() if name != url and words & other]
        out[url] = [(name, -minus) for minus, name in sorted(offers)[:k]]
    return out


def answer(spark, rows, k):
    got = {}
    for r in similar_recipes(spark.createDataFrame(rows, "url string, ingredients string"), k).collect():
        got.setdefault(r.url, []).append((r.similar_url, r.similarity))
    return got


def test_nearly_the_best_choice_with_many_copies(spark):
    draw = random.Random(3)
    sets = {f"u{i:03}": frozenset(draw.sample(WORDS, draw.randrange(2, 9))) for i in range(400)}
    sets |= {f"copy{i:03}": frozenset(WORDS[:4]) for i in range(200)}
    got = answer(spark, [(url, "\n".join(sorted(words))) for url, words in sets.items()], 5)
    want = best(sets, 5)
    for url, others in got.items():
        assert len({u for u, _ in others}) == len(others) <= 5 and url not in {u for u, _ in others}
        assert all(s == len(sets[url] & sets[u]) / len(sets[url] | sets[u]) for u, s in others)
    total = lambda result: sum(s for others in result.values() for _, s in others)
    assert total(got) >= 0.95 * total(want)
    assert all(sorted(got[u]) == sorted(want[u]) for u in sets if u.startswith("copy"))


def test_small_and_odd_tables(spark):
    """Repeated rows, other case and order, rows without words or a url, and a recipe that is like no other."""
    rows = [("a", "beef\nrice"), ("a", "beef\nrice"), ("b", "RICE,\nbeef"), ("c", "rice"), ("d", "plum"), ("e", None), ("f", "1 2"), (None, "beef")]
    got = answer(spark, rows, 10)
    assert {u: sorted(others) for u, others in got.items()} == {"a": [("b", 1.0), ("c", 0.5)], "b": [("a", 1.0), ("c", 0.5)], "c": [("a", 0.5), ("b", 0.5)]}
    assert answer(spark, [], 10) == {}
