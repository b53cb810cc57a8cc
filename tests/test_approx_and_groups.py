"""Approximate and graph queries against exact answers on the test tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from mise.functions import host_of, title_key
from mise.operators.graph import connected_components
from mise.plans import dump_queries, job_queries
from mise.plans.tables import dump
from tests.conftest import data_root


def test_approx_distinct_urls_within_bounds(spark):
    for folder in ("sf0.01", "sf0.1", "odd"):
        data = os.path.join(data_root(), folder)
        approx = {r["host"]: r["approx_urls"] for r in dump_queries.approx_distinct_urls(spark, data).collect()}
        exact = {
            r["host"]: r["n"]
            for r in dump(spark, data).groupBy(host_of(F.col("url")).alias("host")).agg(F.count_distinct("url").alias("n")).collect()
        }
        assert set(approx) == set(exact)
        for h, n in exact.items():
            if n < 100:
                assert approx[h] == n
            else:
                assert abs(approx[h] - n) <= 0.05 * n


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60)}", f"n{rnd.randint(0, 60)}") for _ in range(70)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(40)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    want = {}
    for n in nodes:
        want.setdefault(find(n), set()).add(n)
    want = {n: min(members) for members in want.values() for n in members}
    got = connected_components(spark.createDataFrame(edges, "u string, v string")).collect()
    got = {r["node"]: r["component"] for r in got}
    assert got == {n: c for n, c in want.items() if n in got} and set(got) == {n for n in nodes if any(n in e and e[0] != e[1] for e in edges)}


def test_recipe_groups_match_union_find(spark):
    data = os.path.join(data_root(), "sf0.01")
    rows = dump(spark, data).select("url", "image", title_key(F.col("name")).alias("k")).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        if r["url"] is None:
            continue
        find("0" + r["url"])
        if r["image"] and not r["image"].endswith("placeholder.jpg"):
            union("0" + r["url"], "1" + r["image"])
        if r["k"]:
            union("0" + r["url"], "2" + r["k"])
    groups = {}
    for n in list(parent):
        if n.startswith("0"):
            groups.setdefault(find(n), []).append(n[1:])
    want = {u: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for u in m}
    got = {r["url"]: (r["group_id"], r["size"]) for r in dump_queries.duplicate_recipe_groups(spark, data).collect()}
    assert got == want


def test_near_duplicates_recall_and_exactness(spark):
    data = os.path.join(data_root(), "sf0.1")
    from mise.operators.similarity import word_sets

    sets = {r["url"]: set(r["words"]) for r in word_sets(dump(spark, data)).collect() if r["words"]}
    urls = sorted(sets)
    exact = set()
    for i, a in enumerate(urls):
        for b in urls[i + 1 :]:
            sa, sb = sets[a], sets[b]
            if len(sa & sb) / len(sa | sb) >= 0.8:
                exact.add((a, b))
    got = job_queries.near_duplicate_recipes(spark, data).collect()
    for r in got:
        sa, sb = sets[r["url_a"]], sets[r["url_b"]]
        assert r["url_a"] < r["url_b"]
        assert abs(r["similarity"] - len(sa & sb) / len(sa | sb)) < 1e-9
        assert r["similarity"] >= 0.75
    found = {(r["url_a"], r["url_b"]) for r in got}
    assert len(found) == len(got)
    if exact:
        assert len(found & exact) >= 0.9 * len(exact)


def test_frequent_sets_match_counting(spark):
    data = os.path.join(data_root(), "sf0.01")
    from itertools import combinations

    from mise.operators.mining import baskets

    bs = [set(r["items"]) for r in baskets(dump(spark, data)).collect() for _ in range(r["n"])]
    counts = {}
    for b in bs:
        for k in (1, 2, 3):
            for c in combinations(sorted(b), k):
                counts[c] = counts.get(c, 0) + 1
    need = 0.02 * len(bs)
    want = {c: n for c, n in counts.items() if n >= need}
    got = {tuple(r["items"]): r["baskets"] for r in job_queries.frequent_ingredient_sets(spark, data).collect()}
    assert got == want
    pairs = {(r["token_a"], r["token_b"]): r["baskets"] for r in job_queries.ingredient_cooccurrence(spark, data).collect()}
    assert pairs == {c: n for c, n in counts.items() if len(c) == 2 and n >= 50}


def test_near_duplicates_on_planted_pairs(spark):
    """Made-up ingredient lists: pairs planted at known similarities among random lists."""
    rnd = random.Random(41)
    vocab = [f"zq{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    rows = []
    for i in range(300):
        words = rnd.sample(vocab, 12)
        rows.append((f"http://ranch.example/r{i:03d}", "\n".join(words)))
    planted = []
    for i in range(40):
        base = rnd.sample(vocab, 20)
        change = rnd.choice([0, 1, 2, 4, 8])
        other = base[: 20 - change] + rnd.sample([w for w in vocab if w not in base], change)
        a, b = f"http://ranch.example/p{i:03d}a", f"http://ranch.example/p{i:03d}b"
        rows += [(a, "\n".join(base)), (b, "\n".join(other))]
        planted.append((a, b, len(set(base) & set(other)) / len(set(base) | set(other))))
    raw = spark.createDataFrame(
        [(None, None, None, None, ing, None, None, None, url) for url, ing in rows],
        "cookTime string, datePublished string, description string, image string, ingredients string, "
        "name string, prepTime string, recipeYield string, url string",
    )
    from mise.operators.similarity import near_duplicates

    got = {(r["url_a"], r["url_b"]): r["similarity"] for r in near_duplicates(raw, 0.8).collect()}
    sets = {u: set(i.split("\n")) for u, i in rows}
    exact = set()
    urls = sorted(sets)
    for i, a in enumerate(urls):
        for b in urls[i + 1 :]:
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                exact.add((a, b))
    assert exact
    assert len(set(got) & exact) >= 0.9 * len(exact)
    for (a, b), s in got.items():
        assert abs(s - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-9 and s >= 0.8


def test_only_pairs_that_may_be_alike_are_compared(spark):
    """Made-up word sets: chance alone brings few of two million pairs to the exact comparison."""
    from mise.operators.similarity import candidates

    rnd = random.Random(5)
    vocab = [f"zq{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    rows = [(i, sorted(rnd.sample(vocab, rnd.randint(12, 20)))) for i in range(2000)]
    rows += [(2000 + i, sorted({*words[1:], "other"})) for i, words in rows[:50]]
    got = candidates(spark.createDataFrame(rows, "set_id long, words array<string>"), 0.8, 8, 28, 1 << 20, 7)
    pairs = {(r["a"], r["b"]) for r in got.collect()}
    alike = {(i, 2000 + i) for i in range(50)}
    assert len(pairs & alike) >= 45
    assert len(pairs) < 200
