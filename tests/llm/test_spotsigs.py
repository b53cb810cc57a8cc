from __future__ import annotations

import random

from pyspark.sql import functions as F

from mise.llm import spotsigs


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "a", "in"]) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(n))


def test_chains_follow_common_words(spark, make_docs):
    text = "The old of Paris, and the river flows"
    chains = ["old paris", "paris river", "river flows", "river flows"]
    want = spark.range(1).select(F.array_sort(F.array(*[F.shiftrightunsigned(F.xxhash64(F.lit(c)), 32) for c in sorted(set(chains))]))).first()[0]
    assert spotsigs.fingerprints(make_docs([text])).first().signatures == want


def test_near_duplicates_equal_brute_force(make_docs):
    rng = random.Random(10)
    texts = [prose(rng, rng.choice([3, 60, 200])) for _ in range(60)]
    for _ in range(60):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 9])):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    prints = spotsigs.fingerprints(make_docs(texts))
    sets = {r.doc_id: frozenset(r.signatures) for r in prints.collect()}
    classes, pairs = spotsigs.near_duplicates(prints)
    class_of = {r.doc_id: r.class_id for r in classes.collect()}
    least = {}
    for doc_id in sorted(sets):
        least.setdefault(sets[doc_id], doc_id)
    assert class_of == {d: least[s] for d, s in sets.items()}
    reps = sorted(least.values())
    alike = lambda a, b: len(sets[a] & sets[b]) / max(1, len(sets[a] | sets[b]))
    want = {(a, b) for i, a in enumerate(reps) for b in reps[i + 1 :] if alike(a, b) >= 0.8}
    assert len(want) > 10 and {(r.class_a, r.class_b) for r in pairs.collect()} == want


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    prints = spotsigs.fingerprints(odd_docs)
    sizes = {r.doc_id: len(r.signatures) for r in prints.collect()}
    assert sizes[1] == sizes[2] == 0 and sizes[3] == sizes[8] == 1 and sizes[4] > 1
    classes, pairs = spotsigs.near_duplicates(prints)
    assert classes.count() == prints.where("doc_id IS NOT NULL").count() and pairs.count() >= 1
    assert spotsigs.near_duplicates(spotsigs.fingerprints(no_docs))[1].count() == 0
