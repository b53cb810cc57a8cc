from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from mise.llm import simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_the_plain_definition():
    rng = random.Random(3)
    for text in ["", "A", "Ä b", "a b c", "a b c d", *(" ".join(rng.choices("aB cÉ\td\n".split(" "), k=rng.randint(1, 40))) for _ in range(200))]:
        assert simhash.simhash(text) % (1 << 64) == plain_simhash(text), text


def test_all_close_pairs_are_found_in_crowded_buckets_too(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(100)}
    centre = rng.getrandbits(64)
    for _ in range(300):
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for bits in (1, 2, 3):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= bits}
        for pairwise in (1000, 20):
            assert {(r.u, r.v) for r in simhash.close_pairs(table, bits, pairwise).collect()} == want
    assert simhash.close_pairs(table, 0).count() == 0


def test_groups_and_survivors(make_docs):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choices([f"w{i}" for i in range(2000)], k=300))
    a, b = text(), text()
    docs = make_docs([(10, a), (3, a), (7, a + " end"), (8, b), (9, None), (4, "")])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[10] == groups[3] == 3 and groups[8] == 8 and groups[9] == groups[4] == 4
    assert sorted(r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()) == sorted(set(groups.values()))


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(make_docs):
    rng = random.Random(8)
    a, b, c, d, e, f = (" ".join(rng.choices([f"w{i}" for i in range(2000)], k=300)) for _ in range(6))
    docs = make_docs([(None, a), (None, b), (None, c), (None, c), (1, d), (None, d), (2, e), (2, f), (2, f)])
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each_group(docs).collect()]
    assert len(kept) == 6 and set(kept) == {(None, a), (None, b), (None, c), (1, d), (2, e), (2, f)}


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    assert simhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and ids.count(4) == 1 and 2 not in ids and 5 not in ids
    assert simhash.keep_one_of_each_group(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs.withColumn("x", F.lit(1))).count() == 0
