from __future__ import annotations

import random
from collections import defaultdict

from mise.llm import suffixes


def covered(rows):
    words = defaultdict(set)
    for r in rows:
        words[r.doc_id] |= set(range(r.start, r.end))
    return words


def test_passages_equal_brute_force(make_docs):
    rng = random.Random(3)
    words = lambda n: rng.choices([f"w{i}" for i in range(3000)], k=n)
    docs = [words(rng.choice([0, 5, 49, 50, 60, 120, 400])) for _ in range(200)]
    passages = [words(n) for n in (49, 50, 51, 60, 200)]
    for _ in range(80):
        doc, at = rng.choice(docs), rng.randrange(50)
        doc[at:at] = rng.choice(passages)
    docs += [list(docs[7]), ["same"] * 300, ["same"] * 200]
    holders = defaultdict(set)
    for i, doc in enumerate(docs):
        for at in range(len(doc) - 49):
            holders[tuple(doc[at : at + 50])].add(i)
    want = {(i, k) for i, doc in enumerate(docs) for at in range(len(doc) - 49) if len(holders[tuple(doc[at : at + 50])]) > 1 for k in range(at, at + 50)}
    rows = suffixes.repeated_passages(make_docs([" ".join(d) for d in docs], partitions=5)).collect()
    assert {(i, k) for i, ks in covered(rows).items() for k in ks} == want
    assert all(r.n_words >= 50 and r.other_doc_id != r.doc_id for r in rows)


def test_a_frequent_phrase_does_not_hide_rarer_passages_that_end_in_it(make_docs):
    rng = random.Random(6)
    words = lambda n: rng.choices([f"w{i}" for i in range(50_000)], k=n)
    phrase = words(40)
    docs = [words(30) + phrase + words(30) for _ in range(200)]
    for _ in range(20):
        own = words(12)
        docs += [words(30) + own + phrase + words(30) for _ in range(2)]
    found = covered(suffixes.repeated_passages(make_docs([" ".join(d) for d in docs])).collect())
    assert found == {i: set(range(30, 82)) for i in range(200, 240)}


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = {(r.doc_id, r.start, r.end) for r in suffixes.repeated_passages(odd_docs).collect()}
    assert rows == {(4, 0, 80), (5, 0, 80), (6, 1, 81)}
    assert suffixes.repeated_passages(no_docs).count() == 0
