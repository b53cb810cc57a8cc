from __future__ import annotations

import random

import pytest

from mise.llm import minhash
from mise.llm.components import components


def plain_set(text, size):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        lower = lower.replace(white, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    """Every pair compared; the least id reachable from each row."""
    sets = [plain_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((repr(doc_id), len(s), repr(least.get(g) if s else doc_id)) for (doc_id, _), s, g in zip(rows, sets, group))


def found_groups(docs, size, percent=80):
    return sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in minhash.near_duplicate_groups(docs, size=size, percent=percent).collect())


@pytest.mark.parametrize("size", [4, 5])
def test_equals_the_comparison_of_all_pairs(make_docs, size):
    """Chains of edits lead away from a text bit by bit, so groups hang together by links at the threshold."""
    rng = random.Random(size)
    word = lambda: rng.choice(["", "é", "X"]) + f"w{rng.randint(0, 3000)}"
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([8, 60, 120]))]
        for _ in range(25):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
    texts += ["a b", "A  b", "a b c", "b a", "x", "", " \n", None] * 2
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    assert found_groups(make_docs(rows), size) == plain_groups(rows, size, 80)


def test_groups_around_a_common_passage(make_docs):
    """Half of every text is the same, so all meet in buckets, yet only a few are near copies."""
    rng = random.Random(3)
    common = " ".join(f"c{i}" for i in range(60))
    rows = []
    for i in range(150):
        own = [f"o{rng.randint(0, 10**6)}" for _ in range(50)]
        rows.append((2 * i, f"{common} {' '.join(own)}"))
        if i % 10 == 0:
            rows.append((2 * i + 1, f"{common} {' '.join(own[:-2])}"))
    assert found_groups(make_docs(rows), 5) == plain_groups(rows, 5, 80)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found_groups(odd_docs, 5) == plain_groups(rows, 5, 80)
    assert minhash.near_duplicate_groups(no_docs).count() == 0


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(900, i) for i in range(850, 900)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(180)] + [(5, 5)]
    group = {n: n for pair in links for n in pair}
    for u, v in links:
        a, b = sorted((group[u], group[v]))
        group = {n: a if g == b else g for n, g in group.items()}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {n: g for n, g in group.items() if any(n in p and p[0] != p[1] for p in links)}
