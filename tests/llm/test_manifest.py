from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mise.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """(root, siblings of each node up to the root), level by level over the whole list."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // 16 * 16 : p // 16 * 16 + 16]
            beside[i] += run[: p % 16] + run[p % 16 + 1 :]
        at = [p // 16 for p in at]
        nodes = [digest(*nodes[p : p + 16]) for p in range(0, len(nodes), 16)]
    return nodes[0], beside


def check(docs, **how):
    rows = docs.withColumn("leaf", manifest.leaf(*[F.col(c) for c in manifest.COLUMNS]))
    found, root = manifest.witnesses(rows, **how)
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness")))
    changed = manifest.fold(F.sha2(F.lit("changed"), 256), F.col("witness"))
    got = sorted((repr(r.source), repr(r.doc_id), r.leaf, r.subroot, "".join(s.siblings for s in r.witness)) for r in found.collect())
    assert found.where((F.col("folded") != root) | (changed == root)).isEmpty()

    sources = {}
    for r in docs.collect():
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, plain_leaf(*(r[c] for c in manifest.COLUMNS)), repr(r.doc_id)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in names}
    all_root, above = plain_tree([trees[s][0] for s in names])
    want = [
        (repr(s), doc_id, leaf, trees[s][0], "".join(beside + up))
        for s, up in zip(names, above)
        for (_, _, leaf, doc_id), beside in zip(sorted(sources[s]), trees[s][1])
    ]
    assert root == all_root
    assert got == sorted(want)


@pytest.mark.parametrize("height", [1, 3])
def test_equals_a_tree_built_in_one_go(make_docs, height):
    rng = random.Random(6)
    sizes = {"a": 1, "b": 16, "c": 17, "é": 300, None: 5, "B": 257, "": 2} | {f"s{i}": 1 for i in range(15)}
    rows = [(rng.randint(-900, 900), f"text {rng.random()} é", s) for s, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    check(make_docs(rows), block_height=height)


def test_one_row_and_one_source(make_docs):
    check(make_docs([(1, "x")]))
    check(make_docs([(i, "x") for i in range(20)]))


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    check(odd_docs)
    for name in ("tree", "place", "node", "position", "first", "name"):
        odd_docs = odd_docs.withColumn(name, F.lit("x"))
    check(odd_docs)
    found, root = manifest.witnesses(no_docs.withColumn("leaf", F.lit("")))
    assert root is None and found.count() == 0
