from __future__ import annotations

import pytest

from mise.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; fill the sources above their caps and share the rest again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_names = [n for n in names if n not in full]
        share = {n: left * weight[n] / sum(weight[m] for m in open_names) for n in open_names}
        over = [n for n in open_names if share[n] > most * sizes[n]]
        if not over:
            return full | share
        full |= {n: most * sizes[n] for n in over}
        left = sum(sizes.values()) - sum(full.values())


@pytest.fixture(scope="module")
def corpus(make_docs):
    sizes = {"a": (3, 20), "b": (100, 40), "c": (10, 7), "d": (1, 5000), None: (40, 30)}
    rows = [(i * 10 + k, "w " * words, name) for k, (name, (n, words)) in enumerate(sizes.items()) for i in range(n)]
    return make_docs(rows), {name: n * words for name, (n, words) in sizes.items()}


def test_sources_meet_their_targets_to_the_word(corpus):
    docs, sizes = corpus
    want = plain_targets(sizes)
    rows = mixing.Mix(docs, block_words=64).taken().collect()
    for name, size in sizes.items():
        own = [r for r in rows if r.source == name]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[name])
        assert abs(sum(r.taken for r in own) - want[name]) <= 1
        assert all(r.taken <= 3 * r.size for r in own)


def test_reruns_agree_and_sources_come_up_evenly(corpus):
    docs, _ = corpus
    first, second = (sorted(map(str, mixing.Mix(docs, block_words=64).slots().collect())) for _ in range(2))
    assert first == second
    mix = mixing.Mix(docs, block_words=16)
    shares = {r.s: r.slots for r in mix.sources.collect()}
    turns = [r.s for r in mix.schedule().orderBy("slot").collect()]
    half = turns[: len(turns) // 2]
    for s, n in shares.items():
        assert abs(half.count(s) - n / 2) <= 4


def test_rows_that_share_an_id_each_count(make_docs):
    docs = make_docs([(None, "a b"), (None, "c d"), (1, "e f g"), (1, "h i j"), (1, "h i j")])
    rows = mixing.Mix(docs).taken().collect()
    assert len(rows) == 5 and {r.source_size for r in rows} == {13} and sum(r.taken for r in rows) == 13
    assert mixing.mixed_documents(docs).count() == 5


def test_sources_of_one_document_meet_their_targets_together(make_docs):
    docs = make_docs([(i, f"{i} " * 50, f"s{i:02}") for i in range(60)])
    taken = {r.source: r.taken / 50 for r in mixing.Mix(docs).taken().collect()}
    times = {f"s{i:02}": 0 for i in range(60)}
    for r in mixing.mixed_documents(docs).collect():
        times[r.source] += 1
    assert all(int(taken[s]) <= n <= int(taken[s]) + 1 for s, n in times.items())
    assert abs(sum(times.values()) - 60) <= 10
    light = [s for s, share in taken.items() if share < 0.5]
    assert light and any(times[s] for s in light)


def test_the_mix_is_written_in_its_own_order(corpus):
    docs, _ = corpus
    names = [r.source for r in mixing.mixed_documents(docs, block_words=64).coalesce(1).collect()]
    half = names[: len(names) // 2]
    assert abs(half.count("b") - names.count("b") / 2) <= 0.2 * names.count("b")


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {None, 4, 5, 6, 7, 8}
    assert {r.taken for r in mixing.Mix(odd_docs).taken().collect() if r.doc_id in (1, 2, 3)} == {0}
    assert mixing.Mix(no_docs).taken().count() == mixing.mixed_documents(no_docs).count() == 0
