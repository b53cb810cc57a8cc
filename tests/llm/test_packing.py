from __future__ import annotations

import random
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from mise.llm import packing
from mise.llm.tokens import WordEncoder


def test_cached_ids_equal_the_tokenizers(tokenizer):
    plain, encoder, rng = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer), random.Random(8)
    assert encoder.by_word
    for _ in range(2000):
        text = "".join(rng.choices("aBé İΣσ'.,!_<|>endoftext \n\t ́\x1f漢½9’", k=40))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plain_words_take_the_short_way(tokenizer, monkeypatch):
    plain, encoder, slow = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer), []
    whole = encoder._word
    monkeypatch.setattr(encoder, "_word", lambda word: slow.append(word) or whole(word))
    text = "Stir, stir... STIR the soup-pot; don't stop (ever)! caf\u00e9 --- a_b [salt] salt*** 3 salt"
    assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert slow == [w.encode() for w in ("soup-pot;", "don't", "(ever)!", "caf\u00e9", "---", "a_b", "[salt]", "3")]


def test_pieces_and_sequences_hold_every_token_once(make_docs, tokenizer):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["alpha", "Beta,", "gamma"], k=rng.choice([0, 1, 30, 200, 900]))) for _ in range(150)]
    size = 256
    rows = packing.pack(packing.token_pieces(make_docs(texts), tokenizer, size), size, block_pieces=64).collect()
    plain = Tokenizer.from_file(tokenizer)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        assert [r.start for r in pieces] == list(range(0, len(ids), size)) and all(r.length == size for r in pieces[:-1])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    assert len(by_sequence) <= ceil(sum(r.length for r in rows) / size) + 4


def test_rows_spread_thinly_over_many_tasks_are_dealt_evenly(spark):
    for rows, tasks in ((256, 64), (90, 90)):
        pieces = spark.range(0, rows, 1, tasks).selectExpr("id", "1500L AS length")
        packed = packing.pack(pieces, block_pieces=16).collect()
        assert len({r.sequence_id for r in packed}) == len(packed) == rows
        assert {r.offset for r in packed} == {0}


def test_few_pieces_are_packed_as_well_as_possible(spark):
    """Compared with the least number of sequences over all ways to group the pieces."""
    rng = random.Random(3)

    def least(lengths, fill=()):
        if not lengths:
            return len(fill)
        first, rest = lengths[0], lengths[1:]
        ways = [least(rest, (*fill[:i], f + first, *fill[i + 1 :])) for i, f in enumerate(fill) if f + first <= 10]
        return min([*ways, least(rest, (*fill, first))])

    for _ in range(4):
        lengths = [rng.randint(1, 9) for _ in range(8)]
        packed = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), 10).collect()
        assert len({r.sequence_id for r in packed}) == least(lengths), lengths


def test_evolution_beats_best_fit_alone():
    """Triples that fill a group exactly, which placing the longest first does not find."""
    rng = np.random.default_rng(1)
    a, b = rng.integers(250, 450, 60), rng.integers(250, 350, 60)
    lengths = np.concatenate([a, b, 1000 - a - b]).astype(np.int64)
    alone, fill = np.zeros(len(lengths), np.int64), []
    packing.best_fit(lengths, np.argsort(-lengths, kind="stable"), alone, fill, 1000)
    best = packing.evolve(lengths, [], 1000, [1], generations=300)
    assert np.bincount(best, lengths).max() <= 1000
    assert best.max() + 1 <= len(fill)
    child = packing.crossover(lengths, best, alone, 1000, rng)
    assert child.min() == 0 and np.bincount(child, lengths).max() <= 1000 and (np.bincount(child) > 0).all()


def test_odd_rows_and_empty_table(odd_docs, no_docs, tokenizer):
    rows = packing.pack(packing.token_pieces(odd_docs, tokenizer)).collect()
    assert sum(r.piece == 0 for r in rows) == odd_docs.count()
    assert {r.length for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert packing.pack(packing.token_pieces(no_docs, tokenizer)).count() == 0
