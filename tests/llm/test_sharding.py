from __future__ import annotations

from collections import Counter

import pytest

from mise.llm import sharding


def test_slots_are_even_and_few_move_when_a_shard_leaves():
    names = tuple(f"n{i}" for i in range(20))
    before = sharding.lookup_table(names, 65_537)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    after = sharding.lookup_table(names[:-1], 65_537)
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.05 * len(before)


def test_bad_shards_are_refused():
    for names in ((), ("a", "a")):
        with pytest.raises(ValueError):
            sharding.lookup_table(names)


def test_equal_keys_share_a_shard_and_no_row_is_lost(make_docs, odd_docs, no_docs):
    placed = sharding.place_in_shards(make_docs([(i % 50, f"t{i}") for i in range(500)]), ("a", "b", "c"))
    shards = {(r.doc_id, r.shard) for r in placed.collect()}
    assert placed.count() == 500 and len(shards) == 50 and {s for _, s in shards} == {"a", "b", "c"}
    odd = sharding.place_in_shards(odd_docs)
    assert odd.count() == odd_docs.count() and set(odd.columns) == set(odd_docs.columns)
    assert all(r.shard in sharding.SHARDS for r in odd.collect())
    assert sharding.place_in_shards(no_docs).count() == 0
