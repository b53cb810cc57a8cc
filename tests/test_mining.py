"""Frequent sets and pairs are exact at their threshold, and equal baskets cost one."""

from __future__ import annotations

from mise.operators.mining import cooccurring_pairs, frequent_sets


def recipes(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "ingredients string")


def test_a_pair_in_exactly_the_asked_number_of_baskets_is_found(spark):
    rows = recipes(spark, ["beef leek"] * 50 + ["beef oats"] * 49 + ["leek"] * 52)
    assert [tuple(r) for r in cooccurring_pairs(rows, 50).collect()] == [("beef", "leek", 50)]


def test_long_equal_baskets(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    rows = recipes(spark, [" ".join(words)] * 60)
    assert cooccurring_pairs(rows, 50).count() == 40 * 39 // 2
    found = frequent_sets(rows, 1.0, 3)
    assert found.count() == 40 + 780 + 9880
    assert {(r.baskets, r.support) for r in found.collect()} == {(60, 1.0)}


def test_no_baskets(spark):
    assert frequent_sets(recipes(spark, [None])).count() == cooccurring_pairs(recipes(spark, []), 1).count() == 0
