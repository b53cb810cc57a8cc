"""Frequent ingredient-word sets and co-occurring pairs.

Sets are counted by size: words first, then pairs and triples of the frequent words only. Equal baskets are merged first and counted with their number, so a recipe repeated a
thousand times is taken apart once, and a basket never gives more than its sets of the size asked for.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import word_tokens
from mise.session import ensure_checkpoint_dir


def baskets(raw: DataFrame) -> DataFrame:
    """(items, n): the distinct ingredient words of rows with ingredients, and how many rows have them."""
    items = F.array_sort(F.array_distinct(word_tokens(F.col("ingredients"))))
    return raw.where(F.col("ingredients").isNotNull()).groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("n"))


def _only_frequent(b: DataFrame, words: DataFrame) -> DataFrame:
    """Baskets without their infrequent words, those that became equal merged again."""
    kept = b.withColumn("basket", F.monotonically_increasing_id()).select("basket", "n", F.explode("items").alias("word"))
    kept = kept.join(words.select(F.col("items")[0].alias("word")), "word")
    merged = kept.groupBy("basket", "n").agg(F.array_sort(F.collect_list("word")).alias("items"))
    return merged.groupBy("items").agg(F.sum("n").alias("n"))


def _larger(items: Column, size: int) -> Column:
    """All sorted sets of ``size`` words of a sorted basket."""
    if size == 1:
        return F.transform(items, lambda w: F.array(w))
    rest = lambda i: F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0)))
    return F.flatten(F.transform(items, lambda w, i: F.transform(_larger(rest(i), size - 1), lambda s: F.concat(F.array(w), s))))


def _count(b: DataFrame, size: int, least: int) -> DataFrame:
    sets = b.select("n", F.explode(_larger(F.col("items"), size)).alias("items"))
    return sets.groupBy("items").agg(F.sum("n").cast("bigint").alias("baskets")).where(F.col("baskets") >= least)


def sets_by_size(raw: DataFrame, least: int, max_size: int) -> list[DataFrame]:
    """For every size from 1 to ``max_size``: the sorted word sets in at least ``least`` baskets."""
    ensure_checkpoint_dir(raw.sparkSession)
    b = baskets(raw).checkpoint()
    levels = [_count(b, 1, least).checkpoint()]
    b = _only_frequent(b, levels[0]).checkpoint()
    for size in range(2, max_size + 1):
        levels.append(_count(b, size, least).checkpoint())
    return levels


def frequent_sets(raw: DataFrame, min_support: float = 0.02, max_size: int = 3) -> DataFrame:
    """Word sets of 1 to ``max_size`` words contained in at least ``min_support`` of the baskets,
    with their basket count and support."""
    total = raw.where(F.col("ingredients").isNotNull()).count()
    found = reduce(DataFrame.union, sets_by_size(raw, max(1, math.ceil(min_support * total - 1e-9)), max_size))
    return found.select("items", "baskets", (F.col("baskets") / F.lit(max(total, 1))).alias("support"))


def cooccurring_pairs(raw: DataFrame, min_baskets: int = 50) -> DataFrame:
    """Unordered word pairs (token_a < token_b) contained in at least ``min_baskets`` baskets."""
    pairs = sets_by_size(raw, min_baskets, 2)[1]
    return pairs.select(F.col("items")[0].alias("token_a"), F.col("items")[1].alias("token_b"), "baskets")
