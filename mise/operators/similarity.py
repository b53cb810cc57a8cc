"""Near-duplicate recipes by ingredient-word sets: MinHash LSH candidates, exact Jaccard check.

Pages with identical word sets are first collapsed to one set (a group of copies becomes one
node, however large). LSH then proposes pairs of distinct sets that share a band of MinHash
values. Sizes and a 64-bit sketch of the words bound a pair's similarity from above, so that only
pairs that may be alike are moved on; their Jaccard similarity is computed exactly from the word
arrays and kept when it reaches the threshold. Pairs are finally expanded back to pages; the expansion is
the answer itself (every page pair of two near-equal sets), not an intermediate.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions import word_tokens


def word_sets(raw: DataFrame) -> DataFrame:
    """Per distinct non-NULL url: the sorted distinct ingredient words over all its rows."""
    tokens = raw.where(F.col("url").isNotNull() & F.col("ingredients").isNotNull()).select(
        "url", F.explode(word_tokens(F.col("ingredients"))).alias("w")
    )
    return tokens.groupBy("url").agg(F.array_sort(F.collect_set("w")).alias("words"))


def jaccard(a, b):
    """Exact Jaccard similarity of two word arrays."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return (inter / union).cast("double")


def word_bits(words):
    """A 64-bit sketch of a word array: every word sets one bit."""
    bit = F.transform(words, lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int")))
    return F.aggregate(bit, F.lit(0).cast("long"), lambda bits, one: bits.bitwiseOR(one))


def may_be_alike(n_a, bits_a, n_b, bits_b, threshold: float):
    """False only for sets whose Jaccard similarity is below the threshold: each bit that one sketch has alone
    stands for a word that its set has alone."""
    common = F.least(n_a - F.bit_count(bits_a.bitwiseAND(F.bitwise_not(bits_b))), n_b - F.bit_count(bits_b.bitwiseAND(F.bitwise_not(bits_a))))
    return common / (n_a + n_b - common) >= F.lit(threshold)


def candidates(distinct_sets: DataFrame, threshold: float, rows_per_band: int, bands: int, num_features: int, seed: int) -> DataFrame:
    """Pairs (a < b) of set_id whose sets share a band of MinHash values and may be alike."""
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True)
    vec = tf.transform(distinct_sets)
    lsh = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=rows_per_band * bands, seed=seed).fit(vec)
    hashed = lsh.transform(vec).select("set_id", F.size("words").alias("n"), word_bits(F.col("words")).alias("bits"), "hashes")
    keys = [F.xxhash64(F.lit(i), F.slice("hashes", i * rows_per_band + 1, rows_per_band)) for i in range(bands)]
    banded = hashed.select("set_id", "n", "bits", F.explode(F.array(*keys)).alias("key"))
    return (
        banded.alias("x")
        .join(banded.alias("y"), "key")
        .where(F.col("x.set_id") < F.col("y.set_id"))
        .where(may_be_alike(F.col("x.n"), F.col("x.bits"), F.col("y.n"), F.col("y.bits"), threshold))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )


def near_duplicates(
    raw: DataFrame,
    threshold: float = 0.8,
    rows_per_band: int = 8,
    bands: int = 28,
    num_features: int = 1 << 20,
    seed: int = 7,
) -> DataFrame:
    """Pairs (url_a < url_b) of pages whose word sets have Jaccard similarity >= threshold,
    with the exact similarity. Approximate in recall only: every reported pair is exact.

    Banding: ``bands`` bands of ``rows_per_band`` MinHash values each. Two sets become
    candidates when all values of some band agree, which happens with probability
    1 - (1 - s^r)^b for similarity s: above 99% at 0.8 and 0.2% at 0.3 with the defaults.
    """
    sets = word_sets(raw).where(F.size("words") > 0).withColumn("set_id", F.unhex(F.md5(F.concat_ws(" ", "words"))))
    words = sets.groupBy("set_id").agg(F.first("words").alias("words"))
    cands = candidates(words, threshold, rows_per_band, bands, num_features, seed)
    scored = (
        cands.join(words.withColumnRenamed("set_id", "a").withColumnRenamed("words", "wa"), "a")
        .join(words.withColumnRenamed("set_id", "b").withColumnRenamed("words", "wb"), "b")
        .select("a", "b", jaccard(F.col("wa"), F.col("wb")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    members = sets.select("url", "set_id")
    across = (
        scored.join(members.withColumnRenamed("url", "u1").withColumnRenamed("set_id", "a"), "a")
        .join(members.withColumnRenamed("url", "u2").withColumnRenamed("set_id", "b"), "b")
        .select(F.least("u1", "u2").alias("url_a"), F.greatest("u1", "u2").alias("url_b"), "similarity")
    )
    # Pages with identical sets are exact duplicates of each other (similarity 1).
    within = (
        members.alias("m1")
        .join(members.alias("m2"), "set_id")
        .where(F.col("m1.url") < F.col("m2.url"))
        .select(F.col("m1.url").alias("url_a"), F.col("m2.url").alias("url_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)
