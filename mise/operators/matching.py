"""Finding the same recipes in two tables whose page addresses have nothing in common.

This is probabilistic record linkage. Every page is described by a few traits (its title, image, dates
and so on). Two pages that agree on a trait are the more likely the same the rarer the shared value is;
how often true pairs agree on each trait is learned from the tables themselves by expectation
maximisation, without known pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import publish_date, title_key, trim_space
from mise.session import fresh_folder

# Each trait with its keys, finest first: the first key on which two pages agree counts.
TRAITS = {
    "title": ["title", "title_start"],
    "image": ["image"],
    "published": ["published"],
    "times": ["times"],
    "yield": ["yield"],
    "ingredients": ["ingredients", "first_ingredient"],
    "description": ["description"],
}

# Pages are compared when they agree on all keys of one of these sets.
BLOCKS = [
    ["title", "published"],
    ["image", "published"],
    ["title", "image"],
    ["published", "title_start"],
    ["published", "times"],
    ["published", "first_ingredient"],
    ["title", "times", "first_ingredient"],
    ["image", "times", "first_ingredient"],
    ["ingredients"],
    ["description"],
    ["title", "image", "published", "times", "first_ingredient"],
]


def recipe_keys(recipes: DataFrame, minutes) -> DataFrame:
    """Per distinct non-NULL url: a map from key names to hashes of the page's values; blank values have
    no entry. ``minutes`` turns a time column into minutes. Of several rows of a url one is used."""
    c = F.col
    title = title_key(c("name"))
    text = lambda column: F.lower(F.regexp_replace(trim_space(column), r"\s+", " "))
    first_line = text(F.regexp_extract(trim_space(c("ingredients")), r"^[^\r\n]*", 0))
    values = {
        "title": title,
        "title_start": F.regexp_extract(title, r"^\S+(\s\S+)?", 0),
        "image": trim_space(c("image")),
        "published": publish_date(c("datePublished").cast("string")).cast("string"),
        "times": F.concat_ws("+", F.coalesce(minutes(c("cookTime")), F.lit(0)), F.coalesce(minutes(c("prepTime")), F.lit(0))),
        "yield": F.regexp_extract(c("recipeYield"), r"\d+", 0),
        "ingredients": text(c("ingredients")),
        "first_ingredient": F.regexp_extract(first_line, r"\S+$", 0),
        "description": text(c("description")),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("key"), F.when(v != "", F.xxhash64(v)).alias("value")) for k, v in values.items()])
    keyed = recipes.where(c("url").isNotNull()).select("url", F.filter(entries, lambda e: e["value"].isNotNull()).alias("keys"))
    return keyed.groupBy("url").agg(F.map_from_entries(F.max("keys")).alias("keys"))


def with_shares(pages: DataFrame) -> DataFrame:
    """Pages with, per key, the share of all pages that have the same value."""
    total = pages.count()
    entries = pages.select("url", F.explode("keys").alias("key", "value"))
    shares = entries.groupBy("key", "value").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("share"))
    entry = F.struct("key", "share")
    found = entries.join(shares, ["key", "value"]).groupBy("url").agg(F.map_from_entries(F.collect_list(entry)).alias("shares"))
    return pages.join(found, "url")


def _blocked(pages: DataFrame, most: int) -> DataFrame:
    """Pages by block. Blocks of more than ``most`` pages are left out."""
    value = lambda key: F.col("keys")[key]
    blocks = [
        F.when(reduce(Column.__and__, [value(k).isNotNull() for k in keys]), F.xxhash64(F.lit(i), *[value(k) for k in keys]))
        for i, keys in enumerate(BLOCKS)
    ]
    rows = pages.select("url", F.explode(F.array_compact(F.array(*blocks))).alias("block"))
    small = rows.groupBy("block").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") <= most)
    return rows.join(small, "block", "left_semi")


def compared(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """Pairs of pages that share a block, with a level and a chance per trait: level 0 where the pages
    differ, n where they agree on the trait's nth key, NULL where either lacks the trait; chance is the
    share of right pages with the value agreed on."""
    pairs = (
        _blocked(left, most).withColumnRenamed("url", "a")
        .join(_blocked(right, most).withColumnRenamed("url", "b"), "block")
        .select("a", "b")
        .distinct()
        .join(left.select(F.col("url").alias("a"), F.col("keys").alias("left_keys")), "a")
        .join(with_shares(right).select(F.col("url").alias("b"), "keys", "shares"), "b")
    )
    columns = []
    for trait, keys in TRAITS.items():
        ours, theirs = F.col("left_keys"), F.col("keys")
        level = F.when(ours[keys[0]].isNull() | theirs[keys[0]].isNull(), F.lit(None).cast("int"))
        chance = F.when(F.lit(False), F.lit(1.0))
        for n, key in enumerate(keys, 1):
            level = level.when(ours[key] == theirs[key], n)
            chance = chance.when(ours[key] == theirs[key], F.col("shares")[key])
        columns += [level.otherwise(0).alias(f"{trait}_level"), chance.otherwise(1.0).alias(f"{trait}_chance")]
    return pairs.select("a", "b", *columns)


def _log_odds(prior: float, rates: dict[str, list[float]]) -> Column:
    """Log odds that a pair is the same recipe, given how often true pairs reach each trait's levels."""
    score = F.lit(math.log(prior))
    for trait, by_level in rates.items():
        reached = F.element_at(F.array(*[F.lit(math.log(r)) for r in by_level]), F.col(f"{trait}_level") + 1)
        score = score + F.coalesce(reached - F.log(F.col(f"{trait}_chance")), F.lit(0.0))
    return score


def learned_odds(pairs: DataFrame, lefts: int, rights: int, rounds: int = 12) -> Column:
    """Fit the share of true pairs and their rates of agreement to the compared pairs. Every round is one
    aggregation to a single row."""
    matches = min(lefts, rights) / 2
    rates = {trait: [0.2] + [0.8 / len(keys)] * len(keys) for trait, keys in TRAITS.items()}
    for _ in range(rounds):
        weight = 1 / (1 + F.exp(-_log_odds(matches / (lefts * rights), rates)))
        reached = [
            F.sum(F.when(F.col(f"{trait}_level") == level, F.col("weight"))).alias(f"{trait}_{level}")
            for trait, keys in TRAITS.items()
            for level in range(len(keys) + 1)
        ]
        sums = pairs.withColumn("weight", weight).agg(F.sum("weight").alias("all"), *reached).first()
        matches = min(max(sums["all"] or 0.0, 0.5), lefts * rights / 2)
        for trait, keys in TRAITS.items():
            # Half a pair more at every level keeps rates above 0.
            seen = [(sums[f"{trait}_{level}"] or 0.0) + 0.5 for level in range(len(keys) + 1)]
            rates[trait] = [s / sum(seen) for s in seen]
    return _log_odds(matches / (lefts * rights), rates)


def _best_partners(pairs: DataFrame) -> DataFrame:
    """Pairs in which each page is the other's best partner. Equal odds are settled by a hash of the pair."""
    rank = lambda other: F.struct("odds", F.xxhash64("a", "b"), other)
    for_a = pairs.groupBy("a").agg(F.max(rank("b"))["b"].alias("b"), F.sum("odds").alias("a_odds"))
    for_b = pairs.groupBy("b").agg(F.max(rank("a"))["a"].alias("a"), F.sum("odds").alias("b_odds"))
    return pairs.join(for_a, ["a", "b"]).join(for_b, ["a", "b"])


def matched_recipes(left: DataFrame, right: DataFrame, least: float = 0.5, most: int = 100, passes: int = 3) -> DataFrame:
    """One-to-one pairs (a, b) of the pages of two tables of ``recipe_keys`` that are the same recipe with a
    probability of ``least`` or more.

    The probability of a pair allows for all other partners that either page could have. Pages whose best
    partner prefers another page try again with the partners left, ``passes`` times in all. Values that more
    than ``most`` pages of a table share don't bring pages together by themselves, only with further
    values; pages alike in all of them can't be told apart. Tables without pages give no rows.
    """
    spark = left.sparkSession
    folder = fresh_folder(spark, "matching")
    stored = []
    for name, pages in (("left", left), ("right", right)):
        pages.write.parquet(f"{folder}/{name}")
        stored.append(spark.read.parquet(f"{folder}/{name}"))
    compared(*stored, most).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    lefts, rights = (max(pages.count(), 1) for pages in stored)
    odds = F.exp(F.least(learned_odds(pairs, lefts, rights), F.lit(300.0)))
    rest = pairs.select("a", "b", odds.alias("odds")).where(F.col("odds") > 1e-3)
    found = []
    for i in range(passes):
        probability = F.col("odds") / (1 + F.col("a_odds") + F.col("b_odds") - F.col("odds"))
        best = _best_partners(rest).select("a", "b", probability.alias("probability")).where(F.col("probability") >= least)
        best.write.parquet(f"{folder}/found-{i}")
        found.append(spark.read.parquet(f"{folder}/found-{i}"))
        rest = rest.join(found[-1].select("a"), "a", "left_anti").join(found[-1].select("b"), "b", "left_anti")
    return reduce(DataFrame.unionByName, found)
