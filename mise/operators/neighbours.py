"""The most similar recipes of every recipe, by a graph of neighbours that improves itself.

Comparing all recipes with each other is out of reach for a large archive. Instead every recipe starts with
a few neighbours and then meets the neighbours of its neighbours, which are likely to be similar to it too;
the best stay. The work of a round grows with the number of recipes, not with its square, and no ingredient
is so common that it collects recipes in one place. Recipes with the same words are one node of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.similarity import jaccard, word_sets
from mise.session import fresh_folder


def _least_urls(sets: DataFrame, most: int) -> DataFrame:
    """Per distinct word set (node): its id, its words and the ``most`` least urls that have it."""
    nodes = sets.withColumn("node", F.sha2(F.array_join("words", " "), 256))
    place = F.row_number().over(Window.partitionBy("node").orderBy("url"))
    first = nodes.withColumn("place", place).where(F.col("place") <= most)
    return first.groupBy("node").agg(F.first("words").alias("words"), F.sort_array(F.collect_list("url")).alias("urls"))


def _first_pairs(nodes: DataFrame, orders: int, reach: int) -> DataFrame:
    """Neighbours in several orders of the nodes. An order ranks words by a hash of its own and sorts the
    nodes by their first words, so that nodes with common words come to stand together. Spark sorts into
    ranges of even size, and nodes meet within a range."""
    keys = []
    for order in range(orders):
        ranked = F.array_sort(F.transform("words", lambda w: F.xxhash64(F.lit(order), w)))
        keys.append(F.struct(F.lit(order).alias("order"), F.slice(ranked, 1, 4).alias("key")))
    placed = nodes.select("node", F.explode(F.array(*keys)).alias("k")).select("node", "k.*")
    ranged = placed.repartitionByRange("order", "key", "node").withColumn("range", F.spark_partition_id())
    window = Window.partitionBy("range", "order").orderBy("key", "node")
    following = ranged.select("node", *[F.lead("node", step).over(window).alias(f"next_{step}") for step in range(1, reach + 1)])
    return following.select("node", F.explode(F.array_compact(F.array(*following.columns[1:]))).alias("other"))


def _best(pairs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Of pairs of nodes, in either direction, each node's ``k`` most similar others."""
    words = nodes.select("node", "words")
    both = pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
    scored = (
        both.join(words, "node")
        .join(words.select(F.col("node").alias("other"), F.col("words").alias("other_words")), "other")
        .select("node", "other", jaccard(F.col("words"), F.col("other_words")).alias("similarity"))
        .where(F.col("similarity") > 0)
    )
    ways = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
    directed = scored.select(F.explode(ways).alias("way"), "similarity").select("way.*", "similarity")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.col("similarity").desc(), "other"))
    return directed.withColumn("place", place).where(F.col("place") <= k).drop("place")


def similar_recipes(recipes: DataFrame, k: int = 10, rounds: int = 3, orders: int = 12) -> DataFrame:
    """Per url with ingredient words, up to ``k`` other urls with the most similar sets of words, and their
    similarity: words in both sets by words in either.

    Every similarity is exact; the choice of urls is approximate. Equal similarities are settled by the
    lesser url. Repeated rows, case, punctuation and the order of ingredients change nothing.
    """
    spark = recipes.sparkSession
    folder = fresh_folder(spark, "neighbours")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(word_sets(recipes), "sets")
    nodes = stored(_least_urls(sets, k + 1), "nodes")
    graph = stored(_best(_first_pairs(nodes, orders, k // 2 + 1), nodes, k), "graph-0")
    for i in range(1, rounds + 1):
        links = graph.select("node", "other")
        # All neighbours of one node meet; a node has at most k of its own.
        met = links.join(links.withColumnRenamed("other", "far"), "node").where(F.col("other") < F.col("far"))
        onward = links.join(links.select(F.col("node").alias("other"), F.col("other").alias("far")), "other").where(F.col("node") != F.col("far"))
        pairs = met.select(F.col("other").alias("node"), F.col("far").alias("other"))
        pairs = pairs.unionByName(onward.select("node", F.col("far").alias("other"))).unionByName(links)
        graph = stored(_best(pairs, nodes, k), f"graph-{i}")
    own = nodes.select("node", F.explode("urls").alias("similar_url"), F.lit(1.0).alias("similarity"))
    others = graph.join(nodes.select(F.col("node").alias("other"), F.explode("urls").alias("similar_url")), "other")
    ranked = F.struct((-F.col("similarity")).alias("minus"), "similar_url")
    offers = own.unionByName(others.select("node", "similar_url", "similarity")).groupBy("node").agg(F.sort_array(F.collect_list(ranked)).alias("offers"))
    members = sets.select("url", F.sha2(F.array_join("words", " "), 256).alias("node")).join(offers, "node")
    chosen = F.slice(F.filter("offers", lambda o: o["similar_url"] != F.col("url")), 1, k)
    return members.select("url", F.explode(chosen).alias("o")).select("url", "o.similar_url", (-F.col("o.minus")).alias("similarity"))
