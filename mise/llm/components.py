"""Connected components by alternating large-star and small-star steps.

Both steps link nodes to the least node around them, a large star the greater neighbours of each node and
a small star the others, until every component is one star around its least node. A step moves each edge
once and keeps one number per node, so a node with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's greater neighbours, linked to the least node around it."""
    around = edges.union(edges.select("v", "u"))  # (node, neighbour), both ways
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the least of them. Edges run from the greater node
    ``u`` to the smaller ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the links (u, v): the least node of each one's component."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = _tidy(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))).checkpoint()
    seen = None
    while True:
        # Neither step changes a table of stars, and any other table changes.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _tidy(_small_star(_tidy(_large_star(edges)))).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
