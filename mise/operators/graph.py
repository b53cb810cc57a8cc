"""Connected components of large graphs with DataFrames (alternating large-star / small-star).

Each round is two aggregations and two joins over the edge list; the edge list is checkpointed
to the shared checkpoint folder after every round, so lineage stays short and a lost executor
costs one round. A node of very high degree is handled by partial aggregation (the per-node
minimum) and by AQE's skew-join splitting, never by collecting its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (hi, lo) with hi > lo; self loops dropped."""
    return edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).where(
        F.col("hi") != F.col("lo")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it.

    With edges kept as (hi, lo), the least node around ``lo`` is ``lo`` itself or its least
    lower neighbour, which one aggregation finds for every node at once.
    """
    least_below = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(least_below, edges["lo"] == least_below["node"], "left")
    return linked.select(F.col("hi").alias("u"), F.least(F.col("lo"), F.col("m")).alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least_below = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(least_below, edges["hi"] == least_below["node"])
    return linked.select(F.col("lo").alias("u"), F.col("m").alias("v")).union(
        least_below.select(F.col("node").alias("u"), F.col("m").alias("v"))
    )


def is_star_forest(edges: DataFrame) -> bool:
    """Whether (hi, lo) edges form disjoint stars: no node is both above and below another, and
    every node above has exactly one edge. Then each edge joins a node to the least node of its
    component, and the components can be read off."""
    ends = edges.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select(F.col("lo").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = ends.groupBy("n").agg(F.sum("up").alias("ups"), F.max("down").alias("down"))
    return per_node.where((F.col("ups") > 1) | ((F.col("ups") >= 1) & (F.col("down") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list with columns ``u`` and ``v``
    (string or numeric ids). The component is the least node id in it. The rounds
    go on until the labels settle; their number grows with the logarithm of the nodes."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _oriented(edges).checkpoint()
    while not is_star_forest(current):
        current = _oriented(_small_star(_oriented(_large_star(current)))).checkpoint()
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return labels.union(roots).distinct()
