"""A Merkle manifest of a dataset, with a witness for every row.

The rows of each source form a tree over their digests, and the trees' roots one more tree. A row's
witness lists the digests beside its path to the root: whoever has the row, its witness and the root can
tell whether the row was changed.

Rows come in order and are appended one by one. Every open subtree carries a partial witness, which each
later sibling extends when it completes. Tasks do this for aligned blocks of 4096 rows, and the blocks'
roots are appended in the same way, so no task sees more than one block however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.ordering import numbered
from mise.session import ensure_checkpoint_dir, fresh_folder

FANOUT = 16
BLOCK_HEIGHT = 3  # 4096 rows
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<place: int, siblings: string>>"


def leaf(*values: Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and the value, or - if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(node: Column, witness: Column) -> Column:
    """The root that a node leads to by its witness."""

    def up(below: Column, step: Column) -> Column:
        siblings, at = step["siblings"], step["place"] * 64
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), at), below, F.substring(siblings, at + 1, F.length(siblings))), 256)

    return F.aggregate(witness, node, up)


class Subtrees:
    """Nodes appended in order, with the witness of each as far as it is known."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int]]] = []  # per height: the nodes of the open run, and their first leaves
        self.partial: list[list[list[str]]] = []  # per height: the siblings that each of these nodes has so far
        self.witness: list[list[tuple[int, list[str]]]] = []  # per leaf, from the bottom

    def append(self, node: str) -> None:
        self.witness.append([])
        self._complete(0, node, len(self.witness) - 1)

    def _complete(self, height: int, node: str, first: int) -> None:
        if height == len(self.open):
            self.open.append([])
            self.partial.append([])
        run, partial = self.open[height], self.partial[height]
        for siblings in partial:
            siblings.append(node)
        siblings = [before for before, _ in run]
        for steps in self.witness[first:]:
            steps.append((len(run), siblings))
        run.append((node, first))
        partial.append(siblings)
        if len(run) == FANOUT:
            self._close(height)

    def _close(self, height: int) -> None:
        run, self.open[height], self.partial[height] = self.open[height], [], []
        self._complete(height + 1, sha256("".join(node for node, _ in run).encode()).hexdigest(), run[0][1])

    def finish(self, height: int) -> str:
        """Close all runs below ``height`` and return the one node there."""
        for h in range(height):
            if self.open[h]:
                self._close(h)
        self.witness = [steps[:height] for steps in self.witness]
        return self.open[height][0][0]


def _grown(nodes: list[str], size: int, most: int) -> tuple[Subtrees, str]:
    """A block of a tree with ``size`` nodes, and its root. A block that is a whole tree ends with its
    root; others have the height ``most``."""
    height = next((h for h in range(most) if FANOUT**h >= size), most)
    subtrees = Subtrees()
    for node in nodes:
        subtrees.append(node)
    return subtrees, subtrees.finish(height)


def _sorted(table: pa.Table) -> pa.Table:
    return table.combine_chunks().sort_by("place")


def _roots(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, place, size, node): the root of every block, placed in the tree of the blocks' roots."""

    block_size = FANOUT**height

    def root(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        tree, block, size = (table[c][0].as_py() for c in ("tree", "block", "size"))
        _, node = _grown(table["node"].to_pylist(), size, height)
        return pa.table({"tree": [tree], "place": pa.array([block], pa.int64()), "size": pa.array([-(-size // block_size)], pa.int64()), "node": [node]})

    narrow = nodes.select("tree", F.expr(f"place div {block_size}").alias("block"), "place", "size", "node")
    return narrow.groupBy("tree", "block").applyInArrow(root, "tree long, place long, size long, node string")


def _attach(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with their witness: the steps within their block, then those of the block's root.
    ``above`` has tree, block and the witness of each block's root."""
    names = nodes.columns

    def attach(left: pa.Table, right: pa.Table) -> pa.Table:
        left = _sorted(left)
        subtrees, _ = _grown(left["node"].to_pylist(), left["size"][0].as_py(), height)
        onward = right["witness"][0].as_py()
        rest = [(step["place"], step["siblings"]) for step in onward]
        joined: dict[int, str] = {}  # the siblings of a subtree are the same list for all its leaves
        places, siblings = [], []
        for steps in subtrees.witness:
            for place, beside in steps:
                text = joined.get(id(beside))
                if text is None:
                    text = joined[id(beside)] = "".join(beside)
                places.append(place)
                siblings.append(text)
            for place, text in rest:
                places.append(place)
                siblings.append(text)
        ends = np.arange(left.num_rows + 1) * (len(places) // max(1, left.num_rows))
        steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
        return left.select(names).append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    blocks = nodes.withColumn("block", F.expr(f"place div {FANOUT**height}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(attach, f"{fields}, witness {WITNESS}")


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the levels of block roots above them, up to one node per tree."""
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(_stored(_roots(levels[-1], height), "block-roots"))
    return levels


def _descend(levels: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """The nodes of the lowest level with their witnesses, from those of the highest in ``top``."""
    for level in reversed(levels[:-1]):
        top = _attach(level, top.select("tree", F.col("place").alias("block"), "witness"), height)
    return top


def witnesses(
    rows: DataFrame, tree: str = "source", order: str = "doc_id", node: str = "leaf", block_height: int = BLOCK_HEIGHT
) -> tuple[DataFrame, str | None]:
    """``rows`` with two more columns, and the root of all: ``subroot``, the root of the row's tree, and
    ``witness``, the digests beside the row's path to the root of all, level by level.

    ``rows`` needs each row's digest in the column ``node``. The rows of a tree ascend by ``order`` and,
    where that is equal, by digest; NULL comes first. While several nodes remain, every 16 in a row become
    one, the digest of their digests. The trees' roots, in the order of the trees' names with NULL first,
    are joined likewise. Repeated rows each have their place. An empty table has no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns = rows.columns
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    in_order = numbered(held, [F.col(f"row.`{c}`").asc_nulls_first() for c in (tree, order, node)], "position")
    name = F.col(f"row.`{tree}`")
    trees = in_order.groupBy(name.alias("name")).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = _stored(numbered(trees, [F.col("name").asc_nulls_first()], "tree"), "trees")
    if trees.isEmpty():
        return rows.select("*", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(WITNESS).alias("witness")), None
    placed = in_order.join(trees, name.eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", F.col(f"row.`{node}`").alias("node"), "row"
    )
    within = _levels(_stored(placed, "leaves"), block_height)
    subroots = within[-1].select("tree", "node")
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).cast("long").alias("size"), "node")
    across = _levels(tops, block_height)
    root = across[-1].first()["node"]

    top = _descend(across, across[-1].select("*", F.array().cast(WITNESS).alias("witness")), block_height)
    top = top.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "witness")
    if len(within) == 1:
        found = within[0].join(top.select("tree", "witness"), "tree")
    else:
        found = _descend(within, top, block_height)
    found = found.join(subroots.select("tree", F.col("node").alias("subroot")), "tree")
    return found.select("row.*", "subroot", "witness"), root
