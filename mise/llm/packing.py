"""Packing token pieces into training sequences with a grouping genetic algorithm.

A solution is a set of sequences, each a group of pieces that fits. Crossover takes whole
well-filled sequences from one parent, keeps the other parent's sequences that share no piece with
them, and places the displaced pieces by best fit. The table is dealt into blocks of a bounded
number of pieces; each block is solved by several islands, populations that evolve in separate
tasks and send their best solution to the next island between epochs. Tasks see only lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.tokens import encoder
from mise.session import ensure_checkpoint_dir, fresh_folder

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
ISLANDS_IN_TASK = 8


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents as pieces of at most ``size`` tokens: doc_id, piece (from 0), start (tokens of
    the document before it), length and ids (little-endian unsigned 32-bit numbers).

    Every document ends with id 0, so a NULL or empty text is one piece of one token. Only documents
    longer than ``size`` are cut. ``tokenizer`` is the path of a tokenizer file on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                rows = []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4")
                    rows += [(row, n, at, len(part := ids[at : at + size]), part.tobytes()) for n, at in enumerate(range(0, len(ids), size))]
                row, *columns = zip(*rows)
                columns = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, order: np.ndarray, group: np.ndarray, fill: list[int], size: int) -> None:
    """Place the pieces of ``order`` one by one into the fullest group with room, or a new one."""
    room: dict[int, list[int]] = {}
    free = 0  # bit r is set if a group has room for exactly r more tokens
    for g, f in enumerate(fill):
        if f < size:
            room.setdefault(size - f, []).append(g)
            free |= 1 << (size - f)
    for i in order.tolist():
        need = int(lengths[i])
        fits = free >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            groups = room[left]
            g = groups.pop()
            if not groups:
                free ^= 1 << left
        else:
            left, g = size, len(fill)
            fill.append(0)
        group[i] = g
        fill[g] += need
        if left > need:
            room.setdefault(left - need, []).append(g)
            free |= 1 << (left - need)


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A child with the giver's well-filled groups, the taker's groups untouched by them, and the
    displaced pieces best-fitted, longest first, but for a few that chance moves."""
    fill = np.bincount(giver, lengths)
    well = fill >= size - rng.integers(0, size // 64 + 2)
    well &= rng.random(len(fill)) < 0.8
    taken = well[giver]
    broken = np.zeros(int(taker.max()) + 1, bool)
    broken[taker[taken]] = True
    loose = np.bincount(taker, lengths) < 0.98 * size  # badly filled groups are packed anew
    kept = ~taken & ~(broken | loose)[taker]
    child = np.full(len(lengths), -1, np.int64)
    both = np.where(taken, giver, taker + len(fill))
    settled = taken | kept
    names, child[settled] = np.unique(both[settled], return_inverse=True)
    sums = np.bincount(child[settled], lengths[settled], minlength=len(names)) if len(names) else np.empty(0)
    displaced = np.flatnonzero(~settled)
    noise = rng.normal(0, size / 100, len(displaced))
    best_fit(lengths, displaced[np.argsort(-(lengths[displaced] + noise), kind="stable")], child, sums.astype(int).tolist(), size)
    return child


def _quality(lengths: np.ndarray, group: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer groups are better; among equals, those whose room is gathered in few groups."""
    fill = np.bincount(group, lengths)
    return len(fill), -float(((fill / size) ** 2).sum())


def evolve(lengths: np.ndarray, start: list[np.ndarray], size: int, seed: list[int], generations: int = GENERATIONS) -> np.ndarray:
    """The best grouping after some generations, from given solutions and fresh ones."""
    rng = np.random.default_rng(seed)
    least = ceil(int(lengths.sum()) / size)
    population = [np.asarray(g, np.int64) for g in start]
    for group in population:
        if group.max() + 1 == least:
            return group
    while len(population) < POPULATION:
        noise = rng.normal(0, size / 50, len(lengths)) if population else 0
        group = np.zeros(len(lengths), np.int64)
        best_fit(lengths, np.argsort(-(lengths + noise), kind="stable"), group, [], size)
        population.append(group)
        if group.max() + 1 == least:
            return group
    for _ in range(generations):
        population.sort(key=lambda g: _quality(lengths, g, size))
        if population[0].max() + 1 == least:
            break
        giver, taker = (population[i] for i in rng.choice(len(population), 2, replace=False))
        population[-1] = crossover(lengths, giver, taker, size, rng)
        population[-2] = crossover(lengths, population[0], taker, size, rng)
    return min(population, key=lambda g: _quality(lengths, g, size))


def _epoch(islands: DataFrame, size: int, epoch: int, tasks: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [
                evolve(np.asarray(row.lengths, np.int64), [g for g in (row.own, row.guest) if g is not None], size, [row.block, row.island, epoch])
                for row in batch.itertuples()
            ]
            yield pd.DataFrame({"block": batch["block"], "island": batch["island"], "lengths": batch["lengths"], "best": best, "used": [int(b.max()) + 1 for b in best]})

    spread = islands.repartition(tasks, "block", "island")
    return spread.mapInPandas(run, "block long, island int, lengths array<int>, best array<int>, used int")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """``pieces`` with two more columns: sequence_id, and offset, the place of the piece there.

    ``pieces`` needs a column ``length`` from 1 to ``size``; each row is a piece of its own, so
    repeated rows and NULLs elsewhere are packed like any other. Sequences are gapless from 0 and
    never longer than ``size``. An empty table stays empty.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    stored = fresh_folder(spark, "packing")
    pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("len"), F.monotonically_increasing_id().alias("n")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    blocks = max(1, ceil(rows.count() / block_pieces))

    # Rows are dealt in turn by their place in the table: those of the tasks before, and the place in the task,
    # which the low 33 bits of n count from 0. So a block never has more than its share.
    task = F.shiftright("n", 33)
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows")).select("task", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col("n").bitwiseAND(F.lit((1 << 33) - 1))
    in_order = rows.select("n", "len", task.alias("task")).join(starts, "task")
    dealt = in_order.groupBy(F.pmod(place, F.lit(blocks)).alias("block")).agg(F.sort_array(F.collect_list(F.struct("len", "n")), asc=False).alias("pieces"))
    dealt = dealt.checkpoint()
    none = F.lit(None).cast("array<int>")
    each = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    state = dealt.select("block", each, F.col("pieces.len").alias("lengths"), none.alias("own"), none.alias("guest"))
    for epoch in range(epochs):
        evolved = _epoch(state, size, epoch, tasks=ceil(blocks * islands / ISLANDS_IN_TASK))
        ring = evolved.groupBy("block").agg(F.first("lengths").alias("lengths"), F.sort_array(F.collect_list(F.struct("island", "used", "best"))).alias("all"))
        following = F.col("all")[F.pmod(F.col("island") + 1, F.lit(islands))]
        state = (
            ring.select("block", "lengths", "all", F.posexplode("all").alias("island", "x"))
            .select("block", "island", "lengths", F.col("x.best").alias("own"), following["best"].alias("guest"))
        )
    winner = ring.select("block", F.array_min(F.transform("all", lambda x: F.struct(x["used"], x["island"], x["best"])))["best"].alias("groups"))
    placed = dealt.join(winner, "block").select("block", F.explode(F.arrays_zip("pieces", "groups")).alias("x")).select("block", "x.pieces.*", "x.groups")
    before = Window.partitionBy("block", "groups").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "n",
        (F.col("block") * F.lit(block_pieces * 2) + F.col("groups")).alias("sequence_id"),
        F.coalesce(F.sum("len").over(before), F.lit(0)).cast("long").alias("offset"),
    )
    return rows.join(placed, "n").select("row.*", "sequence_id", "offset")
