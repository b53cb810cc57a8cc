"""Near-duplicate documents by MinHash: those whose sets of word shingles are nearly the same are linked.

A document's signature holds the minima of 128 universal hash functions over its shingles; two signatures
agree in a place as often as the sets overlap. The minima are cut into 32 bands of four, and documents
that agree in a band meet in a bucket. Two sets with a similarity of 0.8 miss each other in all bands
once in 20 million cases.

Equal sets become one node first. In a bucket, all nodes are compared with one of them, the hub, which
joins most near copies at a cost that grows with their number alone. Two others can be alike only if they
deviate from the hub in the same shingles, so an index of deviations finds the links that are still
missing. One bit of each minimum rules most of its finds out, and the rest are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.components import components
from mise.session import ensure_checkpoint_dir, fresh_folder

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 32
ROWS = 4
# Nodes around one hub that a task compares with it, about.
PART_NODES = 10_000
# Of the 128 bits, two sets with a similarity of 0.8 differ in 13 on average, and in more than this many
# less than once in ten million cases.
MAX_BITS = 36

_DRAWN = np.random.default_rng(20).integers(0, 1 << 63, (2, BANDS * ROWS, 1), np.uint64)
_FACTOR, _OFFSET = _DRAWN[0] * np.uint64(2) + np.uint64(1), _DRAWN[1]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_STEP = 2048


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted 64-bit hashes; a shorter text's words are one run, and
    a text without words has none. A-Z are lower-cased; other letters stay."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(hashes) - size + 1
    runs = hashes[:n].copy()
    for k in range(1, size):
        runs ^= runs >> np.uint64(29)
        runs *= _MIX
        runs += hashes[k : n + k]
    return np.unique(runs)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty, in 32 bits."""
    keys = shingles >> _HALF
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(keys), _STEP):
        np.minimum(least, (_FACTOR * keys[at : at + _STEP] + _OFFSET).min(axis=1), out=least)
    return least >> _HALF


def bands(signature: np.ndarray) -> np.ndarray:
    """One key for the minima of each band; keys of different bands differ."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + column
    return (keys ^ (keys >> np.uint64(31))) * _MIX


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, same, keys, low, high) of documents (doc_id, text): the number of shingles, a
    digest that equal sets share, the bands' keys and one bit of every minimum."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                counts, same, keys, bits = [], [], [], []
                for text in batch.column(1).to_pylist():
                    shingles = shingle_set(text, size)
                    counts.append(len(shingles))
                    if not len(shingles):
                        same.append(None)
                        keys.append(None)
                        bits.append((0, 0))
                        continue
                    signature = minima(shingles)
                    same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    keys.append(bands(signature).view(np.int64))
                    bits.append(np.packbits((signature & np.uint64(1)).astype(bool)).view(np.int64))
                low, high = np.array(bits, np.int64).T
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(low), pa.array(high)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "keys", "low", "high"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles long, same binary, keys array<long>, low long, high long")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(same, shingles) of documents (doc_id, text)."""

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                sets = [shingle_set(text, size) for text in whole.column(1).slice(first, 500).to_pylist()]
                columns = [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["same", "shingles"])

    return docs.mapInArrow(list_all, "same binary, shingles array<long>")


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _nodes(signed: DataFrame) -> DataFrame:
    """One node, a number, for each distinct set, with its signature and the least id that has it."""
    classes = signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "low", "high")]
    )
    return _stored(classes.withColumn("node", F.monotonically_increasing_id()), "minhash-nodes")


def _meetings(nodes: DataFrame) -> DataFrame:
    """(hub, part, node): for every bucket its hub, the node that meets most others, and the other nodes.
    The nodes of a hub are dealt into parts of about ``PART_NODES``."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = keyed.join(shared, "key").checkpoint()
    met = buckets.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = buckets.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    pairs = buckets.join(hubs, "key").where("node != hub").select("hub", "node").distinct()
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PART_NODES).alias("parts"))
    return _stored(pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node"), "minhash-meetings")


def _sets(docs: DataFrame, wanted: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the wanted nodes. Only the texts of documents with their ids are read again."""
    wanted = wanted.distinct().join(nodes.select("node", "same", "first_id"), "node").checkpoint()
    named = docs.join(wanted.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = _full_sets(named, size).join(wanted.select("same", "node"), "same").groupBy("node").agg(F.first("shingles").alias("shingles"))
    return _stored(sets, "minhash-sets")


def _apart(n: Column, m: Column, percent: int) -> Column:
    """In how many shingles two sets of ``n`` and ``m`` may differ and still be alike."""
    return (100 - percent) * (n + m) / (100 + percent)


def _deviations(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(hub, node, n, deviation, near): the size of the node's set, the shingles that only one of the two
    sets has, and whether the sets are alike."""
    at_hub = meetings.select("hub", "part").distinct().join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("a")), "hub")
    both = meetings.join(sets.withColumnRenamed("shingles", "b"), "node").join(at_hub, ["hub", "part"])
    found = both.select("hub", "node", F.size("a").alias("m"), F.size("b").alias("n"), F.concat(F.array_except("a", "b"), F.array_except("b", "a")).alias("deviation"))
    near = F.size("deviation") <= _apart(F.col("n"), F.col("m"), percent)
    return _stored(found.select("hub", "node", "n", "deviation", near.alias("near")), "minhash-deviations")


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for all nodes."""
    return nodes.select("node").join(components(links), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _open_pairs(deviations: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """(u, v): pairs in different components that may be alike.

    Two sets that deviate from a hub differ from each other in all that their deviations do not share. So
    alike sets share a deviation among their rarest ones, as many as can be missing, and only those are
    joined.
    """
    labelled = deviations.join(labels, "node").join(labels.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub")
    labelled = labelled.withColumn("away", F.col("component") != F.col("hub_component"))
    around = labelled.join(labelled.where("away").select("hub").distinct(), "hub", "left_semi")
    around = around.select("hub", "node", "n", "component", "away", F.size("deviation").alias("d"), "deviation").checkpoint()
    single = around.select("hub", "node", F.explode("deviation").alias("s"))
    counts = single.groupBy("hub", "s").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    rare = single.join(counts, ["hub", "s"]).groupBy("hub", "node").agg(F.sort_array(F.collect_list(F.struct("nodes", "s"))).alias("shared"))
    keys = around.drop("deviation").join(rare, ["hub", "node"]).select("*", F.posexplode("shared").alias("turn", "x"))
    keys = keys.select("hub", "x.s", "node", "n", "component", "away", "d", (F.col("turn") + F.col("d") - F.size("shared")).alias("place"))
    a, b = keys.where("away").alias("a"), keys.alias("b")
    apart = _apart(F.col("a.n"), F.col("b.n"), percent)
    early = (2 * F.col("a.place") <= F.col("a.d") - F.col("b.d") + apart) & (2 * F.col("b.place") <= F.col("b.d") - F.col("a.d") + apart)
    met = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.s") == F.col("b.s")) & (F.col("a.component") != F.col("b.component")) & early)
    return met.select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct()


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures are close and whose full sets are alike."""
    a, b = (nodes.select(F.col("node").alias(end), F.struct("low", "high").alias(name)) for end, name in (("u", "a"), ("v", "b")))
    apart = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    close = pairs.join(a, "u").join(b, "v").where(apart <= MAX_BITS).select("u", "v")
    a, b = (sets.select(F.col("node").alias(end), F.col("shingles").alias(name)) for end, name in (("u", "a"), ("v", "b")))
    both = F.size(F.array_intersect("a", "b"))
    alike = 100 * both >= percent * (F.size("a") + F.size("b") - both)
    return close.join(a, "u").join(b, "v").where(alike).select("u", "v")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (the number of distinct runs of ``size`` words) and
    component_id, the least id among all documents reachable over links. Documents are linked if their sets
    have at least ``percent`` per cent of their union in common.

    NULL texts and those without words are linked with nothing. Repeated rows give repeated rows, and rows
    that share an id but not a text are documents of their own. A NULL id never names a group that has
    another id. An empty table stays empty; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    signed = _stored(_signed(docs, size), "minhash-signatures")
    nodes = _nodes(signed)
    meetings = _meetings(nodes)
    sets = _sets(docs, meetings.select(F.explode(F.array("hub", "node")).alias("node")), nodes, size)
    deviations = _deviations(meetings, sets, percent)
    labels = _labels(nodes, deviations.where("near").select(F.col("hub").alias("u"), F.col("node").alias("v")))
    more = _confirmed(_open_pairs(deviations, labels, percent), nodes, sets, percent)
    labels = _labels(nodes, more.union(labels.where("node != component")))
    nodes = nodes.select("same", "first_id", "node").join(labels, "node")
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = nodes.join(named, "component").select("same", "component_id")
    return signed.select("doc_id", "n_shingles", "same").join(groups, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
