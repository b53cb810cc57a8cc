"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

Equal fingerprints become one node first, so a group of copies costs one row however large it is.
Close pairs are found by pigeonhole: with 64 bits cut into four blocks, two fingerprints that
differ in at most two bits agree on at least two whole blocks, so they meet in one of six tables
keyed by a pair of blocks. Small buckets are compared pair by pair. A crowded bucket is cut up
the same way over its remaining bits, again and again, until its parts are small: no bucket is
ever too large to compare and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.graph import connected_components
from mise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints in a bucket up to which all its pairs are compared.
PAIRWISE = 1000
_CHUNK = 1 << 16


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> list[bytes]:
    """Every run of ``size`` words, joined by single spaces; the whole sequence if it is shorter.
    A-Z are lower-cased; other letters stay."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-size] + 1])
    return [line[a:b] for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes; no words give zero."""
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles(text, size)], np.uint64)
    if not len(hashes):
        return 0
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's SimHash as a signed long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, size) for t in batch], dtype="int64")

    return of(text)


def _finer(mask: int, max_bits: int) -> list[int]:
    """The tables into which a bucket of ``mask`` is dealt: the bits that the mask hides are cut into
    twice ``max_bits`` blocks, and each table goes on hiding another half of them."""
    hidden = [b for b in range(64) if not mask >> b & 1]
    blocks = min(len(hidden), 2 * max_bits) or 1
    cut = [hidden[i * len(hidden) // blocks : (i + 1) * len(hidden) // blocks] for i in range(blocks)]
    return [mask | sum(1 << b for i in shown for b in cut[i]) for shown in combinations(range(blocks), blocks - min(max_bits, blocks))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, pairwise: int = PAIRWISE) -> DataFrame:
    """Every pair (u, v), u < v, of the distinct fingerprints in column ``fp`` that lie at most
    ``max_bits`` apart; a pair may be listed more than once."""
    if not max_bits:
        return prints.select(F.col("fp").alias("u"), F.col("fp").alias("v")).limit(0)
    ensure_checkpoint_dir(prints.sparkSession)
    apart = F.bit_count(F.col("u").bitwiseXOR(F.col("v")))
    masks, crowded, found = [0], prints.select("fp", F.lit(0).cast("long").alias("mask")), []
    while True:
        finer = {m: _finer(m, max_bits) for m in masks}
        tables = F.create_map(*[x for m, ms in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in ms]))])
        buckets = crowded.select("fp", F.explode(tables[F.col("mask")]).alias("mask")).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        if found:
            buckets = buckets.distinct()  # tables of different buckets may hide the same bits
        sizes = buckets.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = buckets.join(sizes, ["mask", "key"]).checkpoint()
        small = shared.where(F.col("n") <= pairwise)
        left, right = small.select("mask", "key", F.col("fp").alias("u")), small.select("mask", "key", F.col("fp").alias("v"))
        on = [left[c] == right[c] for c in ("mask", "key")] + [F.col("u") < F.col("v"), apart <= max_bits]
        found.append(left.join(right, on).select("u", "v"))
        crowded = shared.where(F.col("n") > pairwise).select("fp", "mask")
        masks = sorted({f for ms in finer.values() for f in ms})
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``fp`` (its fingerprint as a signed long) and
    component_id, the least id among all documents reachable over links of at most ``max_bits``.

    Texts without words (NULL, empty, white space) have fingerprint zero and are linked like any
    other. Repeated rows give repeated rows. NULL ids stay NULL and never name a group that has
    another id. An empty table gives no rows; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), size).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(distinct.select("fp"), max_bits))
    nodes = distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = nodes.join(named, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The document with the least id of each near-duplicate group, all columns unchanged.

    Every group keeps exactly one row, so different texts stay even if they share an id or have none.
    A document without an id is kept only if nothing in its group has one.
    """
    doc_id, said = F.col(f"`{id_col}`"), F.xxhash64(F.col(f"`{text_col}`"))
    # Rows are told apart by id and text, and those without an id come last.
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), said.alias("said")).alias("place")
    groups = near_duplicate_groups(docs.select(place, F.col(f"`{text_col}`").alias("text")), "place", "text", **how)
    counts = groups.where("doc_id = component_id").groupBy("doc_id.id", "doc_id.said").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    once, more = (counts.where(c).select(F.col("id").alias("kept_id"), F.col("said").alias("kept_said")) for c in ("n = 1", "n > 1"))
    same = docs[id_col].eqNullSafe(F.col("kept_id")) & (F.xxhash64(docs[text_col]) == F.col("kept_said"))
    kept = docs.join(once, same, "left_semi")
    return kept if more.isEmpty() else kept.union(docs.join(more, same, "left_semi").dropDuplicates([id_col, text_col]))
