"""Passages that documents share word for word, by sparse suffix arrays.

A suffix array over every word of a corpus is too large to keep, so only suffixes at minimisers are
retained: places whose next eight words hash lowest among 32 neighbouring places. The choice depends
on the words alone, so a passage of 50 words has a retained suffix in the same place wherever it
occurs, with at least 19 of its words to the right of it.

Suffixes that agree in those words form a candidate group. Those with equal surroundings are one
entry, so thousands of copies cost no more than one. Where a group has several entries, each run of 50
words around them is looked up by its hash, so every run that two documents share is found however
many others hold a part of it. Runs of a document that touch are joined, so a passage is reported at
its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir, fresh_folder

MIN_WORDS = 50
GRAM = 8
WINDOW = 32  # a power of two
SEED_WORDS = MIN_WORDS - WINDOW + 1
LEFT = WINDOW - 1
RIGHT = MIN_WORDS

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, equal for equal runs wherever they stand."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_STEP, len(hashes)), dtype=np.uint64)])
    found = (sums[size:] - sums[:-size]) * _powers(_BACK, n)
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def lowest_places(hashes: np.ndarray) -> np.ndarray:
    """For every ``WINDOW`` consecutive places, the one whose next ``GRAM`` words hash lowest (the first
    such place on ties)."""
    lowest = runs(hashes, GRAM)
    if len(lowest) < WINDOW:
        return np.empty(0, np.int64)
    bits = np.uint64(len(lowest).bit_length())
    lowest = (lowest >> bits << bits) | np.arange(len(lowest), dtype=np.uint64)
    span = 1
    while span < WINDOW:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    return (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """The places that are lowest among some ``WINDOW`` consecutive ones, if ``SEED_WORDS`` words follow."""
    places = np.unique(lowest_places(hashes))
    return places[places + SEED_WORDS <= len(hashes)]


def surroundings(hashes: np.ndarray) -> np.ndarray:
    """A hash of the words around every place, from ``LEFT`` before it to ``RIGHT`` after."""
    ends = np.array([1], np.uint64)
    return runs(np.concatenate([np.repeat(ends, LEFT), hashes, np.repeat(ends, RIGHT)]), LEFT + RIGHT).view(np.int64)


def retained_suffixes(docs: DataFrame) -> DataFrame:
    """(doc_id, at, seed, around, left, right): the retained suffixes, hashes of the words that follow
    and of the surroundings, and how many words the surroundings have on either side."""

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch, row, columns = whole.slice(first, 500), [], [[], [], [], [], []]
                for i, text in enumerate(batch.column(1).to_pylist()):
                    hashes = word_hashes(text)
                    at = minimisers(hashes)
                    if not len(at):
                        continue
                    found = (at, runs(hashes, SEED_WORDS)[at].view(np.int64), surroundings(hashes)[at], np.minimum(at, LEFT), np.minimum(len(hashes) - at, RIGHT))
                    row.append(np.full(len(at), i))
                    for column, values in zip(columns, found):
                        column.append(values)
                if row:
                    ids = batch.column(0).take(pa.array(np.concatenate(row)))
                    arrays = [pa.array(np.concatenate(c), t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int16(), pa.int16()))]
                    yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", "at", "seed", "around", "left", "right"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(retain, f"doc_id {kind}, at int, seed long, around long, left short, right short")


def _whole_runs(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """(doc_id, last_id, around, copied, back, runs): hashes of the runs of ``MIN_WORDS`` words in which an
    entry's place is the lowest, in order, and how many words before the place the first of them starts.

    Which place is lowest depends on the words of a run alone, so equal runs belong to the same seed
    and each run is listed once.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 100):
                batch = whole.slice(first, 100)
                places, counts = batch.column(2).flatten(), batch.column(2).value_lengths().to_numpy()
                at, around = places.field("at").to_numpy(), places.field("around").to_numpy()
                kept, back, found, done = [], [], [], 0
                for text, n in zip(batch.column(1).to_pylist(), counts):
                    here, hashes = np.arange(done, done + n), word_hashes(text)
                    done += n
                    # Another text under the same id has other words there.
                    here = here[at[here] < len(hashes)]
                    here = here[surroundings(hashes)[at[here]] == around[here]]
                    hashed = runs(hashes, MIN_WORDS).view(np.int64)
                    lowest = lowest_places(hashes)[: len(hashed)]
                    low, high = (np.searchsorted(lowest, at[here], side) for side in ("left", "right"))
                    for i, a, b in zip(here, low, high):
                        if a < b:
                            kept.append(i)
                            back.append(at[i] - a)
                            found.append(hashed[a:b])
                if kept:
                    rows, kept = np.repeat(np.arange(len(counts)), counts)[kept], pa.array(kept)
                    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                    columns = [batch.column(0).take(pa.array(rows)), *[places.field(c).take(kept) for c in ("last_id", "around", "copied")]]
                    columns += [pa.array(back, pa.int32()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "last_id", "around", "copied", "back", "runs"])

    by_doc = entries.groupBy("doc_id").agg(F.collect_list(F.struct("at", "around", "last_id", "copied")).alias("places"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "places").mapInArrow(
        look, f"doc_id {kind}, last_id {kind}, around long, copied boolean, back int, runs array<long>"
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least 50 words that a document shares with another one: doc_id, start and end
    (in words from 0, end exclusive), n_words, and other_doc_id, the id of one that shares a part of it.

    Words are compared exactly and white space does not count. Every place is reported, in the first
    document as in the later ones. Rows that share an id count as one document; rows without an id
    take no part; NULL and short texts have no passages; an empty table gives none.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    stored = fresh_folder(spark, "suffixes")
    retained_suffixes(docs).write.parquet(stored)
    suffixes = spark.read.parquet(stored)

    entries = suffixes.groupBy("seed", "around").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_id"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    same_around = (F.col("first.doc_id") != F.col("last_id")) & (F.col("left") + F.col("right") >= MIN_WORDS)
    entries = entries.select("seed", "around", "first.*", "last_id", "left", "right", same_around.alias("copied")).checkpoint()
    varied = entries.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    folder = fresh_folder(spark, "runs")
    _whole_runs(docs, entries.join(varied, "seed", "left_semi")).write.parquet(folder)
    listed = spark.read.parquet(folder).select("doc_id", "last_id", "around", "copied", "back", F.posexplode("runs").alias("turn", "run"))
    shared = listed.groupBy("run").agg(F.min("doc_id").alias("other"), F.max("last_id").alias("last_id")).where("other != last_id")
    # All shared runs of an entry hold its place, so together they are one stretch.
    before = F.col("back") - F.col("turn")
    alike = listed.where("NOT copied").select("run", "around", before.alias("before")).join(shared, "run").groupBy("around").agg(
        F.max("before").alias("left"), (MIN_WORDS - F.min("before")).alias("right"), F.min("other").alias("other"), F.max("last_id").alias("last_id")
    )
    copied = entries.where("copied").select("around", "left", "right", F.col("doc_id").alias("other"), "last_id")

    spans = suffixes.select("doc_id", "at", "around").join(copied.unionByName(alike), "around")
    other = F.when(F.col("other") != F.col("doc_id"), F.col("other")).otherwise(F.col("last_id"))
    spans = spans.select("doc_id", (F.col("at") - F.col("left")).cast("int").alias("start"), (F.col("at") + F.col("right")).cast("int").alias("end"), other.alias("other"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    passage = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opens", opens)
        .withColumn("passage", passage)
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other_doc_id"))
        .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_doc_id")
    )
