"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i falls on the point i times the golden ratio, modulo one, of a line
on which each source owns a stretch as long as its share, so every source comes up evenly from the
start. A source's documents, in random order and laid end to end, are cut into blocks of equally
many words; its r-th slot reads its r-th block, from the first again after the last. The last slot
of a source is cut so that it meets its target to the word.

Positions of documents in a source and ranks of slots are running sums over groups that may hold
most of the data, so they are summed in two steps: within small ranges, then over the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir, fresh_folder

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 8192
SEED = 11
GOLDEN = 0.6180339887498949
# Documents or slots in a range over which one task keeps a running sum, about.
RANGE_ROWS = 20_000
# Cells of the line of shares through which points find the source they fall on.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, value: str, span: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the same source ``s`` before each row,
    ordered by ``span`` (the number of a range) and then by ``order``. No task holds more than the
    rows of a range."""
    totals = rows.groupBy("s", span).agg(F.sum(value).alias("total"))
    before = Window.partitionBy("s").orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("s", span, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("s", span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, ["s", span])
        .withColumn(name, F.col("before") + F.col("inside"))
        .drop("before", "inside")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source with its ``target`` in words, from one row per source with ``source_size``.

    Sources by code point, NULL last, take the weights in turn and share the words of all of them. A
    target stops at ``max_repeats`` times its source; what is over is shared again by weight. Only
    this table of sources is ever ordered as a whole.
    """
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("rank", F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size"))
    # Sources reach their caps in the order of cap to weight. A level is what a weight of one gets
    # once the sources before are full; it rises until the first source that stays below its cap.
    order = Window.orderBy((F.col("cap") / F.col("weight")).asc(), "rank")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.select(F.col("rank").alias("s"), "source", "source_size", target.alias("target"))


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read again, so that Spark knows its size."""
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _block_at(position: Column) -> Column:
    """The block that holds a position of a source: the first ``longer`` blocks have one word more."""
    head = F.col("longer") * (F.col("block_words") + 1)
    return F.when(position < head, F.floor(position / (F.col("block_words") + 1))).otherwise(
        F.col("longer") + F.floor((position - head) / F.col("block_words"))
    )


def _block_start(block: Column) -> Column:
    return block * F.col("block_words") + F.least(block, F.col("longer"))


def digest(docs: DataFrame) -> Column:
    """A hash of all that a row holds."""
    return F.xxhash64(*[F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in docs.schema])


class Mix:
    """The mix of one corpus.

    ``sources``: one row per source with its size, target, blocks and slots. ``documents``: one row
    per document with its number, id, source, size in words and digest. ``slots()``: what the mix reads,
    in order.

    Every row is a document of its own, also where ids or whole rows repeat. A NULL text has no words and
    is never taken; documents without a source form one of their own.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = WEIGHTS,
        max_repeats: float = MAX_REPEATS,
        block_words: int = BLOCK_WORDS,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        ensure_checkpoint_dir(docs.sparkSession)
        sized = docs.select(
            F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"), digest(docs).alias("said")
        )
        self.documents = _stored(sized.withColumn("row", F.monotonically_increasing_id()), "mix-documents")
        totals = self.documents.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = source_targets(totals, weights, max_repeats)
        blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
        words = F.floor(F.col("target") + 0.5)
        rest = F.when(F.col("source_size") > 0, F.pmod("words", "source_size")).otherwise(0)
        self.sources = _stored(
            targets.withColumn("blocks", blocks)
            .withColumn("words", words)
            .withColumn("block_words", F.expr("source_size div blocks"))
            .withColumn("longer", F.pmod("source_size", "blocks"))
            .withColumn("rest", rest)
            .withColumn(
                "slots",
                F.when(F.col("source_size") == 0, 0).otherwise(
                    F.expr("words div source_size") * F.col("blocks") + F.when(F.col("rest") > 0, _block_at(F.col("rest") - 1) + 1).otherwise(0)
                ),
            ),
            "mix-sources",
        )

    def schedule(self) -> DataFrame:
        """(slot, s, rank): each source's slots in the order in which the points come up."""
        spark = self.sources.sparkSession
        n = self.sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
        line = Window.orderBy("s")
        stretch = self.sources.where("slots > 0").select(
            "s",
            "slots",
            (F.sum("slots").over(line) / n).alias("upper"),
            (F.coalesce(F.sum("slots").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) / n).alias("lower"),
        )
        cells = stretch.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))))
        turn = F.col("slot") * GOLDEN
        points = spark.range(n).select(F.col("id").alias("slot"), (turn - F.floor(turn)).alias("point"))
        dealt = (
            points.withColumn("cell", F.floor(F.col("point") * CELLS))
            .join(cells, "cell")
            .where("lower <= point AND point < upper")
            .select("slot", "s", F.lit(1).alias("one"), F.floor(F.col("slot") / RANGE_ROWS).alias("span"))
        )
        ranked = running_total(dealt, "one", "span", ["slot"], "rank").select("slot", "s", "rank")
        ranked = ranked.join(self.sources.select("s", "slots"), "s").where("rank < slots").drop("slots").checkpoint()
        # The points visit a stretch a few times more or less often than its length says. What is
        # left of a source then comes at the end.
        came = ranked.groupBy("s").agg(F.count(F.lit(1)).alias("came"))
        late = stretch.join(came, "s", "left").withColumn("came", F.coalesce("came", F.lit(0))).where("came < slots")
        late = late.select("s", F.explode(F.sequence("came", F.col("slots") - 1)).alias("rank"))
        return ranked.unionByName(late.select(F.lit(n).alias("slot"), "s", "rank"))

    def slots(self) -> DataFrame:
        """What the mix reads: slot, source, row, doc_id, size, and the words from ``start`` (counted from
        0 in the document) on, ``length`` of them. Slots past the schedule share the last number."""
        shape = self.sources.select("s", "source", "blocks", "block_words", "longer", "rest", "slots")
        found = F.col("d.source").eqNullSafe(F.col("o.source"))
        ranges = max(1, -(-self.documents.count() // RANGE_ROWS))
        drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "said", F.lit(SEED)), 33)
        placed = running_total(
            self.documents.where("size > 0").alias("d").join(shape.select("s", "source").alias("o"), found).select(
                "s", "row", "doc_id", "size", "said", drawn.alias("draw"), F.floor(drawn * ranges / F.lit(1 << 31)).alias("span")
            ),
            "size",
            "span",
            ["draw", "doc_id", "said"],
            "position",
        ).join(shape, "s")
        last = F.col("position") + F.col("size")
        parts = placed.withColumn("block", F.explode(F.sequence(_block_at(F.col("position")), _block_at(last - 1))))
        parts = parts.select(
            "s", "block", "source", "row", "doc_id", "size", "position",
            F.greatest("position", _block_start(F.col("block"))).alias("low"),
            F.least(last, _block_start(F.col("block") + 1)).alias("high"),
        )
        turns = self.schedule().join(shape.drop("source"), "s").select(
            "slot", "s", F.pmod("rank", "blocks").alias("block"),
            F.when((F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0), F.col("rest")).alias("stop"),
        )
        high = F.least("high", "stop")
        return turns.join(parts, ["s", "block"]).where(F.col("low") < high).select(
            "slot", "source", "row", "doc_id", "size", (F.col("low") - F.col("position")).alias("start"), (high - F.col("low")).alias("length")
        )

    def taken(self) -> DataFrame:
        """Per document: row, doc_id, source, size, said, source_size, target, the words the mix takes of it,
        the first slot that reads it, and the slots from one turn of its source to the next."""
        sums = self.slots().groupBy("row").agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
        turn = F.sum("slots").over(Window.partitionBy()) * F.col("blocks") / F.nullif("slots", F.lit(0))
        shape = self.sources.select("source", "source_size", "target", turn.alias("turn")).alias("o")
        own = self.documents.join(sums, "row", "left").alias("d")
        return own.join(shape, F.col("d.source").eqNullSafe(F.col("o.source"))).select(
            "row", "doc_id", "d.source", "size", "said", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot", "turn"
        )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The documents of the mix, whole and as often as it takes them, all columns unchanged, written in the
    order in which the mix reads them.

    A document of which the mix takes a part of a turn is in for that turn with the part's chance, drawn by
    a seed. So sources meet their targets on the whole even where each is a single document. Documents
    without words are not in the mix.
    """
    taken = Mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **how).taken().where("taken > 0")
    # Equal rows have one entry, which tells how often each of them is taken.
    turns = taken.groupBy("said").agg((F.avg("taken") / F.first("size")).alias("times"), F.min("first_slot").alias("slot"), F.first("turn").alias("turn"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest(docs).alias("said"), F.monotonically_increasing_id().alias("n"))
    chance = F.shiftrightunsigned(F.xxhash64("said", "n", F.lit(SEED + 1)), 33) / F.lit(1 << 31)
    chosen = rows.join(turns, "said").withColumn("times", F.floor(F.col("times") + chance).cast("int")).where("times > 0")
    placed = chosen.select("row", "slot", "turn", F.posexplode(F.array_repeat(F.lit(0), F.col("times"))).alias("nth", "_"))
    return placed.withColumn("slot", F.col("slot") + F.col("nth") * F.col("turn")).repartitionByRange("slot").sortWithinPartitions("slot").select("row.*")
