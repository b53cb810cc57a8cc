"""Document fingerprints from spot signatures.

Common words are spread evenly through running text and rare in menus and lists. Each one anchors a
signature: the chain of the next two content words, common words between them left out. The set of a
text's signatures is its fingerprint, and the likeness of two texts is the Jaccard similarity of
their sets. Sets of very different length cannot be alike, so the search for near duplicates only
joins sets of neighbouring length classes, and only on their rarest signatures.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir

# The most common words of English, German, French and Spanish texts.
ANCHORS = (
    "the of and to a in is that it was for on with as by be this are at from "
    "der die und den von das zu mit sich für des nicht auf ist im dem ein eine als "
    "de la le et les du un une que pour est qui dans par sur pas au avec "
    "el en y las los se del no con por una para su al lo"
).split()
THRESHOLD = 0.8

_GAP = r"[^\p{L}\p{N}]++"


def _alternatives(words: list[str]) -> str:
    """A pattern for any of the words that shares their beginnings, so a text is read once for all."""
    tails: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        tails.setdefault(word[:1], []).append(word[1:])
    parts = [first + (f"(?:{_alternatives(rest)})" if rest != [""] else "") for first, rest in tails.items() if first]
    return "|".join(parts + [""] * ("" in tails))


_COMMON = f" (?:{_alternatives(ANCHORS)})(?= )"


def signatures(text: Column) -> Column:
    """The sorted set of a text's spot signatures, as 32-bit hashes in longs.

    A text without an anchored chain has its words as signatures, one without words itself, and an
    empty or NULL text none. Case and the marks between words do not count.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    words = F.concat(F.lit(" "), F.regexp_replace(lower, _GAP, " "), F.lit(" "))
    # Common words become bars, and a run of bars goes to the content word that follows it.
    barred = F.regexp_replace(F.regexp_replace(words, _COMMON, "|"), r"\|++ ", " |")
    chains = F.regexp_extract_all(barred, F.lit(r"\|(?=([^ |]++ \|?[^ |]++))"), F.lit(1))
    plain = F.filter(F.split(words, " "), lambda w: w != "")
    itself = F.when(lower == "", F.array().cast("array<string>")).otherwise(F.array(lower))

    def chosen(found: Column) -> Column:
        return F.when(F.size(found) > 0, found).when(words.rlike("[^ ]"), plain).otherwise(itself)

    # One element, so that the chains are found once however often they are looked at.
    spots = F.transform(F.array(chains), chosen)[0]
    hashes = F.transform(spots, lambda s: F.shiftrightunsigned(F.xxhash64(F.translate(s, "|", "")), 32))
    return F.array_sort(F.array_distinct(hashes))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)


def as_text(signatures: Column) -> Column:
    """A signature set as text: eight hexadecimal digits each, in order."""
    return F.concat_ws("", F.transform(signatures, lambda s: F.lpad(F.hex(s), 8, "0")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and the ``signatures`` of its whole text. NULL ids and
    repeated rows stay, an empty table stays empty and other columns are not read."""
    return docs.select(F.col(id_col).alias("doc_id"), signatures(F.col(text_col)).alias("signatures"))


def near_duplicates(prints: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """From ``fingerprints``: the class of every document (doc_id, class_id), where equal sets share
    the class named by their least id, and all pairs of classes (class_a, class_b, likeness) whose
    likeness reaches the threshold. Empty sets are in no pair; rows without an id take no part.

    Two sets so alike share one of their rarest signatures: of n, those left when threshold times n
    are set aside. Only these are joined, within a length class and with the next one.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    prints = prints.where("doc_id IS NOT NULL").checkpoint()
    classes = prints.groupBy("signatures").agg(F.min("doc_id").alias("class_id"))
    sets = classes.where(F.size("signatures") > 0).withColumn("n", F.size("signatures")).checkpoint()
    single = sets.select("class_id", "n", F.explode("signatures").alias("s"))
    counts = single.groupBy("s").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rare = single.join(counts, "s").groupBy("class_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "s"))).alias("shared"))
    # Signatures of one set only come first in the order of rarity and meet nothing.
    first = F.col("n") - F.ceil(threshold * F.col("n") - 1e-9) + 1 - (F.col("n") - F.size("shared"))
    length = F.floor(F.log("n") / F.lit(-log(threshold)) + 1e-9)
    keys = rare.where(first > 0).select("class_id", length.alias("length"), F.explode(F.slice("shared", F.lit(1), first.cast("int"))["s"]).alias("s"))
    left = keys.select("s", "length", F.col("class_id").alias("a"))
    right = keys.select("s", F.explode(F.array("length", F.col("length") - 1)).alias("length"), F.col("length").alias("own"), F.col("class_id").alias("b"))
    met = left.join(right, ["s", "length"]).where((F.col("length") < F.col("own")) | (F.col("a") < F.col("b")))
    met = met.select(F.least("a", "b").alias("class_a"), F.greatest("a", "b").alias("class_b")).distinct()
    a, b = (sets.select(F.col("class_id").alias(f"class_{x}"), F.col("signatures").alias(x)) for x in "ab")
    pairs = met.join(a, "class_a").join(b, "class_b").select("class_a", "class_b", likeness(F.col("a"), F.col("b")).alias("likeness"))
    return prints.join(classes, "signatures").select("doc_id", "class_id"), pairs.where(F.col("likeness") >= threshold)
