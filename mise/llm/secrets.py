"""Secrets in every version of every text, by an incremental ledger of contents.

A text is known by the hash of its bytes. The ledger says which rules, in which version, a content
has been scanned with and what they found. A run scans each unknown content once, however many paths
hold it, and known contents only with rules that are new or changed; findings are then joined back to
all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A pattern, the group that holds the secret, its least length, and a text without which the
    pattern cannot match (None: always look)."""

    pattern: str
    group: int = 0
    least: int = 1
    needs: str | None = None
    version: int = 1


# In the order in which findings at the same place are listed; the first three are exact patterns.
RULES = {
    "assign": Rule(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    "access": Rule(r"AKIA[A-Z0-9]+", least=16, needs="AKIA"),
    "hex": Rule(r"[0-9a-f]{32,}"),
    "private_key": Rule(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?", needs="PRIVATE KEY-----"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", needs=".eyJ"),
    "url_password": Rule(r"[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,200}:([^\s:/@]{1,200})@", group=1, needs="://"),
}
SPANS = "array<struct<start:int,place:int,end:int,rule:string>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"
EXACT = ("assign", "access", "hex")


def _matches(text: Column, rule: Rule) -> Column:
    """The rule's matches in a text, each with the length of what stands before it since the last one,
    its own length and its secret's, in code points. Cutting a text at its matches gives the stretches
    between them, so that places follow from lengths."""
    pattern = F.lit(rule.pattern)
    hits = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda hit: F.struct(F.length(hit).alias("length"), F.length(F.regexp_extract(hit, rule.pattern, rule.group)).alias("secret")),
    )
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    found = F.when(text.rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), hits.alias("hit")))
    return F.when(text.contains(rule.needs), found) if rule.needs else found


def _versioned(name: str) -> str:
    return f"{name}@{RULES[name].version}"


def scan(docs: DataFrame, ledger: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """New rows for the ledger: ``blob`` (the SHA-256 of a content), ``rules`` (those it has now been
    scanned with, as name@version) and ``spans`` (start, place, end, rule), ordered by start and then as
    the rules are listed. Contents known to ``ledger`` are scanned only with rules it lacks for them.

    NULL counts as an empty text. Repeated rows and copies are scanned once.
    """
    every = F.array(*[F.lit(_versioned(name)) for name in RULES])
    content = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    content = content.withColumn("blob", F.sha2("text", 256))
    due = content.groupBy("blob").agg(F.min("doc_id").alias("holder")).withColumn("rules", every)
    if ledger is not None:
        known = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("known"))
        due = due.join(known, "blob", "left").withColumn("rules", F.array_except("rules", F.coalesce("known", F.array().cast("array<string>")))).where(F.size("rules") > 0)
    due = due.select("blob", "holder", "rules").checkpoint()
    holder = due.select(F.col("blob").alias("due_blob"), "holder", "rules")
    texts = content.join(holder, (F.col("blob") == F.col("due_blob")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    found = [
        F.struct(F.lit(place).alias("place"), F.lit(name).alias("rule"), F.lit(rule.least).alias("least"), F.when(F.array_contains("rules", _versioned(name)), _matches(F.col("text"), rule)).alias("parts"))
        for place, (name, rule) in enumerate(RULES.items())
    ]
    by_rule = texts.select("blob", F.explode(F.filter(F.array(*found), lambda x: x["parts"].isNotNull())).alias("x"))
    parts = by_rule.select("blob", "x.place", "x.rule", "x.least", F.posexplode("x.parts").alias("i", "part")).distinct()
    length = F.coalesce("part.hit.length", F.lit(0))
    end = F.sum(F.col("part.gap") + length).over(Window.partitionBy("blob", "place").orderBy("i"))
    spans = (
        parts.withColumn("end", end.cast("int"))
        .where(F.col("part.hit.secret") >= F.col("least"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - length).alias("start"), "place", "end", "rule"))).alias("spans"))
    )
    return due.select("blob", "rules").join(spans, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def extend_ledger(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan what the ledger stored at ``path`` doesn't know yet, append it there and return the whole ledger.
    The first run creates the ledger. A run that is stopped before its end adds nothing and can be repeated."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    scan(docs, spark.read.schema(LEDGER).parquet(path), id_col, text_col).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(docs: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, blob and the spans that the ledger holds for its content
    under the present rule versions; an empty list if there are none."""
    current = F.array(*[F.lit(_versioned(name)) for name in RULES])
    spans = ledger.select("blob", F.explode("spans").alias("span"), "rules").where(
        F.exists(F.array_intersect("rules", current), lambda rule: F.split_part(rule, F.lit("@"), F.lit(1)) == F.col("span.rule"))
    )
    by_blob = spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    paths = docs.select(F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("blob"))
    return paths.join(by_blob, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
