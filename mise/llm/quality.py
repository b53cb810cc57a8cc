"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy (a named, versioned choice of rules) is applied later by one bitwise
test, without reading texts again, and the effect of dropping a rule from a policy is an
aggregation over the distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_stutters"]

# The rules in bit order; a new rule goes to the end, so that stored ledgers stay readable.
# Each is a SQL condition over the measurements that holds when the document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "long_words": "word_chars > 15 * n_words",
    "stutter": "5 * n_stutters > n_words",
}

POLICIES = {
    "base-1": ["few_words", "repeated_passages"],
    "prose-1": list(RULES),
}

# Odd multipliers that turn the word hashes of a window into one hash of the sequence.
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a window of five words that occurs twice or more in the list."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k, step in enumerate(_STEPS):
        windows += (ids[k : k + n] ^ (ids[k : k + n] >> np.uint64(29))) * step
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW : WINDOW + n] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``; NULL counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        sum(map(eq, words, words[1:])),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measurements(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")


def fail_bits(rules: dict[str, str] = RULES) -> Column:
    """One bit per failed rule, from the measurement columns."""
    return F.expr(" + ".join(f"shiftleft(cast({cond} AS bigint), {bit})" for bit, cond in enumerate(rules.values())))


def policy_mask(policy: str | list[str], rules: dict[str, str] = RULES) -> int:
    """The bits of the rules that a policy applies."""
    names = list(rules)
    return sum(1 << names.index(r) for r in (POLICIES[policy] if isinstance(policy, str) else policy))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements of its whole text and ``fail_bits``.

    A NULL text counts as empty and an empty text fails ``few_words``. Repeated rows give repeated
    rows, NULL ids stay, an empty table gives an empty ledger and other columns are not read.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), measurements(F.col(text_col)).alias("m"))
    return measured.select("doc_id", "m.*").withColumn("fail_bits", fail_bits())


def passes(policy: str | list[str], bits: str = "fail_bits") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policies: dict[str, list[str]] = POLICIES) -> DataFrame:
    """Per policy and rule of it: documents that fail the rule, and documents that only this rule
    rejects (those that the policy would regain without it).

    The ledger is first counted per bit pattern, so what follows handles at most 2^rules rows.
    """
    patterns = ledger.groupBy("fail_bits").agg(F.count(F.lit(1)).alias("n"))
    rows = [
        F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(policy_mask(p_rules)).cast("long").alias("mask"), F.lit(policy_mask([r])).cast("long").alias("bit"))
        for p, p_rules in policies.items()
        for r in p_rules
    ]
    failed = F.col("fail_bits").bitwiseAND(F.col("mask"))
    return (
        patterns.select("fail_bits", "n", F.explode(F.array(*rows)).alias("x"))
        .select("fail_bits", "n", "x.*")
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(F.col("fail_bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(failed == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = "prose-1", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, all columns unchanged, whatever their names.

    Rows are judged one by one, so NULL ids and repeated rows need no special care; a NULL or
    empty text fails ``few_words`` and goes.
    """
    names = docs.columns
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), measurements(F.col(text_col)).alias("m"))
    bits = judged.select("row", "m.*").withColumn("fail_bits", fail_bits())
    return bits.where(passes(policy)).select("row.*")
