"""Patterns learned from the values of formatted columns.

A value is read as a row of pieces: words, numbers, slugs such as ``quick-leek-soup`` and single characters.
Pieces that many values share stay as they are, and all others become their kind, so values fall into a
few shapes. The common shapes of a column are joined into one pattern. If it gets too long or leaves out
too many values, fewer pieces stay as they are and the shapes become more general, step by step. A pattern
that has become so general that it matches another column's values refuses how those begin.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMATTED = ("cookTime", "prepTime", "datePublished", "image", "url")
MAX_LENGTH = 200
# A piece stays as it is if this share of the values have it; the first step is the most exact.
STEPS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
# Rarer shapes are left out, and a pattern should match this share of the values.
LEAST_SHAPE = 0.01
COVER = 0.95
# Share of another column's values that a pattern may match.
STRANGERS = 0.005
# Numbers in a shape whose width is looked at.
NUMBERS = 6

_PIECE = r"[A-Za-z0-9]*[A-Za-z][A-Za-z0-9]*(?:[-_]+[A-Za-z0-9]+)+|[A-Za-z]+|[0-9]+|[^A-Za-z0-9]"
_SLUG, _NUMBER = r"[\w-]+", r"\d+"


def _kind(piece: Column) -> Column:
    return (
        F.when(piece.rlike("^[0-9]+$"), _NUMBER).when(piece.rlike("^[a-z]+$"), "[a-z]+").when(piece.rlike("^[A-Z]+$"), "[A-Z]+")
        .when(piece.rlike("^[A-Za-z]+$"), "[A-Za-z]+").when(piece.rlike("^[A-Za-z0-9]"), _SLUG).otherwise(".")
    )


def joined(shapes: list[tuple[str, ...]]) -> str:
    """One pattern for several rows of parts, with what they begin or end with alike written once."""
    shapes = sorted(set(shapes), key=lambda s: (s == (), s))
    if len(shapes) == 1:
        return "".join(shapes[0])
    shortest = min(map(len, shapes))
    head = next((i for i in range(shortest) if len({s[i] for s in shapes}) > 1), shortest)
    tail = next((i for i in range(shortest - head) if len({s[-1 - i] for s in shapes}) > 1), shortest - head)
    if head or tail:
        return "".join(shapes[0][:head]) + joined([s[head : len(s) - tail] for s in shapes]) + "".join(shapes[0][len(shapes[0]) - tail :])
    first: dict[str, list[tuple[str, ...]]] = {}
    for s in filter(None, shapes):
        first.setdefault(s[0], []).append(s)
    options = list(dict.fromkeys(joined(group) for group in first.values()))
    if _SLUG in options:  # which single words match too
        options = [o for o in options if o == _SLUG or not re.fullmatch(r"[A-Za-z]+|\[[A-Za-z-]+\]\+|\\d\+", o)]
    if len(options) == 1 and () not in shapes:
        return options[0]
    return f"(?:{'|'.join(options)})" + "?" * (() in shapes)


def _covers(part: str, other: str) -> bool:
    """Whether one part of a shape matches all that another one matches."""
    return part == other or part == "[a-z]+" and other.isalpha() and other.islower() or part == "[A-Z]+" and other.isalpha() and other.isupper()


def _distinct(shapes: list[tuple[int, tuple[str, ...]]]) -> list[tuple[int, tuple[str, ...]]]:
    """The shapes without those that a more general one among them covers, whose values it takes over."""
    kept: dict[tuple[str, ...], int] = {}
    for n, shape in sorted(shapes, key=lambda x: (-sum(part.startswith("[") for part in x[1]), x[1])):
        general = next((k for k in kept if len(k) == len(shape) and all(map(_covers, k, shape))), shape)
        kept[general] = kept.get(general, 0) + n
    return sorted(((n, shape) for shape, n in kept.items()), reverse=True)


def _best(shapes: dict[float, list[tuple[int, tuple[str, ...]]]], values: int) -> str:
    """The pattern of the most exact step that is short enough and matches enough values, or else the one
    that matches most."""
    best = (0, "")
    for step in sorted(shapes):
        chosen, matched = [], 0
        for n, shape in _distinct(shapes[step]):
            if len(joined([*chosen, shape])) <= MAX_LENGTH:
                chosen.append(shape)
                matched += n
        if chosen:
            best = max(best, (matched, joined(chosen)), key=lambda b: b[0])
            if matched >= COVER * values:
                return joined(chosen)
    return best[1]


def learn_patterns(table: DataFrame, columns: tuple[str, ...] = FORMATTED) -> dict[str, str]:
    """A regular expression of at most ``MAX_LENGTH`` characters per column that its usual values match in
    full. NULL and '' are no values; a column without values has an empty pattern.

    Only pieces and shapes that a fixed share of the values have come to the driver, a few hundred at most.
    """
    values = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("x")).select("x.*")
    values = values.where("value != ''").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("pieces", F.regexp_extract_all("value", F.lit(_PIECE), F.lit(0)))
    totals = {r["name"]: r["n"] for r in values.groupBy("name").agg(F.sum("n").alias("n")).collect()}
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]) if totals else None
    if not totals:
        return dict.fromkeys(columns, "")
    held = values.select("name", "n", F.explode(F.array_distinct("pieces")).alias("piece")).groupBy("name", "piece").agg((F.sum("n") / F.first(total[F.col("name")])).alias("share"))
    common = held.where(F.col("share") >= STEPS[0]).groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("piece", "share"))).alias("shares"))

    def shape(step: float) -> Column:
        as_is = lambda p: F.coalesce(F.get(F.array(F.col("shares")[p]), F.lit(0)), F.lit(0.0)) >= step
        parts = F.transform("pieces", lambda p: F.when(as_is(p) & ~p.rlike("^[0-9]+$"), F.concat(F.lit("="), p)).otherwise(_kind(p)))
        return F.struct(F.lit(step).alias("step"), parts.alias("shape"))

    widths = F.transform(F.filter("pieces", lambda p: p.rlike("^[0-9]+$")), F.length)
    shaped = values.join(common, "name", "left").select("name", "n", widths.alias("widths"), F.explode(F.array(*map(shape, STEPS))).alias("x"))
    ends = [f(F.get("widths", F.lit(i))).alias(f"{name}{i}") for i in range(NUMBERS) for name, f in (("low", F.min), ("high", F.max))]
    counted = shaped.groupBy("name", "x.step", "x.shape").agg(F.sum("n").alias("n"), *ends)
    found: dict[str, dict[float, list[tuple[int, tuple[str, ...]]]]] = {c: {} for c in columns}
    for r in counted.where(F.col("n") >= LEAST_SHAPE * total[F.col("name")]).collect():
        parts, number = [], 0
        for part in r["shape"]:
            if part == _NUMBER:
                same = number < NUMBERS and r[f"low{number}"] == r[f"high{number}"] and r["n"] > 20
                parts.append(f"\\d{{{r[f'low{number}']}}}" if same and r[f"low{number}"] > 1 else _NUMBER)
                number += 1
            else:
                parts.append(re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", part[1:]) if part.startswith("=") else part)
        found[r["name"]].setdefault(r["step"], []).append((r["n"], tuple(parts)))
    return _set_apart(values, {c: _best(found[c], totals.get(c, 0)) for c in columns}, totals)


def _head(pattern: str) -> str:
    """The part at the start of a pattern that stands for itself."""
    head = re.match(r"(?:[^\\.^$|?*+()\[\]{}]|\\[^a-zA-Z0-9])*", pattern)[0]
    return re.sub(r"\\?.$", "", head) if re.match(r"[?*+{]", pattern[len(head) :]) else head


def _set_apart(values: DataFrame, patterns: dict[str, str], totals: dict[str, int]) -> dict[str, str]:
    """``patterns``, where one that matches another column's values refuses the start that all of those have
    and its own values do not have."""
    pairs = [(c, o) for c in patterns for o in patterns if c != o and patterns[c] and _head(patterns[o])]
    if not pairs:
        return patterns
    count = lambda name, pattern: F.coalesce(F.sum(F.when((F.col("name") == name) & F.col("value").rlike(pattern), F.col("n"))), F.lit(0))
    strange = [count(o, f"\\A(?:{patterns[c]})\\z").alias(f"s{i}") for i, (c, o) in enumerate(pairs)]
    own = [count(c, rf"\A{_head(patterns[o])}").alias(f"o{i}") for i, (c, o) in enumerate(pairs)]
    counts, out = values.agg(*strange, *own).first(), dict(patterns)
    for i, (c, o) in enumerate(pairs):
        refused = f"(?!{_head(patterns[o])}){out[c]}"
        if counts[f"s{i}"] > STRANGERS * totals[o] and counts[f"o{i}"] <= STRANGERS * totals[c] and len(refused) <= MAX_LENGTH:
            out[c] = refused
    return out


def column_patterns(table: DataFrame, columns: tuple[str, ...] = FORMATTED) -> DataFrame:
    """One row per column: its learned pattern, the number of values (neither NULL nor '') and how many of
    them match the pattern in full."""
    patterns = learn_patterns(table, columns)
    full = lambda c: F.col(c).rlike(f"\\A(?:{patterns[c]})\\z")
    counts = table.agg(*[F.count_if(F.col(c) != "").alias(f"n_{c}") for c in columns], *[F.count_if((F.col(c) != "") & full(c)).alias(f"m_{c}") for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(patterns[c]).alias("pattern"), F.col(f"n_{c}").alias("values"), F.col(f"m_{c}").alias("matched")) for c in columns]
    return counts.select(F.inline(F.array(*rows)))
