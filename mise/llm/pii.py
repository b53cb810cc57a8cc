"""Personal data in texts: exact patterns, and a semi-Markov conditional random field beside them.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and phone numbers. The
field adds what is written in other ways (a phone number without its plus, an address spelt with
"at" and "dot", a number with marks between its groups). It scores whole spans of up to six words,
so that a feature may look at all digits of a number at once, and dynamic programming over the span
ends chooses boundaries and kinds together. Only the surroundings of digits and at signs are scored.

The field is trained on sentences made up by rule, so it needs no labels and is the same in every run.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone"]
MAX_WORDS = 6
CONTEXT = 4
# Weights of a feature that no training sentence had: what looks like nothing known is left alone.
UNSEEN = [-3.0] * len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIGGER = re.compile(r"[0-9]|@|[(\[]at[)\]]", re.IGNORECASE)

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("exact", T.BooleanType())]
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = "0246813579"
    return sum(int(double[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _octets(parts) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in parts)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """A run of local characters, an at sign and a dotted domain; linear in the text's length."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind that pass the kind's check, by kind and start."""
    spans = [("email", *s) for s in emails(text)]
    if not re.search("[0-9]", text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m.groups())]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _inner(word: str) -> tuple[int, int]:
    """Where a word begins and ends without the marks around it."""
    left = len(word) - len(word.lstrip("\"'<[{#*$%&|!?,;:."))
    return left, max(left, len(word.rstrip("\"'>]}#*$%&|!?,;:.")))


def span_features(words: list[str], first: int, last: int) -> list[str]:
    """What the field sees of the span from word ``first`` up to ``last``."""
    span = " ".join(words[first:last])
    digits = _NOT_DIGIT.sub("", span)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", span))[:24]
    n = len(digits)
    size = "none" if not n else "few" if n < 7 else "local" if n < 9 else "phone" if n < 13 else "long" if n < 20 else "more"
    features = ["bias", f"shape {shape}", f"digits {size}", f"words {last - first}", f"words {last - first} digits {size}"]
    if 13 <= n <= 19 and not re.search("[^0-9 -]", span):
        features.append(f"check digit {luhn(digits)}")
    parts = re.split(r"[. ]+", span)
    if len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts):
        features.append(f"octets {_octets(parts)}")
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    if 2 <= len(groups) <= 5:
        features.append("groups " + " ".join(map(str, groups)))
    if re.search(r"@|[(\[]at[)\]]", span, re.IGNORECASE):
        features.append("at sign" + (" and dot" if re.search(r"\w\.\w|[(\[]dot[)\]]", span, re.IGNORECASE) else ""))
    if re.search(r"[^\W\d_]", span):
        features.append("letters")
    return features


class SpanField:
    """Weights of a semi-Markov conditional random field without links between neighbouring spans."""

    def __init__(self):
        self.weights: dict[str, list[float]] = {}

    def scores(self, features: list[str]) -> list[float]:
        rows = [self.weights.get(f, UNSEEN) for f in features]
        return [sum(column) for column in zip(*rows)]

    def decode(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The best cut of the words into spans of a kind and single words of none."""
        best, back = [0.0], [(0, "")]
        triggers = [bool(_TRIGGER.search(w)) for w in words]
        for last in range(1, len(words) + 1):
            top = (best[last - 1], last - 1, "")
            for first in range(max(0, last - MAX_WORDS), last):
                # Marks alone neither begin nor end a span, and plain words alone are none.
                if not words[first] or not words[last - 1] or not any(triggers[first:last]):
                    continue
                for kind, score in zip(KINDS, self.scores(span_features(words, first, last))):
                    top = max(top, (best[first] + score, first, kind))
            best.append(top[0])
            back.append(top[1:])
        spans, last = [], len(words)
        while last:
            first, kind = back[last]
            if kind:
                spans.append((first, last, kind))
            last = first
        return spans[::-1]

    def learn(self, words: list[str], truth: set[tuple[int, int, str]], squares: dict[str, list[float]], rate: float = 0.5) -> None:
        """One step up the likelihood of the true spans, by the forward and backward sums over cuts."""
        n = len(words)
        seen = {(i, j): span_features(words, i, j) for j in range(1, n + 1) for i in range(max(0, j - MAX_WORDS), j)}
        for features in seen.values():
            for f in features:
                self.weights.setdefault(f, [-0.5] * len(KINDS))
                squares.setdefault(f, [1e-2] * len(KINDS))
        mass = {s: [math.exp(min(x, 30.0)) for x in self.scores(f)] for s, f in seen.items()}
        ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
        for j in range(1, n + 1):
            ahead[j] = ahead[j - 1] + sum(ahead[i] * sum(mass[i, j]) for i in range(max(0, j - MAX_WORDS), j))
        for i in range(n - 1, -1, -1):
            behind[i] = behind[i + 1] + sum(behind[j] * sum(mass[i, j]) for j in range(i + 1, min(n, i + MAX_WORDS) + 1))
        for (i, j), features in seen.items():
            for k, kind in enumerate(KINDS):
                slope = ((i, j, kind) in truth) - ahead[i] * mass[i, j][k] * behind[j] / ahead[n]
                if abs(slope) > 1e-4:
                    for f in features:
                        squares[f][k] += slope * slope
                        self.weights[f][k] += rate * slope / math.sqrt(squares[f][k])


def made_up_sentence(rng: random.Random) -> tuple[list[str], set[tuple[int, int, str]]]:
    """Invented words with at most one piece of invented personal data and some harmless numbers."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9)))
    words = [name() for _ in range(rng.randint(2, 4))]
    harmless = [
        lambda: digits(rng.randint(1, 6)),
        lambda: f"{rng.randint(1, 31)}.{rng.randint(1, 12)}.{rng.randint(1900, 2030)}",
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        lambda: f"{rng.randint(0, 20)}.{rng.randint(0, 20)}.{rng.randint(0, 99)}",
        lambda: f"{digits(rng.randint(1, 3))},{digits(3)}.{digits(2)}",
        lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 32, 40]))),
        lambda: next(d for d in iter(lambda: digits(rng.randint(13, 19)), "") if not luhn(d)),
        lambda: f"{digits(2)}:{digits(2)}",
        lambda: f"@{name()}",
        lambda: f"{digits(3)} {digits(3)}",
        lambda: f"{digits(rng.randint(20, 40))}",
    ]
    card = digits(15)
    card += next(d for d in "0123456789" if luhn(card + d))
    area, local = digits(3), f"{digits(3)}-{digits(4)}"
    end = rng.choice(["com", "org", "net", "example"])
    private = [
        ("phone", f"({area}) {local}"), ("phone", f"{area}-{local}"), ("phone", f"+{digits(1)} ({area}) {local}"), ("phone", f"{area}.{digits(3)}.{digits(4)}"),
        ("phone", f"00{digits(2)} {digits(3)} {digits(3)} {digits(3)}"), ("phone", f"{area} {digits(3)} {digits(4)}"),
        ("email", f"{name()} (at) {name()} (dot) {end}"), ("email", f"{name()}(at){name()}.{end}"), ("email", f"{name()}.{name()}@{name()}.{end}"),
        ("email", f"{name()} [at] {name()} [dot] {end}"), ("email", f"{name()} @ {name()}.{end}"),
        ("card", card), ("card", " ".join(card[i : i + 4] for i in range(0, 16, 4))), ("card", "-".join(card[i : i + 4] for i in range(0, 16, 4))),
        ("ip", ".".join(str(rng.randint(0, 255)) for _ in range(4))),
    ]
    truth = set()
    if rng.random() < 0.6:
        kind, text = rng.choice(private)
        truth.add((len(words), len(words) + len(text.split()), kind))
        words += text.split()
    else:
        words += rng.choice(harmless)().split()
    words.append(name())
    if rng.random() < 0.5:
        words += [*rng.choice(harmless)().split(), name()]
    return words, truth


@lru_cache(maxsize=1)
def trained_field(sentences: int = 600, passes: int = 3, seed: int = 5) -> SpanField:
    field, squares, rng = SpanField(), {}, random.Random(seed)
    examples = [made_up_sentence(rng) for _ in range(sentences)]
    for _ in range(passes):
        for words, truth in examples:
            field.learn(words, truth, squares)
    return field


def personal_spans(text: str | None, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """All spans of a whole text by kind and start, in code points; True marks the exact patterns'.
    The field's spans are those that touch no exact one."""
    text = text or ""
    if not _TRIGGER.search(text):
        return []
    exact = exact_spans(text)
    spans = [(*s, True) for s in exact]
    taken = sorted((start, end) for _, start, end in exact)
    places = [m.span() for m in _WORD.finditer(text)]
    near, until = [], 0
    for i, (start, end) in enumerate(places):
        if _TRIGGER.search(text, start, end):
            low = max(i - CONTEXT, until)
            near += range(low, min(i + CONTEXT + 1, len(places)))
            until = near[-1] + 1
    run: list[int] = []
    at = 0
    for i in [*near, None]:
        if run and i != run[-1] + 1:
            cut = [(places[k][0] + a, places[k][0] + b) for k in run for a, b in [_inner(text[slice(*places[k])])]]
            for first, last, kind in field.decode([text[a:b] for a, b in cut]):
                start, end = cut[first][0], cut[last - 1][1]
                while at < len(taken) and taken[at][1] <= start:
                    at += 1
                if end > start and not any(a < end and b > start for a, b in taken[at : at + 8]):
                    spans.append((kind, start, end, False))
            run = []
        run.append(i)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(text: Column) -> Column:
    """The personal data of whole texts: an array of (kind, start, end, exact) by kind and start,
    places in code points, ends exclusive. NULL and empty texts have none."""
    field = trained_field()

    @F.pandas_udf(T.ArrayType(SPAN))
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(SPAN.names, s)) for s in personal_spans(t, field)] for t in batch], dtype="object")

    return of(text)


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as [PHONE].

    Spans that overlap are replaced together, under the first one's kind. All rows and columns stay;
    ``length_col``, where there is one, is set to the length of the changed text. NULL stays NULL.
    """
    field = trained_field()

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if t is None else redacted(t, field) for t in batch], dtype="object")

    changed = docs.withColumn(text_col, clean(F.col(f"`{text_col}`")))
    if length_col not in docs.columns:
        return changed
    kind = docs.schema[length_col].dataType
    return changed.withColumn(length_col, F.coalesce(F.length(text_col).cast(kind), F.col(length_col)))


def redacted(text: str, field: SpanField) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(personal_spans(text, field), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
