"""Every address and number here is made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mise.llm import pii

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    parts = ["a@b.c", "@", ".", "1", "255", "256", "4111 1111 1111 1111", "4111-1111", "+", "+1 (555) 010-2000", " ", "x_", "-", "%", "é", "(", "10.0.0.1", "007", "a@b"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in p.finditer(text) if valid(k, m[0])]
        assert pii.exact_spans(text) == want, text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000):
        pii.exact_spans(text)


def test_the_field_finds_held_out_spans():
    field, rng = pii.trained_field(), random.Random(77)
    found = wrong = missed = 0
    for _ in range(300):
        words, truth = pii.made_up_sentence(rng)
        got = set(field.decode(words))
        found, wrong, missed = found + len(got & truth), wrong + len(got - truth), missed + len(truth - got)
    assert found > 150 and wrong + missed < 0.05 * found


def test_redaction_covers_what_the_patterns_miss(make_docs):
    texts = ["write to jo@mail.example, now", "call (555) 010-2000 today", "jo (at) mail (dot) org please", "in 2019 we sold 1,200 units at 3.50", None]
    rows = {r.doc_id: r for r in pii.redact(make_docs(texts)).collect()}
    assert rows[0].text == "write to [EMAIL], now" and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == "call [PHONE] today"
    assert rows[2].text == "[EMAIL] please"
    assert rows[3].text == texts[3] and rows[4].text is None


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    found = odd_docs.select("doc_id", pii.find_personal_data(F.col("text")).alias("f")).collect()
    assert len(found) == odd_docs.count() and not any(r.f for r in found)
    assert pii.redact(odd_docs).columns == odd_docs.columns
    assert sorted(map(str, pii.redact(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert pii.redact(no_docs).count() == 0
