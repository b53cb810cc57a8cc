from __future__ import annotations

import hashlib
import random
import re

from mise.llm import infill


def plain_output(doc_id, text):
    """The transformation written for one text at a time."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, **how):
    rows = infill.restore(infill.fill_in_middle(docs, **how), **how).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    want = sorted(((i, *plain_output(i, t), t or "") for i, t in texts), key=repr)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in rows), key=repr) == want
    return rows


def test_equals_the_plain_transformation_and_back(make_docs):
    rng = random.Random(2)
    pieces = ["ab", "Z", " ", "é", "😀", "<", ">", "P", "<P", "S>", "\n", "\0", "9", "-", "ß"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(600)]
    texts += ["a <P> b", "<M>", "x<S", "P>", "<", ">", "M>", "<S>"] * 5
    forms = {r.form for r in check(make_docs(texts))}
    assert forms == {"plain", "psm", "spm"}


def test_texts_longer_than_a_chunk(make_docs):
    check(make_docs(["word " * 40, "", "a", "", None, "é" * 60, "x y z"] * 6, partitions=1), chunk_bytes=50)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = check(odd_docs)
    assert len(rows) == odd_docs.count()
    assert infill.restore(infill.fill_in_middle(no_docs)).count() == 0
