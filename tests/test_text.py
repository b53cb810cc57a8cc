"""Word-based queries against a plain Python tokenizer over the same rows."""

from __future__ import annotations

import math
import os
import re

from mise.functions import default_stop_words
from mise.plans import dump_queries
from mise.plans.tables import dump
from tests.conftest import data_root


def tokens(text, stop):
    cleaned = re.sub(r"[^a-z ]", "", text.lower().replace("\n", " "))
    return [t for t in cleaned.split(" ") if t and t not in stop]


def test_tokens_tfidf_and_mention_terms(spark):
    data = os.path.join(data_root(), "odd")
    stop = set(default_stop_words())
    rows = dump(spark, data).collect()
    got = sorted((r["url"] or "", tuple(r["tokens"])) for r in dump_queries.ingredient_tokens(spark, data).collect())
    want = sorted((r["url"] or "", tuple(tokens(r["ingredients"], stop))) for r in rows if r["ingredients"] is not None)
    assert got == want

    docs = {}
    for r in rows:
        if r["url"] is None:
            continue
        docs.setdefault(r["url"], [])
        if r["ingredients"] is not None:
            docs[r["url"]] += tokens(r["ingredients"], stop)
    n = len(docs)
    df = {}
    for ts in docs.values():
        for t in set(ts):
            df[t] = df.get(t, 0) + 1
    want_w = {(u, t): (ts.count(t), df[t], ts.count(t) * math.log((n + 1) / (df[t] + 1))) for u, ts in docs.items() for t in set(ts)}
    got_w = {(r["url"], r["token"]): (r["tf"], r["df"], r["weight"]) for r in dump_queries.ingredient_tfidf(spark, data).collect()}
    assert set(got_w) == set(want_w)
    for k, (tf, d, w) in want_w.items():
        assert got_w[k][:2] == (tf, d) and abs(got_w[k][2] - w) < 1e-9

    mention = {}
    for r in rows:
        ing = r["ingredients"]
        if ing is None or "beef" in ing.lower():
            continue
        if "beef" in (r["name"] or "").lower() or "beef" in (r["description"] or "").lower():
            for t in set(tokens(ing, stop)):
                mention[t] = mention.get(t, 0) + 1
    got_m = {r["token"]: r["recipes"] for r in dump_queries.mention_only_terms(spark, data).collect()}
    assert got_m == mention
