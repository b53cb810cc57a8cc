from __future__ import annotations

import random
import re

from mise.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The plain statement of five measurements."""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_measurements_equal_a_plain_count():
    rng = random.Random(2)
    texts = ["", "a", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n x y z\x1fq", "😀 é #$\n"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "dé ", "\n", "\t", "| ", "\x85"]) for _ in range(rng.randint(1, 90))) for _ in range(300)]
    for text in texts:
        assert quality.measure(text)[:5] == counted(text), text


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = quality.rule_ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    few = quality.policy_mask(["few_words"])
    assert all(r.fail_bits & few for r in rows if r.doc_id in (1, 2, 3))
    kept = quality.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 4, 4, 5, 6]
    assert quality.rule_ledger(no_docs).count() == quality.keep_good_documents(no_docs).count() == 0


def test_policies_and_ablation_follow_from_the_bits(make_docs):
    prose = " ".join(f"word{i}" for i in range(40))
    shout = " ".join(f"LOUD{i}!!" for i in range(40))
    ledger = quality.rule_ledger(make_docs([prose, shout, "| " * 40, "too short", prose + " ###"]))
    verdicts = {r.doc_id: r.ok for r in ledger.select("doc_id", quality.passes("prose-1").alias("ok")).collect()}
    assert verdicts == {0: True, 1: False, 2: False, 3: False, 4: True}
    effect = {(r.policy, r.rule): (r.failed, r.only_this_rule) for r in quality.ablation(ledger).collect()}
    assert effect["prose-1", "shouting"] == (1, 1)
    assert effect["prose-1", "few_words"] == (1, 1)
    assert effect["base-1", "repeated_passages"] == (1, 1)
