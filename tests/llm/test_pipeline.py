from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, odd_docs, no_docs, tokenizer):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, "").checkpoint()
            assert docs.columns == columns
        corpus_pipeline.STAGES[-1][1](spark, docs, "").count()


def test_the_whole_pipeline(spark, make_docs, tokenizer, tmp_path):
    rng = random.Random(12)
    prose = lambda: " ".join(rng.choices([f"word{i}" for i in range(900)], k=200))
    twice = prose()
    texts = [prose() for _ in range(20)] + [twice, twice, "bad " * 90, "mail jo@mail.example " + prose()]
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert 22 not in ids and 21 not in ids and len(ids) >= 20
    assert {"sequence_id", "offset", "ids"} <= set(packed[0].asDict())
