"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text) or (doc_id, text, source) tuples."""

    def make(rows, partitions=3):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, source = (row if isinstance(row, tuple) else (i, row))[:2] + ((row[2],) if isinstance(row, tuple) and len(row) > 2 else ("s",))
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs, spark):
    """NULLs in any column, empty and very long texts, ties, repeated rows, and columns whose names the
    operators use themselves."""
    from pyspark.sql import functions as F

    prose = " ".join(random.Random(1).choices([f"word{i}" for i in range(500)], k=80))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose), (4, prose), (5, prose), (None, prose + " x"), (6, "é😀 " + prose, None), (7, "long " * 60_000), (8, "x" * 50_000)]
    docs = make_docs(rows)
    for name in ("row", "fp", "m", "size", "block", "s", "length", "n", "kept", "fail_bits", "sequence_id", "shard", "component_id", "_id"):
        docs = docs.withColumn(name, F.lit(7))
    return docs


@pytest.fixture(scope="session")
def no_docs(make_docs, spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
