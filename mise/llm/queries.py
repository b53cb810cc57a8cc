"""Named queries over the corpus tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm import infill, manifest, minhash, mixing, packing, pii, quality, secrets, sharding, simhash, site_text, suffixes
from mise.session import ensure_checkpoint_dir, fresh_folder, table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _exact_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the prose policy."""
    ledger = quality.rule_ledger(_documents(spark, data_dir))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes("base-1")).alias("base_failed"),
        quality.passes("prose-1").alias("kept"),
        "fail_bits",
    )


def quality_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy and quality rule: the documents that fail it, and those that only this rule rejects."""
    return quality.ablation(quality.rule_ledger(_documents(spark, data_dir)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens, with a
    checksum of each piece's token ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_documents(spark, data_dir), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document, beside its source's size and target, and the
    first slot of the mix that reads it."""
    taken = mixing.Mix(_documents(spark, data_dir)).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: exact matches by kind, a digest of them, and all spans."""
    found = _documents(spark, data_dir).select("doc_id", pii.find_personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[_exact_of("found", kind) for kind in pii.KINDS],
        F.sha2(_listed(F.filter("found", lambda s: s["exact"])), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share word for word."""
    return suffixes.repeated_passages(_documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard that its id is placed in."""
    return sharding.place_in_shards(_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Every document's secrets: exact findings by rule, a digest of them, and all spans. With the path of a
    stored ledger, only contents and rules new to it are scanned; without one, a new ledger is made."""
    ensure_checkpoint_dir(spark)
    docs = _documents(spark, data_dir)
    found = secrets.findings(docs, secrets.extend_ledger(docs, ledger or fresh_folder(spark, "secret-ledger")))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])))
    exact = F.filter("spans", lambda s: s["rule"].isin(*secrets.EXACT))
    count = lambda rule: F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")
    return found.select("doc_id", *map(count, secrets.EXACT), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "blob")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the training text and of the text that
    is rebuilt from it."""
    rows = infill.restore(infill.fill_in_middle(_documents(spark, data_dir)))
    digests = [F.sha2(text, 256).alias(name) for text, name in (("output", "output_sha256"), ("text", "restored_sha256"))]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def alike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by its runs of four words; one document of each is kept."""
    groups = minhash.near_duplicate_groups(_documents(spark, data_dir), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and a trial: some texts are changed to lower case, and
    the root that the changed row leads to is compared with the manifest's."""
    docs = _documents(spark, data_dir)
    values = {name: F.col(name) for name in manifest.COLUMNS}
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = manifest.leaf(*(values | {"text": F.translate("text", upper, upper.lower())}).values())
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select("doc_id", "source", manifest.leaf(*values.values()).alias("leaf"), F.when(hit, changed).alias("changed"))
    found, root = manifest.witnesses(rows)
    proof = F.sha2(F.array_join(F.col("witness.siblings"), ""), 256)
    folded = found.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        proof.alias("proof_sha256"),
        manifest.fold(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = site_text.main_texts(spark.read.parquet(table_path(data_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
