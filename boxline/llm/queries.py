"""The text operators applied to the tables of a data folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, language, mixing, neardup, packing, quality, secrets, shards, topk, toxicity
from .common import fold_of, read


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near equal bytes."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        shards.text_bytes(F.col("text")).alias("bytes"), F.xxhash64("text").alias("text_hash"))
    sized = docs.select("doc_id", (F.col("bytes") + 16).alias("size"), "text_crc32", "text_hash")
    return shards.byte_shards(sized, "size", ["text_hash", "doc_id"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixed_words(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    groups = neardup.near_duplicate_groups(docs, shingle_words=4, max_bits=4, keep_text=False)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document, by windows of ten words."""
    found = decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def _joined(spans):
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by the character network."""
    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secrets.KINDS]
    base = _joined(F.filter("secrets", lambda s: s.kind != "model"))
    return found.select("doc_id", *counts[:3], F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"), counts[3])


def _scored(spark: SparkSession, data_dir: str, method, folds: int, held_out: int, cut: float) -> DataFrame:
    """Every document scored by a classifier that saw no labels of the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = method.fit(docs, labels.where(fold_of("doc_id", folds) != held_out))
    scored = docs.select("doc_id", method.score(docs, model).alias("score"))
    return scored.select("doc_id", (fold_of("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out of training."""
    return _scored(spark, data_dir, toxicity, 5, 0, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fold of four is held out of training."""
    return _scored(spark, data_dir, quality, 4, 2, quality.GOOD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors for every vector whose id is divisible by 20."""
    found = topk.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
    return found.select(F.col("query_key").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return language.identify(pages, read(spark, data_dir, "documents")).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds the tokenizer files; by default the environment's ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
