"""Corpus queries: each takes ``(spark, base_dir)``, where ``base_dir`` holds
one ``<table>.parquet`` per table, and runs one operator over whole tables.

Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ruleweave.llm import (bpe, collocations, exact_duplicates, fingerprints, html_text, language_model, near_duplicates, packing, quality, shards, token_alignment,
                           toxicity)
from ruleweave.llm.labelled import fold
from ruleweave.queries.common import table
from ruleweave.session import table_path


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents"), width=3, percent=85)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, base_dir, "pages"), html_text.train_on_layouts())


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    placed = shards.shard_by_size(table(spark, base_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, base_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    documents = table(spark, base_dir, "documents")
    return quality.quality(documents, quality.fit_forest(documents, table(spark, base_dir, "labels")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores; a fifth of the documents is held out of training."""
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document; a tenth is held out of training."""
    held_out = fold("doc_id", 10) == 0
    return language_model.score(table(spark, base_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_duplicates.exact_duplicates(spark, table_path(base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most often occur together."""
    return collocations.collocations(table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = token_alignment.aligned_documents(table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
