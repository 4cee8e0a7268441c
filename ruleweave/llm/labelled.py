"""Bounded samples of labelled documents, for the models that learn from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents, chosen by a
    hash of their ids. Rows without an id or label are passed over."""
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
