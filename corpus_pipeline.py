"""From raw documents to training sequences, in stages.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is what the stage
before it kept and ``base_dir`` holds one ``<table>.parquet`` per table. All
stages but the last return documents with the columns that they got. ``run``
writes each stage's result to the shared folder and goes on from there, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.llm import near_duplicates, packing, quality, toxicity
from ruleweave.llm.queries import tokenizer_path
from ruleweave.llm.text import saved
from ruleweave.queries.common import table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or stand apart from good ones."""
    return quality.keep_good(docs, quality.fit_forest(docs, table(spark, base_dir, "labels")))


def keep_harmless(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_harmless(docs, toxicity.fit_toxicity(docs, table(spark, base_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    repeated = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_harmless),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
