"""Shared loading for the named queries: each takes ``(spark, base_dir)``,
where ``base_dir`` holds one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.operators.partitioning import spread_scan
from ruleweave.operators.prepare import prepare
from ruleweave.session import table_path
from ruleweave.sources.documents import CONTRACT_SCHEMA, read
from ruleweave.sources.rules import load_rule_set

DEFAULT_VERSION = "2024-11"
PREVIOUS_VERSION = "2024-10"
INITIAL_VERSION = "2024-10"
SEGMENT_VERSION = "2024-11"

CONTRACT_COLUMNS = CONTRACT_SCHEMA.fieldNames()
PREPARED_COLUMNS = CONTRACT_COLUMNS + ["Transicionan_1"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract collection with its fixed schema."""
    return read(spark, table_path(base_dir, "loan_contracts"), "parquet", CONTRACT_SCHEMA)


def prepared_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare(contracts(spark, base_dir))


def spread_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract collection over enough partitions to evaluate rules on."""
    return spread_scan(contracts(spark, base_dir))


def spread_prepared_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare(spread_contracts(spark, base_dir))


def rule_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "rule_files")


def rules(spark: SparkSession, base_dir: str, version: str, branch: str):
    return load_rule_set(rule_documents(spark, base_dir), version=version, branch=branch)


def with_columns_first(df: DataFrame, first: list[str]) -> DataFrame:
    """Put the listed columns first, in order; keep every other column after."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)
