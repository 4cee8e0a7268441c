"""The decision runs on Structured Streaming, each run to the end of its
available input and returned as its sink reads back. Called again with the
same ``state_dir``, a run goes on where the last one stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ruleweave.queries.common import DEFAULT_VERSION, SEGMENT_VERSION, contracts, rule_documents, rules, table
from ruleweave.session import run_dir, settings, table_path
from ruleweave.sources.documents import CONTRACT_SCHEMA, TRICKLE_SCHEMA
from ruleweave.jobs.runs import daily_rules
from ruleweave.streaming import decisions as S


def _stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    # File streams take a single file only as a pattern; this one matches the table's own name alone.
    path = table_path(base_dir, name)
    return S.read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def stream_daily_decisions(spark: SparkSession, base_dir: str, version: str = DEFAULT_VERSION, state_dir: str | None = None) -> DataFrame:
    """Routing and the month's rules applied to documents as they arrive."""
    out = state_dir or run_dir(spark, "stream_daily_decisions")
    routes = daily_rules(rule_documents(spark, base_dir), version)
    query = S.run_decision_stream(
        _stream(spark, base_dir, "loan_contracts", CONTRACT_SCHEMA),
        routes,
        os.path.join(out, "decisions"),
        os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "decisions"))


def stream_treatment_dispatch(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Treatment messages published continuously as contracts arrive."""
    out = state_dir or run_dir(spark, "stream_treatment_dispatch")
    seg_rules = rules(spark, base_dir, SEGMENT_VERSION, "segment")
    messages = S.dispatch_stream(
        _stream(spark, base_dir, "loan_contracts", CONTRACT_SCHEMA), seg_rules, table(spark, base_dir, "debtors")
    )
    with settings(spark, S.TOPIC_FILES):
        query = S.run_dispatch_stream(messages, os.path.join(out, "topics"), os.path.join(out, "checkpoint"))
        query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "topics")).select("topic", "key", "value")


def stream_trickle_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The collection kept current as closing lines stream in."""
    out = state_dir or run_dir(spark, "stream_trickle_upsert")
    docs = contracts(spark, base_dir)
    queries = S.run_closing_stream(
        _stream(spark, base_dir, "trickle_closings", TRICKLE_SCHEMA),
        docs,
        os.path.join(out, "state"),
        os.path.join(out, "checkpoint"),
    )
    for q in queries:
        q.awaitTermination()
    return S.current_collection(spark, docs, os.path.join(out, "state"))
