"""Structured Streaming versions of the decision runs.

Routing and rules are row-local, so the batch plans run unchanged on a
streaming DataFrame. Every stream reads with a fixed schema, keeps its
progress in a checkpoint folder and writes to a sink that is exactly-once with
that checkpoint (a file sink, or ``foreachBatch`` writes keyed by batch id),
so a restart after a stop resumes without loss and without duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ruleweave.jobs.decisions import assign_daily, portfolio_decisions, segment
from ruleweave.operators.collection import CLOSING_FIELDS, apply_closings, contract_key
from ruleweave.operators.prepare import prepare
from ruleweave.operators.routing import DEFAULT_ROUTES, RouteConfig
from ruleweave.plans.ruleset import RuleSet
from ruleweave.sources.documents import PORTFOLIO_SCHEMA
from ruleweave.sources.sinks import to_messages


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet", max_files: int | None = None, **options
) -> DataFrame:
    """A file stream with a fixed schema (never inferred). A micro-batch takes
    all new files, or at most ``max_files``."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.options(**{k: str(v) for k, v in options.items()}).load(path)


# Process what is available and stop; a long-running deployment passes
# e.g. {"processingTime": "1 minute"} instead.
AVAILABLE_NOW = {"availableNow": True}

# For a session that publishes to topic folders, as long as the stream runs: a
# task writes to a file per topic as messages come. Without it, or from the 8th
# topic on, a task first sorts its messages by topic, which holds them all.
TOPIC_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _write_files(
    df: DataFrame, output: str, checkpoint: str, format: str = "parquet", partition_by=None, trigger=None
) -> StreamingQuery:
    writer = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(output)


def decide_stream(contracts: DataFrame, routes: Mapping[str, RuleSet], cfg: RouteConfig = DEFAULT_ROUTES) -> DataFrame:
    """Daily decisions for documents as they arrive (append-only)."""
    return assign_daily(prepare(contracts), routes, cfg)


def run_decision_stream(
    contracts: DataFrame,
    routes: Mapping[str, RuleSet],
    output: str,
    checkpoint: str,
    cfg: RouteConfig = DEFAULT_ROUTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start (or resume) the decision stream into an append-only file sink."""
    return _write_files(decide_stream(contracts, routes, cfg), output, checkpoint, trigger=trigger)


def dispatch_stream(
    contracts: DataFrame,
    segment_rules: RuleSet,
    debtors: DataFrame,
    topics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Treatment messages for segmented contracts as they arrive: a
    stream-static left join to the debtors, then one message per document."""
    topics = {"COA+PRE": "coa", "PRE": "pre"} if topics is None else dict(topics)
    segmented = segment(prepare(contracts), segment_rules).filter(F.col("tratamiento").isin(*topics))
    enriched = segmented.join(debtors, segmented["cc_contrato"] == debtors["cc_deudor"], "left").drop("cc_deudor")
    topic = None
    for value, name in topics.items():
        test = F.col("tratamiento") == F.lit(value)
        topic = F.when(test, F.lit(name)) if topic is None else topic.when(test, F.lit(name))
    return to_messages(enriched, topic)


def run_dispatch_stream(
    messages: DataFrame, output: str, checkpoint: str, format: str = "parquet", options=None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish messages; a file sink partitions them by topic (best under the
    settings ``TOPIC_FILES``), Kafka routes them by the ``topic`` column."""
    if format == "kafka":
        writer = messages.writeStream.format("kafka").options(**(options or {})).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    return _write_files(messages, output, checkpoint, format, partition_by=["topic"], trigger=trigger)


def closing_winners_stream(lines: DataFrame, fields=CLOSING_FIELDS) -> DataFrame:
    """Per contract, the best closing line seen so far (latest closing day,
    then file day, then line number), as a streaming aggregate whose state
    holds one row per contract. Late lines for older closings never win;
    reloaded lines are identical and change nothing."""
    keyed = lines.withColumn("__key", contract_key(F.col("contrato_id"))).filter(F.col("__key").isNotNull())
    best = F.max(F.struct("fecha_cierre", "fecha_archivo", "linea", *fields)).alias("best")
    return keyed.groupBy("__key").agg(best)


def run_closing_stream(
    lines: DataFrame,
    contracts: DataFrame,
    state_dir: str,
    checkpoint: str,
    id_column: str = "contrato_id",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep per-contract winners current; each micro-batch writes the winners
    it changed under its own batch id (rewritten if the batch is replayed)
    and its rejected lines beside them."""
    known = contracts.select(F.col(id_column).cast("long").alias("__key")).filter(F.col("__key").isNotNull()).distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(state_dir, "winners", f"batch={batch_id}"))

    winners = closing_winners_stream(lines)
    rejects = (
        lines.withColumn("__key", contract_key(F.col("contrato_id")))
        .join(known.withColumn("__known", F.lit(True)), "__key", "left")
        .withColumn("reason", F.when(F.col("__key").isNull(), "bad_id").when(F.col("__known").isNull(), "unknown_contract"))
        .filter(F.col("reason").isNotNull())
        .drop("__known")
    )
    reject_query = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint + "_rejects")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(os.path.join(state_dir, "rejects"))
    )
    winner_query = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [winner_query, reject_query]


def current_collection(spark: SparkSession, contracts: DataFrame, state_dir: str, fields=CLOSING_FIELDS) -> DataFrame:
    """The collection with the best closing per contract applied, from the
    winners the stream has written so far."""
    path = os.path.join(state_dir, "winners")
    try:
        winners = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return contracts  # nothing written yet
    best = winners.groupBy("__key").agg(F.max("best").alias("best"))
    flat = best.select("__key", *[F.col("best").getField(f).alias(f"__new_{f}") for f in fields])
    return apply_closings(contracts, flat)


def score_portfolio_stream(
    spark: SparkSession,
    folder: str,
    rules: RuleSet,
    output: str,
    checkpoint: str,
    schema: T.StructType | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decide contracts from portfolio CSV files as they land in ``folder``."""
    stream = read_stream(spark, folder, schema or PORTFOLIO_SCHEMA, "csv", header="true")
    return _write_files(portfolio_decisions(stream, rules), output, checkpoint, trigger=trigger)
