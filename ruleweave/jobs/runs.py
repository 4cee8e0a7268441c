"""End-to-end runs that read, decide and write.

Each run validates every rule file it needs and builds the whole plan before
its first write, writes its collection once (``overwrite``, so a rerun after a
stop yields the same collection), and refuses an output equal to its input.
Per-rule coverage is gathered by ``DataFrame.observe`` during that single
write, not by a second pass over the data.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.jobs.decisions import ROUTE_COLUMN, assign_daily_detailed, assign_initial_detailed, segment
from ruleweave.operators.collection import apply_closings, winning_closings
from ruleweave.operators.history import SERIES, extend_history, history_rows, with_history
from ruleweave.operators.joins import left_join
from ruleweave.operators.prepare import prepare
from ruleweave.operators.routing import DEFAULT_ROUTES, OVERDUE, TRICKLE, RouteConfig, select_treatment
from ruleweave.operators.rules import AppliedRules
from ruleweave.plans.ruleset import RuleSet
from ruleweave.session import run_dir
from ruleweave.sources.documents import read
from ruleweave.sources.rules import load_rule_set
from ruleweave.sources.sinks import publish, refuse_same, to_messages, write


def coverage(applied: AppliedRules) -> DataFrame:
    """One row per rule: skipped, conditions dropped, and rows its remaining
    conditions matched when it was reached (NULL when skipped). The counts are
    metrics gathered while the decided rows are computed once (no-op sink)."""
    applied.df.write.format("noop").mode("overwrite").save()
    return _coverage_from(applied.df.sparkSession, applied, applied.hit_counts())


def _coverage_from(spark: SparkSession, applied: AppliedRules, counts: dict) -> DataFrame:
    rows = [
        (
            r.file_name,
            r.rule_pos,
            None if r.rule is None else str(r.rule),
            r.skipped,
            r.dropped_conditions,
            None if r.hit_column is None else int(counts.get(r.hit_column, 0)),
        )
        for r in applied.reports
    ]
    schema = "file_name string, rule_pos int, rule string, skipped boolean, dropped_conditions int, rows_matched bigint"
    return spark.createDataFrame(rows, schema)


def daily_rules(documents: DataFrame, version: str) -> dict[str, RuleSet]:
    return {
        OVERDUE: load_rule_set(documents, version=version, branch=OVERDUE),
        TRICKLE: load_rule_set(documents, version=version, branch=TRICKLE),
    }


def run_daily(
    contracts: DataFrame,
    routes: Mapping[str, RuleSet],
    output_path: str | None,
    input_path: str | None = None,
    coverage_path: str | None = None,
    cfg: RouteConfig = DEFAULT_ROUTES,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    overlap: str = "last",
    unmatched: str = "drop",
    strict: bool = False,
) -> DataFrame:
    """Prepare, route, decide and write the daily collection once; write the
    per-rule coverage as Parquet to ``coverage_path``. Returns the collection
    as read back.

    A document store takes its ``format``, its ``options`` (for writing and
    reading back) and no ``output_path``. ``overlap``, ``unmatched`` and
    ``strict`` are those of ``assign_daily``.
    """
    refuse_same(input_path, output_path)
    spark = contracts.sparkSession
    applied = assign_daily_detailed(prepare(contracts), routes, cfg, overlap, unmatched, strict, hits=True)
    write(applied.df, output_path, format, "overwrite", options)
    if coverage_path:
        write(_coverage_from(spark, applied, applied.hit_counts()), coverage_path, "parquet", "overwrite")
    return read(spark, output_path, format, options=options)


def run_initial(
    contracts: DataFrame,
    rules: RuleSet,
    output_path: str | None,
    input_path: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Initial assignment of every contract, written once, into the same kinds
    of store as ``run_daily``."""
    refuse_same(input_path, output_path)
    applied = assign_initial_detailed(contracts, rules, strict=strict)
    write(applied.df, output_path, format, "overwrite", options)
    return read(contracts.sparkSession, output_path, format, options=options)


def segmented(contracts: DataFrame, rules: RuleSet) -> DataFrame:
    """Prepared contracts with the treatment the segmentation rules give."""
    return segment(prepare(contracts), rules)


def dispatch_messages(
    segmented_contracts: DataFrame,
    debtors: DataFrame,
    topics: Mapping[str, str] | None = None,
    treatment: str = "tratamiento",
    hot: dict | None = None,
) -> DataFrame:
    """Messages for each contract whose treatment maps to a topic (exact
    match), with the debtor's contact data; one message per document.
    ``hot`` maps debtor keys to their number of salts (measured on the input when absent)."""
    topics = {"COA+PRE": "coa", "PRE": "pre"} if topics is None else dict(topics)
    chosen = segmented_contracts.filter(F.col(treatment).isin(*topics))
    enriched = left_join(chosen, debtors, "cc_contrato", "cc_deudor", hot=hot)
    topic = None
    for value, name in topics.items():
        test = F.col(treatment) == F.lit(value)
        topic = F.when(test, F.lit(name)) if topic is None else topic.when(test, F.lit(name))
    return to_messages(enriched, topic)


def run_dispatch(messages: DataFrame, format: str = "kafka", options: Mapping[str, str] | None = None, path: str | None = None) -> None:
    publish(messages, format, options, path)


def treatment_messages(segmented_contracts: DataFrame, debtors: DataFrame, value: str, topic: str) -> DataFrame:
    """Messages for one treatment only."""
    return dispatch_messages(select_treatment(segmented_contracts, value), debtors, {value: topic})


def replay_days(
    spark: SparkSession,
    contracts: DataFrame,
    lines: DataFrame,
    documents: DataFrame,
    state_dir: str,
    version_for_day,
    cfg: RouteConfig = DEFAULT_ROUTES,
    coverage: bool = False,
    history: bool = False,
) -> DataFrame:
    """Replay the daily cycle: per file day, merge that day's closing lines,
    then run the daily job on the previous day's output.

    The state after each day is written under ``state_dir/day=<date>``, which
    cuts lineage day by day; a day counts as done once its write committed, so
    a restart resumes after the last completed day. With ``coverage`` the rows
    each rule matched that day (counted while the day's state is written) go to
    ``state_dir/coverage/day=<date>``, and a day is complete only once both
    writes committed; a day cut short between them is rerun from the previous
    day's state, which gives the same result.

    With ``history`` each document carries the series of its decisions, which
    ``replayed_history`` reads from ``state_dir``. Documents that leave on a day
    are kept in that day's state, marked, and go no further. A ``state_dir``
    must be resumed with the ``history`` it was begun with.
    """
    days = [r[0] for r in lines.select("fecha_archivo").distinct().orderBy("fecha_archivo").collect()]
    rules_cache: dict[str, dict[str, RuleSet]] = {}
    state = with_history(prepare(contracts)) if history else prepare(contracts)
    last = winners = schema = None
    for day in days:
        path = os.path.join(state_dir, f"day={day.isoformat()}")
        covered = os.path.join(state_dir, "coverage", f"day={day.isoformat()}")
        if _committed(spark, path) and (not coverage or _committed(spark, covered)):
            last = path
            continue
        if last is not None:
            state = _staying((spark.read.schema(schema) if schema else spark.read).parquet(last))
        if winners is None:  # of every day at once, so that a day only looks them up
            closings = winning_closings(lines, within=["fecha_archivo"])
            closings_path = run_dir(spark, "replayed_closings")
            write(closings, closings_path, "parquet", "overwrite")
            winners = spark.read.schema(closings.schema).parquet(closings_path)
        version = version_for_day(day)
        if version not in rules_cache:
            rules_cache[version] = daily_rules(documents, version)
        merged = apply_closings(state, winners.filter(F.col("fecha_archivo") == F.lit(day)).drop("fecha_archivo"))
        unmatched = "keep" if history else "drop"
        applied = assign_daily_detailed(prepare(merged), rules_cache[version], cfg, unmatched=unmatched, hits=coverage, keep_route=history)
        decided = applied.df
        if history:
            routed = F.col(ROUTE_COLUMN).isNotNull()
            decided = extend_history(decided, F.lit(day), routed).withColumn(LEFT, ~routed).drop(ROUTE_COLUMN)
        write(decided, path, "parquet", "overwrite")
        schema = decided.schema
        if coverage:
            daily = _coverage_from(spark, applied, applied.hit_counts()).withColumn("day", F.lit(day))
            write(daily.coalesce(1), covered, "parquet", "overwrite")
        last = path
    return (_staying(spark.read.parquet(last)) if last is not None else state).drop(SERIES)


#: Marks documents that no route took on the day of a state.
LEFT = "__left"


def _staying(state: DataFrame) -> DataFrame:
    return state.where(~F.col(LEFT)).drop(LEFT) if LEFT in state.columns else state


def replayed_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """The decisions of a replay run with ``history``: one row per document and
    longest series of successive replayed days with equal decisions, from the
    last day's state and the documents that left earlier."""
    states = spark.read.option("basePath", state_dir).parquet(os.path.join(state_dir, "day=*"))
    last = states.agg(F.max("day")).first()[0]
    return history_rows(states.where(F.col(LEFT) | (F.col("day") == F.lit(last))))


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` completed: the job commit leaves a
    ``_SUCCESS`` marker, which a failed or interrupted write never does."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
