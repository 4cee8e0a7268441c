"""The decision runs and the reports over their results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.jobs import runs
from ruleweave.jobs.decisions import (
    assign_daily,
    assign_daily_detailed,
    assign_daily_versions,
    assign_initial,
    compare_versions,
    portfolio_decisions,
    segment,
)
from ruleweave.operators import reports
from ruleweave.operators.combine import combine
from ruleweave.operators.joins import hot_keys
from ruleweave.operators.prepare import DECISION_COLUMNS, clear_decisions
from ruleweave.operators.routing import HOLD, OVERDUE, TRICKLE, select_route
from ruleweave.operators.rules import apply_rules
from ruleweave.plans.ruleset import RuleSet
from ruleweave.queries.common import (
    DEFAULT_VERSION,
    INITIAL_VERSION,
    PREPARED_COLUMNS,
    PREVIOUS_VERSION,
    SEGMENT_VERSION,
    rule_documents,
    rules,
    table,
    with_columns_first,
)
from ruleweave.queries.common import spread_contracts as contracts
from ruleweave.queries.common import spread_prepared_contracts as prepared_contracts
from ruleweave.session import run_dir, table_path
from ruleweave.sources.documents import PORTFOLIO_SCHEMA, read
from ruleweave.sources.rules import load_valid_rule_sets, valid_versions
from ruleweave.sources.sinks import append_all, read_merged, read_published, write


def _daily_routes(spark: SparkSession, base_dir: str, version: str = DEFAULT_VERSION) -> dict[str, RuleSet]:
    return runs.daily_rules(rule_documents(spark, base_dir), version)


def daily_frame(spark: SparkSession, base_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """The daily run's rows, not written."""
    return assign_daily(prepared_contracts(spark, base_dir), _daily_routes(spark, base_dir, version))


def daily_assignment(spark: SparkSession, base_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Prepare, route, decide with the month's overdue and trickle rule files,
    and write one decision collection (with per-rule coverage beside it)."""
    out = run_dir(spark, "daily_assignment")
    return runs.run_daily(
        contracts(spark, base_dir),
        _daily_routes(spark, base_dir, version),
        os.path.join(out, "decisions"),
        input_path=table_path(base_dir, "loan_contracts"),
        coverage_path=os.path.join(out, "coverage"),
    )


def initial_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clear decisions, empty the agency and apply the initial rule file to
    every contract; overwrite the output once."""
    rs = rules(spark, base_dir, INITIAL_VERSION, "initial")
    out = os.path.join(run_dir(spark, "initial_assignment"), "decisions")
    return runs.run_initial(contracts(spark, base_dir), rs, out, input_path=table_path(base_dir, "loan_contracts"))


def daily_assignment_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily run under every month whose overdue and trickle files are
    both valid, stacked and tagged by version, in one pass."""
    docs = rule_documents(spark, base_dir)
    versions = valid_versions(docs, PREPARED_COLUMNS)
    per_version = {v: runs.daily_rules(docs, v) for v in versions}
    return assign_daily_versions(prepared_contracts(spark, base_dir), per_version)


def segment_treatments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment per contract from the segmentation rule file, written back
    to the collection (a new version of it) and returned as read back."""
    path = os.path.join(run_dir(spark, "segment_treatments"), "collection")
    write(_segmented(spark, base_dir), path, "parquet", "overwrite")
    return spark.read.parquet(path).select("_id", "contrato_id", "cc_contrato", "tratamiento")


def _segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    rs = rules(spark, base_dir, SEGMENT_VERSION, "segment")
    return segment(prepared_contracts(spark, base_dir), rs)


def dispatch_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    # Hot debtors are measured on the stored collection's key column, which is
    # cheap to scan, rather than on the segmented rows.
    hot = hot_keys(contracts(spark, base_dir), "cc_contrato")
    return runs.dispatch_messages(_segmented(spark, base_dir), table(spark, base_dir, "debtors"), hot=hot)


def dispatch_treatment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """COA+PRE contracts to topic coa and PRE to topic pre, with debtor
    contact data; published once and returned as read back."""
    path = os.path.join(run_dir(spark, "dispatch"), "topics")
    runs.run_dispatch(dispatch_frame(spark, base_dir), format="parquet", path=path)
    return read_published(spark, path)


def treatment_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.topic_counts(dispatch_frame(spark, base_dir))


def write_decisions_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace an output collection, which holds the contracts as stored, with
    the prepared contracts; the result is the location read back."""
    path = os.path.join(run_dir(spark, "overwrite"), "collection")
    write(contracts(spark, base_dir), path, "parquet", "overwrite")
    write(prepared_contracts(spark, base_dir), path, "parquet", "overwrite")
    return spark.read.parquet(path)


def _branches(spark: SparkSession, base_dir: str, version: str = DEFAULT_VERSION) -> list[DataFrame]:
    prepared = prepared_contracts(spark, base_dir)
    source = prepared.schema
    routes = _daily_routes(spark, base_dir, version)
    hold = clear_decisions(select_route(prepared, HOLD))
    overdue = apply_rules(select_route(prepared, OVERDUE), routes[OVERDUE], source)
    trickle = apply_rules(clear_decisions(select_route(prepared, TRICKLE)), routes[TRICKLE], source)
    return [hold, overdue, trickle]


def append_branch_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch appended on its own (hold, overdue, trickle) to one
    location, read back with columns merged by name."""
    path = os.path.join(run_dir(spark, "append"), "collection")
    append_all(_branches(spark, base_dir), path)
    return with_columns_first(read_merged(spark, path), [c for c in PREPARED_COLUMNS])


def union_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union by name of the three routed branches (no rules)."""
    prepared = prepared_contracts(spark, base_dir)
    frames = [
        select_route(prepared, OVERDUE),
        clear_decisions(select_route(prepared, TRICKLE)),
        clear_decisions(select_route(prepared, HOLD)),
    ]
    return combine(frames).select("_id", "contrato_id", "status", "regla", "Canal")


def portfolio_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, table_path(base_dir, "portfolio_extract"), "parquet", PORTFOLIO_SCHEMA)


def portfolio_initial_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    rs = rules(spark, base_dir, INITIAL_VERSION, "initial")
    out = portfolio_decisions(portfolio_frame(spark, base_dir), rs)
    first = ["Tipo_de_Cartera", "Status", "dias_vencidos_inicial", "producto", "sucursal", *DECISION_COLUMNS, "agencia"]
    return with_columns_first(out, first)


def large_rule_set(spark: SparkSession, base_dir: str) -> RuleSet:
    """Every valid non-segmentation rule file, concatenated by publication."""
    sets = load_valid_rule_sets(rule_documents(spark, base_dir), PREPARED_COLUMNS, exclude_branches=["segment"])
    combined = sets[0]
    for rs in sets[1:]:
        combined = combined.concat(rs, "all_rules")
    return combined


def large_rule_set_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_initial(contracts(spark, base_dir), large_rule_set(spark, base_dir))


def rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule of the daily run: skipped, dropped conditions, rows matched."""
    applied = assign_daily_detailed(prepared_contracts(spark, base_dir), _daily_routes(spark, base_dir), hits=True)
    return runs.coverage(applied)


def decision_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rule set each value of the daily run, to answer why a contract
    got its strategy and channel. One pass: the last writer of each column is
    carried beside its value."""
    applied = assign_daily_detailed(prepared_contracts(spark, base_dir), _daily_routes(spark, base_dir), writers=True)
    return applied.provenance().select("_id", "column_name", "file_name", "rule_pos", "rule", "value")


def decision_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.decision_counts(daily_frame(spark, base_dir))


def transition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.transition_counts(daily_frame(spark, base_dir))


def agency_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agency_workload(daily_frame(spark, base_dir))


def branch_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.channel_mix(daily_frame(spark, base_dir))


def decision_changes_vs_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose rule or channel differs between the stored decision
    and today's run, in one pass (the stored values ride along the row)."""
    prepared = prepared_contracts(spark, base_dir).withColumns(
        {"regla_before": F.col("regla"), "canal_before": F.col("Canal")}
    )
    decided = assign_daily(prepared, _daily_routes(spark, base_dir))
    changed = reports.changed_rows(decided, [("regla_before", "regla"), ("canal_before", "Canal")])
    return changed.select(
        "_id", "regla_before", F.col("regla").alias("regla_after"), "canal_before", F.col("Canal").alias("canal_after")
    )


def rule_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose decision differs between the previous and the current
    month's rules."""
    both = compare_versions(
        prepared_contracts(spark, base_dir),
        _daily_routes(spark, base_dir, PREVIOUS_VERSION),
        _daily_routes(spark, base_dir, DEFAULT_VERSION),
        suffixes=("_oct", "_nov"),
    )
    pairs = [(f"{c}_oct", f"{c}_nov") for c in ("regla", "Canal", "Sub_estrategia", "agencia")]
    changed = reports.changed_rows(both, pairs)
    return changed.select(
        "_id",
        "regla_oct",
        "regla_nov",
        F.col("Canal_oct").alias("canal_oct"),
        F.col("Canal_nov").alias("canal_nov"),
        "agencia_oct",
        "agencia_nov",
    )


def upsert_decisions_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored collection with each routed document replaced by today's
    decision; unrouted documents stay as prepared. The run itself passes those
    through, so one scan gives the merged collection without a join. It is
    written once and returned as read back."""
    merged = assign_daily(prepared_contracts(spark, base_dir), _daily_routes(spark, base_dir), unmatched="keep")
    path = os.path.join(run_dir(spark, "upsert_decisions"), "collection")
    write(merged, path, "parquet", "overwrite")
    return spark.read.parquet(path)


def replay_version(day: dt.date) -> str:
    """Which month's rules a replayed day runs under."""
    return DEFAULT_VERSION if day >= dt.date(2024, 11, 1) else PREVIOUS_VERSION


def daily_replay(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replay every closing day: merge its lines, rerun the daily job on the
    previous day's output; the final state. With the ``state_dir`` of a run
    that stopped, completed days are not run again."""
    state_dir = state_dir or run_dir(spark, "daily_replay")
    return runs.replay_days(
        spark,
        contracts(spark, base_dir),
        table(spark, base_dir, "trickle_closings"),
        rule_documents(spark, base_dir),
        state_dir,
        replay_version,
    )


def decision_history(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """What applied to each document on which days of the replayed period,
    which the daily overwrite loses. With the ``state_dir`` of a run that
    stopped, completed days are not run again."""
    state_dir = state_dir or run_dir(spark, "decision_history")
    lines = table(spark, base_dir, "trickle_closings")
    runs.replay_days(spark, contracts(spark, base_dir), lines, rule_documents(spark, base_dir), state_dir, replay_version, history=True)
    return runs.replayed_history(spark, state_dir)


def decision_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of today's daily run counted by (stored rule, new rule): how
    the strategy assignment moved since the last run. NULL is a value of its
    own on either side. One pass: the stored rule rides along the row."""
    prepared = prepared_contracts(spark, base_dir).withColumn("regla_before", F.col("regla"))
    decided = assign_daily(prepared, _daily_routes(spark, base_dir))
    return (
        decided.groupBy("regla_before", F.col("regla").alias("regla_after"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

