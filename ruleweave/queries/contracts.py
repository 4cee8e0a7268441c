"""Preparation steps, routes and reports over the contract collection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.jobs.runs import daily_rules, run_daily
from ruleweave.operators import reports
from ruleweave.operators.collection import dedupe_latest, split_quarantine
from ruleweave.operators.identity import people
from ruleweave.operators.prepare import (
    cast_columns,
    clear_decisions,
    ensure_columns,
    parse_dates,
    reset_columns,
    snapshot_columns,
)
from ruleweave.operators.routing import (
    HOLD,
    OVERDUE,
    TRICKLE,
    membership,
    route_test,
    select_route,
    select_treatment,
    two_way_label,
)
from ruleweave.queries.common import DEFAULT_VERSION, contracts, rule_documents, table
from ruleweave.queries.decisions import portfolio_frame
from ruleweave.session import run_dir
from ruleweave.sources.sinks import write


def parse_disbursement_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_dates(contracts(spark, base_dir)).select("_id", "fecha_disposicion")


def snapshot_transition_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_columns(contracts(spark, base_dir)).select("_id", "Transicionan", "Transicionan_1")


def cast_contract_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return cast_columns(contracts(spark, base_dir)).select("_id", "contrato_id")


def clear_decision_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return clear_decisions(contracts(spark, base_dir))


def reset_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reset_columns(contracts(spark, base_dir)).select("_id", "agencia")


def ensure_decision_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ensure_columns(portfolio_frame(spark, base_dir))


def _route(spark: SparkSession, base_dir: str, route: str) -> DataFrame:
    return select_route(contracts(spark, base_dir), route).select("_id", "contrato_id", "dias_vencidos_inicial")


def route_overdue(spark: SparkSession, base_dir: str) -> DataFrame:
    return _route(spark, base_dir, OVERDUE)


def route_trickle(spark: SparkSession, base_dir: str) -> DataFrame:
    return _route(spark, base_dir, TRICKLE)


def route_hold(spark: SparkSession, base_dir: str) -> DataFrame:
    return _route(spark, base_dir, HOLD)


def route_two_way(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts(spark, base_dir).select("_id", two_way_label().alias("route"))


def route_membership_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = contracts(spark, base_dir).select(membership().alias("membership"))
    return df.groupBy("membership").agg(F.count(F.lit(1)).alias("n"))


def unrouted_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    none = ~(route_test(OVERDUE) | route_test(TRICKLE) | route_test(HOLD))
    return contracts(spark, base_dir).filter(none).select("_id", "status", "segmentacion")


def overlap_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    both = route_test(OVERDUE) & route_test(HOLD)
    return contracts(spark, base_dir).filter(both).select("_id", "contrato_id", "dias_vencidos_inicial")


def filter_treatment(spark: SparkSession, base_dir: str, treatment: str = "COA+PRE") -> DataFrame:
    return select_treatment(contracts(spark, base_dir), treatment).select("_id", "tratamiento")


def quarantine_bad_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that would vanish (no route) or lose their date (bad text),
    written to a side output; the daily run then decides the rest."""
    clean, bad = split_quarantine(contracts(spark, base_dir))
    out = run_dir(spark, "quarantine")
    path = os.path.join(out, "quarantined")
    write(bad, path, "parquet", "overwrite")
    run_daily(clean, daily_rules(rule_documents(spark, base_dir), DEFAULT_VERSION), os.path.join(out, "decisions"))
    return spark.read.parquet(path).select("_id", "contrato_id", "reason")


def dedupe_contract_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_latest(contracts(spark, base_dir))


def debtor_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.debtor_exposure(contracts(spark, base_dir))


def overdue_quantiles_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overdue_quantiles(contracts(spark, base_dir))


def distinct_debtors_by_treatment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_debtors(contracts(spark, base_dir))


def resolve_duplicate_debtors(spark: SparkSession, base_dir: str) -> DataFrame:
    """People registered under several debtor keys, so that messages and
    exposure can go by person instead of by key."""
    return people(table(spark, base_dir, "debtors"))


# Expected answers in plain SQL (DuckDB dialect) over the raw tables.
_PINNED = "('C033', 'F037', 'F021', 'C034', 'F032', 'C035')"
_OVERDUE = (
    f"coalesce(((dias_vencidos_inicial > 0 AND dias_vencidos_inicial <= 269) OR Sub_estrategia IN {_PINNED}) "
    "AND status <> 'P' AND segmentacion NOT IN ('Sin segmento', 'Sin Segmento'), false)"
)
_TRICKLE = (
    f"coalesce((dias_vencidos_inicial <= 0 OR dias_vencidos_inicial IS NULL) "
    f"AND (Sub_estrategia NOT IN {_PINNED} OR Sub_estrategia IS NULL) "
    "AND status <> 'P' AND segmentacion NOT IN ('Castigos', 'Sin segmento', 'Sin Segmento'), false)"
)
_HOLD = (
    "coalesce(segmentacion IN ('Sin segmento', 'Sin Segmento') OR dias_vencidos_inicial > 269 "
    "OR status = 'P', false)"
)
ROUTE_OVERDUE_SQL = f"SELECT _id, contrato_id, dias_vencidos_inicial FROM loan_contracts WHERE {_OVERDUE}"
ROUTE_TRICKLE_SQL = f"SELECT _id, contrato_id, dias_vencidos_inicial FROM loan_contracts WHERE {_TRICKLE}"
ROUTE_HOLD_SQL = f"SELECT _id, contrato_id, dias_vencidos_inicial FROM loan_contracts WHERE {_HOLD}"
UNROUTED_CONTRACTS_SQL = (
    f"SELECT _id, status, segmentacion FROM loan_contracts WHERE NOT ({_OVERDUE} OR {_TRICKLE} OR {_HOLD})"
)
OVERLAP_CONTRACTS_SQL = (
    f"SELECT _id, contrato_id, dias_vencidos_inicial FROM loan_contracts WHERE {_OVERDUE} AND {_HOLD}"
)
ROUTE_MEMBERSHIP_COUNTS_SQL = f"""
SELECT membership, count(*) AS n FROM (
  SELECT CASE WHEN {_OVERDUE} AND {_HOLD} THEN 'overdue_and_hold'
              WHEN {_OVERDUE} THEN 'overdue_only'
              WHEN {_TRICKLE} AND {_HOLD} THEN 'trickle_and_hold'
              WHEN {_TRICKLE} THEN 'trickle_only'
              WHEN {_HOLD} THEN 'hold_only' ELSE 'none' END AS membership
  FROM loan_contracts) GROUP BY membership
"""
ROUTE_TWO_WAY_SQL = (
    "SELECT _id, CASE WHEN coalesce(dias_vencidos_inicial > 0 OR Sub_estrategia IN ('C033', 'F037'), false) "
    "THEN 'inicial' ELSE 'goteo' END AS route FROM loan_contracts"
)
PARSE_DISBURSEMENT_DATES_SQL = (
    "SELECT _id, CASE WHEN regexp_full_match(fecha_disposicion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(fecha_disposicion AS DATE) END AS fecha_disposicion FROM loan_contracts"
)
SNAPSHOT_TRANSITION_FLAG_SQL = "SELECT _id, Transicionan, Transicionan AS Transicionan_1 FROM loan_contracts"
CAST_CONTRACT_ID_SQL = "SELECT _id, CAST(contrato_id AS VARCHAR) AS contrato_id FROM loan_contracts"
RESET_AGENCY_SQL = "SELECT _id, '' AS agencia FROM loan_contracts"
FILTER_TREATMENT_SQL = "SELECT _id, tratamiento FROM loan_contracts WHERE tratamiento = 'COA+PRE'"
DEDUPE_CONTRACT_DOCUMENTS_SQL = """
SELECT contrato_id, _id, n_docs FROM (
  SELECT contrato_id, _id, count(*) OVER (PARTITION BY contrato_id) AS n_docs,
         row_number() OVER (PARTITION BY contrato_id
                            ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, _id DESC) AS rn
  FROM loan_contracts) WHERE rn = 1
"""
DEBTOR_EXPOSURE_SQL = """
SELECT cc_contrato, sum(docs) AS n_docs, count(contrato_id) AS n_contracts, sum(total) AS amount,
       max(days) AS max_days
FROM (SELECT cc_contrato, contrato_id, count(*) AS docs, CASE WHEN contrato_id IS NOT NULL THEN max(total_contrato) END AS total,
             max(dias_vencidos_inicial) AS days
      FROM loan_contracts GROUP BY cc_contrato, contrato_id)
GROUP BY cc_contrato
"""
QUARANTINE_BAD_CONTRACTS_SQL = f"""
SELECT _id, contrato_id, 'no_route' AS reason FROM loan_contracts
WHERE NOT ({_OVERDUE} OR {_TRICKLE} OR {_HOLD})
UNION ALL
SELECT _id, contrato_id, 'bad_date' AS reason FROM loan_contracts
WHERE fecha_disposicion IS NOT NULL AND NOT coalesce(
  regexp_full_match(fecha_disposicion, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(fecha_disposicion AS DATE) IS NOT NULL, false)
"""
CLEAR_DECISION_COLUMNS_SQL = (
    "SELECT * EXCLUDE (regla, Sub_estrategia, Canal, Transicionan, Comentarios) FROM loan_contracts"
)
ENSURE_DECISION_COLUMNS_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS regla, CAST(NULL AS VARCHAR) AS Sub_estrategia, "
    "CAST(NULL AS VARCHAR) AS Canal, CAST(NULL AS VARCHAR) AS Transicionan, "
    "CAST(NULL AS VARCHAR) AS Comentarios FROM portfolio_extract"
)
