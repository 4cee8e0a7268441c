"""One rule condition at a time, as a filter over the prepared contracts.

Each query keeps the documents where the listed conditions (ANDed, after the
drop rules) are true, and shows the tested field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.operators.rules import filter_where
from ruleweave.queries.common import PREPARED_COLUMNS, prepared_contracts


def _where(spark: SparkSession, base_dir: str, conditions: list[dict], columns: list[str]) -> DataFrame:
    df = prepared_contracts(spark, base_dir)
    return filter_where(df, conditions, PREPARED_COLUMNS).select(*columns)


def cond_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership; a nested one-item list acts as a flat list."""
    cond = {"field": "Sub_estrategia", "operation": "in", "values": [["C033", "F037"]]}
    return _where(spark, base_dir, [cond], ["_id", "Sub_estrategia"])


def cond_not_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-membership, true for NULL."""
    cond = {"field": "producto", "operation": "not in", "values": ["PYME", "DOMI"]}
    return _where(spark, base_dir, [cond], ["_id", "producto"])


def cond_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inclusive range on days overdue."""
    cond = {"field": "dias_vencidos_inicial", "operation": "between", "values": [1, 30]}
    return _where(spark, base_dir, [cond], ["_id", "dias_vencidos_inicial"])


def cond_eq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equality with the first listed value only."""
    cond = {"field": "nivel_riesgo", "operation": "=", "values": ["A", "M"]}
    return _where(spark, base_dir, [cond], ["_id", "nivel_riesgo"])


def cond_gt(spark: SparkSession, base_dir: str) -> DataFrame:
    cond = {"field": "total_contrato", "operation": ">", "value": [50000]}
    return _where(spark, base_dir, [cond], ["_id", "total_contrato"])


def cond_lt(spark: SparkSession, base_dir: str) -> DataFrame:
    cond = {"field": "dias_vencidos_inicial", "operation": "<", "values": [0]}
    return _where(spark, base_dir, [cond], ["_id", "dias_vencidos_inicial"])


def cond_ge(spark: SparkSession, base_dir: str) -> DataFrame:
    cond = {"field": "num_pago_vencido", "operation": ">=", "values": [20]}
    return _where(spark, base_dir, [cond], ["_id", "num_pago_vencido"])


def cond_le(spark: SparkSession, base_dir: str) -> DataFrame:
    cond = {"field": "monto_pago", "operation": "<=", "values": [0]}
    return _where(spark, base_dir, [cond], ["_id", "monto_pago"])


def cond_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """A literal that is a valid date is compared as a date."""
    cond = {"field": "fecha_disposicion", "operation": ">=", "values": ["2020-01-01"]}
    return _where(spark, base_dir, [cond], ["_id", "fecha_disposicion"])


def cond_mixed_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """A numeric test on text that mixes numbers and words never raises."""
    cond = {"field": "producto", "operation": ">", "values": [700]}
    return _where(spark, base_dir, [cond], ["_id", "producto"])


def cond_dropped_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the status test survives: a wildcard, an absent field, an unknown
    operation and a three-item range are all dropped."""
    conds = [
        {"field": "status", "operation": "in", "values": ["A"]},
        {"field": "sucursal", "operation": "in", "values": [None]},
        {"field": "zona", "operation": "=", "values": [1]},
        {"field": "agencia", "operation": "!=", "values": ["AG01"]},
        {"field": "monto_pago", "operation": "between", "values": [1, 2, 3]},
    ]
    return _where(spark, base_dir, conds, ["_id", "status"])


def cond_all(spark: SparkSession, base_dir: str) -> DataFrame:
    conds = [
        {"field": "dias_vencidos_inicial", "operation": "between", "values": [1, 269]},
        {"field": "producto", "operation": "not in", "values": ["PYME"]},
        {"field": "fecha_disposicion", "operation": "<", "values": ["2018-01-01"]},
    ]
    return _where(spark, base_dir, conds, ["_id", "dias_vencidos_inicial", "producto", "fecha_disposicion"])


# Expected answers in plain SQL (DuckDB dialect) over the raw tables, written
# independently of the rule engine; tests compare each query with its answer.
PREPARED_DATE_SQL = (
    "CASE WHEN regexp_full_match(fecha_disposicion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(fecha_disposicion AS DATE) END"
)
COND_IN_SQL = "SELECT _id, Sub_estrategia FROM loan_contracts WHERE Sub_estrategia IN ('C033', 'F037')"
COND_NOT_IN_SQL = (
    "SELECT _id, producto FROM loan_contracts WHERE producto IS NULL OR producto NOT IN ('PYME', 'DOMI')"
)
COND_BETWEEN_SQL = (
    "SELECT _id, dias_vencidos_inicial FROM loan_contracts WHERE dias_vencidos_inicial BETWEEN 1 AND 30"
)
COND_EQ_SQL = "SELECT _id, nivel_riesgo FROM loan_contracts WHERE nivel_riesgo = 'A'"
COND_GT_SQL = "SELECT _id, total_contrato FROM loan_contracts WHERE total_contrato > 50000"
COND_LT_SQL = "SELECT _id, dias_vencidos_inicial FROM loan_contracts WHERE dias_vencidos_inicial < 0"
COND_GE_SQL = "SELECT _id, num_pago_vencido FROM loan_contracts WHERE num_pago_vencido >= 20"
COND_LE_SQL = "SELECT _id, monto_pago FROM loan_contracts WHERE monto_pago <= 0"
COND_DATE_SQL = (
    f"SELECT _id, {PREPARED_DATE_SQL} AS fecha_disposicion FROM loan_contracts "
    f"WHERE {PREPARED_DATE_SQL} >= DATE '2020-01-01'"
)
COND_MIXED_TYPES_SQL = "SELECT _id, producto FROM loan_contracts WHERE TRY_CAST(producto AS DOUBLE) > 700"
COND_DROPPED_TERMS_SQL = "SELECT _id, status FROM loan_contracts WHERE status = 'A'"
COND_ALL_SQL = (
    f"SELECT _id, dias_vencidos_inicial, producto, {PREPARED_DATE_SQL} AS fecha_disposicion FROM loan_contracts "
    "WHERE dias_vencidos_inicial BETWEEN 1 AND 269 AND (producto IS NULL OR producto <> 'PYME') "
    f"AND {PREPARED_DATE_SQL} < DATE '2018-01-01'"
)
