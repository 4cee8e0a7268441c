"""Small rule sets that show one piece of rule semantics each, applied to
every prepared contract (no routing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.operators.prepare import clear_decisions
from ruleweave.operators.rules import apply_rules
from ruleweave.plans.ruleset import rule_set
from ruleweave.queries.common import PREPARED_COLUMNS, prepared_contracts


def _apply(spark: SparkSession, base_dir: str, rules: list[dict], columns: list[str]) -> DataFrame:
    df = prepared_contracts(spark, base_dir)
    return apply_rules(df, rule_set(rules), PREPARED_COLUMNS).select(*columns)


def rule_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """A list value assigns its first item; ``[null]`` assigns NULL."""
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "producto", "operation": "in", "values": ["PYME"]}],
            "outputs": [{"field": "Canal", "value": ["VISITA", "SMS"]}, {"field": "Comentarios", "value": [None]}],
        }
    ]
    return _apply(spark, base_dir, rules, ["_id", "Canal", "Comentarios"])


def rule_multi_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The condition is tested again before each output."""
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "Canal", "operation": "=", "values": ["VISITA"]}],
            "outputs": [{"field": "Canal", "value": "LLAMADA"}, {"field": "agencia", "value": "AG02"}],
        }
    ]
    return _apply(spark, base_dir, rules, ["_id", "Canal", "agencia"])


def rule_last_match_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "dias_vencidos_inicial", "operation": "between", "values": [1, 90]}],
            "outputs": [{"field": "regla", "value": "A1"}, {"field": "Canal", "value": "SMS"}],
        },
        {
            "rule": "r2",
            "conditions": [{"field": "dias_vencidos_inicial", "operation": "between", "values": [31, 120]}],
            "outputs": [{"field": "regla", "value": "A2"}],
        },
    ]
    return _apply(spark, base_dir, rules, ["_id", "dias_vencidos_inicial", "regla", "Canal"])


def rule_chaining(spark: SparkSession, base_dir: str) -> DataFrame:
    """A later rule tests a source column an earlier rule set."""
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "nivel_riesgo", "operation": "in", "values": ["A"]}],
            "outputs": [{"field": "Canal", "value": "VISITA"}],
        },
        {
            "rule": "r2",
            "conditions": [
                {"field": "Canal", "operation": "=", "values": ["VISITA"]},
                {"field": "dias_vencidos_inicial", "operation": ">", "values": [90]},
            ],
            "outputs": [{"field": "agencia", "value": "AG07"}],
        },
    ]
    return _apply(spark, base_dir, rules, ["_id", "Canal", "agencia"])


def rule_missing_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """A cleared source column is tested as NULL; an absent field is dropped
    and added as a NULL column."""
    rules = [
        {
            "rule": "r1",
            "conditions": [
                {"field": "Canal", "operation": "not in", "values": ["SMS"]},
                {"field": "zona", "operation": "in", "values": ["N"]},
            ],
            "outputs": [{"field": "regla", "value": "NO_SMS"}],
        }
    ]
    working = clear_decisions(prepared_contracts(spark, base_dir))
    return apply_rules(working, rule_set(rules), PREPARED_COLUMNS).select("_id", "regla", "Canal", "zona")


def rule_new_output(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "total_contrato", "operation": ">", "values": [100000]}],
            "outputs": [{"field": "prioridad", "value": 1}],
        }
    ]
    return _apply(spark, base_dir, rules, ["_id", "total_contrato", "prioridad"])


def rule_skip_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rule whose only condition is a wildcard is skipped."""
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "sucursal", "operation": "in", "values": [None]}],
            "outputs": [{"field": "regla", "value": "TODOS"}, {"field": "marca", "value": "X"}],
        }
    ]
    df = prepared_contracts(spark, base_dir)
    return apply_rules(df, rule_set(rules), PREPARED_COLUMNS).select("_id", "regla")


def rule_output_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """One type per output column: text wins, else the widest number."""
    rules = [
        {
            "rule": "r1",
            "conditions": [{"field": "producto", "operation": "in", "values": ["PYME"]}],
            "outputs": [{"field": "prioridad", "value": 5}, {"field": "peso", "value": 1}],
        },
        {
            "rule": "r2",
            "conditions": [{"field": "producto", "operation": "in", "values": ["DOMI"]}],
            "outputs": [{"field": "prioridad", "value": "alta"}, {"field": "peso", "value": 2.5}],
        },
    ]
    return _apply(spark, base_dir, rules, ["_id", "prioridad", "peso"])
