"""Reports on what closings say about contracts after their decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.operators.closings import closings, cure_rates, roll_rates, vintages
from ruleweave.queries.common import contracts, table
from ruleweave.session import table_path
from ruleweave.sources.documents import TRICKLE_SCHEMA, read


def _closings(spark: SparkSession, base_dir: str) -> DataFrame:
    return closings(read(spark, table_path(base_dir, "trickle_closings"), "parquet", TRICKLE_SCHEMA))


def roll_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How contracts move between overdue bands from one closing to the next,
    by month, as a count, a share and an amount."""
    return roll_rates(_closings(spark, base_dir), table(spark, base_dir, "contract_ledger"))


def strategy_cure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which strategies work: the share of overdue contracts that are no longer
    overdue at the first closing after their decision."""
    return cure_rates(contracts(spark, base_dir), _closings(spark, base_dir))


def vintage_curves(spark: SparkSession, base_dir: str, late_after: float = 30) -> DataFrame:
    """Which months' lending goes bad early: the late share of each cohort by
    months since disbursement."""
    return vintages(_closings(spark, base_dir), table(spark, base_dir, "contract_ledger"), late_after)


# Expected answers in plain SQL (DuckDB dialect) over the raw tables.
_CLOSINGS_SQL = r"""
closings AS (
  SELECT contract, fecha_cierre, dias_vencidos_inicial AS days FROM (
    SELECT *, TRY_CAST(trim(contrato_id, E' \t\n\r') AS BIGINT) AS contract,
           row_number() OVER (PARTITION BY TRY_CAST(trim(contrato_id, E' \t\n\r') AS BIGINT), fecha_cierre
                              ORDER BY fecha_archivo DESC NULLS LAST, linea DESC NULLS LAST, archivo DESC NULLS LAST) AS rn
    FROM trickle_closings
    WHERE fecha_cierre IS NOT NULL AND regexp_full_match(trim(contrato_id, E' \t\n\r'), '[0-9]+'))
  WHERE rn = 1 AND contract IS NOT NULL
)"""
ROLL_RATE_MATRIX_SQL = f"""
WITH {_CLOSINGS_SQL}, banded AS (
  SELECT contract, fecha_cierre,
         CASE WHEN days IS NULL OR isnan(days) THEN 'unknown' WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30'
              WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' WHEN days <= 269 THEN '91-269' ELSE 'over_269' END AS band
  FROM closings
), moves AS (
  SELECT contract, date_trunc('month', fecha_cierre)::DATE AS month, band AS to_band,
         lag(band) OVER (PARTITION BY contract ORDER BY fecha_cierre) AS from_band FROM banded
), counted AS (
  SELECT month, from_band, to_band, count(*) AS n, sum(total_contrato) AS amount
  FROM moves LEFT JOIN contract_ledger ON contract = id_contrato
  WHERE from_band IS NOT NULL GROUP BY month, from_band, to_band
)
SELECT month, from_band, to_band, n, n / sum(n) OVER (PARTITION BY month, from_band) AS share, amount FROM counted
"""
STRATEGY_CURE_RATES_SQL = f"""
WITH {_CLOSINGS_SQL}, documents AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY contrato_id
                                 ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, _id DESC) AS rn
    FROM loan_contracts WHERE contrato_id IS NOT NULL)
  WHERE rn = 1 AND dias_vencidos_inicial > 0 AND NOT isnan(dias_vencidos_inicial) AND updated_at IS NOT NULL
), followed AS (
  SELECT d.*, (SELECT days FROM closings c
               WHERE c.contract = d.contrato_id AND c.fecha_cierre > d.updated_at::DATE AND c.days IS NOT NULL AND NOT isnan(c.days)
               ORDER BY c.fecha_cierre LIMIT 1) AS days
  FROM documents d
)
SELECT Sub_estrategia, Canal, count(*) AS n_contracts, count(days) AS n_followed, count(*) FILTER (days <= 0) AS n_cured,
       CASE WHEN count(days) > 0 THEN count(*) FILTER (days <= 0) / count(days) END AS cure_rate,
       avg(days - dias_vencidos_inicial) AS mean_change
FROM followed GROUP BY Sub_estrategia, Canal
"""
VINTAGE_CURVES_SQL = f"""
WITH {_CLOSINGS_SQL}, monthly AS (
  SELECT contract, date_trunc('month', fecha_cierre)::DATE AS month, arg_max(days, fecha_cierre) AS days
  FROM closings WHERE days IS NOT NULL AND NOT isnan(days) GROUP BY ALL
)
SELECT date_trunc('month', fecha_disposicion)::DATE AS cohort, date_diff('month', fecha_disposicion, month)::INT AS months_on_book,
       count(*) AS n_contracts, count(*) FILTER (days > 30) AS n_late, count(*) FILTER (days > 30) / count(*) AS late_rate,
       sum(total_contrato) AS amount, sum(total_contrato) FILTER (days > 30) AS late_amount
FROM monthly JOIN contract_ledger ON contract = id_contrato WHERE fecha_disposicion IS NOT NULL GROUP BY ALL
"""
