"""Aggregate reports over contract and decision tables.

Every report is a grouped aggregate with map-side partial aggregation, so a
hot group (the placeholder debtor holding a tenth of all rows, or one agency)
is pre-aggregated inside each task before the shuffle and never lands whole in
one task. Distinct counts are two-level aggregates; approximate ones use
sketches whose size does not grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decision_counts(df: DataFrame, keys=("regla", "Canal", "agencia")) -> DataFrame:
    """Rows per distinct decision; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, NULLs included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def agency_workload(df: DataFrame) -> DataFrame:
    """Documents, distinct contracts and total amount per agency."""
    return df.groupBy("agencia").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("contrato_id").alias("n_contracts"),
        F.sum("total_contrato").alias("amount"),
    )


def channel_mix(df: DataFrame, by: str = "sucursal", channel: str = "Canal") -> DataFrame:
    """Documents per (branch office, channel) and their share of the office.

    The window runs over the already aggregated (office, channel) rows, whose
    number is bounded by offices times channels.
    """
    counts = df.groupBy(by, channel).agg(F.count(F.lit(1)).alias("n"))
    office = Window.partitionBy(by)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(office))


def debtor_exposure(df: DataFrame) -> DataFrame:
    """Per debtor: documents, distinct contracts, the amount summed once per
    contract, and the largest days overdue. Documents without a contract id
    count as documents but belong to no contract, and add no amount.

    Contracts are collapsed first (keyed by debtor and contract, which spreads
    the placeholder debtor's rows over many keys); the second level is a
    partial aggregate per task, so the hot debtor is combined before shuffling.
    """
    per_contract = df.groupBy("cc_contrato", "contrato_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.when(F.col("contrato_id").isNotNull(), F.max("total_contrato")).alias("total"),
        F.max("dias_vencidos_inicial").alias("days"),
    )
    return per_contract.groupBy("cc_contrato").agg(
        F.sum("docs").cast("bigint").alias("n_docs"),
        F.count("contrato_id").alias("n_contracts"),
        F.sum("total").alias("amount"),
        F.max("days").alias("max_days"),
    )


def transition_counts(df: DataFrame, before: str = "Transicionan_1", after: str = "Transicionan") -> DataFrame:
    return df.groupBy(before, after).agg(F.count(F.lit(1)).alias("n"))


def overdue_quantiles(df: DataFrame, by: str = "segmentacion", value: str = "dias_vencidos_inicial", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n) and returns values present in the group.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def distinct_debtors(df: DataFrame, by: str = "tratamiento", key: str = "cc_contrato", rsd: float = 0.01) -> DataFrame:
    """Exact documents and a HyperLogLog++ estimate of distinct debtors."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.approx_count_distinct(key, rsd).alias("debtors_approx"),
    )


def topic_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("key").alias("n_contracts"),
    )


def changed_rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows where any (before, after) column pair differs, NULL compared as a
    value: NULL to NULL is no change, NULL to a value is one."""
    differs = reduce(lambda a, b: a | b, [~F.col(b).eqNullSafe(F.col(a)) for a, b in pairs])
    return df.filter(differs)
