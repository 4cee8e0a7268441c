"""What became of contracts: their closings in order, moves between overdue
bands, and whether a strategy was followed by a cure.

A *closing* is the state of a contract on one closing day. Files are loaded
more than once and correct earlier days, so of several lines for a contract and
day the one from the latest file counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruleweave.operators.collection import contract_key

#: Upper ends of the overdue bands, in days.
BANDS = ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (269, "91-269"))


def closings(lines: DataFrame) -> DataFrame:
    """``contract``, ``closed_on`` and ``days`` overdue, once per contract and
    closing day. Lines without a day or a valid contract id are left out."""
    keyed = lines.withColumn("contract", contract_key(F.col("contrato_id"))).where("contract IS NOT NULL AND fecha_cierre IS NOT NULL")
    latest = F.max(F.struct("fecha_archivo", "linea", "archivo", "dias_vencidos_inicial"))
    return keyed.groupBy("contract", F.col("fecha_cierre").alias("closed_on")).agg(latest.alias("line")).select(
        "contract", "closed_on", F.col("line.dias_vencidos_inicial").alias("days"))


def band(days: Column) -> Column:
    """The overdue band of a number of days; NULL and NaN are ``unknown``."""
    result = F.when(days.isNull() | F.isnan(days), "unknown")
    for top, name in BANDS:
        result = result.when(days <= top, name)
    return result.otherwise("over_269")


def roll_rates(closed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Moves from each contract's closing to its next one, however far apart,
    by ``month`` of the later closing, ``from_band`` and ``to_band``: their
    number ``n``, the ``share`` of all moves of that month from that band, and
    the ``amount`` of the contracts in the ledger (NULL if none has one)."""
    by_day = Window.partitionBy("contract").orderBy("closed_on")
    banded = closed.select("contract", "closed_on", band(F.col("days")).alias("to_band"))
    moves = banded.withColumn("from_band", F.lag("to_band").over(by_day)).where("from_band IS NOT NULL")
    per_contract = moves.groupBy("contract", F.trunc("closed_on", "month").alias("month"), "from_band", "to_band").agg(F.count(F.lit(1)).alias("n"))
    amounts = ledger.groupBy(F.col("id_contrato").alias("contract")).agg(F.max(F.struct("fecha_carga", "total_contrato"))["total_contrato"].alias("total"))
    counted = per_contract.join(amounts, "contract", "left").groupBy("month", "from_band", "to_band").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("total")).alias("amount"))
    all_moves = F.sum("n").over(Window.partitionBy("month", "from_band"))
    return counted.select("month", "from_band", "to_band", "n", (F.col("n") / all_moves).alias("share"), "amount")


def first_after(events: DataFrame, since: DataFrame, key: str, time: str, after: str) -> DataFrame:
    """``since`` (one row per ``key``) with ``next``, the whole first row of
    ``events`` with the same key whose ``time`` lies after ``after``; NULL if
    there is none. Only the earliest event of each key leaves a task."""
    later = events.join(since.select(key, after), key).where(F.col(time) > F.col(after))
    earliest = later.groupBy(key).agg(F.min(F.struct(time, *(c for c in events.columns if c not in (key, time)))).alias("next"))
    return since.join(earliest, key, "left")


def cure_rates(contracts: DataFrame, closed: DataFrame) -> DataFrame:
    """How many overdue contracts each strategy and channel had, how many of
    them had a later closing, and how many were no longer overdue at the first
    one; with the mean change in days overdue.

    A contract's decision is that of its latest document, taken on the UTC day
    of its last change. Groups without a later closing have NULL rates.
    """
    fields = ("dias_vencidos_inicial", "Sub_estrategia", "Canal")
    latest = F.max(F.struct("updated_at", "loaded_at", "_id", *fields)).alias("document")
    documents = contracts.where("contrato_id IS NOT NULL").groupBy(F.col("contrato_id").cast("long").alias("contract")).agg(latest).select("contract", "document.*")
    overdue = documents.where("dias_vencidos_inicial > 0 AND NOT isnan(dias_vencidos_inicial) AND updated_at IS NOT NULL")
    decided = overdue.withColumn("decided_on", F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / 86_400_000_000).cast("int")))
    known = closed.where("days IS NOT NULL AND NOT isnan(days)")
    followed = first_after(known, decided, "contract", "closed_on", "decided_on")
    days = F.col("next.days")
    counted = followed.groupBy("Sub_estrategia", "Canal").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.count(days).alias("n_followed"), F.count_if(days <= 0).alias("n_cured"),
        F.avg(days - F.col("dias_vencidos_inicial")).alias("mean_change"))
    rate = F.when(F.col("n_followed") > 0, F.col("n_cured") / F.col("n_followed"))
    return counted.select("Sub_estrategia", "Canal", "n_contracts", "n_followed", "n_cured", rate.alias("cure_rate"), "mean_change")


def vintages(closed: DataFrame, ledger: DataFrame, late_after: float = 30) -> DataFrame:
    """How much of each month's lending is late as it ages: one row per
    ``cohort`` (the first day of the month of disbursement) and
    ``months_on_book``, with contracts and ledger amounts, all and late ones.

    A contract counts once per calendar month, by its last closing there that
    has a number of days; it is late above ``late_after`` days. Contracts
    without a ledger row or a day of disbursement are left out. Each contract
    has few rows per month, so both sides are reduced before they are joined.
    """
    known = closed.where("days IS NOT NULL AND NOT isnan(days)")
    monthly = known.groupBy("contract", F.trunc("closed_on", "month").alias("month")).agg(F.max(F.struct("closed_on", "days"))["days"].alias("days"))
    lent = ledger.where("fecha_disposicion IS NOT NULL").select(
        F.col("id_contrato").alias("contract"), F.trunc("fecha_disposicion", "month").alias("cohort"), F.col("total_contrato").alias("total"))
    age = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    late = F.col("days") > late_after
    counted = monthly.join(lent, "contract").groupBy("cohort", age.cast("int").alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("n_contracts"), F.count_if(late).alias("n_late"), F.sum("total").alias("amount"), F.sum(F.when(late, F.col("total"))).alias("late_amount"))
    return counted.select("cohort", "months_on_book", "n_contracts", "n_late", (F.col("n_late") / F.col("n_contracts")).alias("late_rate"), "amount", "late_amount")
