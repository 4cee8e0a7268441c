"""Who is who: records that belong together because they share values.

Two records are linked when they share a value, such as a tax id, and belong
together when links lead from one to the other. A value shared by thousands
makes one link for each of its records, to the smallest of them, never one for
each pair.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruleweave.operators.joins import left_join
from ruleweave.session import run_dir
from ruleweave.sources.sinks import write

LEAST_PHONE_DIGITS = 10


def compared(column: str) -> Column:
    """Text as people compare it: no blanks around it and no upper case."""
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def debtor_values(debtors: DataFrame) -> DataFrame:
    """``(id, value)`` for each value that identifies a debtor's person: the
    tax id, and the phone number together with the full name. Missing tax ids
    and first names identify nobody, and neither do numbers too short to be
    whole."""
    tax_id = F.when(F.length(compared("cg_rfc")) > 0, F.to_json(F.struct(compared("cg_rfc").alias("tax_id"))))
    digits = F.regexp_replace("telefono", "[^0-9]", "")
    surnames = [F.coalesce(compared(c), F.lit("")).alias(c) for c in ("cg_ap_paterno", "cg_ap_materno")]
    named = (F.length(digits) >= LEAST_PHONE_DIGITS) & (F.length(compared("cg_nombre")) > 0)
    contact = F.when(named, F.to_json(F.struct(digits.alias("phone"), compared("cg_nombre").alias("cg_nombre"), *surnames)))
    return debtors.select(F.col("cc_deudor").alias("id"), F.explode(F.array(tax_id, contact)).alias("value")).where("id IS NOT NULL AND value IS NOT NULL")


def connected(values: DataFrame) -> DataFrame:
    """``(id, first)`` for every ``id`` that shares a ``value`` with another:
    the smallest id that links lead to.

    In each round an id takes the smallest number among those that share a
    value with it, then the number which that one has itself, so that even a
    long chain takes few rounds. Rounds are written to the shared folder, and a
    lost executor costs one of them at most. Values and ids with many rows are
    spread over several tasks.
    """
    spark = values.sparkSession
    folder = run_dir(spark, "connected")

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        write(df, path, "parquet", "overwrite")
        return spark.read.schema(df.schema).parquet(path)

    values = kept(values.distinct(), "values")
    shared = kept(values.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    average = values.count() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = shared.where(F.col("n") > average)  # no more of them than partitions
    links = left_join(values, shared, "value", "value", {r["value"]: math.ceil(r["n"] / average) for r in common.collect()})
    links = kept(links.where("hub IS NOT NULL").select("id", "hub").distinct(), "links")
    sizes = links.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > average)
    hot = {r["hub"]: math.ceil(r["n"] / average) for r in sizes.collect()}

    found = links.groupBy("id").agg(F.min("hub").alias("first"))
    total, before, rounds = None, None, 0
    while total is None or total != before:
        around = links.join(found, "id").groupBy("hub").agg(F.min("first").alias("first"))
        nearer = kept(left_join(links, around, "hub", "hub", hot).groupBy("id").agg(F.min("first").alias("first")), f"near_{rounds}")
        own = nearer.select(F.col("id").alias("at"), F.col("first").alias("further"))
        found = kept(left_join(nearer, own, "first", "at").select("id", F.least("first", "further").alias("first")), f"round_{rounds}")
        # Numbers only ever get smaller, so an equal sum means that none has changed.
        before, total = total, found.agg(F.sum(F.col("first").cast("decimal(38,0)"))).first()[0] or 0
        rounds += 1
    return found


def people(debtors: DataFrame) -> DataFrame:
    """One row per debtor key: ``cc_deudor``, ``person_id`` (the smallest key
    of the same person) and ``n_keys`` (how many keys the person has)."""
    keys = debtors.select("cc_deudor").where("cc_deudor IS NOT NULL").distinct()
    numbered = keys.join(connected(debtor_values(debtors)).withColumnRenamed("id", "cc_deudor"), "cc_deudor", "left").select(
        "cc_deudor", F.coalesce("first", "cc_deudor").alias("person_id"))
    sizes = numbered.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_keys"))
    return left_join(numbered, sizes.withColumnRenamed("person_id", "person"), "person_id", "person")
