"""Enrichment joins that survive hot keys.

A placeholder debtor can hold a tenth (or a third) of all contracts. A plain
shuffle join sends all of that key's rows to one task. ``left_join`` salts
instead, in one pass over the left side:

* keys holding more rows than an average partition are *hot*; there can be no
  more of them than partitions, so the list is bounded;
* a left row with a hot or NULL key gets a salt from a hash of its content
  (deterministic, so a recomputed task sends each row to the same place);
  other rows get salt 0;
* a hot key gets as many salts as average partitions would hold its rows, and
  its dimension rows are repeated once per salt. All hot keys together repeat
  no more rows than there are partitions.

NULL keys never match, but salting them too keeps them from piling up in one
task. The join itself is an ordinary equi-join that Spark plans as broadcast
or sort-merge from its size estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Keys with more rows than an average one of ``partitions`` (default: the
    session's shuffle partitions), each with the number of partitions that its
    rows would fill.

    A row count, then one aggregate over the key column (partially aggregated
    in each task); at most ``partitions`` keys reach the driver.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key)
    average = keys.count() / partitions
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return {r[key]: math.ceil(r["n"] / average) for r in counts.filter(F.col("n") > average).collect()} if average else {}


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: dict | None = None,
    drop_right_key: bool = True,
) -> DataFrame:
    """Left equi-join of a fact table to a dimension keyed by ``right_key``,
    with hot and NULL keys salted. ``hot`` may be given (for example computed
    from a cheaper source table); otherwise it is measured on ``left``."""
    hot = hot_keys(left, left_key) if hot is None else hot
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lk, rk = F.col(left_key), F.col(right_key)

    def salts(key: Column) -> Column:
        table = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair]) if hot else None
        return F.lit(1) if table is None else F.coalesce(table[key], F.lit(1))

    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn("__salt", F.pmod(row_hash, F.when(lk.isNull(), F.lit(partitions)).otherwise(salts(lk))))
    salted_right = right.withColumn("__rsalt", F.explode(F.sequence(F.lit(0), salts(rk) - 1))).withColumnRenamed(right_key, "__rkey")
    cond = (lk == F.col("__rkey")) & (F.col("__salt") == F.col("__rsalt"))
    right_cols = [c for c in right.columns if not (drop_right_key and c == right_key)]
    pick = [F.col(c) for c in left.columns] + [F.col("__rkey" if c == right_key else c).alias(c) for c in right_cols]
    return salted_left.join(salted_right, cond, "left").select(*pick)
