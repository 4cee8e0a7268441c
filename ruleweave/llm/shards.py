"""Contiguous shards of nearly equal size, from global prefix sums.

Rows are put in one global order over many tasks. The totals of each task's
range, added up, tell every range where it starts in the whole; a row's own
start then decides its shard. Only one row of totals per task meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ruleweave.llm.text import saved


def shard_by_size(documents: DataFrame, shards: int = 16, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``size`` (UTF-8 bytes of the text
    and 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard,
    without gaps from 0).

    Shards are cut where the running size passes equal shares of the total, so
    they differ by about one document. Equal texts stand side by side, and stay
    in one shard unless they are larger together than the largest document. A
    NULL text counts as empty. Repeated rows and rows with a NULL id each get a
    slot. An empty table gives no rows.
    """
    raw = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_column).alias("id"), (F.octet_length(raw) + 1).cast("long").alias("size"),
                            F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_hash"))
    ordered = saved(rows.repartitionByRange("text_hash", "id").withColumn("range", F.spark_partition_id()), "size_ranges")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = ordered.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range").orderBy("text_hash", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.agg(F.sum("size").alias("total"), F.max("size").alias("largest")).first()
    total, largest = whole["total"] or 1, whole["largest"] or 1

    def shard_at(start):
        return F.floor(start.cast("decimal(38,0)") * shards / total).cast("int")

    started = saved(ordered.withColumns({
        "bytes_within": F.coalesce(F.sum("size").over(within), F.lit(0)), "rows_within": F.count("*").over(within),
    }).join(F.broadcast(offsets), "range").select(
        "id", "size", "text_crc32", "text_hash", (F.col("bytes_before") + F.col("bytes_within")).alias("start"),
        (F.col("rows_before") + F.col("rows_within")).alias("place")), "size_starts").withColumn("shard", shard_at(F.col("start")))

    # At most one group of equal texts lies across each cut.
    first = started.groupBy("shard").agg(F.min_by("text_hash", "place").alias("text_hash"))
    groups = started.join(F.broadcast(first.select("text_hash").distinct()), "text_hash").groupBy("text_hash").agg(
        F.min("start").alias("group_start"), F.sum("size").alias("group_size")).where(F.col("group_size") <= largest)
    placed = started.join(F.broadcast(groups), "text_hash", "left").withColumn("shard", F.coalesce(shard_at(F.col("group_start")), "shard"))
    begins = placed.groupBy("shard").agg(F.min("place").alias("begin"))
    return placed.join(F.broadcast(begins), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("begin")).alias("slot"))
