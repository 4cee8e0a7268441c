"""Exact duplicates of texts, found by a stream that never forgets.

Documents arrive as a stream. For each distinct text its disk-backed state
keeps a digest, the id of the document that stays, where that document's text
lies (file and row), and how many documents had the text. Nothing expires: with
a ``state_dir`` of its own, a later run reads only the files that are new and
still finds copies of the oldest ones.

A digest that comes back is only a hint. All texts behind such a digest are
compared byte by byte, and texts that differ are told apart.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ruleweave.llm.text import saved
from ruleweave.operators.joins import left_join
from ruleweave.session import run_dir, settings

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: State on disk, which a run that takes in what has arrived and ends closes after each batch, and which takes no more room than it fills.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Digests sent to every task at once, about 100 bytes each; beyond that many, all texts are compared.
MOST_DIGESTS = 200_000


def normalised(text: str) -> Column:
    """The text without ASCII white space; NULL is empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(F.col(text), F.lit("")))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path`` as a stream. A pattern that only this path
    matches lets the source read a single file as well as a folder."""
    path = path.rstrip("/")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def described(documents: DataFrame, id_column: str, text_column: str, digest) -> DataFrame:
    """Each document's id, length, place and digest, and its normalised text."""
    place = documents.metadataColumn("_metadata")
    return documents.select(F.col(id_column).alias("id"), F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("n_chars"),
                            place["file_path"].alias("file"), place["row_index"].alias("row"), normalised(text_column).alias("normal")).withColumn("digest", digest(F.col("normal")))


def grouped(texts: DataFrame, *keys: str) -> DataFrame:
    """Per key the longest document, then the smallest id, and the number of documents."""
    return texts.groupBy(*keys).agg(F.max(F.struct("n_chars", F.bitwise_not("id").alias("order"), "file", "row")).alias("best"), F.count("*").alias("size"))


def retain(arriving: DataFrame, state_dir: str) -> DataFrame:
    """Take in the documents that the state has not seen; returns the whole
    state: ``digest``, the document that stays (``best``) and ``size``."""
    spark = arriving.sparkSession
    checkpoint = os.path.join(state_dir, "state")
    with settings(spark, STATE_SETTINGS):
        grouped(arriving, "digest").writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        best, size = (F.col("value")[name] for name in state.schema["value"].dataType.names)
        return saved(state.select(F.col("key.digest").alias("digest"), best.alias("best"), size.alias("size")), "text_groups")


def differing(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that stand for more than one text. The least and the greatest
    text of each digest are equal only if all its texts are, and each task
    sends on no more than these two, however many copies it has."""
    hits = groups.where("size > 1").select("digest")
    if hits.count() <= MOST_DIGESTS:
        texts = texts.join(F.broadcast(hits), "digest", "left_semi")
    return texts.groupBy("digest").agg(F.min("normal").alias("least"), F.max("normal").alias("greatest")).where("least <> greatest").select("digest")


def exact_duplicates(spark: SparkSession, path: str, *, id_column: str = "doc_id", text_column: str = "text", state_dir: str | None = None, digest=sha256) -> DataFrame:
    """One row per document of the Parquet table at ``path``: ``id_column``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without
    white space), and the ``keep_file`` and ``keep_row`` where the text that
    stays is stored.

    Texts are equal if they are so without ASCII white space. Of equal texts
    the longest as written stays, then the one with the smallest id. NULL
    counts as an empty text, and all empty texts are equal. Of rows that repeat
    both id and text, one is kept. A NULL id is greater than all others. Other
    columns are ignored.
    """
    stored = spark.read.parquet(path)
    texts = described(stored, id_column, text_column, digest)
    arriving = described(stream(spark, path, stored.schema), id_column, text_column, digest)
    groups = retain(arriving.drop("normal"), state_dir or run_dir(spark, "exact_duplicates"))
    mixed = saved(differing(texts, groups), "mixed_digests")
    if not mixed.isEmpty():
        apart = texts.join(mixed, "digest", "left_semi").withColumn("digest", F.concat("digest", sha256(F.concat(F.lit("other"), "normal")), F.col("normal").cast("binary")))
        texts = texts.join(mixed, "digest", "left_anti").unionByName(apart)
        groups = saved(groups.join(mixed, "digest", "left_anti").unionByName(grouped(apart, "digest")), "text_groups")
    average = (groups.agg(F.sum("size")).first()[0] or 0) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = {r["digest"]: math.ceil(r["size"] / average) for r in groups.where(F.col("size") > average).select("digest", "size").collect()}
    rows = texts.select("id", "file", "row", "digest", F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256"))
    found = left_join(rows, groups, "digest", "digest", hot)
    kept = (F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row"))
    return found.select(F.col("id").alias(id_column), F.bitwise_not("best.order").alias("keep_id"), F.col("size").alias("group_size"), kept.alias("kept"), "text_sha256",
                        F.col("best.file").alias("keep_file"), F.col("best.row").alias("keep_row"))
