"""Sinks: overwrite, append, relational tables and message topics.

Writes go through Spark's data source API, so the same code writes Parquet
folders, document stores or JDBC tables by changing ``format`` and options.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.operators.combine import with_settled_types


def same_location(a: str | None, b: str | None) -> bool:
    if not a or not b:
        return False
    return _normalized(a) == _normalized(b)


def _normalized(path: str) -> str:
    return os.path.normpath(path.replace("file://", "").replace("file:", "")).rstrip("/")


def refuse_same(input_path: str | None, output_path: str | None) -> None:
    """Refuse to write a collection over the one being read."""
    if same_location(input_path, output_path):
        raise ValueError(f"output {output_path!r} is the input; refusing to overwrite it")


def write(
    df: DataFrame,
    path: str | None,
    format: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    partition_by: Iterable[str] | None = None,
) -> None:
    """Write a frame. ``overwrite`` replaces every earlier row; ``append``
    adds rows whose columns may differ from those stored (read back with
    ``mergeSchema``)."""
    writer = df.write.format(format).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_merged(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read back a folder written by several appends, columns merged by name."""
    return spark.read.format(format).option("mergeSchema", "true").load(path)


def append_all(frames: Iterable[DataFrame], path: str, format: str = "parquet") -> None:
    """Append frames one after the other to one location, in order. Columns
    that differ in type between frames are settled before the first write, so
    that the location can be read back."""
    for df in with_settled_types(list(frames)):
        write(df, path, format, "append")


def save_table(df: DataFrame, name: str, path: str, format: str = "parquet") -> DataFrame:
    """Replace a catalog table stored at ``path`` and return it as read back."""
    df.write.format(format).mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batchsize: int = 10000, **properties) -> None:
    """Bulk-load a relational table in batches, one connection per task."""
    props = {k: str(v) for k, v in properties.items()}
    props["batchsize"] = str(batchsize)
    df.write.jdbc(url, table, mode=mode, properties=props)


def to_messages(df: DataFrame, topic: str | Column, key: str = "contrato_id", columns: Iterable[str] | None = None) -> DataFrame:
    """Keyed JSON messages: ``topic``, ``key`` (the key column as text) and
    ``value``, a JSON object of the row's columns. NULL members are omitted;
    numbers stay numbers, timestamps become ISO text."""
    cols = list(columns) if columns is not None else df.columns
    topic_col = topic if isinstance(topic, Column) else F.lit(topic)
    return df.select(
        topic_col.alias("topic"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"),
    )


def publish(messages: DataFrame, format: str = "kafka", options: Mapping[str, str] | None = None, path: str | None = None) -> None:
    """Send messages to their topics. With ``format="kafka"`` the ``topic``
    column routes each message; a file format writes one folder per topic."""
    if format == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        write(messages, path, format, "append", options, partition_by=["topic"])


def read_published(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    # The topic is a folder name; without a schema, one like 0042 would be read as a number.
    return spark.read.format(format).schema("topic string, key string, value string").load(path).select("topic", "key", "value")
