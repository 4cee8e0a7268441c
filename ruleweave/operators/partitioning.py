"""Parallelism for CPU-heavy, row-local work.

Rule evaluation costs CPU per row, not I/O. A scan of a few large files (or
one Parquet row group) can yield fewer partitions than the cluster has cores;
then the rows are spread round-robin first. A scan that already has enough
partitions (the normal case at scale) is left as it is: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_scan(scan: DataFrame, partitions: int | None = None) -> DataFrame:
    """A table as read from storage, with at least ``partitions`` partitions
    (default: the cluster's parallelism). Give it a plain scan only: counting
    the partitions of one lists its files, while that of a join would run it."""
    want = partitions or scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(want) if scan.rdd.getNumPartitions() < want else scan
