"""Where jobs keep their outputs, state and checkpoints.

Jobs never use a machine-local temporary folder: everything they write lives
under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory), which every executor can reach.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return folder


def run_dir(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for one job's outputs under the shared folder."""
    parts = [shared_dir(spark), "ruleweave", name]
    if unique:
        parts.append(uuid.uuid4().hex)
    return os.path.join(*parts)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def table_path(base_dir: str, name: str) -> str:
    """A table stored as one Parquet file or folder named ``<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def ship_package() -> None:
    """Let Python workers run this package's functions when it is not
    installed on them: functions are pickled by value instead of by import
    path. A deployment that ships the package (``--py-files``) needs none of
    this; it is harmless there."""
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
