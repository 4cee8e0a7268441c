"""Bag union of frames whose columns differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruleweave.functions.literals import settle_type


def with_settled_types(frames: list[DataFrame]) -> list[DataFrame]:
    """The frames with one type for each column name: where they disagree,
    text if any is text, else the widest number."""
    types: dict[str, list] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, []).append(f.dataType)
    settled = {c: (ts[0] if all(t == ts[0] for t in ts) else settle_type(ts)) for c, ts in types.items()}
    aligned = []
    for df in frames:
        casts = {f.name: F.col(f.name).cast(settled[f.name]) for f in df.schema.fields if f.dataType != settled[f.name]}
        aligned.append(df.withColumns(casts) if casts else df)
    return aligned


def combine(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a frame is NULL on its rows.
    Types are settled first, so the union never depends on implicit coercion."""
    if not frames:
        raise ValueError("nothing to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), with_settled_types(frames))
