"""Row-local preparation steps run before rules.

Each step only touches columns that exist, so the same code serves the
contract collection, a portfolio extract and a previously decided state.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.functions.dates import to_date_column

# The five columns a decision run sets: rule, sub-strategy, channel,
# transition flag and comments.
DECISION_COLUMNS = ("regla", "Sub_estrategia", "Canal", "Transicionan", "Comentarios")

DATE_COLUMNS = {"fecha_disposicion": "yyyy-MM-dd"}
SNAPSHOTS = {"Transicionan": "Transicionan_1"}
CASTS = {"contrato_id": "string"}


def parse_dates(df: DataFrame, columns: Mapping[str, str] = DATE_COLUMNS) -> DataFrame:
    """Parse each present column as a date in its pattern; bad text is NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {c: to_date_column(F.col(c), types[c], p) for c, p in columns.items() if c in types}
    return df.withColumns(exprs) if exprs else df


def snapshot_columns(df: DataFrame, copies: Mapping[str, str] = SNAPSHOTS) -> DataFrame:
    """Copy each present column to its snapshot name, replacing an older copy."""
    exprs = {copy: F.col(c) for c, copy in copies.items() if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def cast_columns(df: DataFrame, casts: Mapping[str, str | T.DataType] = CASTS) -> DataFrame:
    """Cast each present column; a long becomes plain decimal text."""
    exprs = {c: F.col(c).cast(t) for c, t in casts.items() if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def prepare(
    df: DataFrame,
    date_columns: Mapping[str, str] = DATE_COLUMNS,
    snapshots: Mapping[str, str] = SNAPSHOTS,
    casts: Mapping[str, str | T.DataType] = CASTS,
) -> DataFrame:
    """Dates parsed, snapshot copies taken, ids cast: the *source* table whose
    columns decide which rule conditions are tested."""
    return cast_columns(snapshot_columns(parse_dates(df, date_columns), snapshots), casts)


def clear_decisions(df: DataFrame, columns: Iterable[str] = DECISION_COLUMNS) -> DataFrame:
    """Drop the decision columns; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def null_columns(df: DataFrame, columns: Iterable[str] = DECISION_COLUMNS) -> DataFrame:
    """Set present columns to NULL of their own type, keeping their place."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {c: F.lit(None).cast(types[c]) for c in columns if c in types}
    return df.withColumns(exprs) if exprs else df


def reset_columns(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Set columns to constants on every row (default: empty agency)."""
    values = {"agencia": ""} if values is None else values
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def ensure_columns(df: DataFrame, schema: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Add each missing column as a typed NULL so every writer accepts it;
    present columns are kept as they are."""
    schema = dict.fromkeys(DECISION_COLUMNS, T.StringType()) if schema is None else schema
    exprs = {c: F.lit(None).cast(t) for c, t in schema.items() if c not in df.columns}
    return df.withColumns(exprs) if exprs else df


def start_initial(df: DataFrame) -> DataFrame:
    """Initial assignment's starting state: decisions NULL, agency empty."""
    return reset_columns(null_columns(ensure_columns(df)))
