"""Typed literals and type coercion for rule conditions and outputs, as Spark
SQL expression text.

Rule expressions are generated as SQL text and handed to Spark one projection
at a time (``selectExpr``), so building a plan for hundreds of rules costs a
few calls into the JVM rather than one per expression node.

Spark 4 runs with ANSI mode on, where comparing ``'PYME'`` with ``1`` raises.
Rules mix text and numbers freely, so every comparison is given explicit types:

* text column against a number: the text is read as a double where it is
  one (``try_cast``), else the comparison is unknown (no match);
* number column against text: the text literal is read as a double;
* membership tests compare numbers as numbers and anything mixed as text;
* a literal that is a valid ``yyyy-mm-dd`` date is compared as a date in
  ``=``, ``>``, ``<``, ``>=`` and ``<=``; against a timestamp it means midnight.

Every output column gets one type: text if any assigned value (or the existing
column) is text, else the widest number; a column that only ever receives NULL
is text.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from typing import Any

from pyspark.sql import types as T

_DATE_TEXT = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}$")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
UNKNOWN = "CAST(NULL AS BOOLEAN)"


def is_numeric_type(t: T.DataType) -> bool:
    return isinstance(t, NUMERIC_TYPES)


def is_number(v: Any) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def as_date(v: Any) -> dt.date | None:
    """The date a literal names when it is ``%Y-%m-%d`` text, else None."""
    if not isinstance(v, str) or not _DATE_TEXT.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date()
    except ValueError:
        return None


def literal_type(v: Any) -> T.DataType:
    if v is None:
        return T.NullType()
    if isinstance(v, bool):
        return T.BooleanType()
    if isinstance(v, int):
        return T.LongType()
    if isinstance(v, float):
        return T.DoubleType()
    return T.StringType()


def settle_type(types: list[T.DataType]) -> T.DataType:
    """One type for a column that receives values of the given types."""
    known = [t for t in types if not isinstance(t, T.NullType)]
    if not known:
        return T.StringType()
    if all(is_numeric_type(t) for t in known):
        if any(isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)) for t in known):
            return T.DoubleType()
        if any(isinstance(t, T.LongType) for t in known):
            return T.LongType()
        return max(known, key=lambda t: [T.ByteType, T.ShortType, T.IntegerType].index(type(t)))
    first = known[0]
    if all(type(t) is type(first) for t in known):
        return first
    return T.StringType()


def ident(name: str) -> str:
    """A column reference in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_lit(v: Any) -> str:
    """A Python value from a rule file as a SQL literal of its own type."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        if -(2**63) <= v < 2**63:
            return f"{v}L"
        return f"CAST({quote(str(v))} AS DOUBLE)"
    if isinstance(v, float):
        text = repr(v) if math.isfinite(v) else ("NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity"))
        return f"CAST({quote(text)} AS DOUBLE)"
    if isinstance(v, dt.date):
        return f"DATE{quote(v.isoformat())}"
    if isinstance(v, (list, dict)):
        return quote(json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return quote(str(v))


def typed_lit(v: Any, to: T.DataType) -> str:
    """A literal cast to the given type (text for lists and objects)."""
    return f"CAST({sql_lit(v)} AS {to.simpleString()})"


_OPS = {"=": "=", ">": ">", "<": "<", ">=": ">=", "<=": "<="}


def compare(column: str, col_type: T.DataType, op: str, value: Any, detect_dates: bool = True) -> str:
    """``column <op> value`` with the coercions described in the module."""
    sym = _OPS[op]
    if value is None or isinstance(value, (list, dict)) or isinstance(col_type, T.NullType):
        return UNKNOWN
    date = as_date(value) if detect_dates else None
    if date is not None:
        if isinstance(col_type, T.DateType):
            return f"({column} {sym} {sql_lit(date)})"
        if isinstance(col_type, (T.TimestampType, T.TimestampNTZType)):
            return f"({column} {sym} CAST({sql_lit(date)} AS {col_type.simpleString()}))"
        if isinstance(col_type, T.StringType):
            return f"(try_to_date({column}) {sym} {sql_lit(date)})"
        return UNKNOWN
    if is_number(value):
        if is_numeric_type(col_type):
            return f"({column} {sym} {sql_lit(value)})"
        if isinstance(col_type, (T.StringType, T.BooleanType)):
            return f"(TRY_CAST({column} AS DOUBLE) {sym} {sql_lit(float(value))})"
        return UNKNOWN
    if isinstance(value, bool):
        if isinstance(col_type, T.BooleanType):
            return f"({column} {sym} {sql_lit(value)})"
        return f"(CAST({column} AS STRING) {sym} {quote(str(value).lower())})"
    text = str(value)
    if isinstance(col_type, T.StringType):
        return f"({column} {sym} {quote(text)})"
    if is_numeric_type(col_type):
        return f"({column} {sym} TRY_CAST({quote(text)} AS DOUBLE))"
    if isinstance(col_type, _DATETIME_TYPES + (T.BooleanType,)):
        return f"({column} {sym} TRY_CAST({quote(text)} AS {col_type.simpleString()}))"
    return f"(CAST({column} AS STRING) {sym} {quote(text)})"


def between(column: str, col_type: T.DataType, lo: Any, hi: Any) -> str:
    """Inclusive range; reversed bounds match nothing."""
    dates = isinstance(col_type, _DATETIME_TYPES)
    return f"({compare(column, col_type, '>=', lo, dates)} AND {compare(column, col_type, '<=', hi, dates)})"


def membership(column: str, col_type: T.DataType, values: tuple) -> str:
    """``column IN values`` under SQL NULL semantics, types made explicit."""
    non_null = [v for v in values if v is not None]
    has_null = len(non_null) != len(values)
    if isinstance(col_type, T.NullType):
        return UNKNOWN
    if non_null and all(is_number(v) for v in non_null) and is_numeric_type(col_type):
        target, left = settle_type([col_type] + [literal_type(v) for v in non_null]), column
    elif non_null and all(isinstance(v, bool) for v in non_null) and isinstance(col_type, T.BooleanType):
        target, left = col_type, column
    else:
        target = T.StringType()
        left = column if isinstance(col_type, T.StringType) else f"CAST({column} AS STRING)"
    items = [typed_lit(v, target) for v in non_null]
    if has_null:
        items.append(f"CAST(NULL AS {target.simpleString()})")
    if not items:
        return UNKNOWN
    return f"({left} IN ({', '.join(items)}))"
