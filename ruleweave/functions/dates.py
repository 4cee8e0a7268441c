"""Date and timestamp parsing that never raises on bad text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIELD_LETTERS = "yMdHms"


def pattern_regex(pattern: str) -> str:
    """An anchored regex accepting exactly the digit layout of a datetime
    pattern: ``yyyy-MM-dd`` gives four digits, dash, two digits, dash, two."""
    out = []
    for run in re.finditer(r"(.)\1*", pattern):
        text = run.group(0)
        if text[0] in _FIELD_LETTERS:
            out.append(f"[0-9]{{{len(text)}}}")
        else:
            out.append(re.escape(text))
    return "^" + "".join(out) + "\\z"


def strict_date(column: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """The date when the text has exactly the pattern's layout and names a real
    calendar day, else NULL (bad text, spaces, empty text, NULL)."""
    return F.when(column.rlike(pattern_regex(pattern)), F.try_to_date(column, pattern))


def to_date_column(column: Column, dtype: T.DataType, pattern: str = "yyyy-MM-dd") -> Column:
    """Date of a column of any type: text strictly, timestamps by day."""
    if isinstance(dtype, T.DateType):
        return column
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(column)
    if isinstance(dtype, T.StringType):
        return strict_date(column, pattern)
    return F.lit(None).cast(T.DateType())


def iso_instant(column: Column) -> Column:
    """The UTC instant named by ISO-8601 text.

    A date-time with ``Z`` or an offset gives that instant and a bare
    ``yyyy-MM-dd`` gives midnight UTC; anything else (a date-time without a
    zone included) is NULL. The result does not depend on the session time
    zone.
    """
    bare_date = column.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    zoned = column.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return (
        F.when(bare_date, F.concat(column, F.lit("T00:00:00Z")).try_cast(T.TimestampType()))
        .when(zoned, column.try_cast(T.TimestampType()))
    )
