"""A plain row-by-row model of rule semantics, independent of the engine.

It walks rules, conditions and outputs one at a time on Python dicts, the way
the rules are specified, and serves as the brute-force answer in tests.
"""

from __future__ import annotations

import datetime as dt
import re

NUMERIC = {"bigint", "int", "double", "smallint", "tinyint", "float"}
COMPARISONS = {"=", ">", "<", ">=", "<="}
PINNED = {"C033", "F037", "F021", "C034", "F032", "C035"}


def _date(text):
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def _num(text):
    try:
        return float(str(text).strip())
    except (TypeError, ValueError):
        return None


def _spark_text(value, kind):
    if kind == "double" and isinstance(value, float):
        return repr(value) if value != int(value) or abs(value) >= 1e7 else f"{value:.1f}"
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _cmp(a, op, b):
    if a is None or b is None:
        return None
    return {"=": a == b, ">": a > b, "<": a < b, ">=": a >= b, "<=": a <= b}[op]


def compare(value, kind, op, lit, dates=True):
    if lit is None or isinstance(lit, (list, dict)) or kind == "void":
        return None
    d = _date(lit) if dates else None
    if d is not None:
        if kind == "date":
            return _cmp(value, op, d)
        if kind == "string":
            return _cmp(_date(value) if value is not None else None, op, d) if value is None or _date(value) else None
        return None
    if isinstance(lit, (int, float)) and not isinstance(lit, bool):
        if kind in NUMERIC:
            return _cmp(value, op, lit)
        if kind == "string":
            return _cmp(_num(value) if value is not None else None, op, float(lit))
        return None
    if kind == "string":
        return _cmp(value, op, str(lit))
    if kind in NUMERIC:
        return _cmp(value, op, _num(lit))
    if kind == "date":
        return _cmp(value, op, _date(lit))
    return _cmp(None if value is None else str(value), op, str(lit))


def member(value, kind, values):
    non_null = [v for v in values if v is not None]
    if value is None:
        return None
    if non_null and kind in NUMERIC and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in non_null):
        found = any(value == v for v in non_null)
    else:
        text = value if kind == "string" else _spark_text(value, kind)
        found = any(text == _spark_text(v, "literal") for v in non_null)
    if found:
        return True
    return None if len(non_null) != len(values) else False


def build(cond, source, kinds):
    field = cond["field"]
    op = cond["operation"]
    values = cond["values"] if "values" in cond else cond["value"]
    if field not in source:
        return None
    if isinstance(values, list) and values == [None]:
        return None
    if op in ("in", "not in"):
        if not isinstance(values, list) or not values:
            return None
        vals = values[0] if len(values) == 1 and isinstance(values[0], list) else values
        if op == "in":
            return lambda row: member(row.get(field), kinds.get(field, "string"), vals)
        if len(vals) == 1:
            return lambda row: True if row.get(field) is None else _not(compare(row.get(field), kinds.get(field, "string"), "=", vals[0], dates=False))
        return lambda row: True if row.get(field) is None else _not(member(row.get(field), kinds.get(field, "string"), vals))
    if op == "between":
        if not isinstance(values, list) or len(values) != 2:
            return None
        lo, hi = values
        dates = kinds.get(field) == "date"
        return lambda row: _and(compare(row.get(field), kinds.get(field, "string"), ">=", lo, dates),
                                compare(row.get(field), kinds.get(field, "string"), "<=", hi, dates))
    if op in COMPARISONS:
        lit = values[0] if isinstance(values, list) else values
        return lambda row: compare(row.get(field), kinds.get(field, "string"), op, lit)
    return None


def _not(v):
    return None if v is None else not v


def _and(a, b):
    if a is False or b is False:
        return False
    if a is None or b is None:
        return None
    return True


def apply(rows, doc, source, kinds, working, writers=None):
    """Apply a rule document to rows (dicts) in place; ``working`` is the set
    of columns the table has. ``writers`` takes, for each row's id and column,
    the position and name of the last rule that set it."""
    working = set(working)
    for position, rule in enumerate(doc["rules"]):
        preds = []
        for cond in rule["conditions"]:
            if cond["field"] not in working:
                working.add(cond["field"])
                for row in rows:
                    row[cond["field"]] = None
            p = build(cond, source, kinds)
            if p is not None:
                preds.append(p)
        if not preds:
            continue
        for out in rule["outputs"]:
            field = out["field"]
            value = out["value"][0] if isinstance(out["value"], list) else out["value"]
            if field not in working:
                working.add(field)
                for row in rows:
                    row[field] = None
            for row in rows:
                result = True
                for p in preds:
                    result = _and(result, p(row))
                if result is True:
                    row[field] = value
                    if writers is not None:
                        writers[row["_id"], field] = (position, rule["rule"])
    return rows, working
