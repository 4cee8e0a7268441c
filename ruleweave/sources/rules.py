"""Rule documents: loading a rule set, and rule files as tables.

Rule files are few and small. A job loads the one it runs onto the driver (the
only thing a job holds there); the tabular views below parse every file inside
tasks with ``mapInPandas``, so they scale with the number of files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.plans.ruleset import MISSING, RuleSet
from ruleweave.plans.validation import RuleSetError, fatal_problems, strict_findings
from ruleweave.session import ship_package


def read_rule_documents(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Rule documents as ``file_name, body`` (plus any metadata columns).

    ``format="json"`` reads a folder of ``.json`` rule files, one document per
    file; any other format reads a table that already has those columns.
    """
    if format == "json":
        return spark.read.text(path, wholetext=True).select(
            F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
            F.col("value").alias("body"),
        )
    return spark.read.format(format).load(path)


def load_rule_set(
    documents: DataFrame,
    *,
    file_name: str | None = None,
    version: str | None = None,
    branch: str | None = None,
) -> RuleSet:
    """The one rule file matching the selectors, parsed on the driver."""
    df = documents
    for column, value in (("file_name", file_name), ("version", version), ("branch", branch)):
        if value is not None:
            df = df.filter(F.col(column) == value)
    rows = df.select("file_name", "body").limit(2).collect()
    if len(rows) != 1:
        raise RuleSetError(f"expected one rule file for {file_name or ''}{version or ''}/{branch or ''}, found {len(rows)}")
    try:
        return RuleSet.from_json(rows[0]["body"], rows[0]["file_name"])
    except json.JSONDecodeError as exc:
        raise RuleSetError(f"rule file {rows[0]['file_name']!r} is not JSON: {exc}") from exc


def load_rule_sets(documents: DataFrame, order_by: str = "published_at", exclude: Iterable = ()) -> list[RuleSet]:
    """Every rule file except the excluded names, in ``order_by`` order."""
    rows = documents.filter(~F.col("file_name").isin(*list(exclude)) if exclude else F.lit(True))
    rows = rows.select("file_name", "body", order_by).orderBy(order_by, "file_name").collect()
    return [RuleSet.from_json(r["body"], r["file_name"]) for r in rows]


def _dumps(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


FLAT_SCHEMA = (
    "file_name string, rule_pos int, rule string, kind string, item_pos int, "
    "field string, operation string, value_json string"
)


def _flatten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_name", "rule_pos", "rule", "kind", "item_pos", "field", "operation", "value_json"]
    for pdf in batches:
        out = []
        for name, body in zip(pdf["file_name"], pdf["body"]):
            try:
                doc = json.loads(body)
            except (TypeError, ValueError):
                continue
            rules = doc.get("rules", []) if isinstance(doc, dict) else []
            for rpos, rule in enumerate(rules if isinstance(rules, list) else []):
                if not isinstance(rule, dict):
                    continue
                rname = rule.get("rule")
                rname = None if rname is None else str(rname)
                for kind, key in (("condition", "conditions"), ("output", "outputs")):
                    items = rule.get(key) or []
                    for ipos, item in enumerate(items if isinstance(items, list) else []):
                        item = item if isinstance(item, dict) else {}
                        if "values" in item:
                            vj = _dumps(item["values"])
                        elif "value" in item:
                            vj = _dumps(item["value"])
                        else:
                            vj = None
                        field = item.get("field")
                        op = item.get("operation") if kind == "condition" else None
                        out.append(
                            (
                                name,
                                rpos,
                                rname,
                                kind,
                                ipos,
                                None if field is None else str(field),
                                None if op is None else str(op),
                                vj,
                            )
                        )
        yield pd.DataFrame(out, columns=cols).astype({"rule_pos": "int32", "item_pos": "int32"})


def flatten_rules(documents: DataFrame) -> DataFrame:
    """One row per condition and per output of every rule, with 0-based
    positions and the literals as compact JSON text. Files that are not JSON
    give no row."""
    ship_package()
    return documents.select("file_name", "body").mapInPandas(_flatten, FLAT_SCHEMA)


VALIDATION_SCHEMA = "file_name string, rule_pos int, rule string, problem string"


def validate_rule_documents(documents: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The fatal problems of every rule file: one row per (file, rule,
    problem); ``not_json`` for a body that does not parse."""
    known = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, body in zip(pdf["file_name"], pdf["body"]):
                try:
                    rs = RuleSet.from_json(body, name)
                except (TypeError, ValueError):
                    out.append((name, None, None, "not_json"))
                    continue
                for p in fatal_problems(rs, known):
                    out.append((name, p.rule_pos, None if p.rule is None else str(p.rule), p.problem))
            yield pd.DataFrame(out, columns=["file_name", "rule_pos", "rule", "problem"]).astype({"rule_pos": "Int32"})

    ship_package()
    return documents.select("file_name", "body").mapInPandas(run, VALIDATION_SCHEMA)


STRICT_SCHEMA = "file_name string, rule_pos int, item_pos int, reason string"


def strict_check_documents(documents: DataFrame, source_columns: Iterable[str]) -> DataFrame:
    """What strict mode would reject in each parsable rule file: dropped
    conditions other than wildcards, and skipped rules (``item_pos`` NULL)."""
    known = list(source_columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, body in zip(pdf["file_name"], pdf["body"]):
                try:
                    rs = RuleSet.from_json(body, name)
                except (TypeError, ValueError):
                    continue
                for f in strict_findings(rs, known):
                    out.append((name, f.rule_pos, f.item_pos, f.reason))
            yield pd.DataFrame(out, columns=["file_name", "rule_pos", "item_pos", "reason"]).astype(
                {"rule_pos": "Int32", "item_pos": "Int32"}
            )

    ship_package()
    return documents.select("file_name", "body").mapInPandas(run, STRICT_SCHEMA)


def valid_versions(documents: DataFrame, columns: Iterable[str], branches=("overdue", "trickle")) -> list[str]:
    """Versions whose files for every listed branch exist and pass validation.

    A job is about to load these files onto the driver anyway, so they are
    checked there; ``validate_rule_documents`` is the tabular report."""
    known = list(columns)
    rows = documents.filter(F.col("branch").isin(*branches)).select("file_name", "version", "branch", "body").collect()
    per_version: dict[str, set] = {}
    for r in rows:
        if is_valid(r["body"], r["file_name"], known):
            per_version.setdefault(r["version"], set()).add(r["branch"])
    return sorted(v for v, bs in per_version.items() if set(branches) <= bs)


def is_valid(body: str, name: str, columns: Iterable[str]) -> bool:
    """Whether a rule document parses and has no fatal problem."""
    try:
        rs = RuleSet.from_json(body, name)
    except (TypeError, ValueError):
        return False
    return not fatal_problems(rs, columns)


def load_valid_rule_sets(
    documents: DataFrame, columns: Iterable[str], order_by: str = "published_at", exclude_branches: Iterable[str] = ()
) -> list[RuleSet]:
    """Every valid rule file outside the excluded branches, in ``order_by``
    order; invalid files are left out."""
    known = list(columns)
    rows = documents
    if exclude_branches:
        rows = rows.filter(~F.col("branch").isin(*list(exclude_branches)))
    rows = rows.select("file_name", "body", order_by).orderBy(order_by, "file_name").collect()
    return [RuleSet.from_json(r["body"], r["file_name"]) for r in rows if is_valid(r["body"], r["file_name"], known)]


__all__ = [
    "MISSING",
    "read_rule_documents",
    "load_rule_set",
    "load_rule_sets",
    "flatten_rules",
    "validate_rule_documents",
    "strict_check_documents",
    "valid_versions",
    "is_valid",
    "load_valid_rule_sets",
]
