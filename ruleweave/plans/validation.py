"""What happens to each condition, and which rule-file errors are fatal.

Non-strict application follows these rules for every condition, in order:

1. a field that is not a *source* column is dropped (``unknown_field``);
2. the values ``[null]`` are a wildcard and are dropped (``wildcard``);
3. ``in`` / ``not in`` need a non-empty list; ``[[a, b]]`` acts as ``[a, b]``
   (else ``bad_list``);
4. ``between`` needs a two-item list (else ``bad_range``);
5. a comparison takes the first listed value; a scalar acts as a one-item list;
6. any other operation is dropped (``unknown_operation``).

A dropped condition widens its rule; a rule left with no condition is skipped.
Fatal problems stop a job before anything is written: a condition without
field, operation or literals (``missing_key``), a comparison with an empty list
(``empty_values``), an empty output list or empty output value
(``empty_outputs``), and a field name that equals a known column only when
case is ignored (``case_only_field``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from ruleweave.plans.ruleset import (
    COMPARISON_OPS,
    MEMBERSHIP_OPS,
    MISSING,
    RANGE_OPS,
    Condition,
    Rule,
    RuleSet,
)

OK = "ok"
WILDCARD = "wildcard"
UNKNOWN_FIELD = "unknown_field"
UNKNOWN_OPERATION = "unknown_operation"
BAD_RANGE = "bad_range"
BAD_LIST = "bad_list"
SKIPPED_RULE = "skipped_rule"


class RuleSetError(ValueError):
    """Raised when a rule set must not run; ``problems`` lists why."""

    def __init__(self, message: str, problems: list | None = None):
        super().__init__(message)
        self.problems = problems or []


@dataclass(frozen=True)
class Classified:
    """A condition after the drop rules: ``status`` and normalized literals."""

    status: str
    values: tuple = ()


def _flatten_membership(values: Any) -> list | None:
    if not isinstance(values, list) or len(values) == 0:
        return None
    if len(values) == 1 and isinstance(values[0], list):
        return list(values[0])
    return list(values)


def classify(cond: Condition, source_columns: Iterable[str]) -> Classified:
    """Apply the drop rules to one (well-formed) condition."""
    if cond.field not in set(source_columns):
        return Classified(UNKNOWN_FIELD)
    values = cond.values
    if isinstance(values, list) and values == [None]:
        return Classified(WILDCARD)
    op = cond.operation
    if op in MEMBERSHIP_OPS:
        flat = _flatten_membership(values)
        if flat is None or len(flat) == 0:
            return Classified(BAD_LIST)
        return Classified(OK, tuple(flat))
    if op in RANGE_OPS:
        if isinstance(values, list) and len(values) == 2:
            return Classified(OK, tuple(values))
        return Classified(BAD_RANGE)
    if op in COMPARISON_OPS:
        if not isinstance(values, list):
            values = [values]
        if len(values) == 0:
            raise RuleSetError(f"comparison on {cond.field!r} has an empty list")
        return Classified(OK, (values[0],))
    return Classified(UNKNOWN_OPERATION)


@dataclass(frozen=True)
class Problem:
    rule_pos: int | None
    rule: Any
    problem: str
    detail: str = ""


def _case_only(name: Any, columns: set[str], lowered: dict[str, str]) -> bool:
    return isinstance(name, str) and name not in columns and name.lower() in lowered


def fatal_problems(rules: RuleSet, columns: Iterable[str]) -> list[Problem]:
    """Problems that must stop a job, one per (rule, kind)."""
    cols = set(columns)
    lowered = {c.lower(): c for c in cols}
    found: list[Problem] = []

    def add(rule: Rule, kind: str, detail: str) -> None:
        if not any(p.rule_pos == rule.position and p.problem == kind for p in found):
            found.append(Problem(rule.position, rule.name, kind, detail))

    for rule in rules.rules:
        if not rule.has_conditions_key:
            add(rule, "missing_key", "rule without conditions")
        for c in rule.conditions:
            if c.field is MISSING or c.operation is MISSING or not c.has_values:
                add(rule, "missing_key", f"condition {c.position}")
                continue
            if c.operation in COMPARISON_OPS and isinstance(c.values, list) and len(c.values) == 0:
                add(rule, "empty_values", f"condition {c.position}")
            if _case_only(c.field, cols, lowered):
                add(rule, "case_only_field", str(c.field))
        if not rule.outputs:
            add(rule, "empty_outputs", "no outputs")
        for o in rule.outputs:
            if o.field is MISSING or o.value is MISSING:
                add(rule, "missing_key", f"output {o.position}")
                continue
            if isinstance(o.value, list) and len(o.value) == 0:
                add(rule, "empty_outputs", f"output {o.position}")
            if _case_only(o.field, cols, lowered):
                add(rule, "case_only_field", str(o.field))
    return found


def check_fatal(rules: RuleSet, columns: Iterable[str]) -> None:
    problems = fatal_problems(rules, columns)
    if problems:
        listing = "; ".join(f"rule {p.rule_pos} ({p.rule}): {p.problem} {p.detail}" for p in problems)
        raise RuleSetError(f"rule set {rules.name!r} is invalid: {listing}", problems)


@dataclass(frozen=True)
class Finding:
    rule_pos: int
    item_pos: int | None
    reason: str


def strict_findings(rules: RuleSet, source_columns: Iterable[str]) -> list[Finding]:
    """Every condition dropped for a reason other than a wildcard, and every
    skipped rule: what ``strict=True`` rejects."""
    src = set(source_columns)
    out: list[Finding] = []
    for rule in rules.rules:
        remaining = 0
        for c in rule.conditions:
            if c.field is MISSING:
                out.append(Finding(rule.position, c.position, UNKNOWN_FIELD))
                continue
            if c.operation is MISSING:
                status = UNKNOWN_FIELD if c.field not in src else UNKNOWN_OPERATION
                out.append(Finding(rule.position, c.position, status))
                continue
            try:
                status = classify(c, src).status if c.has_values else BAD_LIST
            except RuleSetError:
                status = BAD_LIST
            if status == OK:
                remaining += 1
            elif status != WILDCARD:
                out.append(Finding(rule.position, c.position, status))
        if remaining == 0:
            out.append(Finding(rule.position, None, SKIPPED_RULE))
    return out
