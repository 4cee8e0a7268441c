"""Turn ordered rule sets into a shallow stack of Spark projections.

Rules run in file order with no early exit: every matching rule assigns its
outputs, the last match wins per column, later rules see earlier outputs, and
each output re-tests its rule's condition. Written naively that is one
``withColumn`` per output, which grows the plan with every rule.

Here the assignments are cut into *stages*. A new stage starts only when a
rule's condition reads a column that an earlier rule of the same stage wrote,
so within a stage every condition sees the stage's starting values and the
result per column is the last matching assignment. A rule that assigns a
field its own condition reads needs no new stage: its later outputs test the
condition with the just-assigned literal in place of the field, which
Catalyst folds to a constant. A few stages become a projection of condition
flags and one of ``CASE`` expressions over those flags each. Longer chains
run as one fold over the rules (``ruleweave.operators.chained``), as a plan of
many projections is slow to build and too deep to send to tasks. Nothing
depends on row order or other rows, so there is no shuffle.

Several rule sets can share one pass when each carries a *guard* (for
example a route label): guards select disjoint rows, so dependencies are
tracked per guard and the k-th stages of all sets run together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import types as T

from ruleweave.functions import literals as L
from ruleweave.plans.ruleset import COMPARISON_OPS, RANGE_OPS, Condition, RuleSet
from ruleweave.plans.validation import (
    OK,
    RuleSetError,
    check_fatal,
    classify,
    strict_findings,
)


@dataclass
class Segment:
    """A rule set applied to the rows its guard (SQL text) selects, or to all
    rows."""

    rules: RuleSet
    guard: str | None = None
    key: str = ""


@dataclass
class Assignment:
    segment: int
    rule_pos: int
    output_pos: int
    field: str
    value: Any
    condition_id: str


@dataclass
class Stage:
    conditions: dict[str, str] = field(default_factory=dict)
    assignments: list[Assignment] = field(default_factory=list)
    hits: list[tuple[str, str]] = field(default_factory=list)


@dataclass
class RuleReport:
    segment: str
    file_name: str
    rule_pos: int
    rule: Any
    skipped: bool
    dropped_conditions: int
    hit_column: str | None


@dataclass
class RulePlan:
    casts: dict[str, T.DataType]
    added: list[tuple[str, T.DataType]]
    stages: list[Stage]
    output_types: dict[str, T.DataType]
    reports: list[RuleReport]
    guards: dict[str, str] = field(default_factory=dict)
    #: By segment and rule position, the fields that each rule tests, each with its condition as SQL text.
    tests: dict[tuple[int, int], list[tuple[str, str]]] = field(default_factory=dict)
    program: list | None = None


def predicate(cond: Condition, values: tuple, col_type: T.DataType, column: str | None = None) -> str:
    """One condition as SQL text; NULL means no match. ``column`` replaces
    the field (for example by a literal the rule just assigned)."""
    c = L.ident(cond.field) if column is None else column
    op = cond.operation
    if op == "in":
        return L.membership(c, col_type, values)
    if op == "not in":
        if len(values) == 1:
            return f"((NOT {L.compare(c, col_type, '=', values[0], detect_dates=False)}) OR {c} IS NULL)"
        return f"((NOT {L.membership(c, col_type, values)}) OR {c} IS NULL)"
    if op in RANGE_OPS:
        return L.between(c, col_type, values[0], values[1])
    if op in COMPARISON_OPS:
        return L.compare(c, col_type, op, values[0])
    raise AssertionError(op)


def _rule_condition(
    kept: list[tuple[Condition, tuple]],
    types: dict[str, T.DataType],
    assigned: dict[str, Any],
    output_types: dict[str, T.DataType],
    guard: str | None,
) -> str:
    parts = []
    for cond, values in kept:
        override = None
        if cond.field in assigned:
            override = L.typed_lit(assigned[cond.field], output_types[cond.field])
        parts.append(predicate(cond, values, types[cond.field], override))
    if guard is not None:
        parts.insert(0, f"({guard})")
    return " AND ".join(parts)


def _first(value: Any) -> Any:
    return value[0] if isinstance(value, list) else value


def _as_types(columns: Iterable[str] | Mapping[str, T.DataType] | T.StructType | None) -> dict | None:
    if columns is None:
        return None
    if isinstance(columns, T.StructType):
        return {f.name: f.dataType for f in columns.fields}
    if isinstance(columns, Mapping):
        return dict(columns)
    return {c: None for c in columns}


def compile_rules(
    schema: T.StructType,
    segments: list[Segment],
    source_columns: Iterable[str] | Mapping[str, T.DataType] | T.StructType | None = None,
    strict: bool = False,
    hits: bool = False,
    reserved: Iterable[str] = (),
) -> RulePlan:
    types: dict[str, T.DataType] = {f.name: f.dataType for f in schema.fields}
    df_cols = list(types)
    source = _as_types(source_columns) or dict.fromkeys(df_cols)
    source_types = {k: (v or types.get(k) or T.StringType()) for k, v in source.items()}
    known = set(df_cols) | set(source) | set(reserved)

    for seg in segments:
        check_fatal(seg.rules, known)
        if strict:
            findings = strict_findings(seg.rules, source)
            if findings:
                raise RuleSetError(
                    f"strict mode rejects rule set {seg.rules.name!r}: "
                    + "; ".join(f"rule {f.rule_pos} item {f.item_pos}: {f.reason}" for f in findings),
                    findings,
                )

    # Which rules keep at least one condition, and with which literals.
    classified: list[list[list[tuple[Condition, Any]]]] = []
    for seg in segments:
        per_rule = []
        for rule in seg.rules.rules:
            per_rule.append([(c, classify(c, source)) for c in rule.conditions])
        classified.append(per_rule)

    # One type per output column, settled across every segment.
    value_types: dict[str, list[T.DataType]] = {}
    for s, seg in enumerate(segments):
        for r, rule in enumerate(seg.rules.rules):
            if not any(cl.status == OK for _, cl in classified[s][r]):
                continue
            for out in rule.outputs:
                value_types.setdefault(out.field, []).append(L.literal_type(_first(out.value)))
    output_types: dict[str, T.DataType] = {}
    casts: dict[str, T.DataType] = {}
    for name, vtypes in value_types.items():
        base = types.get(name)
        settled = L.settle_type(([base] if base is not None else []) + vtypes)
        output_types[name] = settled
        if base is not None and not isinstance(base, T.NullType) and base != settled:
            casts[name] = settled
    types.update(casts)

    lowered = {c.lower(): c for c in known}
    added: list[tuple[str, T.DataType]] = []
    present = set(df_cols)

    def ensure(name: str, dtype: T.DataType) -> None:
        if name in present:
            return
        other = lowered.get(name.lower())
        if other is not None and other != name:
            raise RuleSetError(f"field {name!r} differs from column {other!r} only by case")
        present.add(name)
        lowered[name.lower()] = name
        added.append((name, dtype))
        types[name] = dtype

    # Each guard is evaluated once per row into a flag the rules refer to.
    guards = {f"__g_{s}": seg.guard for s, seg in enumerate(segments) if seg.guard is not None}
    per_segment: list[list[Stage]] = []
    reports: list[RuleReport] = []
    tests: dict[tuple[int, int], list[tuple[str, str]]] = {}
    for s, seg in enumerate(segments):
        guard_ref = L.ident(f"__g_{s}") if seg.guard is not None else None
        working = set(df_cols)
        stages: list[Stage] = [Stage()]
        written: set[str] = set()
        for r, rule in enumerate(seg.rules.rules):
            kept: list[tuple[Condition, tuple]] = []
            dropped = 0
            for cond, cl in classified[s][r]:
                if cond.field not in working:
                    working.add(cond.field)
                    ensure(cond.field, output_types.get(cond.field) or source_types.get(cond.field, T.StringType()))
                if cl.status != OK:
                    dropped += 1
                    continue
                kept.append((cond, cl.values))
            if not kept:
                reports.append(RuleReport(seg.key, seg.rules.name, rule.position, rule.name, True, dropped, None))
                continue
            tests[s, rule.position] = [(c.field, predicate(c, values, types[c.field])) for c, values in kept]
            reads = {c.field for c, _ in kept}
            if reads & written:
                stages.append(Stage())
                written = set()
            stage = stages[-1]
            hit_name = f"__hit_{s}_{rule.position}" if hits else None
            reports.append(RuleReport(seg.key, seg.rules.name, rule.position, rule.name, False, dropped, hit_name))
            # Each output re-tests the condition: after the rule assigns a
            # field it reads, later outputs see that literal in its place.
            # An output runs only if every earlier output's test held too, so
            # each new test is ANDed onto the previous one.
            just_set: dict[str, Any] = {}
            cond_id = None
            current = ""
            for o, out in enumerate(rule.outputs):
                if out.field not in working:
                    working.add(out.field)
                    ensure(out.field, output_types[out.field])
                if cond_id is None:
                    cond_id = f"{s}_{rule.position}_{o}"
                    current = _rule_condition(kept, types, just_set, output_types, guard_ref)
                    stage.conditions[cond_id] = current
                elif rule.outputs[o - 1].field in reads:
                    cond_id = f"{s}_{rule.position}_{o}"
                    retest = _rule_condition(kept, types, just_set, output_types, None)
                    current = f"({current}) AND ({retest})"
                    stage.conditions[cond_id] = current
                if hit_name and o == 0:
                    stage.hits.append((hit_name, cond_id))
                stage.assignments.append(Assignment(s, rule.position, o, out.field, _first(out.value), cond_id))
                written.add(out.field)
                if out.field in reads:
                    just_set[out.field] = _first(out.value)
            if not rule.outputs and hit_name:
                cond_id = f"{s}_{rule.position}_0"
                stage.conditions[cond_id] = _rule_condition(kept, types, just_set, output_types, guard_ref)
                stage.hits.append((hit_name, cond_id))
        per_segment.append([st for st in stages if st.assignments or st.hits])
    # Guards select disjoint rows, so the k-th stages of all segments can run
    # together.
    depth = max((len(st) for st in per_segment), default=0)
    stages = []
    for k in range(depth):
        merged = Stage()
        for seg_stages in per_segment:
            if k < len(seg_stages):
                merged.conditions.update(seg_stages[k].conditions)
                merged.assignments.extend(seg_stages[k].assignments)
                merged.hits.extend(seg_stages[k].hits)
        stages.append(merged)
    return RulePlan(casts, added, stages, output_types, reports, guards, tests)


#: Begins the name of the column that holds the last writer of another column.
WRITER = "__by_"


def trace_writers(plan: RulePlan) -> tuple[RulePlan, list[Assignment]]:
    """The plan with a twin for each column that rules set: the position, in
    the returned list, of the assignment that gave the column its value. A twin
    is assigned under the same flags as its column, so the two cannot differ."""
    writers: list[Assignment] = []
    stages = []
    for stage in plan.stages:
        twins = [replace(a, field=WRITER + a.field, value=k) for k, a in enumerate(stage.assignments, len(writers))]
        writers += stage.assignments
        stages.append(replace(stage, assignments=stage.assignments + twins))
    added = {WRITER + a.field: T.IntegerType() for a in writers}
    traced = replace(plan, stages=stages, added=[*plan.added, *added.items()], output_types=plan.output_types | added, program=None)
    return traced, writers
