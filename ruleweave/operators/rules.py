"""Apply ordered rule sets to a DataFrame, and report what each rule did.

``apply_rules`` never adds or removes rows; it only sets columns. See
``ruleweave.plans.compiler`` for how sequential rule semantics are kept in a
shallow plan, and ``ruleweave.plans.validation`` for which conditions are
dropped and which rule files are refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.functions.literals import ident, typed_lit
from ruleweave.operators.chained import chained_steps
from ruleweave.plans.compiler import WRITER, RulePlan, RuleReport, Segment, compile_rules, predicate, trace_writers
from ruleweave.plans.ruleset import RuleSet
from ruleweave.plans.validation import OK, classify

def _segments(rules: RuleSet | Segment | list) -> list[Segment]:
    if isinstance(rules, RuleSet):
        return [Segment(rules, None, rules.name)]
    if isinstance(rules, Segment):
        return [rules]
    return [r if isinstance(r, Segment) else Segment(r, None, r.name) for r in rules]


# Conditions, and branches of assignments, in one generated method. The JVM
# only compiles methods of up to 8,000 bytes and interprets longer ones.
FLAGS_PER_UNIT = 20
BRANCHES_PER_UNIT = 80
# Plans with more stages run as one fold over the rules.
MOST_STAGES = 3


def _program(plan: RulePlan, spark: SparkSession) -> list:
    """The plan as a list of steps with parsed expressions, built once per
    plan: a job that runs the same rules again skips parsing."""
    if getattr(plan, "program", None) is not None:
        return plan.program
    steps: list = []
    first = {name: f"CAST({ident(name)} AS {t.simpleString()})" for name, t in plan.casts.items()}
    first.update({name: f"CAST(NULL AS {t.simpleString()})" for name, t in plan.added})
    first.update({name: f"coalesce({guard}, false)" for name, guard in plan.guards.items()})
    if first:
        steps += [("project", _parsed(first), set()), ("observe", [])]
    if len(plan.stages) > MOST_STAGES:
        steps += [(kind, _parsed(what), *drop) if kind == "project" else (kind, [F.expr(text).alias(name) for name, text in what.items()])
                  for kind, what, *drop in chained_steps(plan, spark)]
        plan.program = steps
        return steps
    previous: set[str] = set(plan.guards) if not plan.stages else set()
    for k, stage in enumerate(plan.stages):
        flags = {cid: f"__c_{cid}" for cid in stage.conditions}
        items = [(flags[cid], f"coalesce({cond}, false)") for cid, cond in stage.conditions.items()]
        size = FLAGS_PER_UNIT
        for start in range(0, max(len(items), 1), size):
            steps.append(("project", _parsed(dict(items[start : start + size])), previous if start == 0 else set()))
            if start + size < len(items):
                steps.append(("observe", []))
        per_column: dict[str, list] = {}
        for a in stage.assignments:
            per_column.setdefault(a.field, []).append(a)
        values: dict[str, str] = {}
        branches_here = 0
        for name, assignments in per_column.items():
            if values and branches_here + len(assignments) > BRANCHES_PER_UNIT:
                steps += [("observe", []), ("project", _parsed(values), set())]
                values, branches_here = {}, 0
            branches_here += len(assignments)
            t = plan.output_types[name]
            branches = " ".join(
                f"WHEN {ident(flags[a.condition_id])} THEN {typed_lit(a.value, t)}" for a in reversed(assignments)
            )
            values[name] = f"CASE {branches} ELSE {ident(name)} END"
        steps += [("observe", []), ("project", _parsed(values), set())]
        hits = [F.expr(f"count_if({ident(flags[cid])})").alias(hit) for hit, cid in stage.hits]
        steps.append(("observe", hits))
        previous = set(flags.values()) | (set(plan.guards) if k == len(plan.stages) - 1 else set())
    if previous:
        steps.append(("project", {}, previous))
    plan.program = steps
    return steps


def _parsed(exprs: dict[str, str]) -> dict:
    return {name: F.expr(text).alias(name) for name, text in exprs.items()}


def execute_plan(df: DataFrame, plan: RulePlan, observations: list | None = None) -> DataFrame:
    """Run a compiled plan: one projection for casts and new columns, then per
    stage a projection of condition flags and one of ``CASE`` expressions over
    them, or for a long chain the fold of ``chained_steps``. After each stage a metrics node counts its rows (and, when
    ``observations`` is given, how many rows each rule matched); it also keeps
    every whole-stage-codegen unit within the JVM's method size limit."""
    for step in _program(plan, df.sparkSession):
        if step[0] == "project":
            df = _project(df, step[1], step[2])
            continue
        metrics = [F.count(F.lit(1)).alias("rows")]
        if observations is not None:
            metrics += step[1]
            obs = Observation(f"rules_{uuid.uuid4().hex}")
            observations.append(obs)
            df = df.observe(obs, *metrics)
        else:
            df = df.observe(f"rules_{uuid.uuid4().hex}", *metrics)
    return df


def _project(df: DataFrame, exprs: dict, drop) -> DataFrame:
    """One projection: replace or append the given (parsed) expressions, keep
    every other column in place, drop the named scratch columns."""
    out = []
    for c in df.columns:
        if c in drop:
            continue
        out.append(exprs[c] if c in exprs else _ref(c))
    out += [e for n, e in exprs.items() if n not in df.columns]
    return df.select(*out)


_REFS: dict = {}


def _jvm_token() -> int:
    """Identifies the JVM that parsed expressions belong to."""
    from pyspark import SparkContext

    return id(SparkContext._jvm)


def _ref(name: str):
    """A column reference, built once per name and JVM."""
    key = (_jvm_token(), name)
    ref = _REFS.get(key)
    if ref is None:
        ref = _REFS[key] = F.col(ident(name))
    return ref


class AppliedRules:
    """The decided DataFrame plus, per rule, whether it ran; with hits on,
    the rows each rule matched are counted during the first action; with
    writers on, each column that rules set has a twin naming its last writer."""

    def __init__(self, df: DataFrame, plan: RulePlan, observations: list | None = None, writers: list[tuple[str, RuleReport]] | None = None):
        self.df = df
        self.plan = plan
        self.observations = observations
        self.writers = writers

    @property
    def reports(self) -> list[RuleReport]:
        return self.plan.reports

    @property
    def hit_columns(self) -> list[str]:
        return [r.hit_column for r in self.plan.reports if r.hit_column]

    def hit_counts(self) -> dict[str, int]:
        """Rows matched per rule; valid once an action has run on ``df``."""
        counts: dict[str, int] = {}
        for obs in self.observations or []:
            counts.update({k: int(v) for k, v in obs.get.items() if k != "rows"})
        return counts

    def provenance(self, key: str = "_id") -> DataFrame:
        """One row per row and column that a rule set: which rule did so last
        (``file_name``, ``rule_pos``, ``rule``) and the value as text. Columns
        that kept their value have no row. Needs ``writers``."""
        df = self.df
        rows = [(k, column, r.file_name, r.rule_pos, None if r.rule is None else str(r.rule)) for k, (column, r) in enumerate(self.writers)]
        rules = df.sparkSession.createDataFrame(rows, "writer int, column_name string, file_name string, rule_pos int, rule string")
        types = {f.name: f.dataType for f in df.schema.fields}
        none = F.struct(F.lit(None).cast("int").alias("writer"), F.lit(None).cast("string").alias("value"))
        cells = [F.struct(_ref(WRITER + c).alias("writer"), plain_text(_ref(c), types[c]).alias("value")) for c in dict.fromkeys(c for c, _ in self.writers)]
        written = df.select(key, F.explode(F.filter(F.array(none, *cells), lambda cell: cell["writer"].isNotNull())).alias("cell")).select(key, "cell.*")
        return written.join(F.broadcast(rules), "writer").select(key, "column_name", "file_name", "rule_pos", "rule", "value")


def plain_text(column: Column, kind: T.DataType) -> Column:
    """A value as text, whole numbers without a decimal point."""
    text = column.cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when((column == F.floor(column)) & (F.abs(column) < 2**53), column.cast("decimal(20,0)").cast("string")).otherwise(text)
    return text


_PLANS: dict = {}


def _plan_key(schema: T.StructType, segments: list[Segment], source_columns, strict: bool, hits: bool, writers: bool, reserved) -> tuple:
    if source_columns is None:
        source = None
    elif isinstance(source_columns, T.StructType):
        source = source_columns.json()
    elif isinstance(source_columns, Mapping):
        source = tuple(sorted((k, str(v)) for k, v in source_columns.items()))
    else:
        source = tuple(source_columns)
    segs = tuple((id(seg.rules), seg.guard, seg.key) for seg in segments)
    return _jvm_token(), schema.json(), segs, source, strict, hits, writers, tuple(reserved)


def apply_rules_detailed(
    df: DataFrame,
    rules: RuleSet | Segment | list,
    source_columns: Iterable[str] | Mapping[str, T.DataType] | T.StructType | None = None,
    strict: bool = False,
    hits: bool = False,
    reserved: Iterable[str] = (),
    writers: bool = False,
) -> AppliedRules:
    """Apply rule sets; the compiled plan is kept for the same rule sets,
    input schema and options, so repeated runs (a replay) compile once."""
    segments = _segments(rules)
    reserved = tuple(reserved)
    key = _plan_key(df.schema, segments, source_columns, strict, hits, writers, reserved)
    cached = _PLANS.get(key)
    if cached is not None and all(a is b.rules for a, b in zip(cached[1], segments)):
        plan, assigned = cached[0], cached[2]
    else:
        plan, assigned = compile_rules(df.schema, segments, source_columns, strict, hits, reserved), None
        if writers:
            plan, assignments = trace_writers(plan)
            reports = {(r.segment, r.rule_pos): r for r in plan.reports}
            assigned = [(a.field, reports[segments[a.segment].key, a.rule_pos]) for a in assignments]
        if len(_PLANS) >= 32:
            _PLANS.pop(next(iter(_PLANS)))
        _PLANS[key] = (plan, [seg.rules for seg in segments], assigned)
    observations: list | None = [] if hits else None
    return AppliedRules(execute_plan(df, plan, observations), plan, observations, assigned)


def apply_rules(
    df: DataFrame,
    rules: RuleSet | Segment | list,
    source_columns: Iterable[str] | Mapping[str, T.DataType] | T.StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply rule sets in order; ``source_columns`` (default: df's columns)
    decides which condition fields are tested and which are dropped."""
    return apply_rules_detailed(df, rules, source_columns, strict).df


def filter_where(df: DataFrame, conditions: list, source_columns: Iterable[str] | None = None) -> DataFrame:
    """Rows where the AND of the conditions that survive the drop rules holds.

    ``conditions`` are dicts as in a rule file. With no surviving condition
    every row is kept.
    """
    from ruleweave.plans.ruleset import rule_set

    rs = rule_set([{"rule": "filter", "conditions": conditions, "outputs": [{"field": "_", "value": 0}]}])
    src = set(source_columns) if source_columns is not None else set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    preds = []
    for cond in rs.rules[0].conditions:
        cl = classify(cond, src)
        if cl.status != OK:
            continue
        if cond.field in types:
            preds.append(predicate(cond, cl.values, types[cond.field]))
        else:
            # A source column the table no longer has is tested as NULL.
            preds.append(predicate(cond, cl.values, T.StringType(), "CAST(NULL AS STRING)"))
    if not preds:
        return df
    # A filter drops NULL results, so the plain conjunction is used; its terms
    # can then be pushed into the scan.
    return df.filter(F.expr(" AND ".join(preds)))
