"""The decision runs: initial assignment, daily assignment, segmentation.

All three are row-local: a scan, filters and projections, no shuffle. The
daily run routes rows with a label column and applies each branch's rule set
under a guard on that label, so the three branches share one scan and one
projection stack instead of three scans and a union.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruleweave.functions.literals import ident, quote
from ruleweave.operators.prepare import DECISION_COLUMNS, prepare, start_initial
from ruleweave.operators.routing import DEFAULT_ROUTES, HOLD, OVERDUE, TRICKLE, RouteConfig, route_label, route_list
from ruleweave.operators.rules import AppliedRules, apply_rules_detailed
from ruleweave.plans.compiler import Segment
from ruleweave.plans.ruleset import RuleSet

ROUTE_COLUMN = "__route"

# Columns of a portfolio extract that contracts hold under another name.
PORTFOLIO_RENAMES = {"DV_inicial": "dias_vencidos_inicial", "Producto": "producto", "Sucursal": "sucursal"}


def assign_initial_detailed(
    df: DataFrame, rules: RuleSet, prepared: bool = False, strict: bool = False, hits: bool = False
) -> AppliedRules:
    """Prepare every row, clear decisions, empty the agency, apply one rule
    set to all rows. Source columns are the prepared columns."""
    src = df if prepared else prepare(df)
    source = src.schema
    return apply_rules_detailed(start_initial(src), rules, source, strict=strict, hits=hits)


def assign_initial(df: DataFrame, rules: RuleSet, prepared: bool = False, strict: bool = False) -> DataFrame:
    return assign_initial_detailed(df, rules, prepared, strict).df


def portfolio_decisions(extract: DataFrame, rules: RuleSet) -> DataFrame:
    """Initial assignment of a portfolio extract after mapping its columns to
    the contract names; only the extract's own columns are tested."""
    return assign_initial(extract.withColumnsRenamed(PORTFOLIO_RENAMES), rules, prepared=True)


def assign_daily_detailed(
    prepared: DataFrame,
    routes: Mapping[str, RuleSet],
    cfg: RouteConfig = DEFAULT_ROUTES,
    overlap: str = "last",
    unmatched: str = "drop",
    strict: bool = False,
    hits: bool = False,
    keep_route: bool = False,
    writers: bool = False,
) -> AppliedRules:
    """Route prepared contracts and apply each branch's rules.

    ``routes`` maps ``overdue`` and ``trickle`` to rule sets (``hold`` gets
    none). Overdue rows keep earlier decisions; trickle and hold rows have the
    decision columns cleared. ``overlap="last"`` writes a row in two routes
    once, under the later write (overdue); ``overlap="all"`` writes it once per
    route. ``unmatched="keep"`` passes rows in no route through unchanged.
    ``writers`` keeps which rule set each value, for ``AppliedRules.provenance``.
    """
    if overlap not in ("last", "all") or unmatched not in ("drop", "keep"):
        raise ValueError("overlap must be last|all and unmatched drop|keep")
    source = prepared.schema
    if overlap == "last":
        df = prepared.withColumn(ROUTE_COLUMN, route_label(cfg))
    else:
        rl = route_list(cfg)
        if unmatched == "keep":
            rl = F.when(F.size(rl) == 0, F.array(F.lit(None).cast("string"))).otherwise(rl)
        df = prepared.withColumn(ROUTE_COLUMN, F.explode(rl))
    if unmatched == "drop":
        df = df.filter(F.col(ROUTE_COLUMN).isNotNull())
    route = F.col(ROUTE_COLUMN)
    cleared = route.isin(TRICKLE, HOLD)
    types = {f.name: f.dataType for f in df.schema.fields}
    df = df.withColumns(
        {c: F.when(cleared, F.lit(None).cast(types[c])).otherwise(F.col(c)) for c in DECISION_COLUMNS if c in types}
    )
    segments = [
        Segment(routes[name], f"{ident(ROUTE_COLUMN)} = {quote(name)}", name) for name in (OVERDUE, TRICKLE) if routes.get(name) is not None
    ]
    applied = apply_rules_detailed(df, segments, source, strict=strict, hits=hits, reserved=[ROUTE_COLUMN], writers=writers)
    if not keep_route:
        applied.df = applied.df.drop(ROUTE_COLUMN)
    return applied


def assign_daily(
    prepared: DataFrame,
    routes: Mapping[str, RuleSet],
    cfg: RouteConfig = DEFAULT_ROUTES,
    overlap: str = "last",
    unmatched: str = "drop",
    strict: bool = False,
) -> DataFrame:
    return assign_daily_detailed(prepared, routes, cfg, overlap, unmatched, strict).df


def assign_daily_versions(
    prepared: DataFrame,
    versions: Mapping[str, Mapping[str, RuleSet]],
    cfg: RouteConfig = DEFAULT_ROUTES,
    version_column: str = "version",
) -> DataFrame:
    """The daily run under several rule versions at once, one row per
    (version, routed document): one scan, rows fanned out per version, each
    version's branches guarded by (version, route)."""
    source = prepared.schema
    names = list(versions)
    df = prepared.withColumn(ROUTE_COLUMN, route_label(cfg)).filter(F.col(ROUTE_COLUMN).isNotNull())
    df = df.withColumn(version_column, F.explode(F.array(*[F.lit(v) for v in names])))
    route = F.col(ROUTE_COLUMN)
    cleared = route.isin(TRICKLE, HOLD)
    types = {f.name: f.dataType for f in df.schema.fields}
    df = df.withColumns(
        {c: F.when(cleared, F.lit(None).cast(types[c])).otherwise(F.col(c)) for c in DECISION_COLUMNS if c in types}
    )
    segments = []
    for v in names:
        for name in (OVERDUE, TRICKLE):
            rs = versions[v].get(name)
            if rs is not None:
                guard = f"{ident(version_column)} = {quote(v)} AND {ident(ROUTE_COLUMN)} = {quote(name)}"
                segments.append(Segment(rs, guard, f"{v}/{name}"))
    out = apply_rules_detailed(df, segments, source, reserved=[ROUTE_COLUMN, version_column]).df.drop(ROUTE_COLUMN)
    return out.select(version_column, *[c for c in out.columns if c != version_column])


def segment(prepared: DataFrame, rules: RuleSet, strict: bool = False) -> DataFrame:
    """Apply the segmentation rule set to every row; rows no rule matches keep
    their treatment."""
    return apply_rules_detailed(prepared, rules, prepared.schema, strict=strict).df


__all__ = [
    "ROUTE_COLUMN",
    "assign_initial",
    "assign_initial_detailed",
    "assign_daily",
    "assign_daily_detailed",
    "assign_daily_versions",
    "portfolio_decisions",
    "segment",
]


def compare_versions(
    prepared: DataFrame,
    first: Mapping[str, RuleSet],
    second: Mapping[str, RuleSet],
    columns: tuple = ("regla", "Canal", "Sub_estrategia", "agencia"),
    suffixes: tuple = ("_a", "_b"),
    cfg: RouteConfig = DEFAULT_ROUTES,
) -> DataFrame:
    """The daily run under two rule versions side by side, in one pass.

    Routes do not depend on the version, so each routed row is decided by the
    first version, its results for ``columns`` are set aside, the columns that
    version wrote are restored to their routed values, and the second version
    decides the same row. No join, no second scan.
    """
    source = prepared.schema
    df = prepared.withColumn(ROUTE_COLUMN, route_label(cfg)).filter(F.col(ROUTE_COLUMN).isNotNull())
    route = F.col(ROUTE_COLUMN)
    cleared = route.isin(TRICKLE, HOLD)
    types = {f.name: f.dataType for f in df.schema.fields}
    df = df.withColumns(
        {c: F.when(cleared, F.lit(None).cast(types[c])).otherwise(F.col(c)) for c in DECISION_COLUMNS if c in types}
    )
    base_columns = list(df.columns)
    written = {o.field for rs in first.values() if rs is not None for rule in rs.rules for o in rule.outputs}
    stash = {c: f"__orig_{c}" for c in base_columns if c != ROUTE_COLUMN and c in written}
    df = df.withColumns({s: F.col(c) for c, s in stash.items()})
    reserved = [ROUTE_COLUMN, *stash.values()]

    def run(df: DataFrame, routes: Mapping[str, RuleSet]) -> DataFrame:
        segs = [Segment(routes[n], f"{ident(ROUTE_COLUMN)} = {quote(n)}", n) for n in (OVERDUE, TRICKLE) if routes.get(n) is not None]
        return apply_rules_detailed(df, segs, source, reserved=reserved).df

    df = run(df, first)
    df = df.withColumns({f"{c}{suffixes[0]}": F.col(c) for c in columns})
    created = [c for c in df.columns if c not in base_columns and c not in stash.values() and not c.endswith(suffixes[0])]
    restore = {c: F.col(s) for c, s in stash.items()}
    restore.update({c: F.lit(None).cast(df.schema[c].dataType) for c in created})
    df = df.withColumns(restore)
    df = run(df, second)
    df = df.withColumns({f"{c}{suffixes[1]}": F.col(c) for c in columns})
    return df.drop(ROUTE_COLUMN, *stash.values())
