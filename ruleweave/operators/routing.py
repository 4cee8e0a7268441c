"""Branch routing of the daily run.

Three branches are defined on days overdue ``d``, sub-strategy, status and
segment, under SQL three-valued logic (a NULL test excludes a row):

* ``overdue``: (0 < d <= 269 or pinned) and status is not P and the segment
  is not unsegmented. Keeps earlier decisions.
* ``trickle``: (d <= 0 or d NULL) and (not pinned or no sub-strategy) and
  status is not P and the segment is neither unsegmented nor written off.
* ``hold``: unsegmented or d > 269 or status P. No rules.

The three do not partition the input: a pinned row beyond 269 days can be in
both ``overdue`` and ``hold``, and rows with a NULL status or segment can be in
none. All codes and thresholds live in ``RouteConfig``; comparisons are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERDUE, TRICKLE, HOLD = "overdue", "trickle", "hold"
ROUTE_ORDER = (HOLD, OVERDUE, TRICKLE)


@dataclass(frozen=True)
class RouteConfig:
    days: str = "dias_vencidos_inicial"
    sub_strategy: str = "Sub_estrategia"
    status: str = "status"
    segment: str = "segmentacion"
    max_days: float = 269
    # Sub-strategy codes that keep a contract in the overdue branch.
    pinned: tuple = ("C033", "F037", "F021", "C034", "F032", "C035")
    # Segment values meaning "no segment", in the two spellings in use.
    unsegmented: tuple = ("Sin segmento", "Sin Segmento")
    written_off: tuple = ("Castigos",)
    held_status: tuple = ("P",)
    # The older two-way split: codes that sent a contract to the first branch.
    two_way_pinned: tuple = ("C033", "F037")


DEFAULT_ROUTES = RouteConfig()


def overdue_test(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    d = F.col(cfg.days)
    return (
        (((d > 0) & (d <= cfg.max_days)) | F.col(cfg.sub_strategy).isin(*cfg.pinned))
        & ~F.col(cfg.status).isin(*cfg.held_status)
        & ~F.col(cfg.segment).isin(*cfg.unsegmented)
    )


def trickle_test(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    d = F.col(cfg.days)
    sub = F.col(cfg.sub_strategy)
    return (
        ((d <= 0) | d.isNull())
        & (~sub.isin(*cfg.pinned) | sub.isNull())
        & ~F.col(cfg.status).isin(*cfg.held_status)
        & ~F.col(cfg.segment).isin(*(cfg.written_off + cfg.unsegmented))
    )


def hold_test(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    return (
        F.col(cfg.segment).isin(*cfg.unsegmented)
        | (F.col(cfg.days) > cfg.max_days)
        | F.col(cfg.status).isin(*cfg.held_status)
    )


def route_test(route: str, cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    """The route's predicate with NULL read as false."""
    test = {OVERDUE: overdue_test, TRICKLE: trickle_test, HOLD: hold_test}[route](cfg)
    return F.coalesce(test, F.lit(False))


def select_route(df: DataFrame, route: str, cfg: RouteConfig = DEFAULT_ROUTES) -> DataFrame:
    """Rows of one route. A filter drops rows whose test is NULL, so the plain
    three-valued test is used and its terms reach the scan as pushed filters."""
    test = {OVERDUE: overdue_test, TRICKLE: trickle_test, HOLD: hold_test}[route](cfg)
    return df.filter(test)


def route_label(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    """The one route a row is written under when a later write replaces an
    earlier one (hold, then overdue, then trickle): overdue wins an overlap.
    NULL for rows no route takes."""
    return (
        F.when(route_test(OVERDUE, cfg), F.lit(OVERDUE))
        .when(route_test(TRICKLE, cfg), F.lit(TRICKLE))
        .when(route_test(HOLD, cfg), F.lit(HOLD))
    )


def route_list(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    """Every route a row is in, in write order (hold, overdue, trickle)."""
    return F.filter(
        F.array(*[F.when(route_test(r, cfg), F.lit(r)) for r in ROUTE_ORDER]),
        lambda x: x.isNotNull(),
    )


def membership(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    """Which combination of routes a row is in."""
    o, t, h = route_test(OVERDUE, cfg), route_test(TRICKLE, cfg), route_test(HOLD, cfg)
    return (
        F.when(o & h, "overdue_and_hold")
        .when(o, "overdue_only")
        .when(t & h, "trickle_and_hold")
        .when(t, "trickle_only")
        .when(h, "hold_only")
        .otherwise("none")
    )


def two_way_label(cfg: RouteConfig = DEFAULT_ROUTES) -> Column:
    """The older split: ``inicial`` when d > 0 or a first-branch code, else
    ``goteo`` (unknowns included)."""
    test = (F.col(cfg.days) > 0) | F.col(cfg.sub_strategy).isin(*cfg.two_way_pinned)
    return F.when(F.coalesce(test, F.lit(False)), "inicial").otherwise("goteo")


def select_treatment(df: DataFrame, value: str = "COA+PRE", column: str = "tratamiento") -> DataFrame:
    """Contracts whose treatment equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))
