"""The engine against the row-by-row model on the real rule files: the daily
run (both branches) and the initial assignment."""

import json

import pytest

from ruleweave.jobs.decisions import assign_daily, assign_initial
from ruleweave.operators.prepare import DECISION_COLUMNS
from ruleweave.queries.common import prepared_contracts, rule_documents
from tests import row_model

DECISIONS = list(DECISION_COLUMNS) + ["agencia", "prioridad"]


def _doc(spark, base, version, branch):
    row = rule_documents(spark, base).filter(f"version = '{version}' AND branch = '{branch}'").first()
    return json.loads(row["body"])


def _norm(v):
    if isinstance(v, float) and v == int(v):
        return int(v)
    return None if v is None else str(v) if not isinstance(v, (int, float)) else v


@pytest.mark.parametrize("version", ["2024-10", "2024-11"])
def test_daily_matches_row_model(spark, small_dir, version):
    from ruleweave.plans.ruleset import RuleSet

    prepared = prepared_contracts(spark, small_dir)
    kinds = dict(prepared.dtypes)
    source = set(prepared.columns)
    docs = {b: _doc(spark, small_dir, version, b) for b in ("overdue", "trickle")}
    routes = {b: RuleSet.from_dict(d, b) for b, d in docs.items()}
    got = {r["_id"]: r.asDict() for r in assign_daily(prepared, routes).collect()}

    from ruleweave.operators.routing import route_label

    labelled = prepared.withColumn("route", route_label()).collect()
    expected = {}
    for branch in ("overdue", "trickle", "hold"):
        rows = [r.asDict() for r in labelled if r["route"] == branch]
        working = set(prepared.columns) | {"route"}
        if branch != "overdue":
            for row in rows:
                for c in DECISION_COLUMNS:
                    row[c] = None
        if branch in docs:
            rows, _ = row_model.apply(rows, docs[branch], source, kinds, working)
        expected.update({r["_id"]: r for r in rows})
    assert set(got) == set(expected)
    for key, row in expected.items():
        for c in DECISIONS:
            assert _norm(got[key].get(c)) == _norm(row.get(c)), (key, c)


def test_initial_matches_row_model(spark, small_dir):
    from ruleweave.operators.prepare import prepare
    from ruleweave.plans.ruleset import RuleSet
    from ruleweave.queries.common import contracts

    doc = _doc(spark, small_dir, "2024-10", "initial")
    raw = contracts(spark, small_dir)
    prepared = prepare(raw)
    got = {r["_id"]: r.asDict() for r in assign_initial(raw, RuleSet.from_dict(doc)).collect()}
    rows = [r.asDict() for r in prepared.collect()]
    for row in rows:
        for c in DECISION_COLUMNS:
            row[c] = None
        row["agencia"] = ""
    rows, _ = row_model.apply(rows, doc, set(prepared.columns), dict(prepared.dtypes), set(prepared.columns))
    for row in rows:
        for c in DECISIONS:
            assert _norm(got[row["_id"]].get(c)) == _norm(row.get(c)), (row["_id"], c)
