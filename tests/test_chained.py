"""Chains of rules that test what earlier ones assigned, run as one fold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ruleweave.operators import rules as operator
from ruleweave.operators.rules import apply_rules, apply_rules_detailed
from ruleweave.plans.compiler import Segment
from ruleweave.plans.ruleset import rule_set
from tests import row_model
from tests.test_property import ROWS, SCHEMA, rule


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rule, min_size=1, max_size=12))
def test_random_rules_as_a_fold_match_row_model(spark, monkeypatch, rules):
    monkeypatch.setattr(operator, "MOST_STAGES", 0)
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: r.asDict() for r in apply_rules(df, rule_set(rules)).collect()}
    rows = [dict(zip(["id", "a", "b", "n", "c"], r)) for r in ROWS]
    expected, working = row_model.apply(rows, {"rules": rules}, set(df.columns), dict(df.dtypes), set(df.columns))
    for row in expected:
        for col in working:
            assert got[row["id"]].get(col) == row.get(col), (row["id"], col, rules)


def chain(n):
    """Each rule moves ``step`` on from the value that the one before it gave."""
    return rule_set([{"rule": f"r{i}", "conditions": [{"field": "step", "operation": "=", "values": [i]}],
                      "outputs": [{"field": "step", "value": i + 1}, {"field": "seen", "value": f"r{i}"}]} for i in range(n)])


def test_a_chain_of_hundreds_of_rules_runs_in_a_shallow_plan(spark):
    df = spark.createDataFrame([(0,), (250,), (None,), (900,)], "step long")
    applied = apply_rules_detailed(df, chain(400), hits=True)
    rows = [tuple(r) for r in applied.df.collect()]
    assert rows == [(400, None), (400, None), (None, None), (900, None)]
    counts = applied.hit_counts()
    assert [counts[h] for h in applied.hit_columns] == [1] * 250 + [2] * 150
    assert applied.df._jdf.queryExecution().optimizedPlan().toString().count("Project") < 10


def widest_row(df):
    """The most values that a row holds between two steps of the plan."""
    node, widest = df._jdf.queryExecution().optimizedPlan(), 0
    while True:
        widest = max(widest, node.schema().json().count('"name"'))
        if node.children().isEmpty():
            return widest
        node = node.children().head()


def test_rows_carry_no_more_values_with_more_rules(spark):
    df = spark.createDataFrame([(0,)], "step long")
    assert widest_row(apply_rules(df, chain(400))) == widest_row(apply_rules(df, chain(20)))


def test_guards_keep_long_chains_apart(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), (None, 0)], "part string, step long")
    parts = [Segment(chain(70), "part = 'a'", "a"), Segment(chain(90), "part = 'b'", "b")]
    applied = apply_rules_detailed(df, parts, hits=True)
    assert [tuple(r) for r in applied.df.select("part", "step").collect()] == [("a", 70), ("b", 90), ("c", 0), (None, 0)]
    assert set(applied.hit_counts().values()) == {1}
