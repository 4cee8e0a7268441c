"""Random rule sets against the row-by-row model: staging, chaining,
re-tests and last-match-wins must agree on every row."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ruleweave.operators.rules import apply_rules
from ruleweave.plans.ruleset import rule_set
from tests import row_model

SCHEMA = "id long, a string, b string, n double, c string"
ROWS = [
    (0, "x", "p", 1.0, None),
    (1, "y", None, 5.0, "k"),
    (2, None, "q", None, "k"),
    (3, "x", "q", -2.0, "m"),
    (4, "z", "p", 10.0, None),
    (5, "y", "p", 0.0, "m"),
]
TEXT = ["x", "y", "z", "p", "q", "k", "m"]

condition = st.one_of(
    st.builds(lambda f, v: {"field": f, "operation": "in", "values": v},
              st.sampled_from(["a", "b", "c"]), st.lists(st.sampled_from(TEXT), min_size=1, max_size=3)),
    st.builds(lambda f, v: {"field": f, "operation": "not in", "values": v},
              st.sampled_from(["a", "b", "c"]), st.lists(st.sampled_from(TEXT), min_size=1, max_size=2)),
    st.builds(lambda op, v: {"field": "n", "operation": op, "values": [v]},
              st.sampled_from(["=", ">", "<", ">=", "<="]), st.integers(-3, 11)),
    st.builds(lambda lo, hi: {"field": "n", "operation": "between", "values": [lo, hi]},
              st.integers(-3, 11), st.integers(-3, 11)),
    st.builds(lambda f: {"field": f, "operation": "in", "values": [None]}, st.sampled_from(["a", "zz"])),
    st.just({"field": "nope", "operation": "=", "values": ["x"]}),
)
output = st.builds(lambda f, v: {"field": f, "value": v},
                   st.sampled_from(["a", "b", "c", "new"]), st.sampled_from(TEXT + [None]))
rule = st.builds(lambda cs, os: {"rule": "r", "conditions": cs, "outputs": os},
                 st.lists(condition, min_size=1, max_size=3), st.lists(output, min_size=1, max_size=3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rule, min_size=1, max_size=8))
def test_random_rules_match_row_model(spark, rules):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: r.asDict() for r in apply_rules(df, rule_set(rules)).collect()}
    rows = [dict(zip(["id", "a", "b", "n", "c"], r)) for r in ROWS]
    expected, working = row_model.apply(rows, {"rules": rules}, set(df.columns), dict(df.dtypes), set(df.columns))
    for row in expected:
        for col in working:
            assert got[row["id"]].get(col) == row.get(col), (row["id"], col, rules)
