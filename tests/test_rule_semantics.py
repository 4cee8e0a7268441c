"""Small hand-derived cases for conditions, rules and routing."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from ruleweave.jobs.decisions import assign_daily
from ruleweave.operators.rules import apply_rules, apply_rules_detailed
from ruleweave.plans.ruleset import rule_set
from ruleweave.plans.validation import RuleSetError

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.StringType()),
    ]
)


def run(spark, xs, rules, schema=SCHEMA, source=None, strict=False, **extra):
    rows = [(i, x, "old") + tuple(extra.get(k, [None] * len(xs))[i] for k in sorted(extra)) for i, x in enumerate(xs)]
    fields = list(schema.fields) + [T.StructField(k, T.StringType()) for k in sorted(extra)]
    df = spark.createDataFrame(rows, T.StructType(fields))
    out = apply_rules(df, rule_set(rules), source, strict=strict)
    return out, [r.asDict() for r in out.orderBy("id").collect()]


def hit(field, op, values, key="values", out=None):
    return {
        "rule": "r",
        "conditions": [{"field": field, "operation": op, key: values}],
        "outputs": out or [{"field": "y", "value": "hit"}],
    }


def ys(rows):
    return [r["y"] for r in rows]


def test_in_null_does_not_match(spark):
    _, rows = run(spark, [None, 1.0], [hit("x", "in", [1, 2])])
    assert ys(rows) == ["old", "hit"]


def test_not_in_matches_null(spark):
    _, rows = run(spark, [None, 3.0, 1.0], [hit("x", "not in", [1, 2])])
    assert ys(rows) == ["hit", "hit", "old"]


def test_not_in_with_null_in_list_only_matches_null(spark):
    _, rows = run(spark, [3.0, None], [hit("x", "not in", [1, None])])
    assert ys(rows) == ["old", "hit"]


def test_between_inclusive(spark):
    _, rows = run(spark, [1.0, 30.0, 30.5, 0.5], [hit("x", "between", [1, 30])])
    assert ys(rows) == ["hit", "hit", "old", "old"]


def test_between_reversed_matches_nothing(spark):
    _, rows = run(spark, [5.0], [hit("x", "between", [30, 1])])
    assert ys(rows) == ["old"]


def test_eq_uses_first_value_only(spark):
    _, rows = run(spark, [2.0, 1.0], [hit("x", "=", [1, 2])])
    assert ys(rows) == ["old", "hit"]


def test_date_literal_compared_as_date(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DateType()), T.StructField("y", T.StringType())])
    _, rows = run(spark, [dt.date(2024, 1, 5), dt.date(2024, 1, 4), None], [hit("x", ">=", ["2024-01-05"])], schema)
    assert ys(rows) == ["hit", "old", "old"]


def test_wildcard_is_dropped_not_a_null_test(spark):
    rules = [{"rule": "r", "conditions": [{"field": "x", "operation": "=", "values": [1]},
                                          {"field": "z", "operation": "in", "values": [None]}],
              "outputs": [{"field": "y", "value": "hit"}]}]
    _, rows = run(spark, [1.0], rules, z=["9"])
    assert ys(rows) == ["hit"]


def test_wildcard_alone_skips_rule(spark):
    applied_df, rows = run(spark, [None], [hit("x", "in", [None])])
    assert ys(rows) == ["old"]


def test_unknown_field_dropped_and_added_as_null(spark):
    rules = [{"rule": "r", "conditions": [{"field": "x", "operation": "=", "values": [1]},
                                          {"field": "z", "operation": "=", "values": [5]}],
              "outputs": [{"field": "y", "value": "hit"}]}]
    out, rows = run(spark, [1.0], rules)
    assert ys(rows) == ["hit"]
    assert "z" in out.columns and rows[0]["z"] is None


def test_unknown_operation_dropped_and_rejected_when_strict(spark):
    rules = [{"rule": "r", "conditions": [{"field": "x", "operation": "=", "values": [1]},
                                          {"field": "x", "operation": "!=", "values": [1]}],
              "outputs": [{"field": "y", "value": "hit"}]}]
    _, rows = run(spark, [1.0], rules)
    assert ys(rows) == ["hit"]
    with pytest.raises(RuleSetError):
        run(spark, [1.0], rules, strict=True)


def test_list_output_assigns_null(spark):
    _, rows = run(spark, [1.0], [hit("x", "=", [1], out=[{"field": "y", "value": [None]}])])
    assert ys(rows) == [None]


def test_output_retests_condition(spark):
    rules = [hit("x", "=", [1], out=[{"field": "x", "value": 2}, {"field": "y", "value": "hit"}])]
    _, rows = run(spark, [1.0], rules)
    assert rows[0]["x"] == 2.0 and rows[0]["y"] == "old"


def test_last_match_wins_per_column(spark):
    rules = [hit("x", "=", [1], out=[{"field": "y", "value": "a"}, {"field": "z", "value": "a"}]),
             hit("x", "=", [1], out=[{"field": "y", "value": "b"}])]
    _, rows = run(spark, [1.0], rules)
    assert rows[0]["y"] == "b" and rows[0]["z"] == "a"


def test_chaining_on_source_column(spark):
    rules = [hit("x", "=", [1], out=[{"field": "x", "value": 2}]), hit("x", "=", [2])]
    _, rows = run(spark, [1.0], rules)
    assert ys(rows) == ["hit"]


def test_chaining_breaks_on_created_column(spark):
    rules = [hit("x", "=", [1], out=[{"field": "z", "value": 5}]), hit("z", "=", [5])]
    _, rows = run(spark, [1.0], rules)
    assert rows[0]["z"] == 5 and ys(rows) == ["old"]


def test_cleared_source_column_is_tested_as_null(spark):
    df = spark.createDataFrame([(1, "old")], "id long, y string")
    rules = rule_set([hit("Canal", "not in", ["mail"])])
    out = apply_rules(df, rules, ["id", "y", "Canal"]).collect()[0]
    assert out["y"] == "hit" and out["Canal"] is None


def test_scalar_value_is_one_item_list(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    _, rows = run(spark, ["ABC", "A"], [hit("x", "=", "ABC", key="value")], schema)
    assert ys(rows) == ["hit", "old"]


def test_case_only_field_is_rejected(spark):
    df = spark.createDataFrame([(1, "A", "old")], "id long, status string, y string")
    with pytest.raises(RuleSetError):
        apply_rules(df, rule_set([hit("Status", "in", ["A"])]))


def test_mixed_text_numeric_comparison_never_raises(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    _, rows = run(spark, ["701", "PYME", None, "1.5"], [hit("x", ">", [1])], schema)
    assert ys(rows) == ["hit", "old", "old", "hit"]


def test_output_types_settle(spark):
    rules = [hit("x", "=", [1], out=[{"field": "p", "value": 5}, {"field": "w", "value": 1}]),
             hit("x", "=", [2], out=[{"field": "p", "value": "alta"}, {"field": "w", "value": 2.5}])]
    out, rows = run(spark, [1.0, 2.0, 3.0], rules)
    types = dict(out.dtypes)
    assert types["p"] == "string" and types["w"] == "double"
    assert [(r["p"], r["w"]) for r in rows] == [("5", 1.0), ("alta", 2.5), (None, None)]


def test_coverage_counts_rows_at_reach(spark):
    df = spark.createDataFrame([(1, 1.0, "old"), (2, 1.0, "old"), (3, 2.0, "old")], SCHEMA)
    rules = rule_set([hit("x", "=", [1], out=[{"field": "x", "value": 2}]), hit("x", "=", [2]), hit("zz", "=", [1])])
    applied = apply_rules_detailed(df, rules, hits=True)
    applied.df.write.format("noop").mode("overwrite").save()
    counts = applied.hit_counts()
    assert [counts[h] for h in applied.hit_columns] == [2, 3]
    assert [r.skipped for r in applied.reports] == [False, False, True]


ROUTE_SCHEMA = (
    "_id string, dias_vencidos_inicial double, Sub_estrategia string, status string, segmentacion string, "
    "regla string, Canal string, Transicionan string, Comentarios string"
)


def _routes(spark, rows, **kw):
    df = spark.createDataFrame(rows, ROUTE_SCHEMA)
    empty = rule_set([])
    return assign_daily(df, {"overdue": empty, "trickle": empty}, **kw).orderBy("_id").collect()


def test_routes_by_days(spark):
    rows = [(str(i), d, "X001", "A", "Regular", "prev", "mail", "SI", "c") for i, d in enumerate([None, 0.0, 0.5, 269.0, 270.0])]
    out = _routes(spark, rows)
    assert [r["regla"] for r in out] == [None, None, "prev", "prev", None]
    assert len(out) == 5


def test_overlap_written_once_or_twice(spark):
    rows = [("a", 270.0, "C033", "A", "Regular", "prev", "mail", "SI", "c")]
    assert [r["regla"] for r in _routes(spark, rows)] == ["prev"]
    assert sorted(str(r["regla"]) for r in _routes(spark, rows, overlap="all")) == ["None", "prev"]


def test_unrouted_dropped_or_kept(spark):
    rows = [("a", 10.0, "X001", None, "Regular", "prev", "mail", "SI", "c")]
    assert _routes(spark, rows) == []
    assert len(_routes(spark, rows, unmatched="keep")) == 1


def test_retest_keeps_original_condition(spark):
    # The rule writes a value its own condition accepts; rows that failed the
    # condition at the start must still get none of its outputs.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    rules = [hit("x", "in", [["F003", "F020"]], out=[{"field": "x", "value": "F003"}, {"field": "y", "value": "hit"}])]
    _, rows = run(spark, ["C030", "F020"], rules, schema)
    assert [(r["x"], r["y"]) for r in rows] == [("C030", "old"), ("F003", "hit")]


def test_filter_tests_missing_source_column_as_null(spark):
    from ruleweave.operators.rules import filter_where

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, y string")
    cond_in = [{"field": "Canal", "operation": "in", "values": ["x"]}]
    cond_not_in = [{"field": "Canal", "operation": "not in", "values": ["x"]}]
    assert filter_where(df, cond_in, ["id", "y", "Canal"]).count() == 0
    assert filter_where(df, cond_not_in, ["id", "y", "Canal"]).count() == 2
    assert filter_where(df, cond_in, ["id", "y"]).count() == 2
