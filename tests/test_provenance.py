"""Which rule set which value, against the row-by-row model."""

import json

from pyspark.sql import functions as F

from ruleweave.jobs.decisions import assign_daily, assign_daily_detailed
from ruleweave.operators.prepare import DECISION_COLUMNS
from ruleweave.operators.routing import route_label
from ruleweave.operators.rules import apply_rules_detailed
from ruleweave.plans.ruleset import rule_set
from ruleweave.queries.common import prepared_contracts, rule_documents
from ruleweave.queries.decisions import daily_frame, decision_provenance
from tests import row_model


def text(value):
    """A value as written in a report: whole numbers without a decimal point."""
    return None if value is None else str(int(value)) if isinstance(value, float) and value == int(value) else str(value)


def test_writers_of_the_daily_run_match_the_row_model(spark, small_dir):
    prepared = prepared_contracts(spark, small_dir)
    kinds, source = dict(prepared.dtypes), set(prepared.columns)
    documents = {r["branch"]: r for r in rule_documents(spark, small_dir).where("version = '2024-11'").collect()}
    labelled = prepared.withColumn("route", route_label()).collect()
    expected = {}
    for branch in ("overdue", "trickle"):
        rows = [r.asDict() for r in labelled if r["route"] == branch]
        if branch == "trickle":
            for row in rows:
                row.update(dict.fromkeys(DECISION_COLUMNS))
        writers = {}
        row_model.apply(rows, json.loads(documents[branch]["body"]), source, kinds, source | {"route"}, writers)
        values = {r["_id"]: r for r in rows}
        for (key, column), (position, rule) in writers.items():
            expected[key, column] = (documents[branch]["file_name"], position, rule, text(values[key][column]))
    found = decision_provenance(spark, small_dir).collect()
    assert {(r["_id"], r["column_name"]): (r["file_name"], r["rule_pos"], r["rule"], r["value"]) for r in found} == expected
    assert len(found) == len(expected) > 1000


def test_values_equal_those_of_the_daily_run(spark, data_dir):
    decided = {r["_id"]: r for r in daily_frame(spark, data_dir).collect()}
    rows = decision_provenance(spark, data_dir).collect()
    assert len(rows) > 1000
    assert all(r["value"] == text(decided[r["_id"]][r["column_name"]]) for r in rows)


def test_last_writer_wins_even_with_the_same_or_no_value(spark):
    frame = spark.createDataFrame([("a", 1, 2.0), ("b", 5, None), ("c", None, 3.5)], "_id string, n long, x double")
    rules = rule_set([
        {"rule": "first", "conditions": [{"field": "n", "operation": ">", "values": [0]}], "outputs": [{"field": "x", "value": 7}, {"field": "made", "value": "v"}]},
        {"rule": "again", "conditions": [{"field": "n", "operation": ">", "values": [2]}], "outputs": [{"field": "x", "value": 7}]},
        {"rule": "clear", "conditions": [{"field": "x", "operation": "=", "values": [7]}, {"field": "n", "operation": "=", "values": [1]}], "outputs": [{"field": "made", "value": None}]},
        {"rule": None, "conditions": [{"field": "n", "operation": "=", "values": [99]}], "outputs": [{"field": "x", "value": 1}]},
    ])
    applied = apply_rules_detailed(frame, rules, writers=True)
    rows = {(r["_id"], r["column_name"]): (r["rule_pos"], r["rule"], r["value"]) for r in applied.provenance().collect()}
    assert rows == {("a", "x"): (0, "first", "7"), ("a", "made"): (2, "clear", None), ("b", "x"): (1, "again", "7"), ("b", "made"): (0, "first", "v")}


def test_no_rules_set_nothing(spark, small_dir):
    applied = assign_daily_detailed(prepared_contracts(spark, small_dir), {}, writers=True)
    assert applied.provenance().count() == 0


def test_tested_then_assigned_column_keeps_its_type_without_ansi(spark):
    frame = spark.createDataFrame([(1,), (9,)], "n long")
    rules = rule_set([
        {"rule": "tests it", "conditions": [{"field": "level", "operation": ">", "values": [3]}, {"field": "n", "operation": ">", "values": [5]}], "outputs": [{"field": "level", "value": 5}]},
    ])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        decided = apply_rules_detailed(frame, rules).df
        assert dict(decided.dtypes)["level"] == "bigint"
        assert sorted(map(tuple, decided.collect())) == [(1, None), (9, 5)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
