"""Plan shape: the decision runs stay row-local and shallow."""

from ruleweave.jobs.decisions import assign_daily, assign_daily_versions, assign_initial
from ruleweave.jobs.runs import daily_rules
from ruleweave.plans.compiler import Segment, compile_rules
from ruleweave.plans.ruleset import rule_set
from ruleweave.queries.common import contracts, prepared_contracts, rule_documents, rules

ROW_LOCAL_FORBIDDEN = ("hashpartitioning", "rangepartitioning", "SortMergeJoin", "BroadcastHashJoin",
                       "BatchEvalPython", "ArrowEvalPython", "Aggregate")


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_and_initial_runs_have_no_shuffle_join_or_python(spark, small_dir):
    daily = assign_daily(prepared_contracts(spark, small_dir), daily_rules(rule_documents(spark, small_dir), "2024-11"))
    initial = assign_initial(contracts(spark, small_dir), rules(spark, small_dir, "2024-10", "initial"))
    for df in (daily, initial):
        plan = _physical(df)
        assert not any(word in plan for word in ROW_LOCAL_FORBIDDEN), plan[:2000]


def test_independent_rules_share_one_stage(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "id long, x double, y string")

    def independent(n):
        return rule_set([{"rule": f"r{i}", "conditions": [{"field": "x", "operation": ">", "values": [i]}],
                          "outputs": [{"field": "y", "value": f"v{i}"}]} for i in range(n)])

    assert len(compile_rules(df.schema, [Segment(independent(10))]).stages) == 1
    assert len(compile_rules(df.schema, [Segment(independent(300))]).stages) == 1


def test_route_filters_reach_the_scan(spark, small_dir, capsys):
    from ruleweave.queries.contracts import route_overdue

    route_overdue(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(status)" in plan and "Not(EqualTo(status,P))" in plan
    assert "ReadSchema: struct<_id:string,contrato_id:bigint,dias_vencidos_inicial:double," in plan


def test_the_plan_for_several_rule_versions_stays_shallow(spark, small_dir):
    documents = rule_documents(spark, small_dir)
    versions = {v: daily_rules(documents, v) for v in ("2024-10", "2024-11")}
    plan = assign_daily_versions(prepared_contracts(spark, small_dir), versions)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CollectMetrics") <= 4
