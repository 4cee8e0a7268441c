"""Single-pass jobs against their plain definitions, on the smallest scale."""

from pyspark.sql import functions as F

from ruleweave.jobs.decisions import assign_daily, assign_daily_versions, compare_versions
from ruleweave.queries import decisions as D
from ruleweave.queries.common import contracts, prepared_contracts, rule_documents
from ruleweave.jobs.runs import daily_rules

COLS = ["regla", "Canal", "Sub_estrategia", "agencia"]


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_version_diff_equals_two_runs_joined(spark, small_dir):
    docs = rule_documents(spark, small_dir)
    first, second = daily_rules(docs, "2024-10"), daily_rules(docs, "2024-11")
    prepared = prepared_contracts(spark, small_dir)
    both = compare_versions(prepared, first, second, suffixes=("_oct", "_nov"))
    a = assign_daily(prepared, first).select("_id", *[F.col(c).alias(c + "_oct") for c in COLS])
    b = assign_daily(prepared, second).select("_id", *[F.col(c).alias(c + "_nov") for c in COLS])
    joined = a.join(b, "_id")
    cols = ["_id"] + [c + s for c in COLS for s in ("_oct", "_nov")]
    assert _bag(both, cols) == _bag(joined, cols)


def test_versions_stacked_equal_separate_runs(spark, small_dir):
    docs = rule_documents(spark, small_dir)
    per = {v: daily_rules(docs, v) for v in ("2024-10", "2024-11")}
    prepared = prepared_contracts(spark, small_dir)
    stacked = assign_daily_versions(prepared, per)
    cols = ["version", "_id"] + COLS
    separate = [assign_daily(prepared, per[v]).withColumn("version", F.lit(v)) for v in per]
    assert _bag(stacked, cols) == _bag(separate[0].unionByName(separate[1], allowMissingColumns=True), cols)


def test_decision_changes_equal_join_with_stored(spark, small_dir):
    got = D.decision_changes_vs_previous(spark, small_dir)
    stored = contracts(spark, small_dir).select("_id", F.col("regla").alias("rb"), F.col("Canal").alias("cb"))
    after = D.daily_frame(spark, small_dir).select("_id", "regla", "Canal")
    j = after.join(stored, "_id").filter(~F.col("regla").eqNullSafe(F.col("rb")) | ~F.col("Canal").eqNullSafe(F.col("cb")))
    assert _bag(got, ["_id"]) == _bag(j, ["_id"])


def test_decision_flow_matrix_sums_to_daily_rows(spark, small_dir):
    flows = D.decision_flow_matrix(spark, small_dir)
    total = flows.agg(F.sum("n")).first()[0]
    assert total == D.daily_frame(spark, small_dir).count()
    changed = flows.filter(~F.col("regla_before").eqNullSafe(F.col("regla_after"))).agg(F.sum("n")).first()[0] or 0
    regla_changed = D.decision_changes_vs_previous(spark, small_dir).filter(
        ~F.col("regla_before").eqNullSafe(F.col("regla_after"))
    ).count()
    assert changed == regla_changed


def test_daily_run_refuses_before_writing(spark, small_dir):
    import os
    import tempfile

    import pytest

    from ruleweave.jobs.runs import run_daily
    from ruleweave.plans.validation import RuleSetError
    from ruleweave.sources.rules import load_rule_set

    docs = rule_documents(spark, small_dir)
    draft = load_rule_set(docs, version="2024-12", branch="overdue")
    good = daily_rules(docs, "2024-11")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "decisions")
    with pytest.raises(RuleSetError):
        run_daily(contracts(spark, small_dir), {"overdue": draft, "trickle": good["trickle"]}, out)
    assert not os.path.exists(out)
    source = os.path.join(small_dir, "loan_contracts.parquet")
    with pytest.raises(ValueError):
        run_daily(contracts(spark, small_dir), good, source, input_path=source)


def test_replay_resumes_from_committed_days(spark):
    import datetime as dt
    import json
    import os
    import tempfile

    from ruleweave.jobs.runs import replay_days

    # Made-up contracts, closing lines and rule files over two closing days.
    docs = spark.createDataFrame(
        [("d1", 1, 5.0, None, "A", "Regular", "NO", None, None, None, None),
         ("d2", 2, -3.0, None, "A", "Regular", "SI", None, None, None, None)],
        "_id string, contrato_id long, dias_vencidos_inicial double, Sub_estrategia string, status string, "
        "segmentacion string, Transicionan string, regla string, Canal string, Comentarios string, agencia string",
    )
    lines = spark.createDataFrame(
        [("f1", 2, dt.date(2024, 10, 1), "2", 40.0, "A", "Regular", None, dt.date(2024, 9, 30)),
         ("f2", 2, dt.date(2024, 11, 4), "1", None, None, "Regular", None, dt.date(2024, 11, 3))],
        "archivo string, linea long, fecha_archivo date, contrato_id string, dias_vencidos_inicial double, "
        "status string, segmentacion string, Sub_estrategia string, fecha_cierre date",
    )
    rule = {"rule": "r", "conditions": [{"field": "dias_vencidos_inicial", "operation": ">", "values": [0]}],
            "outputs": [{"field": "regla", "value": "OVER"}]}
    files = [(f"{v}_{b}.json", v, b, json.dumps({"rules": [dict(rule, outputs=[{"field": "regla", "value": v}])]}))
             for v in ("2024-10", "2024-11") for b in ("overdue", "trickle")]
    documents = spark.createDataFrame(files, "file_name string, version string, branch string, body string")
    state_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def version(day):
        return "2024-11" if day >= dt.date(2024, 11, 1) else "2024-10"

    first = {r["_id"]: r["regla"] for r in replay_days(spark, docs, lines, documents, state_dir, version, coverage=True).collect()}
    # Day 1 moves d2 to 40 days overdue; day 2 blanks d1's status, which drops it from every route.
    assert first == {"d2": "2024-11"}
    again = {r["_id"]: r["regla"] for r in replay_days(spark, docs, lines, documents, state_dir, version, coverage=True).collect()}
    assert again == first
    coverage = spark.read.parquet(os.path.join(state_dir, "coverage"))
    assert coverage.select("day").distinct().count() == 2
