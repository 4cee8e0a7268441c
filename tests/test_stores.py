"""Runs and queries against the places they read from and write to."""

import os

from pyspark.sql import functions as F
from ruleweave.jobs.runs import daily_rules, run_daily
from ruleweave.queries import contracts as contract_queries
from ruleweave.queries import decisions, streams
from ruleweave.queries.common import DEFAULT_VERSION, contracts, prepared_contracts, rule_documents, table
from ruleweave.sources.rules import load_rule_set, read_rule_documents
from ruleweave.sources.sinks import append_all, read_merged


def same_rows(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_appended_frames_with_differing_types_read_back(spark, tmp_path):
    path = str(tmp_path / "appended")
    append_all([spark.createDataFrame([(1, 5)], "k int, v long"), spark.createDataFrame([(2, "x")], "k int, v string")], path)
    assert {(r["k"], r["v"]) for r in read_merged(spark, path).collect()} == {(1, "5"), (2, "x")}


def test_overwrite_leaves_no_stored_row(spark, small_dir):
    assert same_rows(decisions.write_decisions_overwrite(spark, small_dir), prepared_contracts(spark, small_dir))


def test_daily_run_goes_on_without_quarantined_documents(spark, small_dir):
    bad = contract_queries.quarantine_bad_contracts(spark, small_dir)
    collection = os.path.join(os.path.dirname(os.path.dirname(bad.inputFiles()[0].removeprefix("file:"))), "decisions")
    ids = {r["_id"] for r in bad.select("_id").distinct().collect()}
    decided = {r["_id"] for r in spark.read.parquet(collection).select("_id").collect()}
    assert ids and not ids & decided
    assert len(ids) + len(decided) == contracts(spark, small_dir).count()


def test_daily_run_from_json_rule_files_into_a_store_named_by_options(spark, small_dir, tmp_path):
    folder = tmp_path / "rules"
    folder.mkdir()
    for row in rule_documents(spark, small_dir).where(F.col("version") == DEFAULT_VERSION).collect():
        (folder / f"{row['branch']}.json").write_text(row["body"], encoding="utf-8")
    documents = read_rule_documents(spark, str(folder), "json")
    rules = {branch: load_rule_set(documents, file_name=f"{branch}.json") for branch in ("overdue", "trickle")}
    source = contracts(spark, small_dir)
    stored = run_daily(source, rules, None, options={"path": str(tmp_path / "decisions")}, unmatched="keep")
    assert stored.count() == source.count()


def test_stream_goes_on_in_the_same_folder(spark, small_dir, tmp_path):
    first = streams.stream_daily_decisions(spark, small_dir, state_dir=str(tmp_path)).count()
    files = set(os.listdir(tmp_path / "decisions"))
    assert first and streams.stream_daily_decisions(spark, small_dir, state_dir=str(tmp_path)).count() == first
    assert set(os.listdir(tmp_path / "decisions")) == files
