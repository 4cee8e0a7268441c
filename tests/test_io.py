"""Round trips for sources and sinks, each in a fresh folder."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ruleweave.sources.documents import PORTFOLIO_SCHEMA, key_slices, read_csv, read_extended_json
from ruleweave.sources.rules import flatten_rules, read_rule_documents
from ruleweave.sources.sinks import append_all, read_merged, refuse_same, to_messages, write


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_keeps_text_and_reads_empty_as_null(spark):
    folder = os.path.join(fresh(), "extract.csv")
    header = ",".join(PORTFOLIO_SCHEMA.fieldNames())
    empty = "," * 34
    lines = [
        header,
        "Vigente,a,E1,Current,-0.5,,,23,PYME,744,S,1" + "," * 27,
        "Vigente,A ,E1,Inicial,2.5,,,50,702,,,0" + "," * 27,
        "Vigente,A ,E1,Inicial,2.5,,,50,702,,,0" + "," * 27,
    ]
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    assert empty
    rows = read_csv(spark, folder).collect()
    assert len(rows) == 3
    assert rows[0]["Status"] == "a" and rows[1]["Status"] == "A "
    assert rows[0]["DV_inicial"] == -0.5 and rows[0]["Sucursal"] == 744
    assert rows[1]["Sucursal"] is None and rows[1]["Producto"] == "702"
    assert rows[0]["Sdo_vencido"] is None


def test_extended_json_unwraps_ids_and_dates(spark):
    folder = fresh()
    # Made-up documents in a document-store export layout.
    docs = [
        {"_id": {"$oid": "a" * 24}, "id_contrato": 1, "df_nacimiento": {"$date": "1980-05-03T10:00:00.000Z"}},
        {"_id": {"$oid": "b" * 24}, "id_contrato": 2, "df_nacimiento": {"$date": "1980-05-03T10:00:00+02:00"}},
        {"_id": {"$oid": "c" * 24}, "id_contrato": 3, "df_nacimiento": {"$date": "1980-05-03"}},
        {"_id": {"$oid": "d" * 24}, "id_contrato": 4, "df_nacimiento": {"$date": "not a date"}},
        {"_id": {"$oid": "e" * 24}, "id_contrato": 5, "df_nacimiento": None},
        {"_id": {"$oid": "f" * 24}, "id_contrato": 6, "df_nacimiento": {"$date": "1980-05-03T10:00:00"}},
        {"_id": {"$oid": "0" * 24}, "id_contrato": 7, "df_nacimiento": {"$date": None}},
    ]
    with open(os.path.join(folder, "dump.json"), "w") as fh:
        json.dump(docs, fh)
    got = {r["id_contrato"]: r for r in read_extended_json(spark, folder).collect()}
    assert got[1]["_id"] == "a" * 24
    assert got[1]["df_nacimiento"] == dt.datetime(1980, 5, 3, 10, 0)
    assert got[2]["df_nacimiento"] == dt.datetime(1980, 5, 3, 8, 0)
    assert got[3]["df_nacimiento"] == dt.datetime(1980, 5, 3, 0, 0)
    assert got[4]["df_nacimiento"] is None and got[5]["df_nacimiento"] is None
    assert got[6]["df_nacimiento"] is None and got[7]["df_nacimiento"] is None


def test_overwrite_leaves_no_old_rows(spark):
    path = os.path.join(fresh(), "out")
    write(spark.createDataFrame([(1, "old")], "k long, v string"), path)
    write(spark.createDataFrame([(2, "new")], "k long, v string"), path)
    write(spark.createDataFrame([(2, "new")], "k long, v string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "new")]


def test_append_merges_columns_by_name(spark):
    path = os.path.join(fresh(), "out")
    a = spark.createDataFrame([(1, "x")], "k long, a string")
    b = spark.createDataFrame([(2, 5)], "k long, b long")
    append_all([a, b], path)
    rows = sorted((r["k"], r["a"], r["b"]) for r in read_merged(spark, path).collect())
    assert rows == [(1, "x", None), (2, None, 5)]


def test_refuse_output_equal_to_input():
    try:
        refuse_same("/data/in/", "file:/data/in")
    except ValueError:
        return
    raise AssertionError("same location accepted")


def test_key_slices_lose_and_repeat_nothing(spark):
    rows = [(None,), (-5,), (0,), (7,), (50,), (99,), (100,), (1000,)]
    df = spark.createDataFrame(rows, "k long")
    for n in (1, 3, 8, 200):
        slices = F.array(*[F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in key_slices("k", 0, 100, n)])
        found = df.select("k", F.aggregate(slices, F.lit(0), lambda a, b: a + b).alias("times")).collect()
        assert sorted((r["k"] is None, r["k"] or 0, r["times"]) for r in found) == sorted((k is None, k or 0, 1) for (k,) in rows)
    assert len(key_slices("k", 0, 100, 4)) == 4


def test_messages_are_keyed_json(spark):
    df = spark.createDataFrame([(12, "PRE", None, 1.5)], "contrato_id long, tratamiento string, x string, m double")
    msg = to_messages(df, "pre").collect()[0]
    assert (msg["topic"], msg["key"]) == ("pre", "12")
    body = json.loads(msg["value"])
    assert body == {"contrato_id": 12, "tratamiento": "PRE", "m": 1.5}


def test_rule_files_from_json_folder(spark):
    folder = fresh()
    doc = {"rules": [{"rule": "r", "conditions": [{"field": "x", "operation": "in", "values": [["a", "ñ"]]}],
                      "outputs": [{"field": "y", "value": [None]}]}]}
    with open(os.path.join(folder, "reglas.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    with open(os.path.join(folder, "broken.json"), "w") as fh:
        fh.write("{not json")
    flat = flatten_rules(read_rule_documents(spark, folder, "json")).orderBy("kind").collect()
    assert [(r["file_name"], r["kind"], r["value_json"]) for r in flat] == [
        ("reglas.json", "condition", '[["a","ñ"]]'),
        ("reglas.json", "output", "[null]"),
    ]


def test_stream_restart_emits_nothing_twice(spark):
    from ruleweave.plans.ruleset import rule_set
    from ruleweave.streaming.decisions import read_stream, run_decision_stream

    base = fresh()
    incoming, out, ckpt = (os.path.join(base, n) for n in ("in", "out", "ckpt"))
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("_id", "Sub_estrategia", "status", "segmentacion", "regla")]
        + [T.StructField("dias_vencidos_inicial", T.DoubleType())]
    )
    first = spark.createDataFrame([("a", None, "A", "Regular", None, 10.0), ("b", None, "A", "Regular", None, -1.0)], schema)
    first.write.parquet(os.path.join(incoming, "f1"))
    rules = {"overdue": rule_set([{"rule": "r", "conditions": [{"field": "dias_vencidos_inicial", "operation": ">", "values": [0]}],
                                   "outputs": [{"field": "regla", "value": "R1"}]}]), "trickle": rule_set([])}

    def run():
        q = run_decision_stream(read_stream(spark, os.path.join(incoming, "*"), schema), rules, out, ckpt)
        q.awaitTermination()

    run()
    run()
    assert spark.read.parquet(out).count() == 2
    spark.createDataFrame([("c", None, "A", "Regular", None, 5.0)], schema).write.parquet(os.path.join(incoming, "f2"))
    run()
    got = sorted((r["_id"], r["regla"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", "R1"), ("b", None), ("c", "R1")]


def test_closing_stream_keeps_newest_closing_across_restarts(spark):
    from ruleweave.sources.documents import TRICKLE_SCHEMA
    from ruleweave.streaming.decisions import current_collection, read_stream, run_closing_stream

    base = fresh()
    incoming, state, ckpt = (os.path.join(base, n) for n in ("in", "state", "ckpt"))
    docs = spark.createDataFrame(
        [("d1", 7, 1.0, "A", "R", "X"), ("d2", 8, 2.0, "A", "R", "Y")],
        "_id string, contrato_id long, dias_vencidos_inicial double, status string, segmentacion string, "
        "Sub_estrategia string",
    )

    # Made-up closing lines: file f2 arrives later but describes an older closing.
    def lines(rows):
        df = spark.createDataFrame(rows, "archivo string, linea long, fecha_archivo string, contrato_id string, "
                                         "dias_vencidos_inicial double, status string, segmentacion string, "
                                         "Sub_estrategia string, fecha_cierre string")
        return df.withColumn("fecha_archivo", F.to_date("fecha_archivo")).withColumn("fecha_cierre", F.to_date("fecha_cierre"))

    def run():
        for q in run_closing_stream(read_stream(spark, os.path.join(incoming, "*"), TRICKLE_SCHEMA), docs, state, ckpt):
            q.awaitTermination()

    lines([("f1", 2, "2024-10-02", "007", 10.0, "A", "R", "C033", "2024-10-01"),
           ("f1", 3, "2024-10-02", "N/D", 1.0, "A", "R", None, "2024-10-01")]).select(
        *TRICKLE_SCHEMA.fieldNames()).write.parquet(os.path.join(incoming, "f1"))
    run()
    lines([("f2", 2, "2024-10-09", "7", 99.0, "P", "R", None, "2024-09-20"),
           ("f1", 2, "2024-10-02", "007", 10.0, "A", "R", "C033", "2024-10-01")]).select(
        *TRICKLE_SCHEMA.fieldNames()).write.parquet(os.path.join(incoming, "f2"))
    run()
    run()
    got = {r["_id"]: (r["dias_vencidos_inicial"], r["status"], r["Sub_estrategia"])
           for r in current_collection(spark, docs, state).collect()}
    assert got == {"d1": (10.0, "A", "C033"), "d2": (2.0, "A", "Y")}
    reasons = [r["reason"] for r in spark.read.parquet(os.path.join(state, "rejects")).collect()]
    assert reasons == ["bad_id"]


def test_dispatch_stream_sends_each_message_once(spark):
    from ruleweave.plans.ruleset import rule_set
    from ruleweave.streaming.decisions import dispatch_stream, read_stream, run_dispatch_stream

    base = fresh()
    incoming, out, ckpt = (os.path.join(base, n) for n in ("in", "out", "ckpt"))
    schema = T.StructType(
        [T.StructField("_id", T.StringType()), T.StructField("contrato_id", T.LongType()),
         T.StructField("cc_contrato", T.LongType()), T.StructField("nivel_riesgo", T.StringType()),
         T.StructField("tratamiento", T.StringType())]
    )
    debtors = spark.createDataFrame([(10, "Ana")], "cc_deudor long, cg_nombre string")
    rules = rule_set([{"rule": "s", "conditions": [{"field": "nivel_riesgo", "operation": "in", "values": ["A"]}],
                       "outputs": [{"field": "tratamiento", "value": "COA+PRE"}]}])
    spark.createDataFrame([("a", 1, 10, "A", None), ("b", 2, 10, "B", "PRE"), ("c", 3, 11, "B", "pre")], schema) \
        .write.parquet(os.path.join(incoming, "f1"))

    def run():
        stream = read_stream(spark, os.path.join(incoming, "*"), schema)
        run_dispatch_stream(dispatch_stream(stream, rules, debtors), out, ckpt).awaitTermination()

    run()
    run()
    got = sorted((r["topic"], r["key"]) for r in spark.read.parquet(out).collect())
    assert got == [("coa", "1"), ("pre", "2")]
    body = json.loads([r for r in spark.read.parquet(out).collect() if r["key"] == "1"][0]["value"])
    assert body["cg_nombre"] == "Ana" and body["tratamiento"] == "COA+PRE"


def test_dispatch_stream_writes_topics_without_sorting(spark, small_dir, monkeypatch):
    from ruleweave.queries import streams
    from ruleweave.queries.decisions import dispatch_treatment_messages

    key, seen, start = "spark.sql.maxConcurrentOutputFileWriters", [], streams.S.run_dispatch_stream

    def started(*args, **options):
        seen.append(int(spark.conf.get(key)))
        return start(*args, **options)

    before = spark.conf.get(key, None)
    monkeypatch.setattr(streams.S, "run_dispatch_stream", started)
    sent = streams.stream_treatment_dispatch(spark, small_dir)
    assert seen[0] > 2 and spark.conf.get(key, None) == before  # two topics, and at the limit Spark sorts again
    pairs = [sorted((r["topic"], r["key"] or "") for r in df.collect()) for df in (sent, dispatch_treatment_messages(spark, small_dir))]
    assert pairs[0] == pairs[1] and {topic for topic, _ in pairs[0]} == {"coa", "pre"}
