"""Streaming deduplication against a plain grouping, on invented texts."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ruleweave.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, digest string, size int"
TEXTS = [(5, "a b  c"), (3, "abc"), (4, " a b\tc"), (9, "ABC"), (1, None), (2, ""), (8, " \n\x0b"), (7, "é x"), (6, "éx"), (None, "abc"), (3, "abc"), (10, "long " * 30_000), (11, "long" * 30_000)]


def expected(texts):
    groups = defaultdict(list)
    for k, text in texts:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), k is None, k or 0))
    rows = []
    for k, text in texts:
        normal = re.sub("[ \t-\r]", "", text or "")
        rows.append((k, min(groups[normal])[2], len(groups[normal]), hashlib.sha256(normal.encode()).hexdigest()))
    return sorted(rows, key=repr), len(groups)


def found(rows):
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows), key=repr), sum(r["kept"] for r in rows)


def written(spark, texts, path):
    spark.createDataFrame([(k, t, "own", 0) for k, t in texts], SCHEMA).repartition(3).write.mode("append").parquet(path)


def first_byte(text):
    return F.unhex(F.sha2(text.cast("binary"), 256)).substr(1, 1)


@pytest.mark.parametrize("many", [False, True])
def test_groups_equal_a_plain_grouping(spark, tmp_path, monkeypatch, many):
    if many:  # more digests than are sent to every task
        monkeypatch.setattr("ruleweave.llm.exact_duplicates.MOST_DIGESTS", 0)
    path = str(tmp_path / "texts")
    written(spark, TEXTS, path)
    rows = exact_duplicates(spark, path).collect()
    assert found(rows) == expected(TEXTS)
    assert all(r["keep_file"].startswith("file:") and r["keep_row"] >= 0 for r in rows)


def test_texts_behind_one_digest_are_told_apart(spark, tmp_path):
    texts = [(k, f"text {k % 400}") for k in range(900)]
    path = str(tmp_path / "texts")
    written(spark, texts, path)
    assert found(exact_duplicates(spark, path, digest=first_byte).collect()) == expected(texts)


def test_a_later_run_remembers_earlier_files(spark, tmp_path):
    path, state = str(tmp_path / "texts"), str(tmp_path / "state")
    written(spark, TEXTS, path)
    exact_duplicates(spark, path, state_dir=state)
    more = [(20, "ab c"), (21, "new"), (22, "a  b  c")]
    written(spark, more, path)
    assert found(exact_duplicates(spark, path, state_dir=state).collect()) == expected(TEXTS + more)
    assert len(os.listdir(os.path.join(state, "state", "commits"))) >= 2


def test_one_file_and_an_empty_table(spark, tmp_path, small_dir):
    path = os.path.join(small_dir, "documents.parquet")
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(path).collect()]
    assert found(exact_duplicates(spark, path).collect()) == expected(texts)
    written(spark, [], str(tmp_path / "none"))
    assert exact_duplicates(spark, str(tmp_path / "none")).count() == 0
