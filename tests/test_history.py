"""Decision series against the states of a plain replay, day by day."""

import datetime as dt
import os

from ruleweave.jobs.runs import replay_days, replayed_history
from ruleweave.queries.common import contracts, rule_documents, table
from ruleweave.queries.decisions import replay_version

COLUMNS = ["_id", "valid_from", "valid_to", "days", "regla", "Sub_estrategia", "Canal"]


def test_series_equal_each_days_state_and_a_restart_repeats_no_day(spark, small_dir, tmp_path):
    docs, documents = contracts(spark, small_dir), rule_documents(spark, small_dir)
    # Six days around the change of the month's rules; the last of them come with a second run.
    lines = table(spark, small_dir, "trickle_closings").where("fecha_archivo BETWEEN '2024-10-29' AND '2024-11-05'")
    plain, kept = str(tmp_path / "plain"), str(tmp_path / "kept")
    final = replay_days(spark, docs, lines, documents, plain, replay_version)
    replay_days(spark, docs, lines.where("fecha_archivo <= '2024-10-31'"), documents, kept, replay_version, history=True)
    first_day = os.path.join(kept, min(d for d in os.listdir(kept) if d.startswith("day=")), "_SUCCESS")
    written = os.stat(first_day).st_mtime_ns
    resumed = replay_days(spark, docs, lines, documents, kept, replay_version, history=True)
    assert os.stat(first_day).st_mtime_ns == written
    assert sorted(resumed.columns) == sorted(final.columns)

    expected, open_series = [], {}
    days = sorted(d for d in os.listdir(plain) if d.startswith("day="))
    for name in days:
        day = dt.date.fromisoformat(name[4:])
        today = {r["_id"]: tuple(r)[1:] for r in spark.read.parquet(os.path.join(plain, name)).select("_id", *COLUMNS[4:]).collect()}
        for key in [k for k, series in open_series.items() if today.get(k) != series[3:]]:
            expected.append((key, *open_series.pop(key)))
        for key, decision in today.items():
            start, _, n, *_ = open_series.get(key, (day, None, 0))
            open_series[key] = (start, day, n + 1, *decision)
    expected += [(k, *series) for k, series in open_series.items()]
    found = [tuple(r) for r in replayed_history(spark, kept).select(COLUMNS).collect()]
    assert len(days) > 4 and len(expected) > len(open_series)
    assert sorted(found, key=repr) == sorted(expected, key=repr)
