"""Closings in order, moves between bands and cures, on lines made up for the tests."""

import datetime as dt

import pytest

from ruleweave.operators.closings import closings, cure_rates, roll_rates, vintages

LINES = "archivo string, linea long, fecha_archivo date, contrato_id string, dias_vencidos_inicial double, fecha_cierre date"
LEDGER = "id_contrato long, total_contrato double, fecha_carga timestamp"
CONTRACTS = "_id string, contrato_id long, dias_vencidos_inicial double, Sub_estrategia string, Canal string, updated_at timestamp, loaded_at timestamp"
NAN = float("nan")


def day(text):
    return dt.date.fromisoformat(f"2024-{text}")


def lines(spark, rows):
    return spark.createDataFrame([(f, n, day(f), k, d, c and day(c)) for f, n, k, d, c in rows], LINES)


@pytest.fixture(scope="module")
def closed(spark):
    rows = [
        ("10-01", 2, "7", 10.0, "09-30"), ("10-01", 2, "7", 10.0, "09-30"),  # loaded twice
        ("10-02", 2, " 007 ", 31.0, "10-01"), ("10-05", 9, "7", 61.0, "10-01"), ("10-05", 3, "7", 5.0, "10-01"),  # corrected later, the last line counts
        ("11-20", 2, "7", NAN, "11-19"), ("11-21", 2, "7", 0.0, "11-20"),
        ("10-01", 3, "8", None, "09-30"), ("11-01", 3, "8", 270.0, "10-31"),
        ("10-01", 4, "N/D", 1.0, "09-30"), ("10-01", 5, None, 1.0, "09-30"), ("10-01", 6, "7", 1.0, None), ("10-01", 7, "9", 1.0, "09-30"),
    ]
    return closings(lines(spark, rows)).cache()


def test_one_closing_per_contract_and_day(closed):
    found = sorted((r["contract"], r["closed_on"], str(r["days"])) for r in closed.collect())
    assert found == [(7, day("09-30"), "10.0"), (7, day("10-01"), "61.0"), (7, day("11-19"), "nan"), (7, day("11-20"), "0.0"),
                     (8, day("09-30"), "None"), (8, day("10-31"), "270.0"), (9, day("09-30"), "1.0")]


def test_moves_between_bands(spark, closed):
    ledger = spark.createDataFrame([(7, 100.0, None), (7, 100.0, None), (8, None, None)], LEDGER)
    found = sorted(tuple(r) for r in roll_rates(closed, ledger).collect())
    assert found == [
        (day("10-01"), "1-30", "61-90", 1, 1.0, 100.0), (day("10-01"), "unknown", "over_269", 1, 1.0, None),
        (day("11-01"), "61-90", "unknown", 1, 1.0, 100.0), (day("11-01"), "unknown", "current", 1, 1.0, 100.0)]


def test_first_known_closing_after_the_decision_counts(spark, closed):
    at = dt.datetime(2024, 10, 1, 23, 59)
    rows = [
        ("a", 7, 4.0, "S", None, at, at), ("a2", 7, 9.0, "S", None, at - dt.timedelta(1), at),  # the earlier document does not count
        ("b", 8, 20.0, "S", None, at, at), ("c", 9, 3.0, "s", "SMS", at, at), ("d", 10, -1.0, "S", None, at, at), ("e", 11, 5.0, "S", None, None, at),
        ("f", None, 5.0, "S", None, at, at), ("g", 12, NAN, "S", None, at, at),
    ]
    found = {(r["Sub_estrategia"], r["Canal"]): tuple(r)[2:] for r in cure_rates(spark.createDataFrame(rows, CONTRACTS), closed).collect()}
    # Contract 7 is closed on the day of its decision, then without days, then cured: 0 - 4 days; contract 8 goes from 20 to 270.
    assert found == {("S", None): (2, 2, 1, 0.5, 123.0), ("s", "SMS"): (1, 0, 0, None, None)}


def test_cohorts_as_they_age(spark, closed):
    rows = [(7, 100.0, day("09-15")), (8, None, day("11-30")), (9, 5.0, None)]
    ledger = spark.createDataFrame(rows, "id_contrato long, total_contrato double, fecha_disposicion date")
    found = sorted(tuple(r) for r in vintages(closed, ledger).collect())
    # Contract 8 has a closing before its disbursement; the last closing of 7 in November is the one without delay.
    assert found == [(day("09-01"), 0, 1, 0, 0.0, 100.0, None), (day("09-01"), 1, 1, 1, 1.0, 100.0, 100.0),
                     (day("09-01"), 2, 1, 0, 0.0, 100.0, None), (day("11-01"), -1, 1, 1, 1.0, None, None)]


def test_no_closings(spark):
    none = closings(lines(spark, []))
    assert roll_rates(none, spark.createDataFrame([], LEDGER)).count() == 0
    assert cure_rates(spark.createDataFrame([], CONTRACTS), none).count() == 0
