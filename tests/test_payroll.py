"""Payroll: hand-worked cases and agreement with the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opsmill.operators import payroll
from opsmill.plans import payroll_jobs, reference_sql
from opsmill.sources.tables import SCHEMAS

from conftest import assert_same_rows, duckdb_frame

# Made-up timesheet rows covering two shifts on one day, an overnight shift,
# a missing name part with clock text, and an unparsed date.
ROWS = [
    (1, "a.xlsx", 2, "An", "Van", "Le", "2024/04/01", 1, "Acme", "8", "17", "12", "13", "18", "20", "21,000", "100", "500"),
    (2, "a.xlsx", 3, "An", "Van", "Le", "2024/04/02", 1, "Acme", "8.5", "17", "12", "13", "18", "18", "21,000", "100", "900"),
    (3, "a.xlsx", 4, "An", "Van", "Le", "2024/04/02", 1, "Acme", "19", "21", "0", "0", "0", "0", "21,000", "100", "900"),
    (4, "a.xlsx", 5, "Binh", "Thi", "Vu", "2024/04/01", 1, "Acme", "22", "6", "0", "0", None, None, "42,000", "200", "0"),
    (5, "a.xlsx", 6, "Chi", None, "Do", "2024/04/01", 1, "Acme", "08:30:00", "17", "12", "13", "0", "0", "10,500", "50", "0"),
    (6, "a.xlsx", 7, "An", "Van", "Le", "03-04-2024", 1, "Acme", "8", "17", "12", "13", "0", "0", "21,000", "100", "500"),
]


@pytest.fixture()
def sheet(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["timesheets"])


def test_worked_case(sheet):
    out = {(r.full_name, r.month): r for r in payroll.payroll_monthly(sheet).collect()}
    an = out[("An Van Le", 4)]
    assert an.total_work_days == 2 and an.total_work_hours == 17.5 and an.total_ot_hours == 2
    assert an.salary == pytest.approx(2700)
    binh = out[("Binh Thi Vu", 4)]
    assert binh.total_work_hours == -16 and binh.total_ot_hours is None and binh.salary is None
    anon = out[(None, 4)]
    assert anon.total_work_hours is None and anon.salary == pytest.approx(500)
    undated = out[("An Van Le", None)]
    assert undated.total_work_days == 1 and undated.salary == pytest.approx(1500)


def test_number_cleaning(spark):
    df = spark.createDataFrame([(" 21,000 ",), ("21.000",), ("8,5",), ("08:30:00",), ("",),
                                (None,), ("9.999.999",), ("1e3",), ("21,000.00",)], "x string")
    got = [r.x for r in payroll.clean_numbers(df, ["x"]).collect()]
    assert got == [21000.0, 21.0, 85.0, None, None, None, None, 1000.0, 21000.0]


def test_dates_only_exact_layout(spark):
    df = spark.createDataFrame([("2026/01/05",), ("2026/1/5",), ("2026-01-05",),
                                ("2026/02/30",), (None,)], "date string")
    got = [(r.month, r.year) for r in payroll.parse_work_date(df).collect()]
    assert got == [(1, 2026), (None, None), (None, None), (None, None), (None, None)]


def test_first_rates_follow_row_order(spark):
    rows = [(2, "b.xlsx", 2) + ROWS[0][3:15] + ("30,000", "1", "7"),
            (1, "a.xlsx", 9) + ROWS[0][3:15] + ("20,000", "2", None)]
    df = spark.createDataFrame(rows, SCHEMAS["timesheets"])
    r = payroll.payroll_monthly(df).collect()[0]
    assert (r.monthly_salary, r.salary_per_hour, r.bonus) == (20000.0, 2.0, None)
    assert r.salary is None


def test_one_timestamp_per_run(spark, small_root):
    df = payroll_jobs.payroll_monthly(spark, small_root)
    assert df.select(F.countDistinct("timestamp")).first()[0] == 1


def test_records_same_as_reference_sql(spark, mid_root):
    assert_same_rows(payroll_jobs.timesheet_records(spark, mid_root),
                     duckdb_frame(reference_sql("timesheet_records"), mid_root))


def test_keyed_upsert_same_as_reference_sql(spark, mid_root):
    assert_same_rows(payroll_jobs.payroll_keyed_upsert(spark, mid_root),
                     duckdb_frame(reference_sql("payroll_keyed_upsert"), mid_root))


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    from opsmill.sources import sinks

    run1 = spark.createDataFrame([("k", None, 1.0), ("j", 1, 2.0)], "a string, b int, v double")
    run2 = spark.createDataFrame([("k", None, 5.0)], "a string, b int, v double")
    target = str(tmp_path / "keyed")
    sinks.write_keyed(run1, target, F.lit("run1"))
    sinks.write_keyed(run2, target, F.lit("run2"))
    first = sorted(tuple(r) for r in sinks.read_keyed(spark, target, ["a", "b"]).collect())
    sinks.write_keyed(run1, target, F.lit("run1"))
    again = sorted(tuple(r) for r in sinks.read_keyed(spark, target, ["a", "b"]).collect())
    assert first == again == [("j", 1, 2.0), ("k", None, 5.0)]
