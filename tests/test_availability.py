"""Availability from daily sums: a month worked by hand, and agreement with one pass over all samples."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duckdb_frame
from opsmill.plans import availability_jobs, reference_sql
from opsmill.sources.tables import SCHEMAS


def samples(spark, rows):
    """Made-up counters of one server: (metric, code, le, day, hour, value)."""
    start = dt.datetime(2026, 2, 1)
    return spark.createDataFrame(
        [(metric, "c", "api", "i", "GET", "resource", "pods", code, le, start + dt.timedelta(days=day, hours=hour), float(v))
         for metric, code, le, day, hour, v in rows], SCHEMAS["request_history"])


TOTAL, TIMED, BUCKET = "apiserver_request_total", "apiserver_request_duration_seconds_count", "apiserver_request_duration_seconds_bucket"


def test_restart_and_gap_at_midnight(spark, tmp_path):
    days = [
        # 100 -> 400 within the day.
        [(TOTAL, "200", None, 0, 1, 100), (TOTAL, "200", None, 0, 23, 400), (TIMED, None, None, 0, 1, 0), (BUCKET, None, "1", 0, 1, 0)],
        # A restart over midnight: the counter stands at 50, then 150.  Nothing on the third day.
        [(TOTAL, "200", None, 1, 1, 50), (TOTAL, "200", None, 1, 2, 150), (TOTAL, "500", None, 1, 1, 7)],
        # After the gap 300 more, 3 of them failed, and 10 of 500 were slow.
        [(TOTAL, "200", None, 3, 5, 450), (TOTAL, "500", None, 3, 5, 10), (TIMED, None, None, 3, 5, 500), (BUCKET, None, "1", 3, 5, 490)],
    ]
    for day in days:
        availability_jobs.store_days(samples(spark, day), str(tmp_path / "days"))
    availability_jobs.store_days(samples(spark, days[1]), str(tmp_path / "days"))  # stored again, counted once
    sums = availability_jobs.stored_days(spark, str(tmp_path / "days"))
    got = {r.verb_class: r for r in availability_jobs.month_availability(sums, dt.date(2026, 2, 4)).collect()}
    total = 300 + 50 + 100 + 300 + 3
    assert set(got) == {"read", "all"} and got["read"].total_requests == total and got["read"].bad_requests == 13
    assert got["all"].availability == pytest.approx(1 - 13 / total)
    # Of the last two days only what grew within them counts, and the gap has no first sample.
    last = availability_jobs.month_availability(sums, dt.date(2026, 2, 4), days=2).first()
    assert last.total_requests == 0


def test_new_days_alone_give_the_whole_month(spark, small_root, tmp_path):
    from opsmill.sources.tables import read_table

    history = read_table(spark, small_root, "request_history")
    root = tmp_path / "root"
    cut = dt.datetime(2026, 2, 20)
    for part in (history.where(f"ts < '{cut}'"), history.where(f"ts >= '{cut}'")):
        part.write.mode("overwrite").parquet(f"{root}/request_history.parquet")  # the earlier days are gone
        got = availability_jobs.availability_month(spark, str(root), str(tmp_path / "base"))
    assert_same_rows(got, duckdb_frame(reference_sql("availability_month"), small_root))
