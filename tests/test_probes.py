"""Probe failure policy: hand cases, bucket stitching, and agreement with the reference SQL."""

from __future__ import annotations

import datetime as dt

from opsmill.operators import probes
from opsmill.plans import probe_jobs, reference_sql
from opsmill.sources.tables import SCHEMAS

from conftest import assert_same_rows, duckdb_frame

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _rows(spec):
    # Made-up probe results: (seconds after T0, ok, latency).
    return [(i + 1, "t1", "produce", T0 + dt.timedelta(seconds=s), lat, ok, None if ok else "x")
            for i, (s, ok, lat) in enumerate(spec)]


def test_runs_cross_bucket_edges(spark):
    spec = [(s * 30, s % 7 != 0, 10.0 if s % 5 else 80.0) for s in range(40)]
    df = spark.createDataFrame(_rows(spec), SCHEMAS["probe_results"])
    small = {r.probe_id: r for r in probes.probe_failures(df, bucket_seconds=360).collect()}
    large = {r.probe_id: r for r in probes.probe_failures(df, bucket_seconds=86400).collect()}
    assert small == large
    # brute force
    failed = [not ok or (lat is not None and lat > 60) for _, ok, lat in spec]
    run = 0
    for i, (s, _, _) in enumerate(spec):
        run = run + 1 if failed[i] else 0
        win = sum(1 for j, (s2, _, _) in enumerate(spec) if failed[j] and s - 360 < s2 <= s)
        r = small[i + 1]
        assert (r.failed, r.consecutive_failures, r.window_failures) == (failed[i], run, win)


def test_ok_without_latency_is_not_a_failure(spark):
    df = spark.createDataFrame(_rows([(0, True, None), (10, False, None)]), SCHEMAS["probe_results"])
    got = sorted((r.probe_id, r.failed) for r in probes.probe_failures(df).collect())
    assert got == [(1, False), (2, True)]


def test_same_as_reference_sql(spark, mid_root):
    assert_same_rows(probe_jobs.probe_failures(spark, mid_root),
                     duckdb_frame(reference_sql("probe_failures"), mid_root))
