"""Metric series queries agree with brute-force reference SQL, plus hand-worked windows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsmill.operators import series
from opsmill.sources.tables import SCHEMAS


def _samples(spark, values, metric="m"):
    # Made-up samples of one unlabelled series for the test.
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for sec, v in values:
        rows.append((metric,) + (None,) * 24 + (t0 + dt.timedelta(seconds=sec), v))
    return spark.createDataFrame(rows, SCHEMAS["metric_samples"])


def _at(df, t_sec, col):
    t0 = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    rows = [r for r in df.collect() if r.t == t0 + t_sec * 1_000_000]
    assert len(rows) == 1
    return rows[0][col]


def test_counter_with_reset(spark):
    # Samples at 15, 30, 45, 60 s: 10, 20, 5, 15 (one reset); evaluated at t = 60 over 60 s.
    df = _samples(spark, [(0, 0.0), (15, 10.0), (30, 20.0), (45, 5.0), (60, 15.0)])
    df = df.filter(df.ts > dt.datetime(2026, 3, 2, 0, 0, 0))
    grid = series.Grid(0, 10**17)
    grid = series.Grid(*[int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + x
                         for x in (60_000_000, 60_000_000)])
    prepared = series.prepare(df)
    stats = series.window_stats(prepared, grid, 60)
    inc = series.increase(stats, 60)
    assert _at(inc, 60, "increase") == pytest.approx(33.3333, rel=1e-4)
    assert _at(series.rate(stats, 60), 60, "rate") == pytest.approx(0.5556, rel=1e-3)
    assert _at(series.instant_rate(stats), 60, "instant_rate") == pytest.approx(0.6667, rel=1e-3)
    assert _at(stats, 60, "changes") == 3


def test_gauge_functions(spark):
    df = _samples(spark, [(15, 100.0), (30, 90.0), (45, 80.0), (60, 70.0)])
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    grid = series.Grid(base + 60_000_000, base + 60_000_000)
    prepared = series.prepare(df)
    o = series.over_time(prepared, grid, 60)
    assert (_at(o, 60, "avg_value"), _at(o, 60, "min_value"), _at(o, 60, "max_value"),
            _at(o, 60, "last_value")) == (85.0, 70.0, 100.0, 70.0)
    r = series.regression(prepared, grid, 60)
    assert _at(r, 60, "slope") == pytest.approx(-2 / 3)
    assert _at(r, 60, "intercept") + _at(r, 60, "slope") * 60 == pytest.approx(30.0)


def test_single_sample_gives_no_rate(spark):
    df = _samples(spark, [(30, 5.0)])
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    grid = series.Grid(base + 60_000_000, base + 60_000_000)
    stats = series.window_stats(series.prepare(df), grid, 60)
    assert series.increase(stats, 60).count() == 0
    assert series.instant_rate(stats).count() == 0
    assert series.regression(series.prepare(df), grid, 60).count() == 0


@pytest.mark.parametrize("minutes", [5, 59, 60, 61, 120])
def test_fit_matches_numpy_in_every_window(spark, minutes):
    import math
    import random

    random.seed(7)
    base_s = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    # Made-up filesystem-like gauge: large values, jittered scrapes, one NaN sample.
    values = []
    for k in range(240):
        v = 5e10 - 1.5e6 * k + random.uniform(-1e5, 1e5)
        values.append((k * 60 + random.uniform(0, 5), float("nan") if k == 100 else v))
    df = _samples(spark, values)
    grid = series.Grid(base_s * 1_000_000 + 60_000_000, base_s * 1_000_000 + 240 * 60_000_000)
    prepared = series.prepare(df)
    fits = {r.t: r for r in series.regression(prepared, grid, minutes * 60).collect()}
    at = np.array([round(sec * 1e6) for sec, _ in values]) / 1e6 + base_s
    for t in range(grid.lo, grid.hi + 1, grid.step):
        x = at - t / 1e6
        held = (x <= 0) & (x > -minutes * 60)
        y = np.array([v for _, v in values])[held]
        if math.isnan(y.sum()):
            assert math.isnan(fits[t].slope) and math.isnan(fits[t].intercept)
        elif len(y) > 1:
            slope, intercept = np.polyfit(x[held], y - y[0], 1)
            assert fits[t].slope == pytest.approx(slope, rel=1e-6)
            assert fits[t].intercept == pytest.approx(intercept + y[0], rel=1e-9)


def test_infinite_sample_affects_only_its_windows(spark):
    from opsmill.operators import series

    start, minute = 1_700_000_040 // 60 * 60, 60
    values = [1.0, 2.0, float("inf"), 3.0, 5.0, 6.0, 8.0, 9.0, 11.0, 12.0]
    labels = {c: None for c in series.SERIES if c != "metric"}
    rows = [("m", start + i * minute, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "metric string, s long, value double").withColumns(
        {c: F.lit(None).cast("string") for c in labels}).withColumn("ts", F.timestamp_seconds("s"))
    stats = series.window_stats(series.prepare(df), series.grid_of(df), 180)
    delta = [r.delta for r in stats.orderBy("t").collect()]
    # Three samples a window; the fall from infinity counts the new value.
    assert delta[2] == float("inf") and delta[3] == float("inf")
    assert delta[4:] == [5.0, 3.0, 3.0, 3.0, 3.0, 3.0]


def test_ranks_are_consecutive_over_many_partitions(spark):
    from opsmill.operators.matching import rank_by_value

    rows = spark.range(20_000).selectExpr("cast(id as string) instance", "cast(id % 97 as double) value")
    ranks = rank_by_value(rows, ["instance"]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (20_000, 1, 20_000)
