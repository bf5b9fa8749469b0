"""Alert message formatting and inhibition."""

from __future__ import annotations

import pytest

from opsmill.functions import templates
from opsmill.operators import alerts, histogram


@pytest.mark.parametrize("v,text", [(1.5e9, "1500000000"), (1e21, "1e+21"), (0.00001, "1e-05"),
                                    (0.0001, "0.0001"), (3.0, "3"), (0.1, "0.1"),
                                    (float("nan"), "NaN"), (float("inf"), "+Inf"), (0.0, "0")])
def test_value_text(v, text):
    assert templates.format_value(v) == text


def test_humanize_family():
    assert templates.humanize(1234567) == "1.235M"
    assert templates.humanize(0.0123) == "12.3m"
    assert templates.humanize1024(1610612736) == "1.5Gi"
    assert templates.humanize1024(512) == "512"
    assert templates.humanize_percentage(0.12345) == "12.35%"
    assert templates.humanize_duration(90061) == "1d 1h 1m 1s"
    assert templates.humanize_duration(3725) == "1h 2m 5s"
    assert templates.humanize_duration(42.5) == "42.5s"
    assert templates.humanize_duration(0.0791) == "79.1ms"
    assert templates.humanize(0) == "0"


def test_render():
    out = templates.render("{{ $labels.pod }} uses {{ $value | humanize1024 }}B on {{ $labels.node }}",
                           2147483648.0, {"pod": "p-1", "node": None})
    assert out == "p-1 uses 2GiB on "


def test_inhibition(spark):
    # Made-up alert rows for the test.
    rows = [(1, "A", "critical", "ns", 60, "firing"), (2, "A", "warning", "ns", 60, "firing"),
            (3, "A", "info", "ns", 60, "pending"), (4, "B", "info", None, 60, "firing"),
            (5, "InfoInhibitor", "none", None, 60, "firing"), (6, "A", "warning", "other", 60, "firing")]
    df = spark.createDataFrame(rows, "rule_id long, alertname string, severity string, "
                                     "namespace string, t long, state string")
    muted = {r.rule_id: r.muted for r in alerts.inhibit(df).collect()}
    assert muted == {1: False, 2: True, 3: True, 4: True, 5: False, 6: False}


def test_bucket_quantiles(spark):
    # Made-up cumulative bucket counts.
    df = spark.createDataFrame([("g", "0.1", 10.0), ("g", "0.5", 60.0), ("g", "1", 90.0),
                                ("g", "+Inf", 100.0)], "grp string, le string, value double")
    arr = histogram.bucket_arrays(df, ["grp"])
    r = arr.select(*[histogram.quantile_from_buckets(q).alias(f"q{i}")
                     for i, q in enumerate([0.5, 0.9, 0.99])]).first()
    assert r.q0 == pytest.approx(0.42) and r.q1 == pytest.approx(1.0) and r.q2 == pytest.approx(1.0)


def test_timeline_same_as_reference_sql(spark, mid_root):
    from opsmill.plans import alert_jobs, reference_sql

    from conftest import assert_same_rows, duckdb_frame

    assert_same_rows(alert_jobs.threshold_alerts(spark, mid_root),
                     duckdb_frame(reference_sql("threshold_alerts"), mid_root))


def test_notification_timing(spark):
    # Made-up firing alerts of one namespace on a 60 s grid: appears at 0, set changes at 120 and 180,
    # stays unchanged until a 12 h repeat, then disappears and comes back.
    m = 60_000_000
    times = list(range(0, 181, 60)) + list(range(240, 12 * 3600 + 601, 60))
    rows = []
    for sec in times:
        t = sec * 1_000_000
        rows.append(("A", "warning", "ns", 'x="1"', t, "firing", False))
        if sec >= 120:
            rows.append(("B", "warning", "ns", 'x="2"', t, "firing", False))
        if sec == 180:
            rows.append(("C", "warning", "ns", 'x="3"', t, "firing", False))
    for sec in (12 * 3600 + 3600, 12 * 3600 + 3660):
        rows.append(("A", "warning", "ns", 'x="1"', sec * 1_000_000, "firing", False))
    rows.append(("Watchdog", "none", "ns", "", 0, "firing", False))
    df = spark.createDataFrame(rows, "alertname string, severity string, namespace string, "
                                     "labels string, t long, state string, muted boolean")
    got = [(r.receiver, r.sent_at // m, r.reason) for r in
           alerts.notifications(df, routes=[("Watchdog", "null")], default="team")
           .orderBy("receiver", "sent_at").collect()]
    assert ("null", 1, "first") not in got  # a single point never outlasts the first wait
    team = [g for g in got if g[0] == "team"]
    assert team[0] == ("team", 1, "first")
    assert team[1] == ("team", 6, "changed")
    assert ("team", 6 + 720, "repeat") in team
    assert team[-1] == ("team", 12 * 60 + 61, "first")
    assert all(g[2] != "changed" or g[1] >= 6 for g in team)
