"""Reports that combine tables: agreement with reference SQL, and cases worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from random import Random

import pytest

from conftest import assert_same_rows, duckdb_frame
from opsmill.operators import incidents
from opsmill.operators.payroll import double_pay
from opsmill.plans import incident_jobs, payroll_jobs, reference_sql, topic_jobs
from opsmill.sources import topics
from opsmill.sources.tables import SCHEMAS


@pytest.mark.parametrize("job", [incident_jobs.incident_logs, payroll_jobs.payroll_double_pay, topic_jobs.record_compatibility],
                         ids=lambda job: job.__name__)
def test_same_as_reference_sql(spark, mid_root, job):
    assert_same_rows(job(spark, mid_root), duckdb_frame(reference_sql(job.__name__), mid_root))


def test_compatibility_of_record_versions(spark):
    # Made-up messages: values of each version, some of which are no objects.
    values = {
        1: [b'{"id": 1, "name": "a", "tags": [1]}', b'{"id": 2, "name": null}', b'{"id": 9', None, b"[1]", b'{"x": 1} y'],
        2: [b'{"id": "7", "name": "b", "Name": 1}', b'{"id": 8, "id": 3, "name": "c"}'],
        3: [b'{"id": 4}'],
        4: [b'\xff{"id": 4}'],
    }
    rows = [("t", 0, i, None, v, None, version) for version, own in values.items() for i, v in enumerate(own)]
    messages = spark.createDataFrame(rows + rows[:2], SCHEMAS["topic_messages"])
    got = {(r.reader_version, r.writer_version): r.blocked_by for r in
           topics.compatibility(topics.record_schemas(messages)).collect()}
    assert got == {(1, 2): "id", (1, 3): None, (2, 1): "name", (2, 3): "name", (3, 1): None, (3, 2): "id"}


def test_repeats_of_a_shift_and_what_they_cost(spark):
    def row(file, row_no, ot_out, rate="10", last="C"):
        return (1, file, row_no, "A", "B", last, "2026/01/05", 5, "co", "8", "17", None, None, "17", ot_out, "100", rate, "0")

    # Made-up shifts: one uploaded three times, one twice without overtime, one entered twice on different rows.
    rows = [row("a", 2, "19"), row("a (1)", 2, "19"), row("b", 2, "19"), row("a", 3, None), row("b", 3, None),
            row("a", 4, "18"), row("a", 5, "18"), row("c", 2, "19", last="D")]
    got = double_pay(spark.createDataFrame(rows, SCHEMAS["timesheets"])).collect()
    assert [(r.full_name, r.repeated_rows, r.extra_ot_hours, r.salary_per_hour, r.overpaid) for r in got] == [
        ("A B C", 3, 4.0, 10.0, 40.0)]


def test_logs_of_overlapping_incidents(spark):
    minute = 60_000_000
    # Made-up alerts and documents; times in minutes.
    alerts = [(1, "l", t, 100, s, "n") for t, s in ((100, "pending"), (101, "firing"), (102, "firing"))]
    alerts += [(2, "l", 101, 101, "firing", "n"), (3, "l", 101, 101, "pending", "n"), (4, "l", 101, 101, "firing", "other"),
               (5, "l", 101, 101, "firing", None)]
    timeline = spark.createDataFrame(
        [(rule, labels, t * minute, at * minute, state, ns, "name", "info") for rule, labels, t, at, state, ns in alerts],
        "rule_id long, labels string, t long, active_at long, state string, namespace string, alertname string, severity string")
    docs = [("n", "p2", 100, "ERROR"), ("n", "p1", 101, "crit"), ("n", "p1", 102.99, None), ("n", "p3", 103, "error"),
            ("n", "p3", 99.99, "error"), ("n", "p1", 101.5, "info"), ("m", "p9", 101, "error")]
    start = dt.datetime(1970, 1, 1)
    documents = spark.createDataFrame([(ns, pod, start + dt.timedelta(minutes=t), level) for ns, pod, t, level in docs],
                                      "namespace string, pod string, ts timestamp, log_level string")
    got = {r.rule_id: (r.documents, r.errors, r.first_error, r.worst_pod)
           for r in incidents.with_logs(incidents.of_alerts(timeline), documents).collect()}
    assert got == {1: (4, 2, start + dt.timedelta(minutes=100), "p1"), 2: (2, 1, start + dt.timedelta(minutes=101), "p1"),
                   4: (0, 0, None, None)}


def test_worst_pod_of_long_and_short_times(spark):
    # Made-up errors of 12 pods, compared with a plain count for times of 1 to 300 minutes.
    random = Random(5)
    errors = Counter((random.choice("mn"), f"p{min(random.randrange(12), random.randrange(12))}", random.randrange(400)) for _ in range(900))
    spans = {(random.choice("mno"), start, start + random.choice([1, 3, 15, 16, 17, 40, 130, 300])) for start in range(0, 400, 5)}
    expected = {}
    for ns, start, end in spans:
        count = Counter()
        for (of, pod, minute), n in errors.items():
            if of == ns and start <= minute < end:
                count[pod] += n
        if count:
            expected[ns, start, end] = min(count, key=lambda pod: (-count[pod], pod))
    minute = incidents.MINUTE
    got = incidents.worst_pods(
        spark.createDataFrame([(ns, a * minute, b * minute) for ns, a, b in spans], "namespace string, active_at long, ended_at long"),
        spark.createDataFrame([(*k, n) for k, n in errors.items()], "namespace string, pod string, minute long, errors long")).collect()
    assert {(r.namespace, r.active_at // minute, r.ended_at // minute): r.worst_pod for r in got} == expected
