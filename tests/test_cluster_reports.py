"""Cluster reports, timesheet issues and CSV conversion on small hand-worked rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from opsmill.operators import payroll
from opsmill.plans import cluster_reports
from opsmill.sources import csv_exports, workbooks
from opsmill.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Runs a report over samples given as (metric, labels, values by minute)."""
    def run(name, series):
        root = str(tmp_path_factory.mktemp("samples"))
        schema = SCHEMAS["cluster_samples"]
        rows = [[metric, *(labels.get(f.name) for f in schema.fields[1:-2]), START + dt.timedelta(minutes=i), v]
                for metric, labels, values in series for i, v in enumerate(values)]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/cluster_samples.parquet")
        return sorted(getattr(cluster_reports, name)(spark, root).collect(), key=lambda r: r.t)

    return run


def test_half_of_the_members_is_no_majority(report):
    up = [[1.0] * 6, [1.0] * 6, [1.0] + [0.0] * 5, [0.0] * 6]
    rows = report("lost_quorum", [("up", {"job": "etcd", "instance": str(i)}, v) for i, v in enumerate(up)])
    assert [(r.members, r.members_up, r.lost, r.state) for r in rows] == [
        (4, 3, False, None), *[(4, 2, True, "pending")] * 3, *[(4, 2, True, "firing")] * 2]


def test_quota_findings_start_a_new_run(report):
    labels = {"namespace": "a", "resource": "pods"}
    rows = report("quota_usage", [("kube_resourcequota", {**labels, "type": "hard"}, [10.0] * 20),
                                  ("kube_resourcequota", {**labels, "type": "used"}, [5.0, 9.5, 10.0] + [11.0] * 17)])
    assert [(r.finding, r.state) for r in rows[:4]] == [
        (None, None), ("almost full", "pending"), ("full", "pending"), ("exceeded", "pending")]
    assert [r.state for r in rows[3:]] == ["pending"] * 15 + ["firing"] * 2


def test_throttled_share(report):
    labels = {"pod": "p", "container": "c"}
    rows = report("cpu_throttling", [
        ("container_cpu_cfs_periods_total", labels, [100.0 * i for i in range(4)]),
        ("container_cpu_cfs_throttled_periods_total", labels, [50.0 * i for i in range(4)]),
        ("container_cpu_cfs_periods_total", {"pod": "p"}, [900.0 * i for i in range(4)])])
    assert [(round(r.share, 9), r.state) for r in rows] == [(0.5, "pending")] * 3


def test_workloads_of_pods(report):
    def owner(pod, kind, name, **more):
        return "kube_pod_owner", {"namespace": "n", "pod": pod, "owner_kind": kind, "owner_name": name, **more}, [1.0]

    memory = "container_memory_working_set_bytes"
    rows = report("workload_report", [
        owner("a", "ReplicaSet", "web-1"), owner("a", "ReplicaSet", "web-1", instance="second exporter"),
        owner("b", "ReplicaSet", "web-1"), owner("c", "Job", "load"), owner("d", "Node", "x"), owner("e", "ReplicaSet", "y"),
        ("kube_replicaset_owner", {"namespace": "n", "replicaset": "web-1", "owner_name": "web"}, [1.0]),
        (memory, {"namespace": "n", "pod": "a"}, [5.0]), (memory, {"namespace": "n", "pod": "b"}, [7.0])])
    assert {(r.workload, r.workload_type, r.pods, r.memory_usage, r.cpu_usage) for r in rows} == {
        ("web", "deployment", 2, 12.0, None), ("load", "job", 1, None, None)}


def test_cells_that_payroll_misreads(spark):
    sound = {f.name: "8" for f in SCHEMAS["timesheets"].fields} | {
        "id": 1, "row_no": 2, "company_id": 3, "date": "2026/03/02", "bonus": " 1,250,000.50 "}
    odd = sound | {"id": 2, "check_in": "8,5", "check_out": "08:30:00", "last_name": None, "first_name": "", "date": "2026/3/2"}
    rows = payroll.cell_issues(spark.createDataFrame([sound, odd], SCHEMAS["timesheets"])).collect()
    assert sorted((r.id, r.column_name, r.value, r.issue) for r in rows if r.value) == [
        (2, "check_in", "8,5", "misread"), (2, "check_out", "08:30:00", "unreadable"), (2, "date", "2026/3/2", "unreadable")]
    assert [(r.column_name, r.issue) for r in rows if not r.value] == [("last_name", "missing")]


def test_csv_becomes_a_workbook():
    text = '﻿code,name,,name\r\n\r\n007,"a ""b"", c\nd",NA\r\n8.50,7,x,_x0041_\r\n'
    made = workbooks.decode_cells("f", csv_exports.workbook_of(text.encode()))
    assert [(r, c, v) for _, _, r, c, v, _, _ in made if r] == [
        (1, 1, "code"), (1, 2, "name"), (1, 3, "Unnamed: 2"), (1, 4, "name.1"), (2, 1, "7"), (2, 2, 'a "b", c\nd'),
        (3, 1, "8.5"), (3, 2, "7"), (3, 3, "x"), (3, 4, "_x0041_")]


@pytest.mark.parametrize("content,reason", [
    (None, "empty"), (b"\n\n", "empty"), (b"a\n\xff", "not UTF-8"), (b'a\n"b\n', "ends inside quotes"),
    (b"a\n1,2\n", "record 2 is longer than the header")])
def test_csv_that_is_rejected(content, reason):
    with pytest.raises(csv_exports.CsvError, match=reason):
        csv_exports.workbook_of(content)
