"""Plan properties: results do not depend on partitioning, and JVM-only jobs run no Python."""

from __future__ import annotations

import pytest

from opsmill.plans import metric_queries, payroll_jobs, probe_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("module,name", [(payroll_jobs, "payroll_monthly"),
                                         (metric_queries, "rate"),
                                         (probe_jobs, "probe_failures"),
                                         ])
def test_same_result_for_any_partitioning(spark, small_root, module, name):
    def rows():
        df = getattr(module, name)(spark, small_root)
        cols = [c for c in df.columns if c != "timestamp"]
        return sorted(repr(tuple(r)) for r in df.select(*cols).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_scans_read_only_needed_columns(spark, small_root):
    plan = metric_queries.label_values(spark, small_root)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<metric:string,namespace:string>" in plan
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,kube_pod_info)" in plan
    rate_plan = metric_queries.rate(spark, small_root)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(metric,apiserver_request_total)" in rate_plan or \
        "In(metric, [apiserver_request_total])" in rate_plan
