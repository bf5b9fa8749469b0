"""Cluster reports: workloads, CPU throttling, namespace quotas, replicated stores and differing configurations.

All are evaluated on the 60-second grid of their sample table.  Labels match
with null equal to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.functions.numbers import ieee_compare, ieee_divide
from opsmill.operators import alerts, series
from opsmill.plans.metric_queries import Samples, ts

TABLE = "cluster_samples"


def _with_state(rows: DataFrame, keys: list[str], during: str, hold_seconds: int) -> DataFrame:
    """Add ``state`` of the run of grid times over which column ``during`` keeps its value; null where it is null."""
    runs = alerts.alert_runs(rows.withColumn("hold_seconds", F.lit(hold_seconds)), [*keys, during], 60 * series.US)
    return runs.withColumn("state", F.when(F.col(during).isNotNull(), F.col("state")))


def config_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Services whose instances report different configuration hashes; firing after 20 minutes."""
    s = Samples(spark, root, ["alertmanager_config_hash"])
    keys = ["namespace", "service"]
    counts = s.at("alertmanager_config_hash").groupBy(*keys, "t").agg(
        F.count_distinct("value").alias("hashes"), F.count(F.lit(1)).alias("instances")).where("hashes > 1")
    runs = alerts.alert_runs(counts.withColumn("hold_seconds", F.lit(1200)), keys, 60 * series.US)
    return runs.select(*keys, ts(), "hashes", "instances", "state", ts("active_at"))


def cpu_throttling(spark: SparkSession, root: str) -> DataFrame:
    """Share of CPU periods in which each container was throttled; over a quarter fires after 15 minutes."""
    metrics = ["container_cpu_cfs_throttled_periods_total", "container_cpu_cfs_periods_total"]
    s = Samples(spark, root, metrics, where=F.col("container") != "", table=TABLE)
    keys = ["namespace", "pod", "container"]
    growth = series.increase(s.stats(metrics, 300), 300)
    throttled, periods = (F.sum(F.when(F.col("metric") == m, F.col("increase"))) for m in metrics)
    shares = growth.groupBy(*keys, "t").agg(throttled.alias("throttled"), periods.alias("periods")).where(
        "throttled is not null and periods is not null").withColumn(
        "share", ieee_divide(F.col("throttled"), F.col("periods")))
    high = shares.withColumn("high", F.when(ieee_compare(F.col("share"), ">", F.lit(0.25)), True))
    return _with_state(high, keys, "high", 900).select(*keys, ts(), "share", "state")


def lost_quorum(spark: SparkSession, root: str) -> DataFrame:
    """Members of each replicated store and whether too few are up for a majority; firing after 3 minutes."""
    s = Samples(spark, root, ["up"], where=F.col("job").contains("etcd"), table=TABLE)
    keys = ["cluster", "job", "namespace", "service"]
    members = s.at("up").groupBy(*keys, "t").agg(
        F.count(F.lit(1)).alias("members"), F.count(F.when(F.col("value") == 1, 1)).alias("members_up"))
    lost = members.withColumn("lost", 2 * F.col("members_up") < F.col("members") + 1).withColumn(
        "during", F.when(F.col("lost"), True))
    return _with_state(lost, keys, "during", 180).select(*keys, ts(), "members", "members_up", "lost", "state")


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Use of each namespace quota against its hard limit, with a finding from 90 % on; firing after 15 minutes."""
    s = Samples(spark, root, ["kube_resourcequota"], where=F.col("type").isin("used", "hard"), table=TABLE)
    keys = ["cluster", "namespace", "resource"]
    used, hard = (F.max(F.when(F.col("type") == kind, F.col("value"))).alias(kind) for kind in ("used", "hard"))
    both = s.at("kube_resourcequota").groupBy(*keys, "t").agg(used, hard).where(
        F.col("used").isNotNull() & ieee_compare(F.col("hard"), ">", F.lit(0.0)))
    usage = F.col("usage")
    finding = (F.when(F.isnan(usage), None).when(usage > 1, "exceeded").when(usage == 1, "full")
               .when(usage > 0.9, "almost full"))
    found = both.withColumn("usage", ieee_divide(F.col("used"), F.col("hard"))).withColumn("finding", finding)
    return _with_state(found, keys, "finding", 900).select(*keys, ts(), "used", "hard", "usage", "finding", "state")


def workload_report(spark: SparkSession, root: str) -> DataFrame:
    """Pods of every deployment, daemon set, stateful set and job, with the CPU and memory they use and request."""
    cpu, memory, requests = ("container_cpu_usage_seconds_total", "container_memory_working_set_bytes",
                             "kube_pod_container_resource_requests")
    s = Samples(spark, root, ["kube_pod_owner", "kube_replicaset_owner", cpu, memory, requests], table=TABLE)
    pod = ["cluster", "namespace", "pod"]

    def equal(left: str, right: str, names: list[str]):
        return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in names],
                      F.col(f"{left}.t") == F.col(f"{right}.t"))

    kinds = {"DaemonSet": "daemonset", "StatefulSet": "statefulset", "Job": "job", "ReplicaSet": "deployment"}
    kind = F.coalesce(*(F.when(F.col("owner_kind") == k, name) for k, name in kinds.items()))
    owners = s.at("kube_pod_owner").select(*pod, "t", "owner_name", kind.alias("workload_type")).where(
        "workload_type is not null").distinct().alias("o")
    sets = s.at("kube_replicaset_owner").groupBy("namespace", "replicaset", "t").agg(
        F.min("owner_name").alias("deployment")).alias("r")
    of_set = (F.col("o.workload_type") == "deployment") & (F.col("o.owner_name") == F.col("r.replicaset"))
    workload = F.when(F.col("o.workload_type") == "deployment", F.col("r.deployment")).otherwise(F.col("o.owner_name"))
    pods = owners.join(sets, equal("o", "r", ["namespace"]) & of_set, "left").select(
        "o.cluster", "o.namespace", "o.pod", "o.t", workload.alias("workload"), "workload_type").where(
        "workload is not null").distinct().alias("p")

    m, resource = F.col("metric"), F.col("resource")
    now = s.at([memory, requests]).select(*pod, "t", "value", F.coalesce(
        F.when(m == memory, "memory_usage"), F.when(resource == "cpu", "cpu_requests"),
        F.when(resource == "memory", "memory_requests")).alias("figure"))
    rates = series.instant_rate(s.stats(cpu, 300)).select(
        *pod, "t", F.col("instant_rate").alias("value"), F.lit("cpu_usage").alias("figure"))
    figures = ["cpu_usage", "cpu_requests", "memory_usage", "memory_requests"]
    per_pod = now.union(rates).groupBy(*pod, "t").agg(
        *(F.sum(F.when(F.col("figure") == f, F.col("value"))).alias(f) for f in figures)).alias("f")
    return pods.join(per_pod, equal("p", "f", pod), "left").groupBy(
        "p.cluster", "p.namespace", "workload", "workload_type", "p.t").agg(
        F.count(F.lit(1)).alias("pods"), *(F.sum(f).alias(f) for f in figures)).select(
        "cluster", "namespace", "workload", "workload_type", ts(), "pods", *figures)
