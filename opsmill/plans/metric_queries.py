"""Metric reports: rules and dashboard panels evaluated over the sample table.

Every query reads ``metric_samples`` under a root path, selects the metrics it
needs (pushed into the Parquet scan), and evaluates on the shared 60-second
grid of the whole table.  Times in intermediate frames are microseconds since
the epoch (column ``t``); outputs carry them as timestamps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.functions.numbers import ieee_divide, nan_ignoring_max, shortest_decimal
from opsmill.operators import alerts, histogram, matching, selectors, series
from opsmill.operators.series import SERIES, US, Grid
from opsmill.sources.tables import LABELS, read_table

LOOKBACK = 300


class Samples:
    """The sample table of one run: the grid of the whole table and prepared series.

    ``metrics`` limits what is read; the filter reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, metrics: list[str] | None = None,
                 where: Column | None = None, metric_table: DataFrame | None = None,
                 last_only: bool = False, table: str = "metric_samples"):
        self.spark = spark
        raw = read_table(spark, root, table)
        self.grid: Grid = series.grid_of(raw)
        sel = raw
        if metrics is not None:
            sel = sel.filter(F.col("metric").isin(metrics))
        if metric_table is not None:
            sel = sel.join(F.broadcast(metric_table.select("metric").distinct()), "metric",
                           "left_semi")
        if where is not None:
            sel = sel.filter(where)
        if last_only:  # values at the last grid time need its lookback alone
            sel = sel.filter(F.col("ts") > F.timestamp_micros(F.lit(self.grid.last - LOOKBACK * US)))
        self.raw = sel
        self.prepared = series.prepare(sel)

    def of(self, metric: str | list[str], where: Column | None = None) -> DataFrame:
        names = [metric] if isinstance(metric, str) else metric
        p = self.prepared.filter(F.col("metric").isin(names))
        return p.filter(where) if where is not None else p

    def at(self, metric: str | list[str], where: Column | None = None,
           lookback: int = LOOKBACK) -> DataFrame:
        """Instant values: each series' latest sample in (t - lookback, t]."""
        return series.values_at(self.of(metric, where), self.grid, lookback)

    def stats(self, metric: str | list[str], window: int, where: Column | None = None) -> DataFrame:
        return series.window_stats(self.of(metric, where), self.grid, window)

    def rate(self, metric: str | list[str], window: int = LOOKBACK,
             where: Column | None = None) -> DataFrame:
        return series.rate(self.stats(metric, window, where), window).withColumn(
            "value", F.col("rate"))


def ts(col: str = "t") -> Column:
    return F.timestamp_micros(F.col(col)).alias(col)


# --------------------------------------------------------------------------- instant values

def sample_at(spark: SparkSession, root: str) -> DataFrame:
    """Latest value of every 'up' series at each grid time within a five-minute lookback."""
    s = Samples(spark, root, ["up"])
    return s.at("up").select("cluster", "job", "instance", "node", "namespace", "service",
                             ts(), "value")


def increase(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute container CPU counter growth per series, reset-corrected and extrapolated."""
    s = Samples(spark, root, ["container_cpu_usage_seconds_total"])
    st = series.increase(s.stats("container_cpu_usage_seconds_total", 300), 300)
    return st.select("cluster", "namespace", "pod", "container", "node", "instance", ts(),
                     "increase")


def rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second five-minute rate of API server requests per series."""
    s = Samples(spark, root, ["apiserver_request_total"])
    return s.rate("apiserver_request_total", 300).select(
        "instance", "verb", "scope", "resource", "code", ts(), "rate")


def instant_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate between the last two node CPU samples of a five-minute window."""
    s = Samples(spark, root, ["node_cpu_seconds_total"])
    st = series.instant_rate(s.stats("node_cpu_seconds_total", 300))
    return st.select("instance", "cpu", "mode", ts(), "instant_rate")


def over_time(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute trailing average, minimum, maximum and last of node load."""
    s = Samples(spark, root, ["node_load1"])
    o = series.over_time(s.of("node_load1"), s.grid, 600)
    return o.select("instance", ts(), "avg_value", "min_value", "max_value", "last_value")


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Number of value changes of available deployment replicas in a 15-minute window."""
    s = Samples(spark, root, ["kube_deployment_status_replicas_available"])
    st = s.stats("kube_deployment_status_replicas_available", 900)
    return st.select("instance", "namespace", "deployment", ts(), "changes")


def slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope per second of the node clock offset over ten minutes."""
    s = Samples(spark, root, ["node_timex_offset_seconds"])
    r = series.regression(s.of("node_timex_offset_seconds"), s.grid, 600)
    return r.select("instance", ts(), "slope")


def forecast(spark: SparkSession, root: str) -> DataFrame:
    """Free filesystem bytes predicted four hours ahead from the trailing hour."""
    s = Samples(spark, root, ["node_filesystem_avail_bytes"])
    r = series.regression(s.of("node_filesystem_avail_bytes"), s.grid, 3600)
    return r.select("instance", "mountpoint", "device", ts(),
                    (F.col("intercept") + F.col("slope") * F.lit(14400.0)).alias("forecast"))


def resample(spark: SparkSession, root: str) -> DataFrame:
    """Largest five-minute request rate over the trailing half hour, on the minute grid."""
    s = Samples(spark, root, ["apiserver_request_total"])
    inner = s.rate("apiserver_request_total", 300).select(
        *SERIES, F.col("t").alias("tsu"), F.col("rate").alias("value"))
    out = series.over_time(inner, s.grid, 1800)
    return out.select("instance", "verb", "scope", "resource", "code", ts(), F.col("max_value").alias("max_rate"))


# --------------------------------------------------------------------------- aggregations

def aggregate_by(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean, min, max and count of container working-set memory per namespace and time."""
    s = Samples(spark, root, ["container_memory_working_set_bytes"])
    v = F.col("value")
    return s.at("container_memory_working_set_bytes").groupBy("cluster", "namespace", "t").agg(
        F.sum(v).alias("sum_value"), F.avg(v).alias("avg_value"), F.min(v).alias("min_value"),
        nan_ignoring_max(v).alias("max_value"), F.count(F.lit(1)).alias("series_count"),
    ).select("cluster", "namespace", ts(), "sum_value", "avg_value", "min_value", "max_value",
             "series_count")


def variance_by(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of node load across nodes per cluster and time."""
    s = Samples(spark, root, ["node_load1"])
    return s.at("node_load1").groupBy("cluster", "t").agg(
        F.var_pop("value").alias("variance")).select("cluster", ts(), "variance")


def quantile_by(spark: SparkSession, root: str) -> DataFrame:
    """Exact 90th percentile of node load across nodes per cluster and time."""
    s = Samples(spark, root, ["node_load1"])
    return s.at("node_load1").groupBy("cluster", "t").agg(
        histogram.exact_quantile(F.col("value"), 0.9)[0].alias("quantile")
    ).select("cluster", ts(), "quantile")


def count_values(spark: SparkSession, root: str) -> DataFrame:
    """Series per distinct configuration hash, per namespace and time."""
    s = Samples(spark, root, ["alertmanager_config_hash"])
    return s.at("alertmanager_config_hash").groupBy("namespace", "value", "t").agg(
        F.count(F.lit(1)).alias("series_count")
    ).select("namespace", shortest_decimal(F.col("value")).alias("config_hash"), ts(),
             "series_count")


def histogram_quantile(spark: SparkSession, root: str) -> DataFrame:
    """90th percentile request latency per series group from bucket rates."""
    s = Samples(spark, root, ["apiserver_request_duration_seconds_bucket"])
    by = ["instance", "verb", "scope", "resource"]
    r = s.rate("apiserver_request_duration_seconds_bucket", 300)
    per_le = r.groupBy(*by, "le", "t").agg(F.sum("value").alias("value"))
    arr = histogram.bucket_arrays(per_le, by + ["t"])
    return arr.select(*by, ts(), histogram.quantile_from_buckets(0.9).alias("quantile"))


def label_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct namespaces of the pod info metric, as a dashboard variable lists them."""
    raw = read_table(spark, root, "metric_samples")
    return (raw.filter((F.col("metric") == "kube_pod_info") & F.col("namespace").isNotNull())
            .select("namespace").distinct())


def reduce_series(spark: SparkSession, root: str) -> DataFrame:
    """Node load reduced to one row per series: mean, min, max, last and last non-NaN, count."""
    raw = read_table(spark, root, "metric_samples").filter(F.col("metric") == "node_load1")
    dedup = (raw.select(*SERIES, "ts", "value").repartition(*SERIES)
             .groupBy(*SERIES, "ts").agg(F.max("value").alias("value")))
    v = F.col("value")
    return dedup.groupBy(*SERIES).agg(
        F.avg(v).alias("mean_value"), F.min(v).alias("min_value"),
        nan_ignoring_max(v).alias("max_value"), F.max_by(v, F.col("ts")).alias("last_value"),
        F.max_by(F.when(~F.isnan(v), v), F.when(~F.isnan(v), F.col("ts"))).alias("last_number"),
        F.count(F.lit(1)).alias("samples"),
    ).select("instance", "node", "mean_value", "min_value", "max_value", "last_value",
             "last_number", "samples")


def series_table(spark: SparkSession, root: str) -> DataFrame:
    """Node overview at the last grid time: load, memory, memory share and CPU count."""
    metrics = ["node_load1", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes",
               "node_cpu_seconds_total"]
    s = Samples(spark, root, metrics, last_only=True)
    now = s.at(metrics).filter(F.col("t") == F.lit(s.grid.last))
    m, v = F.col("metric"), F.col("value")
    wide = now.groupBy("instance").agg(
        F.max(F.when(m == "node_load1", v)).alias("load1"),
        F.max(F.when(m == "node_memory_MemAvailable_bytes", v)).alias("memory_available_bytes"),
        F.max(F.when(m == "node_memory_MemTotal_bytes", v)).alias("memory_total_bytes"),
        F.count_distinct(F.when(m == "node_cpu_seconds_total", F.col("cpu"))).alias("cpu_count"),
    )
    share = F.lit(1.0) - ieee_divide(F.col("memory_available_bytes"), F.col("memory_total_bytes"))
    return wide.select("instance", "load1", "memory_available_bytes", "memory_total_bytes",
                       share.alias("memory_used_share"), F.col("cpu_count").cast("long"))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The container with the largest working-set memory per namespace and time."""
    s = Samples(spark, root, ["container_memory_working_set_bytes"])
    v = s.at("container_memory_working_set_bytes").select(
        "cluster", "namespace", "pod", "container", "t", "value")
    best = matching.top_k(v, 1, ["cluster", "namespace"], ["pod", "container"])
    return best.select("cluster", "namespace", ts(), "pod", "container", "value")


def sort_series(spark: SparkSession, root: str) -> DataFrame:
    """Node load at the last grid time, ranked from largest to smallest."""
    s = Samples(spark, root, ["node_load1"], last_only=True)
    now = s.at("node_load1").filter(F.col("t") == F.lit(s.grid.last)).select("instance", "value")
    return matching.rank_by_value(now, ["instance"])


# --------------------------------------------------------------------------- matching

_ALL_BUT_METRIC = LABELS


def combine_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Free share of each volume: available bytes over capacity, matched on all labels."""
    s = Samples(spark, root, ["kubelet_volume_stats_available_bytes",
                              "kubelet_volume_stats_capacity_bytes"])
    left = s.at("kubelet_volume_stats_available_bytes")
    right = s.at("kubelet_volume_stats_capacity_bytes")
    out = matching.combine(left, right, _ALL_BUT_METRIC, "/", result="ratio")
    return out.select("cluster", "namespace", "persistentvolumeclaim", "instance", ts(), "ratio")


def combine_many(spark: SparkSession, root: str) -> DataFrame:
    """Container CPU rate times the pod owner series, carrying the owner name."""
    s = Samples(spark, root, ["container_cpu_usage_seconds_total", "kube_pod_owner"])
    left = s.rate("container_cpu_usage_seconds_total").select(
        "namespace", "pod", "container", "t", "value")
    right = s.at("kube_pod_owner").select("namespace", "pod", "owner_name", "t", "value")
    out = matching.combine_many(left, right, ["namespace", "pod"], "*", ["owner_name"])
    return out.select("namespace", "pod", "container", "owner_name", ts(), "value")


def combine_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Node load divided by the cluster-wide allocatable CPU sum (NaN when there is none)."""
    s = Samples(spark, root, ["node_load1", "kube_node_status_allocatable"])
    alloc = s.at("kube_node_status_allocatable", F.col("resource") == "cpu")
    total = alloc.groupBy("t").agg(F.sum("value").alias("value"))
    scalar = matching.scalar_of(total, s.grid, spark)
    out = matching.combine_scalar(s.at("node_load1").select("instance", "t", "value"),
                                  scalar, "/", s.grid)
    return out.select("instance", ts(), F.col("value").alias("load_per_cpu"))


def series_and(spark: SparkSession, root: str) -> DataFrame:
    """Container memory of pods that are running at the same time."""
    s = Samples(spark, root, ["container_memory_working_set_bytes", "kube_pod_status_phase"])
    left = s.at("container_memory_working_set_bytes")
    right = s.at("kube_pod_status_phase", F.col("phase") == "Running")
    out = matching.series_and(left, right, ["namespace", "pod"])
    return out.select("namespace", "pod", "container", ts(), "value")


def series_unless(spark: SparkSession, root: str) -> DataFrame:
    """Pods known to the cluster that report no container memory at that time."""
    s = Samples(spark, root, ["kube_pod_info", "container_memory_working_set_bytes"])
    left = s.at("kube_pod_info")
    right = s.at("container_memory_working_set_bytes")
    out = matching.series_unless(left, right, ["namespace", "pod"])
    return out.select("namespace", "pod", "node", ts(), "value")


def series_or(spark: SparkSession, root: str) -> DataFrame:
    """Available node memory, falling back to total memory where a node lacks it."""
    s = Samples(spark, root, ["node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"])
    left = s.at("node_memory_MemAvailable_bytes").select("metric", "instance", "t", "value")
    right = s.at("node_memory_MemTotal_bytes").select("metric", "instance", "t", "value")
    return matching.series_or(left, right, ["instance"]).select("metric", "instance", ts(),
                                                                "value")


def or_constant(spark: SparkSession, root: str) -> DataFrame:
    """Targets down per cluster, or an unlabelled zero when no target is down."""
    s = Samples(spark, root, ["up"])
    up = s.at("up")
    down = up.filter(F.col("value") == 0).groupBy("cluster", "t").agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    return matching.or_constant(down, s.grid, spark).select("cluster", ts(), "value")


def absent(spark: SparkSession, root: str) -> DataFrame:
    """1 at each grid time when no API server target is up."""
    s = Samples(spark, root, ["up"])
    sel = s.at("up", F.col("job") == "apiserver").filter(F.col("value") == 1)
    return matching.absent(sel, s.grid, spark).select(ts(), "value")


# --------------------------------------------------------------------------- value functions

def arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Free filesystem space in GiB, its inverse and its square."""
    s = Samples(spark, root, ["node_filesystem_avail_bytes"])
    gib = F.col("value") / F.lit(1073741824.0)
    return s.at("node_filesystem_avail_bytes").select(
        "instance", "mountpoint", "device", ts(), gib.alias("gib"),
        ieee_divide(F.lit(1.0), gib).alias("inverse_gib"), F.pow(gib, F.lit(2.0)).alias("squared_gib"))


def value_math(spark: SparkSession, root: str) -> DataFrame:
    """Clock offset in milliseconds: absolute, floor, ceiling and clamped at zero."""
    s = Samples(spark, root, ["node_timex_offset_seconds"])
    ms = F.col("value") * F.lit(1000.0)
    # NaN, infinities and values too large for a fraction stay as they are.
    whole = F.isnan(ms) | (F.abs(ms) >= F.lit(float(1 << 53)))

    return s.at("node_timex_offset_seconds").select(
        "instance", ts(), F.abs(ms).alias("abs_ms"),
        F.when(whole, ms).otherwise(F.floor(ms).cast("double")).alias("floor_ms"),
        F.when(whole, ms).otherwise(F.ceil(ms).cast("double")).alias("ceil_ms"),
        F.greatest(ms, F.lit(0.0)).alias("clamped_ms"))


def age(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the newest sample written to remote storage."""
    s = Samples(spark, root, ["prometheus_remote_storage_highest_timestamp_in_seconds"])
    return s.at("prometheus_remote_storage_highest_timestamp_in_seconds").select(
        "instance", "service", ts(),
        (F.col("t") / F.lit(1e6) - F.col("value")).alias("age_seconds"))


def label_replace(spark: SparkSession, root: str) -> DataFrame:
    """Workload name derived from each pod name by regex capture; absent on a miss."""
    raw = read_table(spark, root, "metric_samples").filter(F.col("metric") == "kube_pod_info")
    distinct = raw.select(*SERIES).distinct()
    out = selectors.label_replace(distinct, "workload", "$1", "pod",
                                  r"(.*)-[0-9a-f]{9}-[0-9a-z]{5}")
    return out.select("namespace", "pod", "node", "workload")


def band(spark: SparkSession, root: str) -> DataFrame:
    """Used share of each volume at the last grid time with its status band."""
    s = Samples(spark, root, ["kubelet_volume_stats_available_bytes",
                              "kubelet_volume_stats_capacity_bytes"], last_only=True)
    last = F.col("t") == F.lit(s.grid.last)
    left = s.at("kubelet_volume_stats_available_bytes").filter(last)
    right = s.at("kubelet_volume_stats_capacity_bytes").filter(last)
    ratio = matching.combine(left, right, _ALL_BUT_METRIC, "/", result="ratio")
    used = (F.lit(1.0) - F.col("ratio"))
    out = ratio.withColumn("used_share", used)
    b = selectors.band(F.col("used_share"), [(0.75, "ok"), (0.9, "warning")], "critical")
    return out.select("instance", "namespace", "persistentvolumeclaim", "used_share",
                      b.alias("band"))


def drop_samples(spark: SparkSession, root: str) -> DataFrame:
    """The sample table without the two costliest latency buckets."""
    raw = read_table(spark, root, "metric_samples")
    return selectors.drop_samples(raw, ["metric", "le"],
                                  r"apiserver_request_duration_seconds_bucket;(0\.05|0\.25)")


def sample_retention(spark: SparkSession, root: str,
                     as_of: str = "2026-03-12T00:10:00Z", days: int = 10) -> DataFrame:
    """Samples newer than the retention cutoff (as_of minus days).

    The samples are stored partitioned by day under the shared folder, and the
    retained table is read with a day filter, so wholly expired days are
    skipped without being read.
    """
    from opsmill.session import shared_dir
    from opsmill.sources.files import retained_samples, store_samples

    target = shared_dir(spark, "samples_by_day")
    store_samples(read_table(spark, root, "metric_samples"), target)
    return retained_samples(spark, target, as_of, days)


# --------------------------------------------------------------------------- reports

def error_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of API requests answered with a server error, per cluster and time."""
    s = Samples(spark, root, ["apiserver_request_total"])
    r = s.rate("apiserver_request_total")
    is5 = F.col("code").rlike("^5..$")
    agg = r.groupBy("cluster", "t").agg(
        F.sum(F.when(is5, F.col("value"))).alias("errors"),
        F.count(F.when(is5, 1)).alias("n_err"),
        F.sum("value").alias("total"))
    return agg.filter(F.col("n_err") > 0).select(
        "cluster", ts(), "errors", "total", ieee_divide(F.col("errors"), F.col("total")).alias("ratio"))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile API latency per verb from summed bucket rates."""
    s = Samples(spark, root, ["apiserver_request_duration_seconds_bucket"])
    r = s.rate("apiserver_request_duration_seconds_bucket")
    per_le = r.groupBy("cluster", "verb", "le", "t").agg(F.sum("value").alias("value"))
    arr = histogram.bucket_arrays(per_le, ["cluster", "verb", "t"])
    return arr.select("cluster", "verb", ts(),
                      histogram.quantile_from_buckets(0.5).alias("p50"),
                      histogram.quantile_from_buckets(0.9).alias("p90"),
                      histogram.quantile_from_buckets(0.99).alias("p99"))


BURN_WINDOWS = [300, 1800, 3600, 7200, 21600, 86400, 259200]
READ_VERBS = ["LIST", "GET"]
WRITE_VERBS = ["POST", "PUT", "PATCH", "DELETE"]


def burn_rates(spark: SparkSession, root: str, windows: list[int] = BURN_WINDOWS) -> DataFrame:
    """Error-budget burn (slow + failed) / all requests per cluster, verb class, window and time."""
    metrics = ["apiserver_request_duration_seconds_count",
               "apiserver_request_duration_seconds_bucket", "apiserver_request_total"]
    verb_class = (F.when(F.col("verb").isin(READ_VERBS), "read")
                  .when(F.col("verb").isin(WRITE_VERBS), "write"))
    s = Samples(spark, root, metrics, where=verb_class.isNotNull())
    stats = series.window_stats(s.of(metrics), s.grid, list(windows))
    r = series.rate(stats).select(
        "metric", "cluster", "verb", "scope", "le", "code", "t", F.col("rate").alias("value"),
        "window_seconds").withColumn("verb_class", verb_class)
    m, le, scope, v = F.col("metric"), F.col("le"), F.col("scope"), F.col("value")
    bucket = m == "apiserver_request_duration_seconds_bucket"
    is_read = F.col("verb_class") == "read"
    terms = {
        "count": m == "apiserver_request_duration_seconds_count",
        "b1": bucket & (le == "1") & (~is_read | scope.isNull() | scope.isin("resource", "")),
        "b5": bucket & is_read & (le == "5") & (scope == "namespace"),
        "b30": bucket & is_read & (le == "30") & (scope == "cluster"),
        "errors": (m == "apiserver_request_total") & F.col("code").rlike("^5..$"),
        "total": m == "apiserver_request_total",
    }
    aggs = []
    for name, cond in terms.items():
        aggs.append(F.sum(F.when(cond, v)).alias(name))
        aggs.append(F.count(F.when(cond, 1)).alias(f"n_{name}"))
    g = r.groupBy("cluster", "verb_class", "window_seconds", "t").agg(*aggs)
    read_ok = ((F.col("n_count") > 0) & (F.col("n_b5") > 0) & (F.col("n_b30") > 0))
    write_ok = (F.col("n_count") > 0) & (F.col("n_b1") > 0)
    ok = (F.when(is_read, read_ok).otherwise(write_ok) & (F.col("n_errors") > 0)
          & (F.col("n_total") > 0))
    slow = F.when(is_read, F.col("count") - (F.coalesce(F.col("b1"), F.lit(0.0)) + F.col("b5")
                                             + F.col("b30"))
                  ).otherwise(F.col("count") - F.col("b1"))
    return g.filter(ok).select(
        "cluster", "verb_class", "window_seconds", "t",
        ieee_divide(slow + F.col("errors"), F.col("total")).alias("burn_rate"))


def burn_rate(spark: SparkSession, root: str) -> DataFrame:
    """API server error-budget burn over seven windows, for reads and writes."""
    return burn_rates(spark, root).select("cluster", "verb_class", "window_seconds", ts(),
                                          "burn_rate")


# Multi-window alerts for a 99% objective: (long window, short window, factor, hold, severity).
BUDGET_ALERTS = [
    (3600, 300, 14.4, 120, "critical"),
    (21600, 1800, 6.0, 900, "critical"),
    (86400, 7200, 3.0, 3600, "warning"),
    (259200, 21600, 1.0, 10800, "warning"),
]


def budget_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Multi-window burn-rate alerts: both windows burn faster than factor x budget."""
    b = burn_rates(spark, root)
    per = b.groupBy("window_seconds", "t").agg(F.sum("burn_rate").alias("burn"))
    spec = spark.createDataFrame(BUDGET_ALERTS, "long_seconds long, short_seconds long, "
                                 "factor double, hold_seconds long, severity string")
    lw = per.select(F.col("window_seconds").alias("long_seconds"), "t",
                    F.col("burn").alias("long_burn"))
    sw = per.select(F.col("window_seconds").alias("short_seconds"), "t",
                    F.col("burn").alias("short_burn"))
    j = (F.broadcast(spec).join(lw, "long_seconds").join(sw, ["short_seconds", "t"]))
    limit = F.col("factor") * F.lit(0.01)
    hold = j.filter((F.col("long_burn") > limit) & ~F.isnan("long_burn")
                    & (F.col("short_burn") > limit) & ~F.isnan("short_burn"))
    out = alerts.alert_runs(hold, ["long_seconds", "short_seconds"], 60 * series.US)
    return out.select("long_seconds", "short_seconds", "severity", ts(), "long_burn",
                      "short_burn", "state", F.timestamp_micros("active_at").alias("active_at"))


def workload_usage(spark: SparkSession, root: str) -> DataFrame:
    """Container CPU rate summed per owning workload (pod -> replica set -> deployment)."""
    s = Samples(spark, root, ["container_cpu_usage_seconds_total", "kube_pod_owner",
                              "kube_replicaset_owner"])
    owner = (s.at("kube_pod_owner", F.col("owner_kind") == "ReplicaSet")
             .groupBy("namespace", "pod", "t").agg(F.min("owner_name").alias("replicaset")))
    rs = (s.at("kube_replicaset_owner", F.col("owner_kind") == "Deployment")
          .groupBy("namespace", "replicaset", "t").agg(F.min("owner_name").alias("workload")))
    cpu = s.rate("container_cpu_usage_seconds_total").select("cluster", "namespace", "pod", "t",
                                                             "value")
    resolved = (cpu.join(owner, ["namespace", "pod", "t"])
                .join(rs, ["namespace", "replicaset", "t"]))
    return resolved.groupBy("cluster", "namespace", "workload", "t").agg(
        F.sum("value").alias("cpu")).select("cluster", "namespace", "workload", ts(), "cpu")


def namespace_resources(spark: SparkSession, root: str) -> DataFrame:
    """Requested CPU and memory of pending or running pods per namespace."""
    s = Samples(spark, root, ["kube_pod_status_phase", "kube_pod_container_resource_requests"])
    active = (s.at("kube_pod_status_phase", F.col("phase").isin("Pending", "Running"))
              .filter(F.col("value") == 1).select("cluster", "namespace", "pod", "t"))
    req = s.at("kube_pod_container_resource_requests",
               F.col("resource").isin("cpu", "memory"))
    counted = matching.series_and(req, active, ["cluster", "namespace", "pod"])
    return counted.groupBy("cluster", "namespace", "resource", "t").agg(
        F.sum("value").alias("requested")).select("cluster", "namespace", "resource", ts(),
                                                  "requested")


def overcommit(spark: SparkSession, root: str) -> DataFrame:
    """CPU requested beyond what a cluster can give after losing its largest node."""
    s = Samples(spark, root, ["kube_pod_container_resource_requests",
                              "kube_node_status_allocatable"], where=F.col("resource") == "cpu")
    req = s.at("kube_pod_container_resource_requests").groupBy("cluster", "t").agg(
        F.sum("value").alias("requested"))
    alloc = s.at("kube_node_status_allocatable").groupBy("cluster", "t").agg(
        F.sum("value").alias("allocatable"), nan_ignoring_max(F.col("value")).alias("largest"))
    j = alloc.join(req, [alloc["cluster"].eqNullSafe(req["cluster"]), alloc["t"] == req["t"]],
                   "left").select(alloc["cluster"], alloc["t"], "allocatable", "largest",
                                  F.coalesce(req["requested"], F.lit(0.0)).alias("requested"))
    spare = F.col("allocatable") - F.col("largest")
    return j.select("cluster", ts(), "requested", spare.alias("spare"),
                    (((F.col("requested") - spare) > 0) & (spare > 0)
                     & ~F.isnan(F.col("requested") - spare) & ~F.isnan(spare)).alias("overcommitted"))


def memory_request_usage(spark: SparkSession, root: str) -> DataFrame:
    """Memory used against memory requested per namespace, with a usage band."""
    s = Samples(spark, root, ["container_memory_working_set_bytes",
                              "kube_pod_container_resource_requests"])
    used = s.at("container_memory_working_set_bytes").groupBy("cluster", "namespace", "t").agg(
        F.sum("value").alias("used"))
    req = (s.at("kube_pod_container_resource_requests", F.col("resource") == "memory")
           .groupBy("cluster", "namespace", "t").agg(F.sum("value").alias("requested")))
    cond = [used["cluster"].eqNullSafe(req["cluster"]),
            used["namespace"].eqNullSafe(req["namespace"]), used["t"] == req["t"]]
    j = used.join(req, cond).select(used["cluster"], used["namespace"], used["t"], "used",
                                    "requested")
    share = ieee_divide(F.col("used"), F.col("requested"))
    b = selectors.band(F.col("share"), [(0.8, "ok"), (1.0, "high")], "over")
    return j.withColumn("share", share).select("cluster", "namespace", ts(), "used", "requested",
                                               "share", b.alias("band"))


def node_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per-node CPU utilisation, load per CPU, memory utilisation and network receive rate.

    When an instance has several series of the load or memory metrics, the
    series sampled last (then the greater value) gives the instance's value.
    """
    s = Samples(spark, root, None, where=F.col("metric").startswith("node_"))
    # One pass over all series gives both their values at t and their rates.
    st = series.window_stats(s.prepared, s.grid, LOOKBACK)
    metric, rated = F.col("metric"), series.growth(LOOKBACK) / F.lit(float(LOOKBACK))
    idle = (metric == "node_cpu_seconds_total") & (F.col("mode") == "idle")
    received = (metric == "node_network_receive_bytes_total") & (F.col("device").isNull() | (F.col("device") != "lo"))

    def newest(name: str) -> Column:
        """With several series of a metric on one instance, the value of the one sampled last."""
        return F.max(F.when(metric == name, F.struct("last_ts", "last_v")))["last_v"]

    g = st.groupBy("instance", "t").agg(
        F.nullif(F.count_if(idle), F.lit(0)).alias("cpus"), F.sum(F.when(idle, rated)).alias("idle"),
        newest("node_load1").alias("load"), newest("node_memory_MemAvailable_bytes").alias("avail"),
        newest("node_memory_MemTotal_bytes").alias("total"), F.sum(F.when(received, rated)).alias("receive"))
    cpus = F.col("cpus").cast("double")
    return g.select(
        "instance", ts(), "cpus", (F.lit(1.0) - ieee_divide(F.col("idle"), cpus)).alias("cpu_utilisation"),
        ieee_divide(F.col("load"), cpus).alias("load_per_cpu"),
        (F.lit(1.0) - ieee_divide(F.col("avail"), F.col("total"))).alias("memory_utilisation"), "receive")


def filling_up(spark: SparkSession, root: str) -> DataFrame:
    """Filesystems low on space whose six-hour trend predicts exhaustion soon."""
    s = Samples(spark, root, ["node_filesystem_avail_bytes", "node_filesystem_size_bytes"])
    avail = s.at("node_filesystem_avail_bytes")
    size = s.at("node_filesystem_size_bytes")
    pct = matching.combine(avail, size, LABELS, "/", result="ratio").withColumn(
        "pct", F.col("ratio") * 100.0)
    fit = series.regression(s.of("node_filesystem_avail_bytes"), s.grid, 21600).select(
        *LABELS, "t", "slope", "intercept")
    cond = [pct[c].eqNullSafe(fit[c]) for c in LABELS] + [pct["t"] == fit["t"]]
    j = pct.join(fit, cond).select(*[pct[c] for c in LABELS], pct["t"], "pct", "slope",
                                   "intercept")

    def below_zero(h: float) -> Column:
        f = F.col("intercept") + F.col("slope") * F.lit(h)
        return (f < 0) & ~F.isnan(f)

    p = F.col("pct")
    ok = ~F.isnan(p)
    warn = j.filter(ok & (p < 15) & below_zero(86400.0)).withColumn("severity", F.lit("warning"))
    crit = j.filter(ok & (p < 10) & below_zero(14400.0)).withColumn("severity", F.lit("critical"))
    return warn.unionByName(crit).select("instance", "mountpoint", "device", ts(), "severity",
                                         "pct")


def target_health(spark: SparkSession, root: str) -> DataFrame:
    """Share of scrape targets down per job and service, and targets that flap."""
    s = Samples(spark, root, ["up"])
    up = s.at("up")
    ch = s.stats("up", 900).select(*SERIES, "t", "changes")
    j = up.join(ch, _same_series_and_time(up, ch), "left").select(up["*"], ch["changes"])
    g = j.groupBy("job", "namespace", "service", "t").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count(F.when(F.col("value") == 0, 1)).alias("down"),
        F.count(F.when(F.col("changes") > 2, 1)).alias("flapping"))
    pct = F.lit(100.0) * F.col("down") / F.col("targets")
    return g.select("job", "namespace", "service", ts(), "targets", "down",
                    pct.alias("down_pct"), (pct > 10).alias("target_down"), "flapping")


def _same_series_and_time(a: DataFrame, b: DataFrame) -> Column:
    conds = [a[c].eqNullSafe(b[c]) for c in SERIES] + [a["t"] == b["t"]]
    return reduce(lambda x, y: x & y, conds)


def stuck_rollouts(spark: SparkSession, root: str) -> DataFrame:
    """Deployments short of their desired replicas with no change for ten minutes."""
    s = Samples(spark, root, ["kube_deployment_spec_replicas",
                              "kube_deployment_status_replicas_available"])
    spec = s.at("kube_deployment_spec_replicas")
    avail = s.at("kube_deployment_status_replicas_available")
    ch = s.stats("kube_deployment_status_replicas_available", 600)
    a = avail.join(ch, _same_series_and_time(avail, ch)).filter(ch["changes"] == 0).select(
        *[avail[c] for c in LABELS], avail["t"], avail["value"].alias("available"))
    cond = [spec[c].eqNullSafe(a[c]) for c in LABELS] + [spec["t"] == a["t"]]
    j = spec.join(a, cond).select(*[spec[c] for c in LABELS], spec["t"],
                                  spec["value"].alias("spec"), "available")
    return j.filter((F.col("spec") > F.col("available")) & ~F.isnan("spec")
                    & ~F.isnan("available")).select(
        "instance", "namespace", "deployment", ts(), "spec", "available")


def version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Clusters whose API servers run more than one version at the same time."""
    s = Samples(spark, root, ["kubernetes_build_info"], where=F.col("job") == "apiserver")
    g = s.at("kubernetes_build_info").groupBy("cluster", "t").agg(
        F.count_distinct("version").alias("versions"))
    return g.select("cluster", ts(), F.col("versions").cast("long"),
                    (F.col("versions") > 1).alias("drift"))


def peer_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Nodes whose load is more than 30% away from their cluster's mean at the same time."""
    s = Samples(spark, root, ["node_load1"])
    v = s.at("node_load1").alias("v")
    mean = v.groupBy("cluster", "t").agg(F.avg("value").alias("group_mean")).alias("m")
    j = v.join(mean, F.col("v.cluster").eqNullSafe(F.col("m.cluster"))
               & (F.col("v.t") == F.col("m.t"))).select(
        F.col("v.instance").alias("instance"), F.col("v.t").alias("t"),
        F.col("v.value").alias("value"), F.col("m.group_mean").alias("group_mean"))
    diff = F.abs(F.col("value") - F.col("group_mean"))
    out = (diff > F.lit(0.3) * F.col("group_mean")) & ~F.isnan("value") & ~F.isnan("group_mean")
    return j.select("instance", ts(), "value", "group_mean", out.alias("outlier"))


def clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Nodes whose clock offset exceeds 50 ms and is not moving back toward zero."""
    s = Samples(spark, root, ["node_timex_offset_seconds"])
    off = s.at("node_timex_offset_seconds")
    fit = series.regression(s.of("node_timex_offset_seconds"), s.grid, 300)
    j = off.join(fit, _same_series_and_time(off, fit)).select(off["instance"], off["t"],
                                                          off["value"].alias("offset"),
                                                          fit["slope"])
    o, sl = F.col("offset"), F.col("slope")
    ok = ~F.isnan(o) & ~F.isnan(sl)
    cond = ok & (((o > 0.05) & (sl >= 0)) | ((o < -0.05) & (sl <= 0)))
    return j.filter(cond).select("instance", ts(), "offset", "slope")


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Newest ingested minus newest sent timestamp per remote-write queue."""
    hi_m = "prometheus_remote_storage_highest_timestamp_in_seconds"
    sent_m = "prometheus_remote_storage_queue_highest_sent_timestamp_seconds"
    s = Samples(spark, root, [hi_m, sent_m])
    m = series.over_time(s.of([hi_m, sent_m]), s.grid, 300).withColumn("value", F.col("max_value"))
    hi = m.filter(F.col("metric") == hi_m).select("instance", "service", "t",
                                                  F.col("value").alias("hi"))
    se = m.filter(F.col("metric") == sent_m).select("instance", "service", "t",
                                                    F.col("value").alias("sent"))
    cond = [hi["instance"].eqNullSafe(se["instance"]), hi["service"].eqNullSafe(se["service"]),
            hi["t"] == se["t"]]
    j = hi.join(se, cond).select(hi["instance"], hi["service"], hi["t"],
                                 (F.col("hi") - F.col("sent")).alias("lag_seconds"))
    lag = F.col("lag_seconds")
    return j.select("instance", "service", ts(), "lag_seconds",
                    ((lag > 120) & ~F.isnan(lag)).alias("behind"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents open more than once in the office service, and their share per namespace."""
    s = Samples(spark, root, ["office_document_open_info"])
    per_key = s.at("office_document_open_info").groupBy("namespace", "resource", "t").agg(
        F.count(F.lit(1)).alias("holders"))
    g = per_key.groupBy("namespace", "t").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("holders") > 1, 1)).alias("duplicated"))
    return g.select("namespace", ts(), "documents", "duplicated",
                    (F.col("duplicated") / F.col("documents")).alias("share"))


def cache_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Cache hit percentage per broker from hit and miss counter rates."""
    s = Samples(spark, root, ["broker_cache_hits_total", "broker_cache_misses_total"])
    r = s.rate(["broker_cache_hits_total", "broker_cache_misses_total"])
    m = F.col("metric")
    g = r.groupBy("instance", "t").agg(
        F.sum(F.when(m == "broker_cache_hits_total", F.col("value"))).alias("hits"),
        F.sum(F.when(m == "broker_cache_misses_total", F.col("value"))).alias("misses"),
        F.count(F.when(m == "broker_cache_hits_total", 1)).alias("nh"),
        F.count(F.when(m == "broker_cache_misses_total", 1)).alias("nm"))
    g = g.filter((F.col("nh") > 0) & (F.col("nm") > 0))
    pct = F.lit(100.0) * ieee_divide(F.col("hits"), F.col("hits") + F.col("misses"))
    return g.select("instance", ts(), "hits", "misses", pct.alias("hit_pct"))


def recorded_series(spark: SparkSession, root: str) -> DataFrame:
    """Two recording rules evaluated into one long table of new named series.

    The result is stored partitioned by metric and day and read back.
    """
    s = Samples(spark, root, ["container_cpu_usage_seconds_total",
                              "container_memory_working_set_bytes"])
    cpu = s.rate("container_cpu_usage_seconds_total").groupBy("cluster", "namespace", "t").agg(
        F.sum("value").alias("value")).withColumn(
        "metric", F.lit("namespace:container_cpu_usage_seconds_total:sum_rate"))
    mem = s.at("container_memory_working_set_bytes").groupBy("cluster", "namespace", "t").agg(
        F.sum("value").alias("value")).withColumn(
        "metric", F.lit("namespace:container_memory_working_set_bytes:sum"))
    out = cpu.unionByName(mem).select("metric", "cluster", "namespace", ts(), "value")
    from opsmill.plans.storage import written

    stored = written(spark, out.withColumn("day", F.to_date("t")), "recorded_series",
                     ["metric", "day"])
    return stored.drop("day")


# Availability objective of the API server over thirty days.
AVAILABILITY_OBJECTIVE = 0.99
HOURS_IN_30_DAYS = 24 * 30


REQUEST_METRICS = ["apiserver_request_duration_seconds_count", "apiserver_request_duration_seconds_bucket",
                   "apiserver_request_total"]


def verb_class() -> Column:
    """'read', 'write' or null by a request's verb."""
    return (F.when(F.col("verb").isin(READ_VERBS), "read").when(F.col("verb").isin(WRITE_VERBS), "write"))


def request_sums(v: Column) -> list[Column]:
    """Of the growth ``v`` of request counters with ``verb_class``: all requests, timed ones, fast ones and server errors."""
    m, le, scope = F.col("metric"), F.col("le"), F.col("scope")
    is_read = F.col("verb_class") == "read"
    fast = (m == "apiserver_request_duration_seconds_bucket") & (
        ((le == "1") & (~is_read | scope.isNull() | scope.isin("resource", "")))
        | (is_read & (le == "5") & (scope == "namespace"))
        | (is_read & (le == "30") & (scope == "cluster")))
    errors = (m == "apiserver_request_total") & F.col("code").rlike("^5..$")
    return [F.sum(F.when(m == "apiserver_request_total", v)).alias("total"),
            F.sum(F.when(m == "apiserver_request_duration_seconds_count", v)).alias("timed"),
            F.sum(F.when(fast, v)).alias("fast"), F.sum(F.when(errors, v)).alias("errors")]


def availability(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day API availability for reads, writes and all requests, with the budget left.

    Hourly increases of the request counters are summed per cluster and kind
    at every grid time; their mean over the range times 24 x 30 estimates the
    thirty-day totals.  Bad requests are slow ones (count minus the buckets
    within the latency target of their scope) plus server errors.
    availability = 1 - bad / total; budget_left = 1 - (1 - availability) /
    (1 - objective).  One row per cluster and verb class ('read', 'write',
    'all') at the last grid time.
    """
    s = Samples(spark, root, REQUEST_METRICS, where=verb_class().isNotNull())
    inc = series.increase(s.stats(REQUEST_METRICS, 3600), 3600).withColumn("verb_class", verb_class())
    hourly = inc.groupBy("cluster", "verb_class", "t").agg(*request_sums(F.col("increase")))
    both = hourly.unionByName(
        hourly.groupBy("cluster", "t").agg(F.sum("total").alias("total"),
                                           F.sum("timed").alias("timed"),
                                           F.sum("fast").alias("fast"),
                                           F.sum("errors").alias("errors"))
        .withColumn("verb_class", F.lit("all")))
    month = both.groupBy("cluster", "verb_class").agg(
        (F.avg("total") * HOURS_IN_30_DAYS).alias("total_requests"),
        (F.avg(F.coalesce(F.col("timed") - F.coalesce(F.col("fast"), F.lit(0.0)), F.lit(0.0))
               + F.coalesce(F.col("errors"), F.lit(0.0))) * HOURS_IN_30_DAYS).alias("bad_requests"))
    avail = F.lit(1.0) - ieee_divide(F.col("bad_requests"), F.col("total_requests"))
    return month.select(
        "cluster", "verb_class", F.timestamp_micros(F.lit(s.grid.last)).alias("t"),
        "total_requests", "bad_requests", avail.alias("availability"),
        (F.lit(1.0) - (F.lit(1.0) - avail) / F.lit(1.0 - AVAILABILITY_OBJECTIVE)).alias("budget_left"))
