"""Incidents: runs of an alert that fired, matched with the logs of their namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmill.operators.series import US
from opsmill.session import shared_dir

#: Level words, in lower case, that count as errors.
ERROR_LEVELS = ["err", "error", "crit", "critical", "fatal", "severe", "alert", "emerg", "emergency"]
#: Alerts are evaluated every minute, so incidents begin and end at whole minutes.
MINUTE, HOUR = 60 * US, 3600 * US
KEYS = ["rule_id", "labels", "active_at"]
SPAN = ["namespace", "active_at", "ended_at"]


def of_alerts(timeline: DataFrame) -> DataFrame:
    """One row for each run of an alert with a namespace that fired at least once; times in microseconds."""
    runs = timeline.where("namespace is not null").groupBy(*KEYS).agg(
        *(F.first(c).alias(c) for c in ("alertname", "severity", "namespace")),
        (F.max("t") + MINUTE).alias("ended_at"), F.bool_or(F.col("state") == "firing").alias("fired"))
    return runs.where("fired").drop("fired")


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once and stored under the shared folder."""
    target = shared_dir(rows.sparkSession, "incident_logs", name)
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def worst_pods(spans: DataFrame, errors: DataFrame) -> DataFrame:
    """For each namespace and time, the ``worst_pod``: the one with most ``errors``, at a tie the first in byte order.

    ``errors`` has the errors of each pod and minute.  A time is covered by blocks of up to an eighth of its length, and
    times with the same blocks are looked at together.  A pod whose errors in all blocks are fewer than another's in
    the inner ones cannot be the worst, so the minutes at both ends are counted for the few others only.
    """
    length = (F.col("ended_at") - F.col("active_at")) / MINUTE
    cover = ["namespace", "unit", "first", "last"]
    placed = spans.withColumn("unit", F.pow(F.lit(2), F.floor(F.log2(F.greatest(length / 8, F.lit(1))))).cast("long")).withColumns({
        "first": F.floor(F.col("active_at") / (F.col("unit") * MINUTE)),
        "last": F.floor((F.col("ended_at") - 1) / (F.col("unit") * MINUTE))})
    minutes = errors.join(F.broadcast(placed.select("unit").distinct())).withColumn("block", F.floor(F.col("minute") / F.col("unit")))
    blocks = minutes.groupBy("namespace", "unit", "block", "pod").agg(F.sum("errors").alias("errors"))
    within = (F.col("unit") == 1) | (F.col("block") > F.col("first")) & (F.col("block") < F.col("last"))
    pods = placed.select(*cover).distinct().withColumn("block", F.explode(F.sequence("first", "last"))).join(
        blocks, ["namespace", "unit", "block"]).groupBy(*cover, "pod").agg(
        F.sum("errors").alias("most"), F.sum(F.when(within, F.col("errors")).otherwise(0)).alias("least"))
    possible = pods.withColumn("bound", F.max("least").over(Window.partitionBy(*cover))).where("most >= bound")
    ends = F.explode_outer(F.when(F.col("unit") > 1, F.array("first", "last"))).alias("block")
    at = F.col("minute") * MINUTE
    counted = placed.join(possible, cover).select(*SPAN, "unit", "pod", "least", ends).join(
        minutes, ["namespace", "unit", "pod", "block"], "left").groupBy(*SPAN, "pod").agg(
        (F.max("least") + F.coalesce(F.sum(F.when((at >= F.col("active_at")) & (at < F.col("ended_at")), F.col("errors"))),
                                     F.lit(0))).alias("errors"))
    return counted.where("errors > 0").groupBy(*SPAN).agg(
        F.min_by("pod", F.struct(-F.col("errors"), F.col("pod"))).alias("worst_pod"))


def with_logs(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Incidents with the number of documents and errors of their namespace, the first error and the pod with most.

    Incidents of one namespace and time share their result.  Documents are summed up by namespace and minute first, so
    however many incidents overlap, no document is joined with them.  Pods are compared by :func:`worst_pods`.
    """
    error = F.coalesce(F.lower("log_level").isin(ERROR_LEVELS), F.lit(False))
    at = F.unix_micros("ts")
    by_pod = documents.where("namespace is not null").groupBy(
        "namespace", "pod", F.floor(at / MINUTE).alias("minute")).agg(
        F.count("*").alias("documents"), F.count_if(error).alias("errors"), F.min(F.when(error, F.col("ts"))).alias("first_error"))
    # Both are read more than once below, and are far smaller than what they come from.
    by_pod, found = _kept(by_pod, "minutes"), _kept(found, "incidents")
    sums = [F.sum("documents").alias("documents"), F.sum("errors").alias("errors"), F.min("first_error").alias("first_error")]
    hourly = by_pod.groupBy("namespace", "minute").agg(*sums).withColumn("hour", F.floor(F.col("minute") / 60))
    spans = found.select(*SPAN).distinct()
    hours = F.sequence(F.floor(F.col("active_at") / HOUR), F.floor((F.col("ended_at") - 1) / HOUR))
    inside = (F.col("minute") * MINUTE >= F.col("active_at")) & (F.col("minute") * MINUTE < F.col("ended_at"))
    summed = spans.withColumn("hour", F.explode(hours)).join(hourly, ["namespace", "hour"]).where(inside).groupBy(*SPAN).agg(*sums)
    worst = worst_pods(spans, by_pod.where("errors > 0 and pod is not null").select("namespace", "pod", "minute", "errors"))
    return found.join(summed, SPAN, "left").join(worst, SPAN, "left").na.fill(0, ["documents", "errors"]).select(
        "rule_id", "labels", F.timestamp_micros("active_at").alias("active_at"), "alertname", "severity", "namespace",
        F.timestamp_micros("ended_at").alias("ended_at"), "documents", "errors", "first_error", "worst_pod")
