"""Alert jobs: threshold rules over the sample table into an alert timeline and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.operators import alerts, series
from opsmill.plans.metric_queries import Samples
from opsmill.session import ship_package
from opsmill.sources.tables import read_table


def alert_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows in microsecond time (internal form shared by the alert jobs)."""
    ship_package(spark)
    rules = read_table(spark, root, "alert_rules")
    s = Samples(spark, root, metric_table=rules)
    values = series.values_at(s.prepared, s.grid, 300)
    return alerts.threshold_alerts(values, rules, s.grid.step)


def _out(df: DataFrame) -> DataFrame:
    return df.withColumns({"t": F.timestamp_micros("t"),
                           "active_at": F.timestamp_micros("active_at")})


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert timeline of the rule table: pending and firing states, inhibition, messages.

    The timeline is stored as a series table partitioned by alert name and day
    and read back.
    """
    from opsmill.plans.storage import written

    out = _out(alert_timeline(spark, root))
    stored = written(spark, out.withColumn("day", F.to_date("t")), "alert_timeline",
                     ["alertname", "day"])
    return stored.drop("day")


def alert_annotations(spark: SparkSession, root: str) -> DataFrame:
    """The rendered message of every alert row."""
    return _out(alert_timeline(spark, root)).select("rule_id", "labels", "t", "summary")


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications per receiver and namespace: first, changed and repeated notices."""
    n = alerts.notifications(alert_timeline(spark, root))
    return n.withColumn("sent_at", F.timestamp_micros("sent_at"))
