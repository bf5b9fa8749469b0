"""Availability over a real month, from sums that are kept for each day."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmill.functions.numbers import ieee_divide
from opsmill.operators import series
from opsmill.plans.metric_queries import AVAILABILITY_OBJECTIVE, REQUEST_METRICS, request_sums, verb_class
from opsmill.session import shared_dir
from opsmill.sources.tables import read_table

DAYS = 30


def store_days(samples: DataFrame, target: str) -> None:
    """Sum up each counter's growth by day (UTC) and append the sums, one folder for each day.

    A day that is stored again, because late samples came, replaces its earlier sums.
    """
    counters = samples.where(F.col("metric").isin(REQUEST_METRICS))
    sums = series.window_growth(counters, 86_400).withColumnsRenamed({"window_start": "day"})
    (sums.withColumns({"day": F.to_date("day"), "stored": F.lit(time.time_ns())})
     .write.mode("append").partitionBy("day").parquet(target))


def stored_days(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest sums of every day, or None if there are none yet."""
    try:
        sums = spark.read.parquet(target)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return sums.join(F.broadcast(sums.groupBy("day").agg(F.max("stored").alias("stored"))), ["day", "stored"]).drop("stored")


def month_availability(sums: DataFrame, until: dt.date, days: int = DAYS) -> DataFrame:
    """Availability of reads, writes and all requests in the ``days`` up to ``until``, and the error budget left.

    A counter's growth is the sum of its days and of the steps from one day's
    last sample to the first of the next day that has any, so restarts and gaps at midnight count
    as they do within a day.  Bad requests are slow ones and server errors.
    """
    first = until - dt.timedelta(days=days - 1)
    own = sums.where(F.col("day").between(F.lit(first), F.lit(until)))
    keys = series.series_columns(own)
    before = F.lag("last_value").over(Window.partitionBy(*keys).orderBy("day"))
    seam = F.coalesce(series.counted_up(before, F.col("first_value")), F.lit(0.0))
    grown = own.withColumn("grown", F.col("growth") + F.when(before.isNotNull(), seam).otherwise(0.0))
    classes = grown.withColumn("verb_class", verb_class()).where("verb_class is not null").groupBy(
        "cluster", "verb_class").agg(*request_sums(F.col("grown")))
    totals = ["total", "timed", "fast", "errors"]
    both = classes.unionByName(classes.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in totals)).withColumn(
        "verb_class", F.lit("all"))).na.fill(0.0, totals)
    bad = F.col("timed") - F.col("fast") + F.col("errors")
    share = ieee_divide(bad, F.col("total"))
    return both.select("cluster", "verb_class", F.lit(first).alias("from_day"), F.lit(until).alias("to_day"),
                       F.col("total").alias("total_requests"), bad.alias("bad_requests"), (1 - share).alias("availability"),
                       (1 - share / F.lit(1 - AVAILABILITY_OBJECTIVE)).alias("budget_left"))


def availability_month(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Availability in the last thirty days of the request history; with the same ``base`` only new days are read."""
    target = f"{base or shared_dir(spark, 'availability_month')}/days"
    samples, known = read_table(spark, root, "request_history"), stored_days(spark, target)
    if known is not None:
        next_day = known.agg(F.max("day")).first()[0] + dt.timedelta(days=1)
        samples = samples.where(F.col("ts") >= F.lit(dt.datetime.combine(next_day, dt.time(), dt.timezone.utc)))
    store_days(samples, target)
    sums = stored_days(spark, target)
    return month_availability(sums, sums.agg(F.max("day")).first()[0] or dt.date.min + dt.timedelta(days=DAYS))
