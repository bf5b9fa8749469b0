"""Recording rules that read each other's results."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.operators import rules, series
from opsmill.plans.metric_queries import LOOKBACK, Samples
from opsmill.plans.storage import write_table, written
from opsmill.session import shared_dir
from opsmill.sources.tables import LABELS


def record(spark: SparkSession, root: str, table: DataFrame, samples: str = "metric_samples"
           ) -> tuple[DataFrame, DataFrame]:
    """Evaluate a table of recording rules (:data:`opsmill.operators.rules.RULES`) over a table of samples.

    Returns the recorded series and the rules that could not run, with the
    reason.  Rules run in stages, whatever order they are listed in.  Each stage is stored
    by metric and day before the next reads it, and the samples that
    several rules read are turned into values and rates once.
    """
    stages, left_out = rules.run_order(table.collect())  # a configuration table
    if left_out:
        logging.getLogger(__name__).warning("rules that record nothing: %s", left_out)
    reads = [t for stage in stages for rule in stage for t in rules.terms(rule)]
    recorded = {rule.record for stage in stages for rule in stage}
    raw = sorted({t.reads for t in reads} - recorded)
    windows = sorted({t.rate_seconds for t in reads if t.rate_seconds} | {LOOKBACK})
    source = Samples(spark, root, raw, table=samples)
    stats = source.stats(raw, windows)
    # The last sample of the lookback is the value at t; rates need two samples.
    rate = series.rate(stats).withColumnRenamed("rate", "value").withColumn("rated", F.lit(True))
    value = stats.where(F.col("window_seconds") == LOOKBACK).withColumn("value", F.col("last_v")).withColumn("rated", F.lit(False))
    columns = ["metric", "window_seconds", "rated", *rules.SERIES_FRAME]
    inputs = written(spark, value.select(*columns).union(rate.select(*columns)), "rule_inputs",
                     ["metric", "rated", "window_seconds"])
    target = shared_dir(spark, "recorded_rules")
    schema = f"metric string, t long, {' string, '.join(LABELS)} string, value double, day date"

    def series_of(term) -> DataFrame:
        if term.reads in recorded:
            return spark.read.schema(schema).parquet(target).where(F.col("metric") == term.reads).select(*rules.SERIES_FRAME)
        return inputs.where((F.col("metric") == term.reads) & (F.col("rated") == bool(term.rate_seconds))
                            & (F.col("window_seconds") == (term.rate_seconds or LOOKBACK))).select(*rules.SERIES_FRAME)

    for stage in stages:
        results = reduce(DataFrame.union, [rules.evaluate_rule(rule, series_of) for rule in stage])
        write_table(results.withColumn("day", F.to_date(F.timestamp_micros("t"))), target, ["metric", "day"])
    stored = spark.read.schema(schema).parquet(target) if stages else spark.createDataFrame([], schema)
    return stored.drop("day").withColumn("t", F.timestamp_micros("t")), spark.createDataFrame(
        list(left_out.items()), "record string, reason string")


def _by(fn: str, *labels: str) -> tuple:
    return fn, list(labels), None


#: Processor time that does work, as rates over five minutes.
BUSY = ("node_cpu_seconds_total", "mode", "idle|iowait|steal", 300)
#: Utilisation of nodes and clusters, and rules that read each other in a circle.
NODE_RULES = [
    ("cluster:node_cpu:ratio", ("cluster:node_cpu:sum_rate5m", None, None, None, []),
     ("node_cpu_seconds_total", None, None, None, [_by("count", "instance", "cpu"), _by("count")])),
    ("loop:c", ("loop:a", None, None, None, []), None),
    ("cluster:node_cpu:ratio_rate5m",
     ("node:node_cpu_utilization:ratio_rate5m", None, None, None, [_by("avg", "cluster")]), None),
    ("loop:a", ("loop:b", None, None, None, []), None),
    ("cluster:node_cpu:sum_rate5m", (*BUSY, [_by("sum")]), None),
    ("node:node_cpu_utilization:ratio_rate5m", (*BUSY, [("sum", None, ["mode"]), _by("avg", "cluster", "node")]), None),
    ("loop:b", ("loop:a", None, None, None, []), None),
]


def chained_rules(spark: SparkSession, root: str) -> DataFrame:
    """Busy processor time per node and cluster, by rules that build on one another; circular ones record nothing."""
    recorded, _ = record(spark, root, spark.createDataFrame(NODE_RULES, rules.RULES))
    return recorded.select("metric", "cluster", "node", "t", "value")
