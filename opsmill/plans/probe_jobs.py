"""Heartbeat probe jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmill.operators import probes
from opsmill.sources.tables import read_table


def probe_failures(spark: SparkSession, root: str) -> DataFrame:
    """Probes over the 60 ms budget, failure runs, six-minute failure counts and alerts."""
    return probes.probe_failures(read_table(spark, root, "probe_results"))
