"""Topic jobs: upload notices as a queryable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmill.sources import topics
from opsmill.sources.tables import read_table


def topic_table(spark: SparkSession, root: str) -> DataFrame:
    """Upload notices in the newest record schema, registered as the view ``upload_notices``."""
    return topics.messages_as_table(read_table(spark, root, "topic_messages"), "upload_notices")


def topic_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Upload notices kept out of the table: tombstones and values that are not JSON objects."""
    return topics.quarantine(read_table(spark, root, "topic_messages"))


def record_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """Which record versions of each topic can read which others, to check before producers or readers are upgraded."""
    return topics.compatibility(topics.record_schemas(read_table(spark, root, "topic_messages")))
