"""Sinks: a keyed table where a repeated key overwrites, and message publishing.

No database or broker client is needed: the keyed table is an append-only
Parquet folder read back as "latest version per key", which is safe to replay
after a lost task or a rerun; messages go to a Kafka-compatible sink when the
connector is present, else to a file folder with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
APPLIED = "_applied"


def write_keyed(df: DataFrame, target: str, version: Column, applied: Column | None = None
                ) -> None:
    """Append rows to a keyed table folder, each tagged with its version.

    ``version`` orders writes: for each key the row with the greatest version
    wins; equal versions (the same run applied again) go to the latest
    application.  Appending the same run twice therefore leaves the content
    unchanged, which makes the write safe to replay.
    """
    stamp = applied if applied is not None else F.current_timestamp()
    (df.withColumn(VERSION, version).withColumn(APPLIED, stamp)
     .write.mode("append").parquet(target))


def read_keyed(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """Final content of a keyed table: one row per key (null key parts equal), latest version."""
    raw = spark.read.parquet(target)
    columns = [c for c in raw.columns if c not in (VERSION, APPLIED)]
    # An aggregate, so the versions of a key that every run writes are combined where they are read.
    newest = raw.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
        F.max_by(F.struct(*columns), F.struct(VERSION, APPLIED)).alias("_row"))
    return newest.select("_row.*")


def published_messages(spark: SparkSession, target: str) -> DataFrame:
    """The messages in a file folder that ``publish_messages`` wrote, as text."""
    sent = spark.read.parquet(target)
    return sent.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Publish ``topic``, ``key`` and ``value`` as UTF-8 bytes.

    ``fmt='kafka'`` writes to a broker through Spark's Kafka sink (options
    carry the servers); any other format appends to a file folder.
    """
    out = messages.select(
        "topic", F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)
