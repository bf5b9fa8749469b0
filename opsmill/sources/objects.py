"""Object-store inputs: list objects from any Hadoop path, and choose the ones a run processes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The object a run processes when no name is given.
DEFAULT_OBJECT = "input.xlsx"
# Placeholder text left when a deployment did not expand the name variable.
UNEXPANDED_PLACEHOLDER = "${EXCEL_FILE_URL}"


def read_objects(spark: SparkSession, root: str, pattern: str = "*", recursive: bool = True
                 ) -> DataFrame:
    """Objects under ``root`` (any Hadoop URI) in the layout of the workbook object table.

    Uses the ``binaryFile`` source, so listing and reading run on the cluster;
    ``object_name`` is the path relative to ``root`` and ``bucket`` is ``root``.
    """
    import re

    df = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", str(recursive).lower()).load(root))
    # Paths come back as URIs (file:/..., s3a://bucket/...); strip everything up to root.
    tail = root.split("://", 1)[-1].rstrip("/")
    if tail.startswith("file:"):
        tail = tail[len("file:"):]
    prefix = "^.*?" + re.escape(tail) + "/"
    return df.select(
        F.regexp_replace(F.col("path"), prefix, "").alias("object_name"),
        F.lit(root).alias("bucket"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.lit(None).cast("string").alias("content_type"),
        F.col("content"),
    )


def effective_name(name: str | None) -> str:
    """An unset, empty or unexpanded name means the default object."""
    if name is None or name == "" or name == UNEXPANDED_PLACEHOLDER:
        return DEFAULT_OBJECT
    return name


def name_pattern(name: str) -> str:
    """Anchored regex for an object name where '*' is any run of characters except '/'."""
    import re
    return "^" + "[^/]*".join(re.escape(p) for p in name.split("*")) + "$"


def select_objects(objects: DataFrame, name: str | None = None, check: bool = True) -> DataFrame:
    """Objects whose name matches ``name`` exactly (case matters) or as a '*' pattern.

    A name that matches nothing fails the run: with ``check`` the emptiness is
    tested at once (a one-row probe, not a count).
    """
    eff = effective_name(name)
    cond = (F.col("object_name").rlike(name_pattern(eff)) if "*" in eff
            else F.col("object_name") == eff)
    chosen = objects.filter(cond).select("object_name", "bucket", "size_bytes", "content")
    if check and chosen.select("object_name").isEmpty():
        raise FileNotFoundError(f"no object matches {eff!r}")
    return chosen
