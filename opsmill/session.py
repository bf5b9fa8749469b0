"""Session helpers.

The library computes in UTC: index names, grid times and payroll months are
all defined on UTC wall-clock time, so every entry point pins the session
time zone.  Durable intermediate state (streaming checkpoints, keyed tables,
lineage cuts) lives under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "opsmill",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session configured the way the library expects.

    ``driver_memory`` matters in local mode, where every task runs inside the
    driver's JVM; it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.aggregatePushdown", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all derived days and grids are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` from the session, else the table warehouse
    folder; a job never falls back to a machine-local temporary folder, because
    executors can be lost at any time and their local disks with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The table warehouse is the session's other shared location for written tables.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{root.rstrip('/')}/_opsmill_state" if root else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job")
    path = root.rstrip("/")
    for p in parts:
        path = f"{path}/{p}"
    return f"{path}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by Arrow-batched UDFs).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which copies it to every executor; workers that already see
    it on their path are unaffected.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # Streams also start Python beside the Spark driver, which sees no added files but this path.
    paths = [os.path.dirname(pkg_dir), sc.environment.get("PYTHONPATH")]
    sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    fd, zpath = tempfile.mkstemp(prefix="opsmill-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w") as z:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
