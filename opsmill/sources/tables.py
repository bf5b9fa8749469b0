"""Table layouts of the operations data and a reader for them.

Every table is Parquet, one folder or file per table under a root path.  The
schemas are explicit so that batch and streaming reads see the same columns
and types and no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from opsmill.session import use_utc

S, L, I, D, TS, B, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                          T.TimestampType(), T.BooleanType(), T.BinaryType())

# The nine clock and money columns a clerk types into a timesheet.
TIMESHEET_NUMBER_COLUMNS = [
    "check_in", "check_out", "break_time_check_in", "break_time_check_out",
    "ot_check_in", "ot_check_out", "salary_per_month", "salary_per_hour", "bonus",
]

# The sixteen columns a timesheet workbook must carry in its header row.
TIMESHEET_COLUMNS = [
    "id", "first_name", "middle_name", "last_name", "date", "company_id", "company_name",
    "check_in", "check_out", "break_time_check_in", "break_time_check_out",
    "ot_check_in", "ot_check_out", "salary_per_month", "salary_per_hour", "bonus",
]

# Label columns of a metric sample, in table order.
LABELS = [
    "cluster", "job", "instance", "namespace", "pod", "container", "node", "service", "verb",
    "code", "scope", "resource", "le", "mode", "cpu", "device", "mountpoint",
    "persistentvolumeclaim", "owner_kind", "owner_name", "replicaset", "deployment", "phase",
    "version",
]

# Label columns of the samples that describe clusters: workloads, quotas and replicated stores.
CLUSTER_LABELS = ["cluster", "job", "instance", "namespace", "service", "pod", "container", "resource", "type",
                  "owner_kind", "owner_name", "replicaset"]


# Label columns of the stored API request counters.
REQUEST_LABELS = ["cluster", "job", "instance", "verb", "scope", "resource", "code", "le"]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "timesheets": _struct(
        [("id", L), ("source_file", S), ("row_no", I), ("first_name", S), ("middle_name", S),
         ("last_name", S), ("date", S), ("company_id", L), ("company_name", S)]
        + [(c, S) for c in TIMESHEET_NUMBER_COLUMNS]),
    "workbook_objects": _struct(
        [("object_name", S), ("bucket", S), ("size_bytes", L), ("last_modified", TS),
         ("content_type", S), ("content", BIN)]),
    "log_lines": _struct(
        [("path", S), ("offset", L), ("read_at", TS), ("host", S), ("raw", S)]),
    "log_inputs": _struct(
        [("input_id", L), ("input_type", S), ("glob", S), ("tags", T.ArrayType(S))]),
    "pods": _struct(
        [("container_id", S), ("pod", S), ("namespace", S), ("node", S), ("container", S),
         ("pod_uid", S), ("image", S), ("label_keys", T.ArrayType(S)),
         ("label_values", T.ArrayType(S)), ("started_at", TS)]),
    "metric_samples": _struct([("metric", S)] + [(c, S) for c in LABELS]
                              + [("ts", TS), ("value", D)]),
    "cluster_samples": _struct([("metric", S)] + [(c, S) for c in CLUSTER_LABELS] + [("ts", TS), ("value", D)]),
    "request_history": _struct([("metric", S)] + [(c, S) for c in REQUEST_LABELS] + [("ts", TS), ("value", D)]),
    "csv_objects": _struct(
        [("object_name", S), ("bucket", S), ("size_bytes", L), ("last_modified", TS), ("content", BIN)]),
    "alert_rules": _struct(
        [("rule_id", L), ("alertname", S), ("metric", S), ("match_label", S),
         ("match_regex", S), ("op", S), ("threshold", D), ("hold_seconds", L),
         ("severity", S), ("summary", S)]),
    "probe_results": _struct(
        [("probe_id", L), ("target", S), ("probe_type", S), ("sent_at", TS),
         ("latency_ms", D), ("ok", B), ("error", S)]),
    "topic_messages": _struct(
        [("topic", S), ("partition", I), ("offset", L), ("key", BIN), ("value", BIN),
         ("publish_time", TS), ("schema_version", I)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the operations data with its explicit schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


#: Size of the files that one micro-batch of a stream takes in.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of arriving files, with its explicit schema.

    A micro-batch takes files up to ``BATCH_BYTES``, or ``max_files_per_trigger``
    files if given.  Each batch opens and commits all of a job's state, so many small
    files are better taken together.  A table stored as a single file is streamed
    from its parent folder with a file-name filter.
    """
    import os

    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
