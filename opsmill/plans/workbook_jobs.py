"""Workbook jobs: decode uploaded timesheet workbooks, pay people, announce each file.

The flagship payroll job runs

  objects -> decode on executors -> timesheet rows -> monthly payroll
          -> upsert into the keyed payroll table -> one completion message per object.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsmill.operators import payroll
from opsmill.session import ship_package, shared_dir
from opsmill.sources import objects as objects_src
from opsmill.sources import csv_exports, sinks, workbooks
from opsmill.sources.tables import TIMESHEET_COLUMNS, read_table

NAME_COLUMNS = {"first_name", "middle_name", "last_name"}
RESULT_TOPIC = "excel_result"
RESULT_KEY = "result"

_ROW_SCHEMA = T.StructType(
    [T.StructField("object_name", T.StringType()), T.StructField("status", T.StringType()),
     T.StructField("reason", T.StringType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in TIMESHEET_COLUMNS])


def decode_timesheets(objects: DataFrame) -> DataFrame:
    """Decode objects into status rows (row_no null) and timesheet rows (text cells).

    An object is accepted when it decodes and its header (row 1) holds all
    sixteen timesheet columns, compared case-insensitively; otherwise it gets a
    'failed' status with the reason and contributes no rows.  Blank name cells
    become '' and other blank cells null.
    """
    cols = [f.name for f in _ROW_SCHEMA.fields]
    ship_package(objects.sparkSession)

    def frame_of(out):
        frame = pd.DataFrame({c: pd.Series([rec.get(c) for rec in out], dtype=object)
                              for c in cols})
        frame["row_no"] = pd.array([rec.get("row_no") for rec in out], dtype="Int32")
        return frame

    def run(batches):
        out = []
        for pdf in batches:
            for name, content in zip(pdf["object_name"], pdf["content"]):
                if len(out) >= workbooks.OUTPUT_CHUNK:
                    yield frame_of(out)
                    out = []
                try:
                    rows, missing = workbooks.decode_sheet_rows(
                        name, content, TIMESHEET_COLUMNS, NAME_COLUMNS)
                except workbooks.WorkbookError as e:
                    out.append({"object_name": name, "status": "failed", "reason": str(e)})
                    continue
                if missing:
                    out.append({"object_name": name, "status": "failed",
                                "reason": "header lacks " + ", ".join(missing)})
                    continue
                out.append({"object_name": name, "status": "success"})
                for rec in rows:
                    rec["object_name"] = name
                    out.append(rec)
        if out:
            yield frame_of(out)

    return objects.select("object_name", "content").mapInPandas(run, _ROW_SCHEMA)


def _whole(col: str):
    d = F.col(col).try_cast("double")
    return F.when(d == F.floor(d), d.cast("long"))


def timesheet_rows(decoded: DataFrame) -> DataFrame:
    """Timesheet rows in the layout of the timesheet table (source_file = object name)."""
    rows = decoded.filter(F.col("row_no").isNotNull())
    out = {c: F.col(c) for c in TIMESHEET_COLUMNS}
    out["id"] = _whole("id")
    out["company_id"] = _whole("company_id")
    return rows.select(_whole("id").alias("id"), F.col("object_name").alias("source_file"),
                       "row_no", *[out[c].alias(c) for c in TIMESHEET_COLUMNS if c != "id"])


def object_status(decoded: DataFrame) -> DataFrame:
    """One row per object: 'success' or 'failed' with the reason."""
    return decoded.filter(F.col("row_no").isNull()).select("object_name", "status", "reason")


def status_messages(objects: DataFrame, status: DataFrame, app_file: str, main_file: str,
                    data_index: str | None = None, result_index: str | None = None) -> DataFrame:
    """One completion message per object, keyed 'result', with the fixed JSON fields.

    The index fields are null unless documents were written to those indexes.
    """
    j = objects.select("object_name", "bucket").join(status, "object_name", "left")
    st = F.coalesce(F.col("status"), F.lit("failed"))
    body = F.struct(
        st.alias("status"),
        F.lit(app_file).alias("sparkapplication_file"),
        F.lit(main_file).alias("mainapplication_file"),
        F.col("bucket").alias("input_bucket_name"),
        F.lit("excel").alias("input_object_type"),
        F.col("object_name").alias("input_object_name"),
        F.lit(data_index).cast("string").alias("elasticsearch_data_index"),
        F.lit(result_index).cast("string").alias("elasticsearch_result_index"),
    )
    return j.select(
        F.lit(RESULT_TOPIC).alias("topic"), F.lit(RESULT_KEY).alias("key"),
        F.col("object_name").alias("input_object_name"),
        F.col("bucket").alias("input_bucket_name"),
        F.lit("excel").alias("input_object_type"), st.alias("status"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def _job_files(spark: SparkSession) -> tuple[str, str]:
    return spark.sparkContext.appName, __name__.replace(".", "/") + ".py"


def run_payroll_job(spark: SparkSession, objects: DataFrame, table: str, outbox: str,
                    run_version: str | None = None) -> DataFrame:
    """Decode, pay, upsert into ``table``, then publish messages to ``outbox``.

    Decoding runs once and is reused by the payroll and the status messages
    (the decoded frame is cut from its lineage with a reliable checkpoint).
    Messages are published only after the payroll write has finished.  Returns
    the keyed table's final content.
    """
    decoded = decode_timesheets(objects)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    decoded = decoded.checkpoint(eager=True)
    pay = payroll.payroll_monthly(timesheet_rows(decoded))
    version = F.lit(run_version) if run_version else F.date_format(
        F.current_timestamp(), "yyyyMMddHHmmssSSSSSS")
    sinks.write_keyed(pay, table, version)
    app, main = _job_files(spark)
    msgs = status_messages(objects, object_status(decoded), app, main)
    sinks.publish_messages(msgs, outbox)
    return sinks.read_keyed(spark, table, payroll.PAYROLL_KEY)


def payroll_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The flagship job over every uploaded object; returns the keyed payroll table's content."""
    objs = read_table(spark, root, "workbook_objects")
    base = shared_dir(spark, "payroll_from_workbooks")
    return run_payroll_job(spark, objs, f"{base}/payroll", f"{base}/outbox")


def payroll_status_messages(spark: SparkSession, root: str) -> DataFrame:
    """The completion messages ('success' or 'failed') that the payroll job published, one per object."""
    objs = read_table(spark, root, "workbook_objects")
    base = shared_dir(spark, "payroll_status_messages")
    run_payroll_job(spark, objs, f"{base}/payroll", f"{base}/outbox")
    fields = ["input_object_name", "input_bucket_name", "input_object_type", "status"]
    return sinks.published_messages(spark, f"{base}/outbox").select(
        "topic", "key", *(F.get_json_object("value", f"$.{f}").alias(f) for f in fields), "value")


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank cell of each uploaded workbook's first sheet."""
    decoded = workbooks.decode_objects(read_table(spark, root, "workbook_objects"))
    return workbooks.cells(decoded).select("object_name", "sheet_name", "row_no", "col_no",
                                           "value")


def workbook_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded objects that do not decode as workbooks, with the reason."""
    return workbooks.rejected(workbooks.decode_objects(read_table(spark, root, "workbook_objects")))


def workbook_digit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook with a sheet named 'sheet1': the total of the digit-only cells of row 2."""
    decoded = workbooks.decode_objects(read_table(spark, root, "workbook_objects"), sheet="sheet1")
    ok = workbooks.decoded_objects(decoded).select("object_name")
    digits = (workbooks.cells(decoded)
              .filter((F.col("row_no") == 2) & F.col("value").rlike(r"^[0-9]+\z"))
              .groupBy("object_name").agg(F.sum(F.col("value").cast("double")).alias("total")))
    return ok.join(digits, "object_name", "left").select(
        "object_name", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"))


def read_input_objects(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The objects a run processes; the default name is input.xlsx."""
    return objects_src.select_objects(read_table(spark, root, "workbook_objects"), name)


def export_workbooks(df: DataFrame, target: str, by: str) -> DataFrame:
    """Write one XLSX per ``by`` group (sheet Sheet1, header row, no index column).

    Rows are hash-partitioned by the group and sorted within each task, then
    streamed into each group's workbook, so no group is ever held in memory.
    A file is written under a temporary name and moved into place, so a
    retried task replaces, never duplicates, its files.  Returns the manifest
    (group value, path, row count).
    """
    import pyarrow as pa
    import pyarrow.fs as pafs

    columns = df.columns
    key_pos = columns.index(by)
    key_type = df.schema[by].dataType
    manifest_schema = T.StructType([T.StructField(by, key_type),
                                    T.StructField("path", T.StringType()),
                                    T.StructField("row_count", T.LongType())])
    arrow_schema = pa.schema([(by, pa.int64() if isinstance(key_type, T.LongType) else pa.string()),
                              ("path", pa.string()), ("row_count", pa.int64())])
    base = target.rstrip("/")
    ship_package(df.sparkSession)

    def run(batches):
        import uuid

        if "://" in base:
            fs, root_path = pafs.FileSystem.from_uri(base)
        else:
            fs, root_path = pafs.LocalFileSystem(), base
        fs.create_dir(root_path, recursive=True)
        state = {"key": None, "writer": None, "stream": None, "tmp": None, "final": None}
        out = {by: [], "path": [], "row_count": []}

        def finish():
            n = state["writer"].close()
            state["stream"].close()
            fs.move(state["tmp"], state["final"])
            out[by].append(state["key"])
            out["path"].append(base + state["final"][len(root_path):])
            out["row_count"].append(n)

        for batch in batches:
            cols = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for rec in zip(*cols):
                key = rec[key_pos]
                if state["writer"] is None or key != state["key"]:
                    if state["writer"] is not None:
                        finish()
                    label = "__null__" if key is None else str(key)
                    state["key"] = key
                    state["final"] = f"{root_path}/{by}={label}.xlsx"
                    state["tmp"] = f"{state['final']}.{uuid.uuid4().hex}.tmp"
                    state["stream"] = fs.open_output_stream(state["tmp"])
                    state["writer"] = workbooks.SheetWriter(state["stream"], columns)
                state["writer"].write_rows([rec])
        if state["writer"] is not None:
            finish()
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    ordered = df.repartition(by).sortWithinPartitions(by)
    return ordered.mapInArrow(run, manifest_schema)


def workbook_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the timesheet table as one workbook per company; returns the manifest."""
    sheet = read_table(spark, root, "timesheets")
    return export_workbooks(sheet, shared_dir(spark, "workbook_export"), "company_id")


def _converted_csv(spark: SparkSession, root: str) -> DataFrame:
    """The workbooks made from all CSV exports, written once to the shared folder."""
    target = shared_dir(spark, "csv_workbooks")
    converted = csv_exports.to_workbooks(read_table(spark, root, "csv_objects"))
    converted.write.parquet(target)
    return spark.read.schema(converted.schema).parquet(target)


def csv_to_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Turn every CSV export into a workbook with sheet Sheet1; returns the cells read back from the workbooks."""
    made = _converted_csv(spark, root).where(F.col("content").isNotNull())
    return workbooks.cells(workbooks.decode_objects(made)).select("object_name", "row_no", "col_no", "value")


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV exports that cannot become workbooks, with the reason."""
    return _converted_csv(spark, root).where(F.col("reason").isNotNull()).select("object_name", "reason")
