"""Payroll jobs over the timesheet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.operators import payroll
from opsmill.sources.tables import read_table


def payroll_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pay per person and company from the raw timesheet rows under ``root``."""
    return payroll.payroll_monthly(read_table(spark, root, "timesheets"))


def timesheet_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned per-shift records, one per timesheet row, stamped with the run time.

    The records are appended to a data index (a Parquet folder per company)
    and read back.
    """
    from opsmill.plans.storage import written

    records = payroll.timesheet_records(read_table(spark, root, "timesheets"))
    return written(spark, records, "timesheet_records", ["company_id"])


def payroll_keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Payroll appended run after run (one run per workbook, in name order) into a keyed table.

    All runs are computed in one pass (payroll grouped by workbook as well),
    appended to the keyed table with the workbook name as version, and the
    table's final content is read back: for each key, the row of the last run
    that wrote it.
    """
    from opsmill.session import shared_dir
    from opsmill.sources import sinks

    sheet = read_table(spark, root, "timesheets")
    shifts = payroll.prepare_shifts(sheet)
    per_run = (payroll.aggregate_shifts(shifts.withColumn("run", F.col("source_file")),
                                        extra_keys=["run"]))
    rows = payroll.salary(per_run).withColumn("timestamp", F.current_timestamp())
    table = shared_dir(spark, "payroll_keyed") + "/payroll"
    sinks.write_keyed(rows.select(*payroll.PAYROLL_COLUMNS, "run"), table, F.col("run"))
    return sinks.read_keyed(spark, table, payroll.PAYROLL_KEY).select(*payroll.PAYROLL_COLUMNS)


def payroll_issues(spark: SparkSession, root: str) -> DataFrame:
    """Timesheet cells that monthly payroll loses or misreads, for clerks to correct before pay day."""
    return payroll.cell_issues(read_table(spark, root, "timesheets"))


def payroll_double_pay(spark: SparkSession, root: str) -> DataFrame:
    """Overtime paid twice because a timesheet was uploaded again, to be stopped before pay day."""
    return payroll.double_pay(read_table(spark, root, "timesheets"))
