"""Payroll operators: timesheet rows to monthly pay per person and company.

Each function is a plain ``DataFrame -> DataFrame`` step so that batch jobs,
streaming jobs and tests compose the same logic:

clean_numbers -> parse_work_date -> shift_hours -> full_name -> payroll_monthly
(which finishes with ``salary``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmill.functions.numbers import clean_number
from opsmill.sources.tables import TIMESHEET_NUMBER_COLUMNS

# Grouping key of the payroll table; also its primary key when stored.
PAYROLL_KEY = ["full_name", "month", "year", "company_id", "company_name"]

PAYROLL_COLUMNS = PAYROLL_KEY + [
    "total_work_days", "total_work_hours", "total_ot_hours", "monthly_salary",
    "salary_per_hour", "bonus", "salary", "timestamp",
]

# Working days a monthly salary is spread over.
BASE_DAYS = 21

# Column order of a cleaned per-shift record.
RECORD_COLUMNS = [
    "id", "first_name", "middle_name", "last_name", "date", "company_id", "company_name",
] + TIMESHEET_NUMBER_COLUMNS + ["timestamp"]


def clean_numbers(df: DataFrame, cols: list[str] = TIMESHEET_NUMBER_COLUMNS) -> DataFrame:
    """Typed-in clock and money text to doubles, all in one projection."""
    return df.withColumns({c: clean_number(c) for c in cols})


def parse_work_date(df: DataFrame, fmt_regex: str = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
                    fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Derive month and year from ``date`` when it is exactly yyyy/MM/dd and a real day."""
    day = F.when(F.col("date").rlike(fmt_regex), F.try_to_date(F.col("date"), fmt))
    return df.withColumns({"month": F.month(day), "year": F.year(day)})


def shift_hours(df: DataFrame) -> DataFrame:
    """Work hours net of the break, and overtime hours; null when a part is null.

    Overnight shifts (22 to 6) go negative, as a clerk's decimal hours do.
    """
    return df.withColumns({
        "work_hours": F.col("check_out") - F.col("check_in")
        - (F.col("break_time_check_out") - F.col("break_time_check_in")),
        "ot_hours": F.col("ot_check_out") - F.col("ot_check_in"),
    })


def full_name(df: DataFrame) -> DataFrame:
    """First, middle and last name joined by single spaces; null if any part is null.

    Names are used exactly as typed: no trimming, case folding or Unicode
    normalisation, so differently typed names stay different people.
    """
    return df.withColumn("full_name", F.concat(
        F.col("first_name"), F.lit(" "), F.col("middle_name"), F.lit(" "), F.col("last_name")))


def salary(df: DataFrame, base_days: int = BASE_DAYS) -> DataFrame:
    """monthly / base_days * days + overtime hours * hourly rate + bonus; null if a part is null."""
    return df.withColumn(
        "salary",
        F.col("monthly_salary") / F.lit(float(base_days)) * F.col("total_work_days")
        + F.col("total_ot_hours") * F.col("salary_per_hour") + F.col("bonus"))


def default_order() -> Column:
    """Row order that decides a group's 'first' rates: workbook, sheet row, id."""
    return F.struct("source_file", "row_no", "id")


def prepare_shifts(df: DataFrame) -> DataFrame:
    """Cleaning and per-row derivations shared by batch and streaming payroll."""
    return full_name(shift_hours(parse_work_date(clean_numbers(df))))


def aggregate_shifts(shifts: DataFrame, order_by: Column | None = None,
                     extra_keys: list[str] | None = None) -> DataFrame:
    """Group prepared shifts into payroll groups (without salary and timestamp).

    Days are the distinct non-null date texts of a group.  ``collect_set`` keeps
    the whole aggregate in one shuffle with a map-side combine; the set is
    bounded by the calendar (one entry per distinct date text), not by the
    number of rows, so even a group holding a third of all rows stays small.
    The rates come from the group's first row by ``order_by``, nulls kept.
    """
    order = order_by if order_by is not None else default_order()
    rates = F.struct(
        F.col("salary_per_month").alias("monthly_salary"),
        F.col("salary_per_hour").alias("salary_per_hour"),
        F.col("bonus").alias("bonus"))
    keys = PAYROLL_KEY + list(extra_keys or [])
    return (
        shifts.groupBy(*keys)
        .agg(
            F.size(F.collect_set("date")).cast("long").alias("total_work_days"),
            F.sum("work_hours").alias("total_work_hours"),
            F.sum("ot_hours").alias("total_ot_hours"),
            F.min_by(rates, order).alias("first_rates"),
        )
        .select(*keys, "total_work_days", "total_work_hours", "total_ot_hours",
                "first_rates.*")
    )


def payroll_monthly(df: DataFrame, order_by: Column | None = None,
                    now: Column | None = None) -> DataFrame:
    """Monthly pay per (full_name, month, year, company_id, company_name).

    ``df`` holds raw timesheet rows (text cells).  ``now`` stamps the run; it
    defaults to the processing time, one value for the whole query.
    """
    grouped = aggregate_shifts(prepare_shifts(df), order_by)
    stamp = now if now is not None else F.current_timestamp()
    return salary(grouped).withColumn("timestamp", stamp).select(*PAYROLL_COLUMNS)


def timesheet_records(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Cleaned per-shift records stamped with the processing time, one per input row."""
    stamp = now if now is not None else F.current_timestamp()
    return clean_numbers(df).withColumn("timestamp", stamp).select(*RECORD_COLUMNS)


#: Trimmed number text whose commas separate thousands.
THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def cell_issues(df: DataFrame) -> DataFrame:
    """One row per timesheet cell that payroll loses or misreads.

    ``missing``: the cell is null.  ``unreadable``: payroll reads its text as
    null.  ``misread``: a comma that does not separate thousands was dropped, so
    ``8,5`` counts as 85.  Names can only be missing.
    """
    def issue(name: str, unreadable: Column, misread: Column) -> Column:
        kind = F.when(F.col(name).isNull(), "missing").when(unreadable, "unreadable").when(misread, "misread")
        return F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), kind.alias("issue"))

    no = F.lit(False)
    cells = [issue(c, no, no) for c in ("first_name", "middle_name", "last_name")]
    cells.append(issue("date", F.col("month").isNull(), no))
    for c in TIMESHEET_NUMBER_COLUMNS:
        stray = F.col(c).contains(",") & ~F.trim(c).rlike(THOUSANDS)
        cells.append(issue(c, clean_number(c).isNull(), stray))
    found = F.filter(F.array(*cells), lambda x: x["issue"].isNotNull())
    return parse_work_date(df).select("id", "source_file", "row_no", F.inline(found))


def double_pay(df: DataFrame) -> DataFrame:
    """Overtime that :func:`payroll_monthly` pays more than once, for each of its groups with repeated shifts.

    Rows that differ in nothing but their workbook are one shift that was uploaded
    again: one is due, the others are repeats.  They are counted before anything else, so each
    shift is cleaned once.
    """
    own = [c for c in df.columns if c != "source_file"]
    once = df.groupBy(*own).agg(F.min("source_file").alias("source_file"), (F.count("*") - 1).alias("repeats"))
    extra = F.when(F.col("repeats") > 0, F.col("repeats") * F.col("ot_hours"))
    return prepare_shifts(once).groupBy(*PAYROLL_KEY).agg(
        F.sum("repeats").alias("repeated_rows"), F.sum(extra).alias("extra_ot_hours"),
        F.min_by(F.struct("salary_per_hour"), default_order()).alias("first")).where("repeated_rows > 0").select(
        *PAYROLL_KEY, "repeated_rows", "extra_ot_hours", "first.salary_per_hour",
        (F.col("extra_ot_hours") * F.col("first.salary_per_hour")).alias("overpaid"))
