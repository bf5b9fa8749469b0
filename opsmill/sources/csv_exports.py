"""CSV exports as workbooks: each file is read and written within one task, many files in parallel."""

from __future__ import annotations

import csv
import io
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from opsmill.session import ship_package
from opsmill.sources.workbooks import MAX_SHEET_ROWS, SheetWriter

#: Fields that stand for no value.
BLANKS = frozenset(["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"])
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
#: A line after the end of a file; inside open quotes it does not come back as a record of its own.
_END = "\x00end"
#: No field is longer than its file, which is one binary value.
_LONGEST_FIELD = (1 << 31) - 1


class CsvError(Exception):
    """A file that cannot become a workbook."""


def _records(text: str):
    """Records of a CSV text without its empty lines; raises if the text ends inside quotes."""
    csv.field_size_limit(_LONGEST_FIELD)
    last = None
    for record in csv.reader(io.StringIO(text + ("" if text.endswith("\n") else "\n") + _END, newline="")):
        if last:
            yield last
        last = record
    if last != [_END]:
        raise CsvError("ends inside quotes")


def column_names(header: list[str]) -> list[str]:
    """Unique names: empty ones by their place, repeated ones numbered from 1."""
    names, taken = [], set(header)
    for i, name in enumerate(header):
        name = unique = name or f"Unnamed: {i}"
        n = 0
        while unique in names or (n and unique in taken):
            n += 1
            unique = f"{name}.{n}"
        names.append(unique)
    return names


def workbook_of(content: bytes | None) -> bytes:
    """The workbook for one CSV file, or a ``CsvError``.

    A column whose fields are all decimal numbers or blank holds numbers; the
    others hold their text unchanged.
    """
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        raise CsvError("not UTF-8") from None
    try:
        header, numeric, rows = None, [], 0
        for record in _records(text):
            rows += 1
            if header is None:
                header, numeric = column_names(record), [True] * len(record)
            elif len(record) > len(header):
                raise CsvError(f"record {rows} is longer than the header")
            for i, field in enumerate(record if rows > 1 else ()):
                if numeric[i] and field not in BLANKS and not _NUMBER.fullmatch(field):
                    numeric[i] = False
        if header is None:
            raise CsvError("empty")
        if rows > MAX_SHEET_ROWS:
            raise CsvError("more records than a sheet has rows")
        out = io.BytesIO()
        sheet, records = SheetWriter(out, header), _records(text)
        next(records)
        sheet.write_rows([None if field in BLANKS else float(field) if number else field
                          for field, number in zip(record, numeric)] for record in records)
        sheet.close()
    except csv.Error as e:
        raise CsvError(str(e)) from None
    return out.getvalue()


def to_workbooks(objects: DataFrame) -> DataFrame:
    """``object_name``, ``content`` (the workbook) and ``reason`` (why there is none) for every CSV object."""
    ship_package(objects.sparkSession)

    def run(batches):
        for batch in batches:
            for name, content in zip(batch["object_name"].to_pylist(), batch["content"]):
                made = reason = None
                try:
                    made = workbook_of(content.as_py())
                except CsvError as e:
                    reason = str(e)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name], pa.string()), pa.array([made], pa.binary()), pa.array([reason], pa.string())],
                    ["object_name", "content", "reason"])

    return objects.select("object_name", "content").mapInArrow(run, "object_name string, content binary, reason string")
