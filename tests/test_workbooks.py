"""Workbooks: writing and decoding round trip, odd cells, rejects and the payroll job."""

from __future__ import annotations

import io
import os

import pandas as pd

from opsmill.plans import workbook_jobs
from opsmill.sources import workbooks
from opsmill.sources.tables import SCHEMAS


def _book(columns, rows):
    buf = io.BytesIO()
    w = workbooks.SheetWriter(buf, columns)
    w.write_rows(rows)
    w.close()
    return buf.getvalue()


def test_round_trip_text_and_numbers():
    # Made-up cell texts with quotes, commas, markup characters and non-ASCII letters.
    rows = [["a,b", 'say "hi"', "<&>", "Nguyễn", 12, 3.5, None, " padded "],
            ["\x01ctl", "", "x", "y", -7, 1e21, 0.1, "_x0041_"]]
    data = _book(["c1", "c2", "c3", "c4", "n1", "n2", "n3", "c5"], rows)
    cells = workbooks.decode_cells("book.xlsx", data)
    grid = {(r[2], r[3]): r[4] for r in cells if r[2]}
    assert grid[(2, 1)] == "a,b" and grid[(2, 2)] == 'say "hi"' and grid[(2, 3)] == "<&>"
    assert grid[(2, 4)] == "Nguyễn" and grid[(2, 5)] == "12" and grid[(2, 6)] == "3.5"
    assert (2, 7) not in grid and grid[(2, 8)] == " padded "
    assert grid[(3, 1)] == "\x01ctl" and grid[(3, 6)] == "1000000000000000000000"
    assert grid[(3, 7)] == "0.1"
    assert grid[(1, 1)] == "c1"


def test_broken_objects_are_rejected():
    assert workbooks.decode_cells("x.xlsx", b"id,first_name\n1,a")[0][6].startswith("not a zip")
    good = _book(["a"], [["b"]])
    assert workbooks.decode_cells("t.xlsx", good[: len(good) // 2])[0][6] is not None


def test_payroll_job_over_written_workbooks(spark, tmp_path):
    cols = ["ID", "first_name", "middle_name", "last_name", "date", "company_id", "company_name",
            "check_in", "check_out", "break_time_check_in", "break_time_check_out", "ot_check_in",
            "ot_check_out", "salary_per_month", "salary_per_hour", "bonus"]
    rows = [[1, "An", "Van", "Le", "2024/04/01", 1, "Acme", 8, 17, 12, 13, 18, 20, "21,000", 100, 500],
            [2, "An", "Van", "Le", "2024/04/02", 1, "Acme", 8.5, 17, 12, 13, 18, 18, "21,000", 100, 900],
            [3, "Chi", None, "Do", "2024/04/01", 1, "Acme", "08:30:00", 17, 12, 13, 0, 0, "10,500", 50, 0]]
    objs = spark.createDataFrame([
        ("a.xlsx", "bucket", 1, None, None, _book(cols, rows)),
        ("bad.xlsx", "bucket", 1, None, None, b"not a workbook"),
        ("short.xlsx", "bucket", 1, None, None, _book(cols[:3], [[1, "x", "y"]])),
    ], SCHEMAS["workbook_objects"])
    base = str(tmp_path)
    out = {(r.full_name, r.month): r for r in
           workbook_jobs.run_payroll_job(spark, objs, f"{base}/pay", f"{base}/outbox").collect()}
    assert out[("An Van Le", 4)].total_work_days == 2
    assert out[("An Van Le", 4)].salary == 21000 / 21 * 2 + 2 * 100 + 500
    assert ("Chi  Do", 4) in out
    msgs = spark.read.parquet(f"{base}/outbox").collect()
    status = sorted((m.value.decode().split('"status":"')[1].split('"')[0]) for m in msgs)
    assert status == ["failed", "failed", "success"]
    assert all(m.key == b"result" and m.topic == "excel_result" for m in msgs)


def test_export_round_trip(spark):
    rows = [(1, "f.xlsx", 2, "A", None, "B", "2026/01/02", 7, 'Co "x", <&>', "8", "17", None,
             None, None, None, "1,000", "10", "0"),
            (2, "f.xlsx", 3, "C", "D", "E", "2026/01/03", 7, "Công ty", "8", "17", None, None, None,
             None, "1,000", "10", "0"),
            (3, "f.xlsx", 4, "F", "G", "H", "2026/01/03", None, "none", "8", "17", None, None,
             None, None, "1,000", "10", "0")]
    df = spark.createDataFrame(rows, SCHEMAS["timesheets"])
    target = spark.conf.get("spark.checkpoint.dir") + "/export-test"
    manifest = {r.company_id: r for r in workbook_jobs.export_workbooks(df, target, "company_id").collect()}
    assert manifest[7].row_count == 2 and manifest[None].row_count == 1
    with open(manifest[7].path, "rb") as fh:
        cells = workbooks.decode_cells("x", fh.read())
    got = {(r[2], r[3]): r[4] for r in cells if r[2]}
    assert got[(1, 1)] == "id"
    back = sorted(tuple(got.get((row, c)) for c in range(1, 19)) for row in (2, 3))
    want = sorted(tuple(None if v is None else str(v) for v in rec) for rec in rows[:2])
    assert back == want
    assert os.path.basename(manifest[7].path) == "company_id=7.xlsx"
    assert pd.Series([m.path for m in manifest.values()]).is_unique


def test_job_on_object_folder(spark, tmp_path):
    from opsmill.sources import objects

    cols = ["id", "first_name", "middle_name", "last_name", "date", "company_id", "company_name",
            "check_in", "check_out", "break_time_check_in", "break_time_check_out", "ot_check_in",
            "ot_check_out", "salary_per_month", "salary_per_hour", "bonus"]
    folder = tmp_path / "bucket" / "uploads"
    folder.mkdir(parents=True)
    (folder / "input.xlsx").write_bytes(_book(cols, [
        [1, "An", "Van", "Le", "2024/04/01", 1, "Acme", 8, 17, 12, 13, 18, 20, "21,000", 100, 500]]))
    (folder / "other.xlsx").write_bytes(b"not a workbook")
    objs = objects.read_objects(spark, str(tmp_path / "bucket"))
    names = sorted(r.object_name for r in objs.collect())
    assert names == ["uploads/input.xlsx", "uploads/other.xlsx"]
    chosen = objects.select_objects(objs, "uploads/*.xlsx")
    assert chosen.count() == 2
    base = str(tmp_path / "out")
    pay = workbook_jobs.run_payroll_job(spark, objs, f"{base}/pay", f"{base}/outbox").collect()
    assert [(r.full_name, r.total_work_days) for r in pay] == [("An Van Le", 1)]
    assert spark.read.parquet(f"{base}/outbox").count() == 2


def test_status_message_fields(spark, small_root):
    import json

    msgs = workbook_jobs.payroll_status_messages(spark, small_root).collect()
    assert msgs and all(m.topic == "excel_result" and m.key == "result" for m in msgs)
    for m in msgs:
        body = json.loads(m.value)
        assert list(body) == ["status", "sparkapplication_file", "mainapplication_file",
                              "input_bucket_name", "input_object_type", "input_object_name",
                              "elasticsearch_data_index", "elasticsearch_result_index"]
        assert body["elasticsearch_data_index"] is None
        assert body["elasticsearch_result_index"] is None
        assert body["status"] == m.status in ("success", "failed")
        assert body["input_object_name"] == m.input_object_name


def test_input_object_selection(spark, small_root):
    import pytest

    from opsmill.sources import objects
    from opsmill.sources.tables import read_table

    objs = read_table(spark, small_root, "workbook_objects")
    for name in (None, "", "${EXCEL_FILE_URL}"):
        assert [r.object_name for r in objects.select_objects(objs, name).collect()] == ["input.xlsx"]
    with pytest.raises(FileNotFoundError):
        objects.select_objects(objs, "no-such-object.xlsx")
    assert objects.select_objects(objs, "*.xlsx").count() >= 1


def test_damaged_workbooks_are_rejected_one_by_one():
    """Damaged data, a missing sheet part and an encrypted flag each give one reject row."""
    import io
    import zipfile

    from opsmill.sources.workbooks import decode_cells

    def archive(skip=()):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for name, text in {
                "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                   '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
                "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                              'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                              '</Relationships>',
                "xl/worksheets/sheet1.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/'
                                            'main"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData>'
                                            '</worksheet>'}.items():
                if name not in skip:
                    z.writestr(name, text)
        return bytearray(out.getvalue())

    whole = archive()
    damaged = bytearray(whole)
    at = damaged.index(b"xl/worksheets/sheet1.xml") + len(b"xl/worksheets/sheet1.xml")
    damaged[at:at + 8] = b"\xff" * 8
    encrypted = bytearray(whole)
    at = encrypted.rindex(b"PK\x01\x02")
    encrypted[at + 8] |= 1  # the flag for encrypted entries
    encrypted[encrypted.rindex(b"PK\x03\x04") + 6] |= 1
    for content in (damaged, archive(skip=["xl/worksheets/sheet1.xml"]), encrypted, b""):
        rows = decode_cells("x.xlsx", bytes(content))
        assert len(rows) == 1 and rows[0][-1], content
    assert decode_cells("x.xlsx", bytes(whole))[0][4] == "1"
