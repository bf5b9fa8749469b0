"""XLSX workbooks: decode uploaded objects into cells on the executors, and write workbooks.

A workbook is a zip of XML parts and cannot be split, so each object is
decoded whole inside one task; scale comes from many objects spread over many
tasks.  Decoding runs in ``mapInPandas`` (Arrow batches), reads only the first
sheet (or a named sheet), and streams its XML with ``iterparse``.

Writing streams rows into the sheet XML of a zip entry, so a group of any
size is written with bounded memory.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % MAIN_NS

# Largest number of rows one sheet can hold.
MAX_SHEET_ROWS = 1_048_576

# Rows per output frame of the decoders.
OUTPUT_CHUNK = 50_000

CELL_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_text", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


class WorkbookError(Exception):
    """An object that is not a readable XLSX workbook."""


def number_text(v: str) -> str:
    """Shortest decimal text of a numeric cell: whole numbers without a decimal point."""
    f = float(v)
    if f != f:
        return "NaN"
    if f in (float("inf"), float("-inf")):
        return "+Inf" if f > 0 else "-Inf"
    if f.is_integer():
        return str(int(f))
    r = repr(f)
    if "e" in r or "E" in r:
        r = format(Decimal(r), "f")
    return r


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Characters XML cannot carry are stored as _xHHHH_; turn them back."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(elem) -> str:
    """Text of a string item: a plain <t> or the concatenated runs of rich text."""
    parts = []
    for t in elem.iter(_M + "t"):
        parts.append(t.text or "")
    return _unescape("".join(parts))


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target[1:]
    parts = (base.rsplit("/", 1)[0] + "/" + target).split("/") if "/" in base else target.split("/")
    out: list[str] = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


#: What damaged, encrypted and incomplete files raise while they are read.
DAMAGED = (ET.ParseError, zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, OSError, EOFError,
           RuntimeError, LookupError, ValueError, TypeError)


def open_workbook(content: bytes):
    """Open the zip and list its sheets as (name, part path) in workbook order."""
    if content is None:
        raise WorkbookError("empty object")
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except DAMAGED as e:
        raise WorkbookError(f"not a zip archive: {e}") from None
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    except KeyError as e:
        raise WorkbookError(f"missing workbook part: {e}") from None
    except DAMAGED as e:
        raise WorkbookError(f"unreadable workbook part: {e}") from None
    targets = {r.get("Id"): r.get("Target") for r in rels.iter("{%s}Relationship" % PKG_REL_NS)}
    sheets = []
    for s in wb.iter(_M + "sheet"):
        rid = s.get("{%s}id" % REL_NS)
        target = targets.get(rid)
        if target is None:
            continue
        sheets.append((s.get("name"), _resolve("xl/workbook.xml", target)))
    shared: list[str] = []
    sst_target = next((t for t in targets.values() if t and t.endswith("sharedStrings.xml")), None)
    sst_path = _resolve("xl/workbook.xml", sst_target) if sst_target else "xl/sharedStrings.xml"
    if sst_path in z.namelist():
        try:
            for _, el in ET.iterparse(z.open(sst_path), events=("end",)):
                if el.tag == _M + "si":
                    shared.append(_text_of(el))
                    el.clear()
        except DAMAGED as e:
            raise WorkbookError(f"unreadable shared strings: {e}") from None
    return z, sheets, shared


def iter_cells(z, part: str, shared: list[str]):
    """Yield (row_no, col_no, value, is_text) for every non-blank cell of a sheet part.

    Row and column come from the cell reference, else from the row element,
    else from the position after the previous cell.
    """
    try:
        row_no, col_no = 0, 0
        for event, el in ET.iterparse(z.open(part), events=("start", "end")):
            tag = el.tag
            if tag == _M + "row":
                if event == "start":
                    r = el.get("r")
                    row_no = int(r) if r and r.isdigit() else row_no + 1
                    col_no = 0
                else:
                    el.clear()
                continue
            if tag != _M + "c" or event != "end":
                continue
            ref = el.get("r")
            m = re.match(r"([A-Za-z]+)(\d+)$", ref) if ref else None
            col_no = _col_index(m.group(1)) if m else col_no + 1
            typ = el.get("t", "n")
            v = el.find(_M + "v")
            value, is_text = None, False
            if typ == "inlineStr":
                is_ = el.find(_M + "is")
                if is_ is not None:
                    value, is_text = _text_of(is_), True
            elif v is None:
                pass
            elif typ == "s":
                value, is_text = shared[int(v.text)], True
            elif typ in ("str", "e", "d"):
                value, is_text = _unescape(v.text or ""), True
            elif typ == "b":
                value, is_text = ("TRUE" if (v.text or "").strip() == "1" else "FALSE"), True
            elif v.text is not None and v.text.strip() != "":
                value, is_text = number_text(v.text), False
            el.clear()
            if value is not None:
                yield (int(m.group(2)) if m else row_no), col_no, value, is_text
    except DAMAGED as e:
        raise WorkbookError(f"unreadable sheet: {e}") from None


def decode_cells(name: str, content: bytes, sheet: str | None = None):
    """Rows of CELL_SCHEMA for one object: its cells, or one row carrying the error."""
    try:
        z, sheets, shared = open_workbook(content)
        if not sheets:
            raise WorkbookError("workbook has no sheets")
        if sheet is None:
            sheet_name, part = sheets[0]
        else:
            match = [s for s in sheets if s[0] == sheet]
            if not match:
                return [(name, None, None, None, None, None, f"no sheet named {sheet!r}")]
            sheet_name, part = match[0]
        out = [(name, sheet_name, r, c, v, t, None)
               for r, c, v, t in iter_cells(z, part, shared)]
        # A sentinel row marks a decoded object even when its sheet is empty.
        out.append((name, sheet_name, 0, 0, None, None, None))
        return out
    except WorkbookError as e:
        return [(name, None, None, None, None, None, str(e))]


def decode_objects(objects: DataFrame, sheet: str | None = None) -> DataFrame:
    """Decode every object (columns object_name, content) into cells, on the executors.

    Output follows CELL_SCHEMA.  A decoded object has one sentinel row with
    row_no 0 (present even when its sheet is empty); an undecodable object has
    a single row whose ``error`` gives the reason.
    """

    from opsmill.session import ship_package
    ship_package(objects.sparkSession)

    names = [f.name for f in CELL_SCHEMA.fields]

    def frame_of(rows):
        cols = list(zip(*rows)) if rows else [[] for _ in names]
        frame = pd.DataFrame({n: pd.Series(list(c), dtype=object) for n, c in zip(names, cols)})
        for n in ("row_no", "col_no"):
            frame[n] = pd.array(list(frame[n]), dtype="Int32")
        frame["is_text"] = pd.array(list(frame["is_text"]), dtype="boolean")
        return frame

    def run(batches):
        # Input batches are capped in bytes by Spark's Arrow settings; output is
        # yielded in chunks so a large workbook never sits in memory as one frame.
        rows = []
        for pdf in batches:
            for name, content in zip(pdf["object_name"], pdf["content"]):
                rows.extend(decode_cells(name, content, sheet))
                if len(rows) >= OUTPUT_CHUNK:
                    yield frame_of(rows)
                    rows = []
        if rows:
            yield frame_of(rows)

    return objects.select("object_name", "content").mapInPandas(run, CELL_SCHEMA)


def cells(decoded: DataFrame) -> DataFrame:
    """Non-blank cells of decoded workbooks."""
    return decoded.filter(F.col("error").isNull() & (F.col("row_no") > 0)).select(
        "object_name", "sheet_name", "row_no", "col_no", "value", "is_text")


def rejected(decoded: DataFrame) -> DataFrame:
    """Objects that could not be decoded, with the reason."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "object_name", F.col("error").alias("reason"))


def decoded_objects(decoded: DataFrame) -> DataFrame:
    """Names and sheet names of objects that decoded."""
    return decoded.filter(F.col("error").isNull() & (F.col("row_no") == 0)).select(
        "object_name", "sheet_name")


# ---------------------------------------------------------------- timesheet rows

def decode_sheet_rows(name: str, content: bytes, columns: list[str], blank_as_empty: set[str]):
    """Decode one object into header-mapped row dicts, or raise WorkbookError.

    Row 1 is the header; names compare case-insensitively.  Returns
    (rows, missing) where missing lists required columns not in the header.
    """
    z, sheets, shared = open_workbook(content)
    if not sheets:
        raise WorkbookError("workbook has no sheets")
    _, part = sheets[0]
    header: dict[int, str] = {}
    rows: dict[int, dict[int, str]] = {}
    for r, c, v, _t in iter_cells(z, part, shared):
        if r == 1:
            header[c] = v
        elif r > 1:
            rows.setdefault(r, {})[c] = v
    by_name: dict[str, int] = {}
    for c, h in sorted(header.items()):
        key = (h or "").lower()
        if key not in by_name:
            by_name[key] = c
    missing = [col for col in columns if col.lower() not in by_name]
    if missing:
        return [], missing
    out = []
    for r in sorted(rows):
        cells_ = rows[r]
        rec = {"row_no": r}
        for col in columns:
            v = cells_.get(by_name[col.lower()])
            rec[col] = ("" if col in blank_as_empty else None) if v is None else v
        out.append(rec)
    return out, []


# ---------------------------------------------------------------- writing

def _xml_text(s: str) -> str:
    # Text that looks like an escape has its underscore escaped; XML readers turn a plain CR into LF.
    s = _ESCAPED.sub(lambda m: "_x005F" + m.group(), s)
    s = "".join(ch if (ch in "\t\n" or ord(ch) >= 0x20) and ch not in "￾￿"
                else f"_x{ord(ch):04X}_" for ch in s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _col_letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')
_WB_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '</Relationships>')


def _workbook_xml(sheet_name: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
            f'<sheet name="{_xml_text(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')


def _cell_xml(ref: str, v) -> str:
    if v is None:
        return ""
    try:
        if pd.isna(v):
            return ""
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and getattr(v.dtype, "kind", "") in "iu"):
        return f'<c r="{ref}"><v>{int(v)}</v></c>'
    if isinstance(v, float):
        return f'<c r="{ref}"><v>{repr(float(v))}</v></c>'
    if isinstance(v, (bytes, bytearray)):
        v = v.decode("utf-8", "replace")
    elif not isinstance(v, str):
        v = v.isoformat() if hasattr(v, "isoformat") else str(v)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(v)}</t></is></c>'


class SheetWriter:
    """Streams one workbook with one sheet to a binary file object."""

    def __init__(self, fileobj, columns: list[str], sheet_name: str = "Sheet1"):
        self.zip = zipfile.ZipFile(fileobj, "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _workbook_xml(sheet_name))
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WB_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                          f'<worksheet xmlns="{MAIN_NS}"><sheetData>').encode())
        self.letters = [_col_letters(i + 1) for i in range(len(columns))]
        self.rows = 0
        self._row(list(columns))

    def _row(self, values) -> None:
        r = self.rows + 1
        if r > MAX_SHEET_ROWS:
            raise ValueError("a sheet holds at most 1,048,576 rows")
        body = "".join(_cell_xml(f"{self.letters[i]}{r}", v) for i, v in enumerate(values))
        self.sheet.write(f'<row r="{r}">{body}</row>'.encode())
        self.rows = r

    def write_rows(self, rows) -> None:
        for values in rows:
            self._row(values)

    def close(self) -> int:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.zip.close()
        return self.rows - 1
