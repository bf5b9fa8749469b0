"""Shared fixtures: a local Spark session, the test table folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from opsmill.session import build_session

TABLES = [
    "timesheets", "workbook_objects", "log_lines", "log_inputs", "pods", "metric_samples",
    "alert_rules", "probe_results", "topic_messages", "request_history",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="opsmill-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="opsmill-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


class Expected:
    """Rows of a DuckDB result with their column names; None and NaN stay distinct."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_frame(sql: str, root: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and not hasattr(v, "tz_localize"):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return (v.tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        v = pd.Timestamp(v)
        return (v.tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records):
    return [tuple(_norm(v) for v in rec) for rec in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    return a == b


def assert_same_rows(spark_df, expected: Expected, ignore=("timestamp",)):
    """Compare a Spark result with expected rows as multisets on the expected columns."""
    cols = [c for c in expected.columns if c not in ignore]
    idx = [expected.columns.index(c) for c in cols]
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    g = sorted(_rows(got), key=_key)
    e = sorted(_rows([tuple(r[i] for i in idx) for r in expected.rows]), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    bad = []
    for gr, er in zip(g, e):
        if not all(_close(x, y) for x, y in zip(gr, er)):
            bad.append((gr, er))
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"
