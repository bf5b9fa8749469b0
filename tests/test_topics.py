"""Topic messages decoded into the newest record schema."""

from __future__ import annotations

import datetime as dt

from opsmill.plans import reference_sql, topic_jobs
from opsmill.sources import topics
from opsmill.sources.tables import SCHEMAS

from conftest import assert_same_rows, duckdb_frame


def test_versions_tombstones_and_copies(spark):
    t = dt.datetime(2026, 3, 2)
    # Made-up upload notices covering three record versions, a copy, a tombstone and bad JSON.
    rows = [
        ("up", 0, 1, b"a.xlsx", b'{"bucket":"b","object":"a.xlsx","content_type":"x","uploader":"u"}', t, 1),
        ("up", 0, 1, b"a.xlsx", b'{"bucket":"b","object":"a.xlsx","content_type":"x","uploader":"u"}', t, 1),
        ("up", 0, 2, None, b'{"bucket":"b","object":"c\\u00e9.xlsx","uploader":"v"}', t, 2),
        ("up", 1, 3, b"d", b'{"bucket":"b","object":"d","uploader":"w","size_bytes":12}', t, 3),
        ("up", 1, 4, b"e", None, t, 3),
        ("up", 1, 5, b"f", b'{"bucket":"b","obj', t, 3),
        ("up", 1, 6, b"g", b'[1, 2]', t, 3),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["topic_messages"])
    got = sorted(tuple(r) for r in topics.align_schema(df).select(
        "offset", "key_text", "object", "uploader", "size_bytes").collect())
    assert got == [(1, "a.xlsx", "a.xlsx", "u", None), (2, None, "cé.xlsx", "v", None),
                   (3, "d", "d", "w", 12)]
    bad = sorted((r.offset, r.reason) for r in topics.quarantine(df).collect())
    assert bad == [(4, "tombstone"), (5, "not a JSON object"), (6, "not a JSON object")]


def test_same_as_reference_sql(spark, mid_root):
    assert_same_rows(topic_jobs.topic_table(spark, mid_root),
                     duckdb_frame(reference_sql("topic_table"), mid_root))
    assert spark.table("upload_notices").count() > 0
