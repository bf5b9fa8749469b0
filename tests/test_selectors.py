"""Generic series operators on small hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F


def _frame(spark):
    # Made-up series values for the test.
    rows = [("up", "api", "a-1", 0.0), ("up", "node", None, 1.0), ("up", "api", "b", float("nan")),
            ("x", "api", "a-2", 5.0)]
    return spark.createDataFrame(rows, "metric string, job string, pod string, value double") \
        .withColumn("t", F.lit(0).cast("long"))


def test_duplicate_one_side_fails(spark):
    import pytest

    from opsmill.operators import matching

    many = spark.createDataFrame([("ns", "p", "c", 0, 2.0)],
                                 "namespace string, pod string, container string, t long, value double")
    one = spark.createDataFrame([("ns", "p", "o1", 0, 1.0), ("ns", "p", "o2", 0, 1.0)],
                                "namespace string, pod string, owner_name string, t long, value double")
    with pytest.raises(Exception, match="duplicate series"):
        matching.combine_many(many, one, ["namespace", "pod"], "*", ["owner_name"]).count()
    single = one.filter("owner_name = 'o1'")
    got = matching.combine_many(many, single, ["namespace", "pod"], "*", ["owner_name"]).collect()
    assert [(r.owner_name, r.value) for r in got] == [("o1", 2.0)]
