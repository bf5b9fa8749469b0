"""Recording rules: their order, cycles, and results by reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from conftest import assert_same_rows, duckdb_frame
from opsmill.operators.rules import run_order
from opsmill.plans import reference_sql, rule_jobs


def rule(record: str, *reads: str) -> Row:
    value, divisor = (*[Row(reads=r) for r in reads], None)[:2]
    return Row(record=record, value=value, divisor=divisor)


def test_rules_run_after_those_they_read():
    stages, left_out = run_order([rule("c", "b", "a"), rule("b", "a"), rule("x", "y"), rule("y", "x"), rule("a", "raw"),
                                  rule("z", "y", "a"), rule("self", "self"), rule("a", "other raw")])
    assert [[r.record for r in stage] for stage in stages] == [["a", "a"], ["b"], ["c"]]
    assert left_out == {"x": "in a cycle", "y": "in a cycle", "self": "in a cycle", "z": "needs a rule in a cycle"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_chained_rules_same_as_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = rule_jobs.chained_rules(spark, root)
    assert_same_rows(got, duckdb_frame(reference_sql("chained_rules"), root))


def test_rules_without_a_result_are_reported(spark, small_root):
    from opsmill.operators.rules import RULES

    loops = [r for r in rule_jobs.NODE_RULES if r[0].startswith("loop")]
    recorded, left_out = rule_jobs.record(spark, small_root, spark.createDataFrame(loops, RULES))
    assert recorded.count() == 0
    assert sorted(map(tuple, left_out.collect())) == [
        ("loop:a", "in a cycle"), ("loop:b", "in a cycle"), ("loop:c", "needs a rule in a cycle")]
