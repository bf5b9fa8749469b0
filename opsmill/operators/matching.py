"""Binary operations between series frames: vector matching, set operations, scalars.

A series frame has label columns, ``t`` (grid time, microseconds) and ``value``.
Matching compares label values with null equal to null, at equal ``t``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmill.functions.numbers import ieee_divide
from opsmill.operators.series import Grid
from opsmill.session import shared_dir


def _match(left: DataFrame, right: DataFrame, on: list[str], l_alias="l", r_alias="r") -> Column:
    conds = [F.col(f"{l_alias}.{c}").eqNullSafe(F.col(f"{r_alias}.{c}")) for c in on]
    conds.append(F.col(f"{l_alias}.t") == F.col(f"{r_alias}.t"))
    return reduce(lambda a, b: a & b, conds)


def apply_op(op: str, a: Column, b: Column) -> Column:
    """Arithmetic with IEEE results (division by zero gives +Inf, -Inf or NaN)."""
    if op == "+":
        return a + b
    if op == "-":
        return a - b
    if op == "*":
        return a * b
    if op == "/":
        return ieee_divide(a, b)
    if op == "^":
        return F.pow(a, b)
    raise ValueError(f"unknown operator {op!r}")


def unique_on(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Fail the query when two rows share ``keys`` (a 'one' side must be unique).

    The check is part of the plan (no extra job): the grouped count raises an
    error from inside the executors if a key repeats.
    """
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols])
    # A filter is never pruned away, so every action on the result runs the check.
    ok = F.when(F.col("_n") > 1, F.raise_error(
        F.lit(f"duplicate series on the {what} side")).cast("boolean")).otherwise(F.lit(True))
    return agg.filter(ok).drop("_n")


def combine(left: DataFrame, right: DataFrame, on: list[str], op: str,
            keep: list[str] | None = None, result: str = "value") -> DataFrame:
    """One-to-one arithmetic between series that match on ``on`` at each ``t``.

    Unmatched series give no row.  Output: ``keep`` labels (default ``on``)
    from the left, ``t`` and ``result``.
    """
    keep = keep if keep is not None else on
    l_ = unique_on(left.select(*on, "t", "value"), on + ["t"], "left").alias("l")
    r_ = unique_on(right.select(*on, "t", "value"), on + ["t"], "right").alias("r")
    return l_.join(r_, _match(l_, r_, on)).select(
        *[F.col(f"l.{c}").alias(c) for c in keep], F.col("l.t").alias("t"),
        apply_op(op, F.col("l.value"), F.col("r.value")).alias(result))


def combine_many(many: DataFrame, one: DataFrame, on: list[str], op: str,
                 carry: list[str]) -> DataFrame:
    """Many-to-one matching: each row of ``many`` takes the unique ``one`` row with equal ``on``.

    ``carry`` labels are copied from the one side.  A repeated key on the one
    side fails the query.
    """
    one_u = unique_on(one.select(*on, *carry, "t", "value"), on + ["t"], "one").alias("r")
    m = many.alias("l")
    many_cols = [c for c in many.columns if c not in ("value", "t") and c not in carry]
    return m.join(one_u, _match(m, one_u, on)).select(
        *[F.col(f"l.{c}").alias(c) for c in many_cols],
        *[F.col(f"r.{c}").alias(c) for c in carry],
        F.col("l.t").alias("t"),
        apply_op(op, F.col("l.value"), F.col("r.value")).alias("value"))


def scalar_of(s: DataFrame, grid: Grid, spark) -> DataFrame:
    """A frame turned into one number per grid time: its value when exactly one series, else NaN.

    The result has one row per grid time, so its size is bounded by the grid
    (a property of the time range), never by the data volume.
    """
    one = s.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.first("value").alias("v"))
    return grid.times(spark).join(one, "t", "left").select(
        "t", F.when(F.col("n") == 1, F.col("v")).otherwise(F.lit(float("nan"))).alias("scalar"))


def combine_scalar(s: DataFrame, scalar: DataFrame, op: str, grid: Grid) -> DataFrame:
    """Apply a per-time scalar to every series: ``value <op> scalar``.

    The scalar frame has one row per grid time; adaptive execution broadcasts
    it if it is small.
    """
    return s.join(scalar, "t", "left").withColumn(
        "value", apply_op(op, F.col("value"), F.coalesce(F.col("scalar"), F.lit(float("nan"))))
    ).drop("scalar")


def series_and(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows with a right row of equal ``on`` labels at the same time."""
    r = right.select(*on, "t")
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(r[c]) for c in on] + [left["t"] == r["t"]])
    return left.join(r, cond, "left_semi")


def series_unless(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows with no right row of equal ``on`` labels at the same time."""
    r = right.select(*on, "t")
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(r[c]) for c in on] + [left["t"] == r["t"]])
    return left.join(r, cond, "left_anti")


def series_or(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """All left rows, plus right rows whose ``on`` labels have no left row at that time."""
    return left.unionByName(series_unless(right, left, on), allowMissingColumns=True)


def or_constant(s: DataFrame, grid: Grid, spark, value: float = 0.0) -> DataFrame:
    """Add one unlabelled row of ``value`` at each grid time where ``s`` has no row."""
    missing = grid.times(spark).join(s.select("t").distinct(), "t", "left_anti")
    return s.unionByName(missing.withColumn("value", F.lit(value)), allowMissingColumns=True)


def absent(s: DataFrame, grid: Grid, spark) -> DataFrame:
    """One row of value 1 at each grid time where ``s`` has no row."""
    return (grid.times(spark).join(s.select("t").distinct(), "t", "left_anti")
            .withColumn("value", F.lit(1.0)))


def top_k(s: DataFrame, k: int, by: list[str], tie: list[str]) -> DataFrame:
    """The k largest series per ``by`` group and time; NaN ranks below every number.

    Ties go to the smaller ``tie`` labels.  For k = 1 this is a single
    aggregate with a map-side combine, so a group holding a third of the rows
    costs no more than any other; larger k uses a ranked window.
    """
    nan = F.isnan("value")
    order = F.struct(nan.cast("int").alias("_nan"),
                     F.when(nan, F.lit(0.0)).otherwise(-F.col("value")).alias("_neg"),
                     *[F.col(c) for c in tie])
    if k == 1:
        rest = [c for c in s.columns if c not in by and c != "t"]
        best = s.groupBy(*by, "t").agg(F.min_by(F.struct(*rest), order).alias("_best"))
        return best.select(*by, "t", "_best.*")
    from pyspark.sql import Window
    w = Window.partitionBy(*by, "t").orderBy(order)
    return s.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def rank_by_value(s: DataFrame, tie: list[str]) -> DataFrame:
    """Rank rows 1, 2, ... by value descending, NaN after all numbers, ties by ``tie``.

    A global ranking without a single-partition window: rows are
    range-partitioned and sorted across the cluster, and each takes its position
    inside its sorted partition.  The sorted rows are written once, because a
    second sort may cut the partitions elsewhere; the table's row counts per
    partition (one row each, broadcast) turn positions into consecutive ranks.
    """
    from pyspark.sql import Window

    nan = F.isnan("value")
    keyed = s.select("*", nan.cast("int").alias("_nan"),
                     F.when(nan, F.lit(0.0)).otherwise(-F.col("value")).alias("_neg"))
    ordered = keyed.orderBy("_nan", "_neg", *tie).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"))
    path = shared_dir(s.sparkSession, "ranked")
    ordered.write.parquet(path)
    ordered = s.sparkSession.read.schema(ordered.schema).parquet(path)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    pos = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    cols = [c for c in s.columns]
    return ranked.select(*cols, (F.col("_before") + pos + 1).alias("rank"))
