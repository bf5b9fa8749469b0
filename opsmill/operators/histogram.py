"""Quantiles: from cumulative histogram buckets, and exactly across series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAN = float("nan")


def bucket_bound(le: Column) -> Column:
    """Numeric upper bound of a bucket label; '+Inf' is infinite."""
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def bucket_arrays(buckets: DataFrame, by: list[str], count_col: str = "value") -> DataFrame:
    """Collect each group's buckets, sorted by bound, as an array of (le, count) structs.

    A group holds one entry per distinct bucket bound, a fixed small number set
    by the instrumented histogram, so the array stays small however many rows
    the table has.  Buckets whose bound is not a number are ignored.
    """
    bounded = buckets.filter(bucket_bound(F.col("le")).isNotNull())
    return bounded.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(
            bucket_bound(F.col("le")).alias("le"), F.col(count_col).alias("c")))).alias("b"))


def quantile_from_buckets(q: float, b: Column | None = None) -> Column:
    """Interpolated quantile from a sorted (le, count) bucket array.

    Counts are made non-decreasing by a running maximum.  NaN when there is no
    +Inf bucket, fewer than two buckets, or a zero total.  The first bucket
    whose count reaches q * total holds the quantile: inside +Inf the highest
    finite bound is returned, in a first bucket with a bound <= 0 its bound,
    otherwise the bound is interpolated linearly from the previous bound (0
    for the first bucket).
    """
    b = F.col("b") if b is None else b
    counts = F.transform(b, lambda x: x["c"])
    mono = F.transform(b, lambda x, i: F.struct(
        x["le"].alias("le"), F.array_max(F.slice(counts, F.lit(1), i + 1)).alias("c")))
    n = F.size(b)
    total = F.element_at(mono, -1)["c"]
    rank = F.lit(q) * total
    pos = F.array_position(F.transform(mono, lambda x: x["c"] >= rank), True)
    cur = F.element_at(mono, pos.cast("int"))
    prev = F.element_at(mono, F.greatest(pos.cast("int") - 1, F.lit(1)))
    start = F.when(pos == 1, F.lit(0.0)).otherwise(prev["le"])
    prev_c = F.when(pos == 1, F.lit(0.0)).otherwise(prev["c"])
    inner = start + (cur["le"] - start) * ((rank - prev_c) / (cur["c"] - prev_c))
    highest_finite = F.element_at(mono, -2)["le"]
    valid = (n >= 2) & (F.element_at(mono, -1)["le"] == float("inf")) & (total > 0) & ~F.isnan(total)
    return (
        F.when(~valid, F.lit(NAN))
        .when(pos == 0, F.lit(NAN))
        .when(cur["le"] == float("inf"), highest_finite)
        .when((pos == 1) & (cur["le"] <= 0), cur["le"])
        .otherwise(inner)
    )


def exact_quantile(value: Column, q: float) -> list[Column]:
    """Aggregate expressions for an exact interpolated quantile with NaN ranked smallest.

    Returns [quantile] as an aggregate over a group: values are sorted
    ascending with NaN first; rank = q * (n - 1) interpolates between the
    neighbouring positions, and any NaN at those positions makes the result NaN.
    """
    nan_count = F.sum(F.isnan(value).cast("long"))
    n = F.count(value)
    lo_pos = F.floor(F.lit(q) * (n - 1))
    as_number = F.when(F.isnan(value), F.lit(float("-inf"))).otherwise(value)
    pct = F.percentile(as_number, F.lit(q))
    return [F.when(lo_pos < nan_count, F.lit(NAN)).otherwise(pct)]
