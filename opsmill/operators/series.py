"""Labelled time series: instant values and trailing-window statistics on a time grid.

A *series* is a metric name plus all label columns, null labels comparing
equal.  Evaluation happens on a grid: every multiple of ``step`` seconds since
the epoch between the table's first and last sample.  A window ending at grid
time ``t`` is the left-open interval ``(t - w, t]``.

Design for scale
----------------
* One shuffle, by series.  ``prepare`` hash-partitions the samples by series
  once; deduplication, the per-series ordering pass and every later
  ``groupBy(series, t)`` reuse that partitioning (a hash partitioning on a
  subset of the grouping keys satisfies the clustering), so no further
  exchange runs until a query regroups by other labels.
* No copies of a sample for each window that holds it.  Counter functions emit
  each sample only at the grid times where it is the *last* or the *first*
  sample of the window, which is at most about two rows per grid point and
  series, whatever the window's length.  Growth, change counts and NaN flags
  come from per-series running sums taken at those two samples.
* Means, extremes and least-squares fits cut each series into blocks as long as
  the window.  A window is the end of one block and the start of the next, so
  two running aggregates, one from each edge of a block, cover it without
  copies and without subtraction: an odd value affects only windows holding it.

Series are bounded in length by the time span (one scrape per interval), so
the per-series ordering pass never holds more than one series' samples in a
sort group, however many series the table has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmill.sources.tables import CLUSTER_LABELS, LABELS

SERIES = ["metric"] + LABELS
US = 1_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation times in microseconds since the epoch: lo, lo + step, ..., hi."""

    lo: int
    hi: int
    step: int = 60 * US

    def times(self, spark) -> DataFrame:
        """One row per grid time, column ``t`` (microseconds)."""
        if self.hi < self.lo:
            return spark.range(0).select(F.col("id").alias("t"))
        n = (self.hi - self.lo) // self.step + 1
        return spark.range(n).select((F.lit(self.lo) + F.col("id") * F.lit(self.step)).alias("t"))

    @property
    def last(self) -> int:
        return self.hi


def grid_of(samples: DataFrame, step_seconds: int = 60) -> Grid:
    """The grid spanning a sample table: multiples of ``step`` from its first to last ts.

    Only the table's minimum and maximum timestamp travel to the driver.
    """
    step = step_seconds * US
    row = samples.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
        F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
    if row is None or row["lo"] is None:
        return Grid(0, -1, step)
    lo = -(-row["lo"] // step) * step
    hi = row["hi"] // step * step
    return Grid(lo, hi, step)


def _floor_to(x: Column, step: int) -> Column:
    return x - F.pmod(x, F.lit(step))


def _ceil_to(x: Column, step: int) -> Column:
    return _floor_to(x + F.lit(step - 1), step)


def _grid_range(start: Column, end: Column, grid: Grid) -> Column:
    """Grid times within [start, end] (microseconds), clipped to the grid; empty if none."""
    s = F.greatest(_ceil_to(start, grid.step), F.lit(grid.lo))
    e = F.least(_floor_to(end, grid.step), F.lit(grid.hi))
    return F.when(s <= e, F.sequence(s, e, F.lit(grid.step))).otherwise(
        F.array().cast("array<bigint>"))


def series_columns(frame: DataFrame) -> list[str]:
    """The metric and label columns of a frame of samples, whichever table it comes from."""
    known = {*SERIES, *CLUSTER_LABELS}
    return [c for c in frame.columns if c in known]


def finite(value: Column) -> Column:
    """The value, or 0 if it is infinite or not a number."""
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(0.0)).otherwise(value)


def prepare(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and annotate each with its place in its series.

    Equal (series, ts) samples count once, with the greatest value (NaN ranks
    highest, as in Spark's ordering).  Adds, per sample in ts order:

    ``tsu`` time in microseconds; ``idx`` 1-based position; ``prev_tsu``,
    ``prev_v``, ``next_tsu`` neighbours; running sums ``cum_reset`` (the value
    before each counter reset, so that growth = last - first + resets),
    ``cum_nan`` (pairs whose growth is no number), ``cum_inf`` (pairs of
    infinite growth, which the sum of resets leaves out) and ``cum_change`` (pairs whose values
    differ, two NaNs being equal).
    """
    keys = series_columns(samples)
    s = samples.select(*keys, F.unix_micros("ts").alias("tsu"), "value")
    s = s.repartition(*keys)
    s = s.groupBy(*keys, "tsu").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*keys).orderBy("tsu")
    s = s.withColumns({
        "idx": F.row_number().over(w),
        "prev_tsu": F.lag("tsu").over(w),
        "prev_v": F.lag("value").over(w),
        "next_tsu": F.lead("tsu").over(w),
    })
    has_prev = F.col("prev_tsu").isNotNull()
    infinite = F.lit(float("inf"))
    nan_pair = has_prev & (F.isnan("value") | F.isnan("prev_v") | (F.col("value") == -infinite)
                           | ((F.col("value") == infinite) & (F.col("prev_v") == infinite)))
    reset = has_prev & ~nan_pair & (F.col("value") < F.col("prev_v"))
    rise = has_prev & ~nan_pair & (F.col("value") == infinite)
    s = s.withColumns({
        "reset_add": F.when(reset | rise, finite(F.col("prev_v"))).otherwise(F.lit(0.0)),
        "inf_pair": F.when(rise, 1).otherwise(0),
        "nan_pair": F.when(nan_pair, 1).otherwise(0),
        "changed": F.when(has_prev & (F.col("value") != F.col("prev_v")), 1).otherwise(0),
    })
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.withColumns({
        "cum_reset": F.sum("reset_add").over(run),
        "cum_nan": F.sum("nan_pair").over(run),
        "cum_inf": F.sum("inf_pair").over(run),
        "cum_change": F.sum("changed").over(run),
    }).drop("reset_add", "nan_pair", "inf_pair", "changed")


def values_at(prepared: DataFrame, grid: Grid, lookback_seconds: int = 300) -> DataFrame:
    """Each series' latest sample in ``(t - lookback, t]`` at every grid time ``t``.

    A sample is the latest for the grid times in [ts, min(next ts, ts + lookback)),
    so every (series, t) comes from exactly one sample and no aggregation runs.
    Returns the series columns, ``t`` (microseconds), ``value`` and ``ts_us``.
    """
    w = lookback_seconds * US
    end = F.least(F.coalesce(F.col("next_tsu") - 1, F.col("tsu") + w - 1), F.col("tsu") + w - 1)
    return (
        prepared.select(*series_columns(prepared), "value", "tsu",
                        F.explode(_grid_range(F.col("tsu"), end, grid)).alias("t"))
        .withColumnRenamed("tsu", "ts_us")
    )


def _role(is_last: bool, ws: int):
    """Tag a grid time as the last or first sample's time for window ``ws`` (one-argument lambda)."""
    return lambda t: F.struct(t.alias("t"), F.lit(is_last).alias("is_last"),
                              F.lit(ws).cast("long").alias("ws"))


def window_stats(prepared: DataFrame, grid: Grid, window_seconds: int | list[int]) -> DataFrame:
    """Per series and grid time: the first and last sample of ``(t - w, t]`` and what lies between.

    Columns: series, ``t``, ``n`` (samples in the window), ``first_ts``,
    ``first_v``, ``last_ts``, ``last_v`` (microseconds / values), ``prev_ts``,
    ``prev_v`` (the sample before the last, when inside the window),
    ``delta`` (sum of consecutive differences with a drop adding the new
    value; NaN if any pair touches a NaN) and ``changes`` (pairs inside the
    window whose values differ).  Grid times with an empty window give no row.

    Given a list of window lengths, all are computed in the same pass and a
    ``window_seconds`` column tells them apart.
    """
    keys = series_columns(prepared)
    many = isinstance(window_seconds, (list, tuple))
    windows = list(window_seconds) if many else [window_seconds]
    tsu, prev_tsu = F.col("tsu"), F.col("prev_tsu")
    parts = []
    for ws in windows:
        w = ws * US
        last_end = F.least(F.coalesce(F.col("next_tsu") - 1, tsu + w - 1), tsu + w - 1)
        first_start = F.greatest(tsu, F.coalesce(prev_tsu + w, tsu))
        parts.append(F.transform(_grid_range(tsu, last_end, grid), _role(True, ws)))
        parts.append(F.transform(_grid_range(first_start, tsu + w - 1, grid), _role(False, ws)))
    fields = ["idx", "tsu", "value", "prev_tsu", "prev_v", "cum_reset", "cum_nan", "cum_inf", "cum_change"]
    point = F.struct(*fields)
    exploded = prepared.select(*keys, point.alias("p"), F.explode(F.concat(*parts)).alias("r"))
    ends = exploded.groupBy(*keys, F.col("r.ws").alias("window_seconds"),
                            F.col("r.t").alias("t")).agg(
        F.max(F.when(F.col("r.is_last"), F.col("p"))).alias("L"),
        F.max(F.when(~F.col("r.is_last"), F.col("p"))).alias("Fp"),
    )
    n = F.col("L.idx") - F.col("Fp.idx") + 1
    nan_in = (F.col("L.cum_nan") - F.col("Fp.cum_nan")) > 0
    inf_in = (F.col("L.cum_inf") - F.col("Fp.cum_inf")) > 0
    delta = F.when(nan_in, F.lit(float("nan"))).when(inf_in, F.lit(float("inf"))).otherwise(
        finite(F.col("L.value")) - finite(F.col("Fp.value")) + (F.col("L.cum_reset") - F.col("Fp.cum_reset")))
    inside = F.col("L.prev_tsu") > F.col("t") - F.col("window_seconds") * F.lit(US)
    out = ends.select(
        *keys, "window_seconds", "t",
        n.alias("n"),
        F.col("Fp.tsu").alias("first_ts"), F.col("Fp.value").alias("first_v"),
        F.col("L.tsu").alias("last_ts"), F.col("L.value").alias("last_v"),
        F.when(inside, F.col("L.prev_tsu")).alias("prev_ts"),
        F.when(inside, F.col("L.prev_v")).alias("prev_v"),
        delta.alias("delta"),
        (F.col("L.cum_change") - F.col("Fp.cum_change")).cast("double").alias("changes"),
    )
    return out if many else out.drop("window_seconds")


def growth(window_seconds: int | None = None) -> Column:
    """Counter growth of a window of :func:`window_stats`, reset-corrected and extrapolated to its edges.

    Null below two samples.  With span = last - first, gap = span / (n - 1),
    a = first - (t - w) and b = t - last (seconds): if delta > 0 and the first
    value is not negative, a is capped at span * first / delta (the counter
    cannot have started below zero); a or b of at least 1.1 gaps becomes half
    a gap; growth = delta * (span + a + b) / span.  The window length comes
    from ``window_seconds`` or, when None, from the ``window_seconds`` column.
    """
    w = F.lit(float(window_seconds)) if window_seconds is not None else \
        F.col("window_seconds").cast("double")
    several = F.when(F.col("n") >= 2, F.col("n"))
    span = F.when(several.isNotNull(), (F.col("last_ts") - F.col("first_ts")) / F.lit(float(US)))
    gap = span / (several - 1)
    a0 = (F.col("first_ts") - F.col("t")) / F.lit(float(US)) + w
    b0 = (F.col("t") - F.col("last_ts")) / F.lit(float(US))
    capped = F.when((F.col("delta") > 0) & ~F.isnan("delta") & (F.col("first_v") >= 0)
                    & ~F.isnan("first_v"),
                    F.least(a0, span * F.col("first_v") / F.col("delta"))).otherwise(a0)
    a = F.when(capped >= gap * 1.1, gap / 2).otherwise(capped)
    b = F.when(b0 >= gap * 1.1, gap / 2).otherwise(b0)
    return F.col("delta") * (span + a + b) / span


def increase(stats: DataFrame, window_seconds: int | None = None) -> DataFrame:
    """The windows of at least two samples with their counter growth, see :func:`growth`."""
    return stats.filter(F.col("n") >= 2).withColumn("increase", growth(window_seconds))


def rate(stats: DataFrame, window_seconds: int | None = None) -> DataFrame:
    """Per-second counter rate: increase / window."""
    w = F.lit(float(window_seconds)) if window_seconds is not None else \
        F.col("window_seconds").cast("double")
    return increase(stats, window_seconds).withColumn("rate", F.col("increase") / w)


def instant_rate(stats: DataFrame) -> DataFrame:
    """Per-second rate between the last two samples of the window (a drop counts the new value)."""
    diff = F.when(F.col("last_v") < F.col("prev_v"), F.col("last_v")).otherwise(
        F.col("last_v") - F.col("prev_v"))
    diff = F.when(F.isnan("last_v") | F.isnan("prev_v"), F.lit(float("nan"))).otherwise(diff)
    return stats.filter(F.col("prev_ts").isNotNull()).withColumn(
        "instant_rate", diff / ((F.col("last_ts") - F.col("prev_ts")) / F.lit(float(US))))


def window_halves(samples: DataFrame, grid: Grid, window_seconds: int, figures: dict[str, Column]) -> DataFrame:
    """Aggregates over both halves of every window ``(t - w, t]``: series columns, ``t``, ``early``, ``late``.

    Each series is cut into blocks of the window's length, so a window is the
    end of one block (``early``) and the start of the next (``late``); a half
    without samples is null.  ``figures`` are aggregates over ``value``, ``tsu``
    (microseconds) and ``x``, the seconds since the start of the sample's block.
    Takes any frame with series columns, ``tsu`` and ``value``.
    """
    keys, w = series_columns(samples), window_seconds * US
    tsu, start = F.col("tsu"), F.col("start")
    blocks = samples.select(*keys, "tsu", "value", _floor_to(tsu - 1, w).alias("start")).withColumn(
        "x", (tsu - start) / F.lit(float(US)))
    rising = Window.partitionBy(*keys, "start").orderBy("tsu")
    falling = Window.partitionBy(*keys, "start").orderBy(F.desc("tsu"))

    def running(order):
        frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(*(figure.over(frame).alias(name) for name, figure in figures.items()))

    points = blocks.withColumns({"late": running(rising), "following": F.lead("tsu").over(rising)}).withColumns(
        {"early": running(falling), "before": F.lead("tsu").over(falling)})
    # Grid times at which the sample is the last one of its own block, and the first one left of the block before.
    last = _grid_range(tsu, F.coalesce(F.col("following") - 1, start + w), grid)
    first = _grid_range(F.coalesce(F.col("before"), start + 1) + w, tsu + w - 1, grid)
    nothing = F.lit(None)
    halves = points.select(*keys, F.explode(last).alias("t"), nothing.alias("early"), "late").unionByName(
        points.select(*keys, F.explode(first).alias("t"), "early", nothing.alias("late")))
    return halves.groupBy(*keys, "t").agg(F.max("early").alias("early"), F.max("late").alias("late"))


def over_time(samples: DataFrame, grid: Grid, window_seconds: int) -> DataFrame:
    """Trailing mean, minimum, maximum and last value per series and grid time.

    The mean is NaN when any sample is NaN; minimum and maximum skip NaN unless
    every sample is NaN; the last value may be NaN.
    """
    v = F.col("value")
    halves = window_halves(samples, grid, window_seconds, {
        "n": F.count(F.lit(1)), "total": F.sum(v), "least": F.min(v),
        "greatest": F.max(F.when(~F.isnan(v), v)), "last": F.max_by(v, F.col("tsu"))})

    def both(name: str) -> Column:
        return F.coalesce(F.col(f"early.{name}"), F.lit(0)) + F.coalesce(F.col(f"late.{name}"), F.lit(0))

    return halves.select(
        *series_columns(samples), "t", (both("total") / both("n")).alias("avg_value"),
        F.least("early.least", "late.least").alias("min_value"),
        F.coalesce(F.greatest("early.greatest", "late.greatest"), F.lit(float("nan"))).alias("max_value"),
        F.when(F.col("late").isNotNull(), F.col("late.last")).otherwise(F.col("early.last")).alias("last_value"),
        both("n").alias("n"))


def regression(samples: DataFrame, grid: Grid, window_seconds: int) -> DataFrame:
    """Least-squares fit of value against x = ts - t (seconds) per series and grid time.

    Columns ``slope`` and ``intercept`` (the fitted value at ``t``); needs two
    samples; a sample that is no finite number gives NaN.  The halves of a window carry
    means and centred sums of products, which add up without loss of precision.
    """
    x, y = F.col("x"), F.col("value")
    n = F.count(F.lit(1))
    halves = window_halves(samples, grid, window_seconds, {
        "n": n, "x": F.avg(x), "y": F.avg(y), "xx": F.var_pop(x), "xy": F.covar_pop(x, y)})

    def of(half: str, name: str) -> Column:
        return F.coalesce(F.col(f"{half}.{name}"), F.lit(0.0))

    # Seconds from the edge between the two blocks.
    edge = _floor_to(F.col("t") - 1, window_seconds * US)
    fit = halves.select(
        *series_columns(samples), "t", ((F.col("t") - edge) / F.lit(float(US))).alias("at"),
        *(of(half, "n").alias(f"n{i}") for i, half in enumerate(("early", "late"))),
        (of("early", "x") - F.lit(float(window_seconds))).alias("x0"), of("late", "x").alias("x1"),
        *(of(half, name).alias(f"{name}{i}") for i, half in enumerate(("early", "late")) for name in ("y", "xx", "xy")))
    total = F.col("n0") + F.col("n1")
    share = F.col("n0") * F.col("n1") / total
    apart = F.when(share > 0, F.col("x1") - F.col("x0")).otherwise(0.0)
    rise = F.when(share > 0, F.col("y1") - F.col("y0")).otherwise(0.0)

    def pooled(name: str, between: Column) -> Column:
        return F.col("n0") * F.col(f"{name}0") + F.col("n1") * F.col(f"{name}1") + share * between

    def mean(name: str) -> Column:
        return (F.col("n0") * F.col(f"{name}0") + F.col("n1") * F.col(f"{name}1")) / total

    return fit.where(total >= 2).withColumn(
        "slope", F.try_divide(pooled("xy", apart * rise), pooled("xx", apart * apart))).select(
        *series_columns(samples), "t", total.cast("long").alias("n"), "slope",
        (mean("y") + F.col("slope") * (F.col("at") - mean("x"))).alias("intercept"))


def counted_up(before: Column, after: Column) -> Column:
    """Growth of a counter between two samples: a drop counts the new value, NaN gives NaN."""
    return (F.when(F.isnan(before) | F.isnan(after), F.lit(float("nan")))
            .when(after < before, after).otherwise(after - before))


def window_growth(samples: DataFrame, window_seconds: int, slide_seconds: int | None = None) -> DataFrame:
    """Per series and window [start, start + length): sample count, first and last value, and growth.

    Windows follow each other, or start every ``slide_seconds``.  Growth sums
    consecutive differences inside the window, a drop adding the new value
    instead (0 for one sample; NaN when a pair touches a NaN).  A window's samples
    are gathered into a small sorted array (one per scrape, bounded by the
    window length), so this is a single aggregate that also runs on a stream.
    """
    window = F.window("ts", f"{window_seconds} seconds", f"{slide_seconds or window_seconds} seconds")
    keys = series_columns(samples)
    gathered = samples.groupBy(*keys, window).agg(
        F.array_sort(F.collect_set(F.struct(F.unix_micros("ts").alias("tsu"), "value"))).alias("all"))
    # Of samples with equal time the last, which has the greatest value, counts.
    points = gathered.withColumn("pts", F.filter("all", lambda p, i: ~F.coalesce(
        F.get("all", i + 1)["tsu"] == p["tsu"], F.lit(False))))

    def step(acc, i):
        return acc + counted_up(F.element_at(F.col("pts"), i - 1)["value"], F.element_at(F.col("pts"), i)["value"])

    growth = F.when(F.size("pts") < 2, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(2), F.size("pts")), F.lit(0.0), step))
    return points.select(*keys, F.col("window.start").alias("window_start"), F.size("pts").cast("long").alias("samples"),
                         F.element_at("pts", 1)["value"].alias("first_value"),
                         F.element_at("pts", -1)["value"].alias("last_value"), growth.alias("growth"))
