"""Heartbeat probe failure policy: failure runs and failures in a moving window per target.

Per target, probes are ordered by (sent_at, probe_id).  A probe failed when it
is not ok or its latency exceeds the budget (an ok probe without latency did
not fail).  ``consecutive_failures`` is the run of failures ending at a probe;
``window_failures`` counts failures of the target in (sent_at - window, sent_at].

Distribution: a single target may hold a large share of all probes, so no step
orders a whole target in one task.  Probes are cut into (target, time bucket)
groups; each group is ordered on its own, and the two things that cross a
bucket edge are stitched explicitly:

* runs: each bucket's summary (size, trailing run, all failed) is scanned in
  bucket order per target — a table of one row per bucket — to give the run
  carried into the next bucket;
* the moving window: failed probes within ``window`` of a bucket's end are
  also sent to the next bucket as context rows, counted but not output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
#: Seconds that failures count, and failures in a row or within that time that raise an alert.
WINDOW_S, RUN_LIMIT, WINDOW_LIMIT = 360, 4, 6
OUTPUT = ["probe_id", "target", "sent_at", "failed", "consecutive_failures", "window_failures",
          "alert"]


def mark_failures(probes: DataFrame, budget_ms: float = 60.0) -> DataFrame:
    """Add ``failed``: not ok, or latency above the budget."""
    over = F.coalesce(F.col("latency_ms") > F.lit(budget_ms), F.lit(False))
    return probes.withColumn("failed", ~F.col("ok") | over)


def with_alerts(figures: DataFrame, run_limit: int = RUN_LIMIT, window_limit: int = WINDOW_LIMIT) -> DataFrame:
    """The output columns, with an alert from either limit on."""
    return figures.withColumn("alert", (F.col("consecutive_failures") >= run_limit)
                              | (F.col("window_failures") >= window_limit)).select(*OUTPUT)


def probe_failures(probes: DataFrame, budget_ms: float = 60.0, window_seconds: int = WINDOW_S,
                   run_limit: int = RUN_LIMIT, window_limit: int = WINDOW_LIMIT,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Failure runs, moving-window failure counts and alerts for every probe."""
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    b_us, w_us = bucket_seconds * US, window_seconds * US
    p = mark_failures(probes, budget_ms).select(
        "probe_id", "target", "sent_at", "failed",
        F.unix_micros("sent_at").alias("tu"))
    p = p.withColumn("bucket", F.floor(F.col("tu") / F.lit(b_us)).cast("long"))

    # Runs inside each bucket.
    order = Window.partitionBy("target", "bucket").orderBy("tu", "probe_id")
    rn = F.row_number().over(order)
    p = p.withColumn("rn", rn)
    last_ok = F.max(F.when(~F.col("failed"), F.col("rn"))).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    p = p.withColumn("last_ok", last_ok)

    # Bucket summaries, scanned in bucket order per target to carry runs across edges.
    summ = p.groupBy("target", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(~F.col("failed"), F.col("rn"))).alias("last_ok_rn"))
    summ = summ.select(
        "target", "bucket", F.col("n").cast("long").alias("n"),
        (F.col("n") - F.coalesce(F.col("last_ok_rn"), F.lit(0))).cast("long").alias("trailing"),
        F.col("last_ok_rn").isNull().alias("all_failed"))
    bw = Window.partitionBy("target").orderBy("bucket")
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn("cum_n", F.sum("n").over(bw.rowsBetween(Window.unboundedPreceding, 0)))
    brk = ~F.col("all_failed")
    summ = summ.withColumns({
        "brk_trailing": F.last(F.when(brk, F.col("trailing")), ignorenulls=True).over(before),
        "brk_cum": F.last(F.when(brk, F.col("cum_n")), ignorenulls=True).over(before),
        "prev_cum": F.coalesce(F.sum("n").over(before), F.lit(0)),
    })
    carry = (F.coalesce(F.col("brk_trailing"), F.lit(0))
             + F.col("prev_cum") - F.coalesce(F.col("brk_cum"), F.lit(0)))
    summ = summ.select("target", "bucket", carry.alias("carry_in"))
    p = p.join(summ, ["target", "bucket"])
    run = F.when(~F.col("failed"), F.lit(0)).when(
        F.col("last_ok").isNotNull(), F.col("rn") - F.col("last_ok")).otherwise(
        F.col("rn") + F.col("carry_in"))

    # Moving window: failed probes near a bucket's end also count in the next bucket.
    fails = p.filter("failed").select("target", "bucket", "tu")
    context = fails.filter(F.col("tu") + w_us > (F.col("bucket") + 1) * b_us).select(
        "target", (F.col("bucket") + 1).alias("bucket"), "tu")
    counted = (p.select("target", "bucket", "tu", F.col("failed").cast("int").alias("f"),
                        F.lit(False).alias("ctx"), "probe_id")
               .unionByName(context.select("target", "bucket", "tu", F.lit(1).alias("f"),
                                           F.lit(True).alias("ctx"),
                                           F.lit(None).cast("long").alias("probe_id"))))
    rw = (Window.partitionBy("target", "bucket").orderBy("tu")
          .rangeBetween(-(w_us - 1), 0))
    counted = counted.withColumn("window_failures", F.sum("f").over(rw)).filter(~F.col("ctx"))
    out = p.withColumn("consecutive_failures", run.cast("long")).join(
        counted.select("probe_id", "target", "bucket", "window_failures"),
        ["probe_id", "target", "bucket"])
    return with_alerts(out.withColumn("window_failures", F.col("window_failures").cast("long")), run_limit, window_limit)
