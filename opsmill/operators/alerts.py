"""Alerting: threshold rules over series, pending/firing runs, inhibition, messages, notifications."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsmill.functions.numbers import ieee_compare
from opsmill.functions.templates import render_column
from opsmill.operators.series import SERIES
from opsmill.sources.tables import LABELS

ALERT_COLUMNS = ["rule_id", "alertname", "severity", "labels", "namespace", "t", "value", "state",
                 "active_at", "muted", "summary"]


def label_value(name: Column) -> Column:
    """The value of the label whose name is in ``name`` (a column), '' when null or unknown."""
    expr = reduce(lambda acc, lab: acc.when(name == lab, F.col(lab)),
                  LABELS[1:], F.when(name == LABELS[0], F.col(LABELS[0])))
    return F.coalesce(expr, F.lit(""))


def labels_text() -> Column:
    """Non-null labels as name="value" in table order, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNotNull(),
                                     F.concat(F.lit(f'{c}="'), F.col(c), F.lit('"')))
                              for c in LABELS])


def rule_series(values: DataFrame, rules: DataFrame) -> DataFrame:
    """``values`` joined with every rule that selects their series, and whether its condition ``holds``.

    A rule selects the series of its metric whose ``match_label`` value (null as
    '') wholly matches ``match_regex`` (all series when the regex is null).
    Comparisons follow IEEE rules: NaN passes only '!='.  The rule table is a
    fixed configuration table and is broadcast.
    """
    r = rules.select("rule_id", "alertname", "metric", "match_label", "match_regex", "op",
                     "threshold", "hold_seconds", "severity", "summary")
    j = values.join(F.broadcast(r), "metric")
    anchored = F.concat(F.lit("^(?:"), F.col("match_regex"), F.lit(")$"))
    selected = F.col("match_regex").isNull() | F.expr(
        "coalesce(_label_value rlike _anchored, false)")
    j = j.withColumn("_label_value", label_value(F.col("match_label"))).withColumn(
        "_anchored", anchored)
    return j.filter(selected).withColumn(
        "holds", ieee_compare(F.col("value"), F.col("op"), F.col("threshold"))).drop("_label_value", "_anchored")


def evaluate_rules(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows where a rule's condition holds for one of its series at a grid time.

    ``values`` holds instant values (series columns, ``t``, ``value``).
    """
    return rule_series(values, rules).filter("holds").drop("holds")


def alert_runs(rows: DataFrame, keys: list[str], step_us: int) -> DataFrame:
    """Runs of consecutive grid times per key: ``active_at`` and ``state`` (pending/firing).

    A missed grid step starts a new run.  State is firing once the run has
    lasted ``hold_seconds``.  Partitions are one alert series each, bounded by
    the number of grid times.
    """
    w = Window.partitionBy(*keys).orderBy("t")
    island = (F.col("t") / F.lit(step_us)).cast("long") - F.row_number().over(w)
    rows = rows.withColumn("_island", island)
    rows = rows.withColumn("active_at", F.min("t").over(Window.partitionBy(*keys, "_island")))
    return rows.drop("_island").withColumn("state", state_of(F.col("t"), F.col("active_at"), F.col("hold_seconds")))


def state_of(t: Column, active_at: Column, hold_seconds: Column) -> Column:
    """An alert fires once its run has lasted ``hold_seconds``; times in microseconds."""
    return F.when(t - active_at >= hold_seconds * F.lit(1_000_000), F.lit("firing")).otherwise(F.lit("pending"))


def inhibit(alerts: DataFrame) -> DataFrame:
    """Add ``muted``.

    At the same time, a firing critical alert mutes warning and info alerts of
    the same alert name and namespace, a firing warning mutes info, and a
    firing InfoInhibitor mutes info alerts of its namespace (null namespaces
    compare equal).  The muting flags are aggregated per group and time and
    joined back, which keeps a hot namespace from landing in one sorted window.
    """
    firing = F.col("state") == "firing"
    by_name = alerts.groupBy("alertname", "namespace", "t").agg(
        F.max(firing & (F.col("severity") == "critical")).alias("_crit"),
        F.max(firing & (F.col("severity") == "warning")).alias("_warn"))
    by_ns = alerts.groupBy("namespace", "t").agg(
        F.max(firing & (F.col("alertname") == "InfoInhibitor")).alias("_inhib"))
    a = alerts.alias("a")
    j = a.join(by_name.alias("n"), (F.col("a.alertname") == F.col("n.alertname"))
               & F.col("a.namespace").eqNullSafe(F.col("n.namespace"))
               & (F.col("a.t") == F.col("n.t")), "left")
    j = j.join(by_ns.alias("i"), F.col("a.namespace").eqNullSafe(F.col("i.namespace"))
               & (F.col("a.t") == F.col("i.t")), "left")
    sev = F.col("a.severity")
    muted = ((sev.isin("warning", "info") & F.coalesce(F.col("_crit"), F.lit(False)))
             | ((sev == "info") & F.coalesce(F.col("_warn"), F.lit(False)))
             | ((sev == "info") & F.coalesce(F.col("_inhib"), F.lit(False))))
    return j.select("a.*", muted.alias("muted"))


def threshold_alerts(values: DataFrame, rules: DataFrame, step_us: int) -> DataFrame:
    """Alert timeline: rule, labels, time, value, state, activation time, muting, message."""
    rows = evaluate_rules(values, rules)
    rows = alert_runs(rows, ["rule_id"] + SERIES, step_us)
    rows = rows.withColumn("labels", labels_text())
    rows = inhibit(rows)
    summary = render_column(F.col("summary"), F.col("value"), F.struct(*LABELS))
    return rows.withColumn("summary", summary).select(*ALERT_COLUMNS)


# Notification policy: alerts grouped by namespace, first notice after 30 s,
# changes every 5 min, repeats after 12 h; InfoInhibitor and Watchdog go to the null receiver.
GROUP_WAIT_S = 30
GROUP_INTERVAL_S = 300
REPEAT_INTERVAL_S = 12 * 3600
ROUTES = [("InfoInhibitor|Watchdog", "null")]
DEFAULT_RECEIVER = "null"

NOTICE_SCHEMA = T.StructType([
    T.StructField("receiver", T.StringType()), T.StructField("namespace", T.StringType()),
    T.StructField("sent_at", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("alerts", T.LongType()), T.StructField("alertnames", T.StringType())])


def route(alertname: Column, routes=ROUTES, default: str = DEFAULT_RECEIVER) -> Column:
    """Receiver of an alert: the first route whose regex wholly matches its name."""
    expr = None
    for pattern, receiver in routes:
        cond = alertname.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(receiver)) if expr is None else expr.when(cond, F.lit(receiver))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def notifications(alerts: DataFrame, wait_s: int = GROUP_WAIT_S,
                  interval_s: int = GROUP_INTERVAL_S, repeat_s: int = REPEAT_INTERVAL_S,
                  routes=ROUTES, default: str = DEFAULT_RECEIVER) -> DataFrame:
    """Notifications per receiver and namespace group.

    Firing, unmuted alerts are reduced to one row per (receiver, namespace,
    grid time) with a fingerprint of the active alerts, so a group's timeline has at
    most one row per grid time however many series fire.  Each timeline is
    then replayed in time order: the first notice goes out ``wait_s`` after
    the group appears, a changed alert set is sent at the next
    ``interval_s`` boundary after the last notice, and an unchanged set is
    repeated after ``repeat_s``.
    """
    active = alerts.filter((F.col("state") == "firing") & ~F.col("muted"))
    active = active.withColumn("receiver", route(F.col("alertname"), routes, default))
    # Each alert once; a sum of hashes tells sets of alerts apart in any order, so no task gathers a namespace.
    group = ["receiver", "namespace", "t"]
    alert = F.xxhash64("alertname", "labels").cast("decimal(20,0)")
    per_t = active.groupBy(*group, "alertname", "labels").agg(F.lit(1).alias("one")).groupBy(*group).agg(
        F.count("*").alias("n"), F.sum(alert).cast("string").alias("fp"),
        F.array_join(F.array_sort(F.collect_set("alertname")), ",").alias("alertnames"))
    wait, interval, repeat = wait_s * 1_000_000, interval_s * 1_000_000, repeat_s * 1_000_000

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        out = []
        last_sent, last_fp, prev_t, pending_since = None, None, None, None
        for rec in pdf.itertuples(index=False):
            t = int(rec.t)
            if prev_t is None or t - prev_t > 60_000_000:
                # The group (re)appears: wait before the first notice.
                last_sent, last_fp, pending_since = None, None, t
            prev_t = t
            if last_sent is None:
                if t - pending_since >= wait:
                    out.append((rec.receiver, rec.namespace, t, "first", rec.n, rec.alertnames))
                    last_sent, last_fp = t, rec.fp
                continue
            if rec.fp != last_fp and t - last_sent >= interval:
                out.append((rec.receiver, rec.namespace, t, "changed", rec.n, rec.alertnames))
                last_sent, last_fp = t, rec.fp
            elif rec.fp == last_fp and t - last_sent >= repeat:
                out.append((rec.receiver, rec.namespace, t, "repeat", rec.n, rec.alertnames))
                last_sent = t
        return pd.DataFrame(out, columns=[f.name for f in NOTICE_SCHEMA.fields])

    return per_t.groupBy("receiver", "namespace").applyInPandas(replay, NOTICE_SCHEMA)
