"""Recording rules as a table: in which order they can run, and how one is evaluated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from opsmill.functions.numbers import ieee_divide
from opsmill.sources.tables import LABELS

#: What a rule computes: the series it reads, as rates over a time or as values, and how they are aggregated in turn.
#: A step keeps the labels in ``keep``, or all but those in ``drop`` where ``keep`` is null.
TERM = ("struct<reads: string, unless_label: string, unless_regex: string, rate_seconds: int, "
        "steps: array<struct<fn: string, keep: array<string>, drop: array<string>>>>")
#: A rule records its ``value``, divided by its ``divisor`` where it has one.
RULES = f"record string, value {TERM}, divisor {TERM}"

SERIES_FRAME = ["t", *LABELS, "value"]
AGGREGATES = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}


def terms(rule: Row) -> list[Row]:
    return [term for term in (rule.value, rule.divisor) if term is not None]


def run_order(rules: list[Row]) -> tuple[list[list[Row]], dict[str, str]]:
    """Rules in stages, each of which reads only samples and earlier stages; and why the others cannot run.

    Several rules may record the same name; a rule that reads it waits for all of them.
    """
    reads: dict[str, set[str]] = {}
    for rule in rules:
        reads.setdefault(rule.record, set()).update(term.reads for term in terms(rule))
    reads = {record: needed & reads.keys() for record, needed in reads.items()}
    stages, done = [], set()
    while ready := {r for r, needed in reads.items() if r not in done and needed <= done}:
        stages.append([rule for rule in rules if rule.record in ready])
        done |= ready

    def needs(record: str) -> set[str]:
        found, new = set(), {record}
        while new := set().union(*(reads[r] for r in new)) - found:
            found |= new
        return found

    return stages, {r: "in a cycle" if r in needs(r) else "needs a rule in a cycle" for r in reads if r not in done}


def evaluate_term(term: Row, series: DataFrame) -> DataFrame:
    """The term over ``series`` (:data:`SERIES_FRAME`, already of the metric it reads); labels it does not keep are null."""
    frame = series
    if term.unless_label:
        hit = F.coalesce(F.col(term.unless_label), F.lit("")).rlike(f"^(?:{term.unless_regex})$")
        frame = frame.where(~hit)
    for step in term.steps or []:
        kept = [c for c in LABELS if (c in step.keep if step.keep is not None else c not in (step.drop or []))]
        frame = frame.groupBy("t", *kept).agg(AGGREGATES[step.fn]("value").cast("double").alias("value"))
        frame = frame.select("t", *(F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in LABELS), "value")
    return frame


def evaluate_rule(rule: Row, series_of) -> DataFrame:
    """What a rule records (``metric`` and :data:`SERIES_FRAME`); ``series_of`` gives the series that a term reads."""
    value = evaluate_term(rule.value, series_of(rule.value))
    if rule.divisor is not None:
        by = evaluate_term(rule.divisor, series_of(rule.divisor)).alias("by")
        value = value.alias("own")
        same = reduce(lambda a, b: a & b, (F.col(f"own.{c}").eqNullSafe(F.col(f"by.{c}")) for c in ["t", *LABELS]))
        value = value.join(by, same).select("own.t", *(f"own.{c}" for c in LABELS),
                                            ieee_divide(F.col("own.value"), F.col("by.value")).alias("value"))
    return value.select(F.lit(rule.record).alias("metric"), *SERIES_FRAME)
