"""Column expressions for numbers: cleaning typed-in text and IEEE arithmetic.

Spark runs with ANSI mode on, so a bad cast or a division by zero raises.  The
helpers here never raise: text that is not a decimal number becomes null, and
division follows IEEE 754 (x/0 is +Inf, -Inf or NaN) the way metric queries
expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number(col: Column | str) -> Column:
    """Typed-in money or clock text to double.

    Every comma is removed (so ``21,000`` is 21000 and ``8,5`` is 85), spaces
    are trimmed, and the rest must be a plain decimal number; anything else,
    such as ``08:30:00`` or ``9.999.999``, is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(F.regexp_replace(c, ",", ""))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def ieee_divide(num: Column, den: Column) -> Column:
    """num / den with IEEE results: x/0 is +Inf for x > 0, -Inf for x < 0, NaN for 0 or NaN."""
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(F.isnan(num) | (num == 0), F.lit(float("nan")))
        .when(num > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def ieee_compare(value: Column, op: Column | str, threshold: Column) -> Column:
    """value <op> threshold with IEEE semantics; NaN passes only '!='.

    Spark orders NaN above every number and treats NaN = NaN as true, so each
    comparison is guarded explicitly.
    """
    op_col = F.lit(op) if isinstance(op, str) else op
    any_nan = F.isnan(value) | F.isnan(threshold)
    return (
        F.when(op_col == "!=", any_nan | (value != threshold))
        .when(any_nan, F.lit(False))
        .when(op_col == ">", value > threshold)
        .when(op_col == "<", value < threshold)
        .when(op_col == ">=", value >= threshold)
        .when(op_col == "<=", value <= threshold)
        .when(op_col == "==", value == threshold)
        .otherwise(F.lit(False))
    )


def nan_ignoring_max(col: Column) -> Column:
    """max over a group that skips NaN unless every value is NaN (aggregate expression)."""
    return F.coalesce(F.max(F.when(~F.isnan(col), col)), F.max(col))


# The JVM's exponent form of a double: sign, integer digit(s), fraction digits, exponent.
_EXPONENT_FORM = r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$"


def shortest_decimal(col: Column) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole numbers print without a decimal point (``3`` not ``3.0``); NaN prints
    as ``NaN``.  Uses the JVM's shortest-repr conversion, then rewrites its
    exponent form (``1.5E10``) into positional digits.
    """
    s = col.cast("string")
    mant = F.regexp_extract(s, _EXPONENT_FORM, 0)
    sign = F.regexp_extract(s, _EXPONENT_FORM, 1)
    ip = F.regexp_extract(s, _EXPONENT_FORM, 2)
    fp = F.regexp_replace(F.regexp_extract(s, _EXPONENT_FORM, 3), "0+$", "")
    ex = F.regexp_extract(s, _EXPONENT_FORM, 4).try_cast("int")
    digits = F.concat(ip, fp)
    # position of the decimal point relative to the start of digits
    point = F.length(ip) + ex
    positional = F.when(
        point >= F.length(digits),
        F.concat(sign, digits, F.repeat(F.lit("0"), point - F.length(digits))),
    ).when(
        point <= 0,
        F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits),
    ).otherwise(
        F.concat(sign, digits.substr(F.lit(1), point), F.lit("."),
                 digits.substr(point + 1, F.length(digits)))
    )
    plain = F.regexp_replace(s, r"\.0$", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("+Inf"))
        .when(col == float("-inf"), F.lit("-Inf"))
        .when(mant != "", positional)
        .otherwise(plain)
    )
