"""Alert message templates: ``{{ $labels.NAME }}`` and ``{{ $value | fn }}`` placeholders.

Formatting follows the alerting conventions for numbers:

* ``$value``: shortest round-trip decimal; exponent form (``1.5e+09`` style)
  when the decimal exponent is below -4 or at least 21.
* ``humanize``: SI prefixes by 1000 (k M G T P E Z Y, or m u n p f a z y for
  small numbers) until 1 <= |v| < 1000, four significant digits.
* ``humanize1024``: binary prefixes by 1024 (Ki Mi Gi Ti Pi Ei Zi Yi).
* ``humanizePercentage``: v * 100 with four significant digits and '%'.
* ``humanizeDuration``: 'Dd Hh Mm Ss' from the first nonzero unit, seconds
  alone as '<x>s', and below one second '<x>ms'.

0, NaN, +Inf and -Inf print plainly.  Rendering is a per-row helper applied
in Arrow batches (a pandas UDF) over the alert table.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACEHOLDER = re.compile(r"\{\{\s*(\$labels\.([A-Za-z_][A-Za-z0-9_]*)|\$value)\s*(?:\|\s*([A-Za-z0-9]+)\s*)?\}\}")

# Decimal prefixes for large and small magnitudes, and binary prefixes.
SI_LARGE = ["k", "M", "G", "T", "P", "E", "Z", "Y"]
SI_SMALL = ["m", "u", "n", "p", "f", "a", "z", "y"]
BINARY = ["Ki", "Mi", "Gi", "Ti", "Pi", "Ei", "Zi", "Yi"]


def _plain(v: float) -> str | None:
    if v != v:
        return "NaN"
    if v == math.inf:
        return "+Inf"
    if v == -math.inf:
        return "-Inf"
    if v == 0:
        return "0"
    return None


def sig4(v: float) -> str:
    """Four significant digits, trailing zeros trimmed (the %.4g convention)."""
    s = "%.4g" % v
    if "e" in s:
        mant, exp = s.split("e")
        sign = exp[0]
        digits = exp[1:].lstrip("0") or "0"
        s = f"{mant}e{sign}{digits.zfill(2)}"
    return s


def format_value(v: float) -> str:
    """Shortest round-trip decimal; exponent form below 1e-4 or from 1e21."""
    p = _plain(v)
    if p is not None:
        return p
    d = Decimal(repr(v))
    sign, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e10 = len(digits) + exp - 1
    neg = "-" if sign else ""
    if e10 < -4 or e10 >= 21:
        mant = ds[0] + ("." + ds[1:] if len(ds) > 1 else "")
        return f"{neg}{mant}e{'+' if e10 >= 0 else '-'}{abs(e10):02d}"
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def humanize(v: float) -> str:
    p = _plain(v)
    if p is not None:
        return p
    prefix = ""
    if abs(v) >= 1:
        for pre in SI_LARGE:
            if abs(v) < 1000:
                break
            v /= 1000
            prefix = pre
    else:
        for pre in SI_SMALL:
            if abs(v) >= 1:
                break
            v *= 1000
            prefix = pre
    return sig4(v) + prefix


def humanize1024(v: float) -> str:
    p = _plain(v)
    if p is not None:
        return p
    prefix = ""
    if abs(v) >= 1:
        for pre in BINARY:
            if abs(v) < 1024:
                break
            v /= 1024
            prefix = pre
    return sig4(v) + prefix


def humanize_percentage(v: float) -> str:
    p = _plain(v)
    if p is not None:
        return p
    return sig4(v * 100) + "%"


def humanize_duration(v: float) -> str:
    p = _plain(v)
    if p is not None:
        return p
    if abs(v) < 1:
        return sig4(v * 1000) + "ms"
    sign = "-" if v < 0 else ""
    secs = int(abs(v))
    days, rem = divmod(secs, 86400)
    hours, rem = divmod(rem, 3600)
    minutes, seconds = divmod(rem, 60)
    if days:
        return f"{sign}{days}d {hours}h {minutes}m {seconds}s"
    if hours:
        return f"{sign}{hours}h {minutes}m {seconds}s"
    if minutes:
        return f"{sign}{minutes}m {seconds}s"
    return sign + sig4(abs(v)) + "s"


FORMATTERS = {
    None: format_value,
    "humanize": humanize,
    "humanize1024": humanize1024,
    "humanizePercentage": humanize_percentage,
    "humanizeDuration": humanize_duration,
}


def render_all(template: str | None, values: list, labels: dict[str, list]) -> list:
    """One template for many alerts: their values, and a list for each label; other text is copied."""
    if template is None:
        return [None] * len(values)

    def formatted(text: str, name: str | None) -> str:
        try:
            return FORMATTERS[name](float(text)) if name in FORMATTERS else text
        except ValueError:
            return text

    parts, at = [], 0
    for m in PLACEHOLDER.finditer(template):
        parts.append([template[at:m.start()]] * len(values))
        at, (label, name) = m.end(), m.group(2, 3)
        if label is None:
            fmt = FORMATTERS.get(name, format_value)
            parts.append([fmt(float("nan") if v is None else float(v)) for v in values])
        else:
            texts = ["" if v is None else str(v) for v in labels.get(label, [None] * len(values))]
            parts.append([formatted(t, name) if name and t else t for t in texts])
    return list(map("".join, zip(*parts, [template[at:]] * len(values))))


def render(template: str | None, value: float | None, labels: dict) -> str | None:
    """The message of one alert."""
    return render_all(template, [value], {k: [v] for k, v in labels.items()})[0]


def render_column(template: Column, value: Column, labels: Column) -> Column:
    """Rendered messages as a column; ``labels`` is a struct of label columns.

    The alerts of one template are rendered together, and only the labels that it names are read.
    """
    @F.pandas_udf(T.StringType())
    def _render(tpl: pd.Series, val: pd.Series, lab: pd.DataFrame) -> pd.Series:
        out = pd.Series([None] * len(tpl), dtype=object)
        for text, rows in tpl.groupby(tpl).indices.items():
            named = {m.group(2) for m in PLACEHOLDER.finditer(text)} & set(lab.columns)
            own = {c: [None if x is None or x != x else x for x in lab[c].to_numpy()[rows]] for c in named}
            out.iloc[rows] = render_all(text, val.to_numpy()[rows].tolist(), own)
        return out

    return _render(template, value, labels)
