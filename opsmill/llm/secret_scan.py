"""Secrets in text: fixed forms by pattern, others by Shannon entropy over sliding windows.

Candidate strings are unbroken runs of key characters.  A window moves over
each candidate; its entropy is kept up to date from the counts of the character
that enters and the one that leaves.  A candidate whose character class reaches
its entropy limit in any window is reported, unless an allow-list pattern
matches it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import map_columns

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``characters`` alone, judged by windows of ``window`` characters."""

    characters: str
    window: int
    bits: float


#: Narrowest class first; a candidate is judged by the first class that covers it.
CLASSES = (
    CharacterClass("0123456789ABCDEFabcdef", 24, 3.0),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 20, 3.7),
)

#: A run of letters that looks like words: of one case, or with capitals only where words of three letters or more begin.
_WORDS = r"([a-z]+|[A-Z]+|[A-Z]?[a-z]+([A-Z][a-z]{2,})*)"
#: Strings that look random but are no secrets: UUIDs, paths and slugs of words, placeholders, plain numbers.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    rf"(/?{_WORDS}[0-9]{{0,4}}|/?[0-9]{{1,8}})([/_-]+({_WORDS}[0-9]{{0,4}}|[0-9]{{1,8}}))*[/_-]*",
    r".*(EXAMPLE|example|0123456789|abcdefgh|xxxx|XXXX).*",
    r"[0-9+/_=-]*",
)


def peak_entropy(text: str, window: int) -> float:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters of ``text``."""
    size = min(window, len(text))
    if not size:
        return 0.0
    part = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the counts
    for c in text[:size]:
        n = counts.get(c, 0)
        total += part[n + 1] - part[n]
        counts[c] = n + 1
    least = total
    for gone, come in zip(text, text[size:]):
        n = counts[gone]
        total += part[n - 1] - part[n]
        counts[gone] = n - 1
        n = counts.get(come, 0)
        total += part[n + 1] - part[n]
        counts[come] = n + 1
        least = min(least, total)
    return math.log2(size) - least / size


def find_spans(text: str, classes=CLASSES, allowed: re.Pattern = re.compile("|".join(ALLOWED))) -> list:
    """All spans ``(start, kind number, end)`` of a text, in order; positions count code points.

    The fixed forms are found leftmost and without overlap for each kind.
    Entropy spans are added where no fixed form lies.
    """
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    # Every other form is an unbroken run of at least 20 characters.
    if any(len(w) >= 20 for w in text.split()):
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        fixed, at = sorted(spans), 0
        reached = 0  # end of the fixed forms that start before the candidate's end
        for m in _CANDIDATE.finditer(text):
            while at < len(fixed) and fixed[at][0] < m.end():
                reached = max(reached, fixed[at][2])
                at += 1
            word = m.group()
            if reached > m.start() or allowed.fullmatch(word):
                continue
            rule = next((c for c in classes if not word.strip(c.characters)), None)
            if rule and peak_entropy(word, rule.window) >= rule.bits:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redact(text: str, spans: list, mask: str = "[secret]") -> str:
    """The text with each stretch covered by spans replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Columns ``id_col``, ``redacted`` and ``spans`` (array of start, kind, end) for every row.

    A null text has no spans and stays null; an empty one stays empty.  Repeated
    rows each give their own row.
    """
    def make():
        pattern = re.compile("|".join(allowed))

        def convert(keys, texts):
            texts = texts.to_pylist()
            found = [find_spans(t, allowed=pattern) if t else [] for t in texts]
            return (keys, [redact(t, s) if s else t for t, s in zip(texts, found)],
                    [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in found])

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col],
                       f"`{id_col}` {kind}, redacted string, spans array<struct<start:int,kind:string,end:int>>", make)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = scan_texts(spark.read.parquet(f"{root}/documents.parquet")).drop("redacted")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), count("entropy"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with their secrets masked; all rows and columns stay, ``n_chars`` follows the text."""
    def make():
        def convert(texts, *others):
            texts = [redact(t, s) if t and (s := find_spans(t)) else t for t in texts.to_pylist()]
            return texts, *others, [None if t is None else len(t) for t in texts]

        return convert

    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    out = map_columns(docs, ["text", *others], f"text string{', ' * bool(kept)}{kept}, n_chars long", make)
    return out.select(docs.columns)
