"""Quality from compression: which of two dictionaries, built from good and bad texts, fits a text better.

Each window of a text is compressed with both zstandard dictionaries.  The
difference of the two sizes, over the larger one, says which kind of text the
window is like.  Texts that repeat themselves compress to almost nothing with
either, so the compressed share of the text counts too.  A logistic fit on
labelled texts that built no dictionary turns these figures into a probability.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import free_name, map_columns, sample_by_class

#: Labelled texts read for each label: half of them build dictionaries, half calibrate.
PER_LABEL = 3000
#: Bytes of a text that are compressed at once.
WINDOW_BYTES = 2000
DICTIONARY_BYTES = 110 * 1024
LEVEL = 3
#: Documents are predicted good from this score on; low, because a lost good text costs more.
GOOD_FROM = 0.3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]


def _sizes(good: bytes, bad: bytes):
    """A function that gives the compressed sizes of some bytes with each dictionary."""
    import zstandard

    compressors = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
    return lambda data: [len(c.compress(data)) for c in compressors]


def _figures(text: str, sizes) -> list[float]:
    """Least and mean size difference over a text's windows, least and mean compressed share, length."""
    data = text.encode()
    if not data:
        return [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    # Windows of equal length, so that no short rest is judged alone.
    n = -(-len(data) // WINDOW_BYTES)
    cuts = [len(data) * i // n for i in range(n + 1)]
    good, bad = np.array([sizes(data[a:b]) for a, b in zip(cuts, cuts[1:])], "f8").T
    difference, share = (bad - good) / np.maximum(good, bad), np.minimum(good, bad) / (len(data) / n)
    return [difference.min(), difference.mean(), share.min(), share.mean(), np.log(len(data)), np.log(n)]


def _terms(figures: np.ndarray) -> np.ndarray:
    """Figures with their squares and products."""
    n = figures.shape[1]
    pairs = [figures[:, i] * figures[:, j] for i in range(n) for j in range(i, n)]
    return np.column_stack([figures, *pairs])


def fit(texts: list[str], labels: list[int]) -> CompressionModel | None:
    """A model from labelled texts (1: good), or None if either kind has too few to build a dictionary."""
    import zstandard

    order = list(range(len(texts)))
    random.Random(7).shuffle(order)
    by_label = {k: [texts[i] for i in order if labels[i] == k and texts[i]] for k in (0, 1)}
    halves = {k: (v[: len(v) // 2], v[len(v) // 2:]) for k, v in by_label.items()}
    try:
        good, bad = (zstandard.train_dictionary(
            DICTIONARY_BYTES, [data[i:i + WINDOW_BYTES] for data in map(str.encode, halves[k][0])
                               for i in range(0, len(data), WINDOW_BYTES)]).as_bytes() for k in (1, 0))
    except zstandard.ZstdError:
        return None
    sizes = _sizes(good, bad)
    rest = [(t, k) for k in (0, 1) for t in halves[k][1]]
    if len({k for _, k in rest}) < 2:
        return None
    figures = _terms(np.array([_figures(t, sizes) for t, _ in rest]))
    centre, scale = figures.mean(0), figures.std(0) + 1e-9
    x = np.column_stack([np.ones(len(rest)), (figures - centre) / scale])
    y, w = np.array([k for _, k in rest], "f8"), np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.3 * w)
    return CompressionModel(good, bad, tuple(centre), tuple(scale), tuple(w))


def scorer(model: CompressionModel | None):
    """A function from texts to scores between 0 and 1; without a model, or for empty texts, 0.5 and 0."""
    if model is None:
        return lambda texts: [0.5 if t else 0.0 for t in texts]
    sizes, centre, scale = _sizes(model.good, model.bad), np.array(model.centre), np.array(model.scale)
    weights = np.array(model.weights)

    def score(texts: list[str | None]) -> list[float]:
        figures = _terms(np.array([_figures(t or "", sizes) for t in texts]).reshape(len(texts), 6))
        z = weights[0] + ((figures - centre) / scale) @ weights[1:]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return [float(v) if t else 0.0 for v, t in zip(p, texts)]

    return score


def is_held_out(doc_id: Column) -> Column:
    """Documents that never teach the model: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> CompressionModel | None:
    """Fit on at most ``2 * per_label`` documents of each ``labels.quality`` that are not held out.

    The sample is drawn from the labels, so one pass over the documents finds its texts.
    """
    own = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).where(
        F.col("_label").isin(0, 1) & F.col("_id").isNotNull() & ~is_held_out(F.col("_id")))
    sample = sample_by_class(own, "_id", "_label", per_label)
    # The sample has a fixed size, so it is broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
            .where(F.col("text").isNotNull()).select("doc_id", "text", "_label").collect())
    rows = sorted(set(map(tuple, rows)))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def score_texts(docs: DataFrame, model: CompressionModel | None, keep: list[str], schema: str,
                score_col: str = "score") -> DataFrame:
    """The ``keep`` columns of every row (with their ``schema``) and its score; ``text`` is what is judged."""
    def make():
        score = scorer(model)
        return lambda texts, *others: (*others, score(texts.to_pylist()))

    return map_columns(docs, ["text", *keep], f"{schema}, `{score_col}` double", make)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with a mark on those the model has not learnt from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_texts(docs, model, ["doc_id"], "doc_id long")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``GOOD_FROM``, with all their columns.

    Null and empty texts score 0 and go; repeated rows are judged alike.
    """
    model, score = train(docs, labels), free_name(docs, "score")
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in docs.columns)
    return score_texts(docs, model, docs.columns, kept, score).where(F.col(score) >= GOOD_FROM).select(docs.columns)
