"""Language of a text by a small convolutional network over its bytes, trained in numpy.

Filters of several widths slide over fixed-length windows of bytes; the
greatest response of each filter in a window feeds a softmax over languages.
A document's probabilities are the mean over its windows.  Because the input is
one byte out of 256 at each place, a filter is a table of one weight per place
and byte; for prediction, the tables of two neighbouring places are summed into
one over byte pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import free_name, map_columns, sample_by_class

#: Bytes in a window.
WINDOW = 256
#: Filters for each width.
FILTERS = 12
WIDTHS = (2, 3, 4)
#: Labelled texts read for each language; all their windows teach.
PER_LANGUAGE = 100
EPOCHS = 8
#: The label of texts without letters.
UNDETERMINED = "und"
#: Documents below this probability count as being in no known language.
SURE_FROM = 0.35


@dataclass(frozen=True)
class ByteNetwork:
    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]  # per width: (width, 256, FILTERS)
    bias: np.ndarray
    out: np.ndarray  # (features, languages)


def windows_of(text: str) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``; the last row is filled up with spaces."""
    data = np.frombuffer(text.encode(), "u1")
    rows = max(1, -(-len(data) // WINDOW))
    return np.concatenate([data, np.full(rows * WINDOW - len(data), 32, "u1")]).reshape(rows, WINDOW)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str]) -> ByteNetwork | None:
    """Train by Adam on windows of labelled texts; None without any."""
    names = tuple(sorted(set(languages)))
    if not names:
        return None
    rng = np.random.default_rng(5)
    x, y = [], []
    for text, language in zip(texts, languages):
        x.append(windows_of(text))
        y += [names.index(language)] * len(x[-1])
    x, y = np.concatenate(x), np.array(y)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS]
    params += [np.zeros(FILTERS * len(WIDTHS)), rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names)))]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            xb, yb = x[order[at:at + 64]], y[order[at:at + 64]]
            tops, places = [], []
            for table, width in zip(params, WIDTHS):
                n = WINDOW - width + 1
                response = sum(table[k][xb[:, k:k + n]] for k in range(width))
                place = response.argmax(1)
                tops.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
                places.append(place)
            pre = np.concatenate(tops, 1) + params[-2]
            hidden = np.tanh(pre)
            error = _softmax(hidden @ params[-1])
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = error @ params[-1].T * (1 - hidden ** 2)
            grads = []
            for i, (width, place) in enumerate(zip(WIDTHS, places)):
                grad, own = np.zeros_like(params[i]), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(grad[k], (np.take_along_axis(xb, place + k, 1), np.arange(FILTERS)), own)
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    small = [p.astype("f4") for p in params]
    return ByteNetwork(names, tuple(small[:-2]), small[-2], small[-1])


def predictor(network: ByteNetwork | None):
    """A function from texts to (language, probability) lists."""
    if network is not None:
        # One row of responses for each byte pair, for the first and the second two places of a filter.
        two, three, four = network.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        head = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1)
        tail = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], 1)

    def probabilities(rows: np.ndarray) -> np.ndarray:
        pairs = rows[:, :-1].astype("u2") << 8 | rows[:, 1:]
        response = head[pairs[:, :-2]]
        response[:, :, FILTERS:] += tail[pairs[:, 2:]]
        tops = response.max(1)
        # Filters of width two also see the last two bytes.
        tops[:, :FILTERS] = np.maximum(tops[:, :FILTERS], head[pairs[:, -2:], :FILTERS].max(1))
        return _softmax(np.tanh(tops + network.bias) @ network.out)

    def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
        has_letter = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, letters in enumerate(has_letter) if letters and network is not None]
        if known:
            windows = [windows_of(texts[i]) for i in known]
            rows = np.concatenate(windows)
            found = np.concatenate([probabilities(rows[a:a + 32]) for a in range(0, len(rows), 32)])
            starts = np.cumsum([0, *map(len, windows[:-1])])
            mean = np.add.reduceat(found, starts) / np.array(list(map(len, windows)))[:, None]
            for i, best, p in zip(known, mean.argmax(1).tolist(), mean.max(1).tolist()):
                names[i], scores[i] = network.languages[best], min(1.0, p)
        return names, scores

    return predict


def is_held_out(doc_id: Column) -> Column:
    """Documents that never teach the network: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork | None:
    """Fit on at most ``2 * per_language`` documents of each ``lang`` that are not held out.

    Null and empty texts, null languages and null ids teach nothing.
    """
    own = docs.select("doc_id", "text", "lang").where(
        F.col("doc_id").isNotNull() & (F.col("text") != "") & ~is_held_out(F.col("doc_id")))
    rows = sorted(set(map(tuple, sample_by_class(own, "doc_id", "lang", per_language).collect())))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def predict_languages(docs: DataFrame, network: ByteNetwork | None, keep: list[str],
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``keep`` columns of every row with its language and the language's probability, called ``names``.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts where no labelled one was there to learn from.
    """
    def make():
        predict = predictor(network)
        return lambda texts, *others: (*others, *predict(texts.to_pylist()))

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return map_columns(docs, ["text", *keep], f"{kept}`{names[0]}` string, `{names[1]}` double", make)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with a mark on those the network has not learnt from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return predict_languages(docs, train(docs), ["doc_id"]).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents that are in one of the languages that ``docs`` itself labels.

    Null texts and those without a letter go; repeated rows are judged alike.
    """
    language, score = names = free_name(docs, "lang_pred"), free_name(docs, "score")
    found = predict_languages(docs, train(docs), docs.columns, names)
    return found.where((F.col(language) != UNDETERMINED) & (F.col(score) >= SURE_FROM)).select(docs.columns)
