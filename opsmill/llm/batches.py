"""Row-wise Python work on Arrow batches, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsmill.session import shared_dir, ship_package

#: Rows handled at once, so that a batch's intermediate arrays stay small.
SLICE_ROWS = 1024


def map_columns(df: DataFrame, inputs: list, schema: str, make: Callable) -> DataFrame:
    """Map the ``inputs`` columns of ``df`` row by row to the columns of ``schema``.

    ``make()`` runs once per task and returns a function that takes one Arrow
    array per input column and returns one list or Arrow array per output column.
    """
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        convert = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = convert(*part.columns)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow)], schema=arrow)

    return df.select(*inputs).mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text ends (first: 0); null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1].astype("i8")
    data = texts.buffers()[2]
    data = np.frombuffer(data, "u1")[ends[0]:ends[-1]] if data else np.zeros(0, "u1")
    return data, ends - ends[0]


def byte_slices(batch: pa.RecordBatch, column: str, limit: int):
    """The batch in slices with at most ``limit`` bytes of text in ``column``, or one row if it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype("i8"))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_list(values: pa.Array) -> list:
    """Python values of a string or list array; much faster than ``to_pylist``."""
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    flat, ends = values.flatten().to_numpy().tolist(), values.offsets.to_numpy()
    ends = (ends - ends[0]).tolist()
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def cut_whole(texts: pa.Array, parts: pa.ListArray, odd: pa.Array, cut: Callable) -> pa.ListArray:
    """``parts`` with the lists of the texts marked as ``odd`` replaced by ``cut(text)``."""
    if not pc.any(odd).as_py():
        return parts
    return pa.array([cut(t) if o else p for t, o, p in
                     zip(texts.to_pylist(), odd.to_pylist(), parts.to_pylist())], parts.type)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back, so it is computed once."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Marks that often stand at the end of a word and never join its letters in a token.
END_MARKS = ".,!?;:*#$%&|"


def letters_and_marks(word: str) -> tuple[str, str] | None:
    """A word as its letters and the marks after them, or None if it has any other form."""
    letters = word.rstrip(END_MARKS)
    return (letters, word[len(letters):]) if letters.isalpha() else None


class WordIds(dict):
    """Token ids of distinct words (little-endian), remembered up to a number of words.

    ``encode`` takes a list of words and returns the ids of each as bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = 400_000):
        super().__init__()
        self.encode, self.remembered = encode, remembered

    def of_lists(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the lists of words, end to end, and where each list's ids end (first: 0)."""
        coded = words.flatten().dictionary_encode()
        distinct = as_list(coded.dictionary)
        if len(self) > self.remembered:
            self.clear()
        new = [w for w in distinct if w not in self]
        if new:
            self.update(zip(new, self.encode(new)))
        packed = list(map(self.__getitem__, distinct))
        sizes = np.fromiter(map(len, packed), "i8", len(packed)) // 4
        starts, which = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        n = sizes[which]
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], n)
        ids = np.frombuffer(b"".join(packed), "<i4")[at]
        lists = words.offsets.to_numpy()
        return ids, ends[lists - lists[0]]


def whole_groups(batches, keys: list[str]):
    """Yield ``(table, bounds)`` from batches sorted by ``keys``; no group is cut between tables.

    ``bounds`` are the places where groups start, and the end of the last.
    """
    kept = None
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        table = kept if batch is None else pa.Table.from_batches([batch])
        if batch is not None and kept is not None:
            table = pa.concat_tables([kept, table])
        if table is None:
            return
        table = table.combine_chunks()
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            column = table[key]
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])
        if batch is None:
            yield table, bounds
        else:
            if len(bounds) > 2:
                yield table.slice(0, bounds[-2]), bounds[:-1]
            kept = table.slice(bounds[-2])


def sample_by_class(df: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of ``key``; all rows of rare labels.

    The result holds at most ``2 * per_class`` rows for each label, and is the
    same for the same rows in any order.  Rows without a label are left out.
    """
    df = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.limit(0)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(per_class / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(place < share).limit(2 * per_class * len(counts))
