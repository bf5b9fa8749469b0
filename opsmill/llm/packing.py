"""Packing token sequences: best-fit decreasing over a segment tree of remaining capacities."""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import WordIds, cut_whole, letters_and_marks, map_columns, saved

#: Tokens that a packed sequence holds.
CAPACITY = 4096
#: Sequences are filled among about so many pieces; each such group leaves one part-filled at most.
GROUP_PIECES = 20_000


class OpenBins:
    """Open bins by remaining capacity; a segment tree counts the bins below each node."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, left: int) -> None:
        self.bins[left].append(bin_id)
        node = left + self.size
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least capacity of at least ``need``, with that capacity."""
        count, node = self.count, need + self.size
        while not count[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not count[node]
        left = node - self.size
        while node:
            count[node] -= 1
            node >>= 1
        return self.bins[left].pop(), left


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin number and offset of each length; lengths must come in falling order."""
    open_bins, n, bins, offsets = OpenBins(capacity), 0, [], []
    for length in lengths:
        found = open_bins.take_tightest(length)
        if found is None:
            found, n = (n, capacity), n + 1
        bin_id, left = found
        bins.append(bin_id)
        offsets.append(capacity - left)
        if left > length:
            open_bins.add(bin_id, left - length)
    return bins, offsets


def pack(pieces: DataFrame, n_pieces: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, others).

    Full pieces are sequences of their own.  The others are dealt by hash into
    groups of about ``GROUP_PIECES`` (``n_pieces`` says how many there are), and each group is packed on its own, so no task sees all pieces.
    Lengths must lie between 1 and ``capacity``.
    """
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = best_fit(group["length"].tolist(), capacity)
        # Even numbers: packed sequences; the group number keeps them apart.
        return group.assign(sequence_id=2 * (np.array(bins, "i8") * groups + group["sequence_id"].to_numpy()),
                            offset=np.array(offsets, "i8"))

    packed = dealt.where(F.col("length") < capacity).groupBy("sequence_id").applyInPandas(fill, schema)
    full = dealt.where(F.col("length") == capacity).select(
        *pieces.columns,
        # Odd numbers: full pieces, numbered within their partition.
        (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte (as the byte's Latin-1 character)."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + n for n, b in enumerate(others)}


def _word_encoder(content: str):
    """A function that gives the ids of each of many words.

    Plain words (letters and closing marks below U+0130, where lower-casing and
    composition need no context) go to the tokenizer's model piece by piece,
    each distinct piece once; all others through the whole tokenizer.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    merge, written, pieces = tokenizer.model.tokenize, _byte_characters(), {"": b""}

    def piece_ids(piece: str) -> bytes:
        known = pieces.get(piece)
        if known is None:
            known = array("i", [t.id for t in merge(piece.encode().decode("latin-1").translate(written))]).tobytes()
            if len(pieces) > 400_000:
                pieces.clear()
                pieces[""] = b""
            pieces[piece] = known
        return known

    def encode(words: list[str]) -> list[bytes]:
        out = []
        for word in words:
            plain = letters_and_marks(word) if word and max(word) < "\u0130" else None
            if plain:
                out.append(piece_ids(plain[0].lower()) + piece_ids(plain[1]))
            else:
                out.append(array("i", tokenizer.encode(word, add_special_tokens=False).ids).tobytes())
        return out

    return encode


def split_words(texts: pa.Array) -> pa.ListArray:
    """Cut texts at white space; separators that only Arrow takes for white space stay in the words."""
    texts = pc.fill_null(texts, "")
    return cut_whole(texts, pc.utf8_split_whitespace(texts),
                     pc.match_substring_regex(texts, r"[\x1c-\x1f]"), lambda text: text.split(" "))


_LOADED: dict[str, WordIds] = {}


def _words(content: str) -> WordIds:
    """The word table of a tokenizer file's content, kept per Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(_word_encoder(content))
    return _LOADED[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Documents as token ids with a closing ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the checksum
    ``ids_crc32`` of the piece's ids; a null text counts as empty and gives the
    closing id alone.  The tokenizer must treat white space as a word boundary.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    def make():
        words = _words(content.value)

        def convert(keys, texts):
            ids, ends = words.of_lists(split_words(texts))
            out = ([], [], [], [], [])
            for key, start, stop in zip(keys.to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                own = np.append(ids[start:stop], np.int32(end_id))
                for piece, at in enumerate(range(0, len(own), capacity)):
                    cut = own[at:at + capacity]
                    for column, value in zip(out, (key, piece, at, len(cut), zlib.crc32(cut))):
                        column.append(value)
            return out

        return convert

    return map_columns(docs, ["doc_id", "text"],
                       "doc_id long, piece int, start long, length long, ids_crc32 long", make)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in as few sequences of ``CAPACITY`` tokens as best fit finds, one row per piece.

    The pieces, without their tokens, are written to the shared folder, so every
    text is tokenised once.  An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(token_pieces(docs, path), "token_pieces")
    return pack(pieces, pieces.where(F.col("length") < CAPACITY).count())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in packed training sequences."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
