"""Byte-level BPE as a reduction over a tree: encode halves, join neighbours, concatenate to decode.

Text is first cut by the vocabulary's split pattern; each match is encoded on
its own.  Within a match, the two halves are encoded recursively and joined by
re-encoding a window around the boundary.  The window grows until the token
before it and the token after it fit their new neighbours.  Two neighbouring
tokens fit if their joint bytes encode to exactly these two; a sequence whose
neighbours all fit is the one encoding of its bytes, so nothing outside the
window can change.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from opsmill.llm.batches import WordIds, as_list, cut_whole, letters_and_marks, map_columns

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that are encoded directly instead of by halves.
LEAF_BYTES = 12
#: Byte strings and token pairs whose result an encoder remembers before it starts anew.
REMEMBERED = 300_000


def read_ranks(lines) -> dict[bytes, int]:
    """Ranks from lines of ``<base64 bytes> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class TreeEncoder:
    """Encodes and decodes byte strings with the given merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.parts[rank] = token
        self._pieces: dict[str, list[int]] = {}
        self.longest = max(map(len, ranks))
        self._fits: dict[int, bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours, leftmost first, until none are left."""
        if data in self.ranks:
            return [self.ranks[data]]
        rank, end = self.ranks.get, len(data)
        after = list(range(1, end + 1))  # where the part that starts here ends
        before = list(range(-1, end - 1))  # where the part to the left starts
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = after[i]
            if middle >= end or middle == i or after[middle] != stop:
                continue  # one of the two parts has changed since
            after[i], after[middle] = stop, middle
            if stop < end:
                before[stop] = i
                if (r := rank(data[i:after[stop]])) is not None:
                    heappush(heap, (r, i, after[stop]))
            if i and (r := rank(data[before[i]:stop])) is not None:
                heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < end:
            out.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return out

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their joint bytes."""
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            known = self.merge(self.parts[left] + self.parts[right]) == [left, right]
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            self._fits[pair] = known
        return known

    def search(self, data: bytes) -> list[int]:
        """The sequence whose neighbours all fit, longest tokens tried first; right for short bytes.

        Each prefix has one such sequence, so a position that led nowhere is never tried again.
        """
        rank, fits, end = self.ranks.get, self.fits, len(data)
        out, dead, at, size = [], set(), 0, min(self.longest, end)
        while at < end:
            while size:
                token = rank(data[at:at + size])
                if token is not None and at + size not in dead and (not out or fits(out[-1], token)):
                    out.append(token)
                    at += size
                    size = min(self.longest, end - at)
                    break
                size -= 1
            else:
                dead.add(at)
                size = len(self.parts[out.pop()])
                at -= size
                size -= 1
        return out

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the concatenated bytes of two encodings."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            data = b"".join(map(self.parts.__getitem__, left[-i:] + right[:j]))
            window = self.search(data) if len(data) <= 2 * LEAF_BYTES else self.merge(data)
            before = i == len(left) or self.fits(left[-i - 1], window[0])
            after = j == len(right) or self.fits(window[-1], right[j])
            if before and after:
                return left[:-i] + window + right[j:]
            if not before:
                i = min(2 * i, len(left))
            if not after:
                j = min(2 * j, len(right))

    def encode(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.search(data)
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def encode_piece(self, piece: str) -> list[int]:
        """The encoding of one match of the split pattern, remembered if short."""
        known = self._pieces.get(piece)
        if known is None:
            known = self.encode(piece.encode())
            if len(piece) < 32:
                if len(self._pieces) >= REMEMBERED:
                    self._pieces.clear()
                self._pieces[piece] = known
        return known

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, concatenated up the same kind of tree."""
        if len(ids) <= 4096:
            return b"".join(map(self.parts.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


#: A space before a visible character always starts a new match, so text can be cut there.
_CUT = r" ([^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])"


def split_parts(texts: pa.Array) -> pa.ListArray:
    """Cut texts before words with a leading space; matches of the split pattern never cross a cut.

    NUL characters mark the cuts; a text that has some itself stays whole.
    """
    texts = pc.fill_null(texts, "")
    marked = pc.replace_substring_regex(texts, _CUT, "\x00 \\1")
    parts = pc.split_pattern(marked, "\x00")
    return cut_whole(texts, parts, pc.match_substring(texts, "\x00"), lambda text: [text])


_LOADED: dict[bytes, TreeEncoder] = {}


def _encoder(ranks_file: bytes) -> TreeEncoder:
    """The encoder of a rank file's content, built once per Python worker."""
    key = hashlib.sha256(ranks_file).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = TreeEncoder(read_ranks(ranks_file.splitlines()))
    return _LOADED[key]


def _file_content(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns ``id_col`` and ``ids`` (array of int): each whole text as token ids.

    A null text counts as empty and gives no ids; repeated rows and null keys
    stay as they are.  The rank file is read where the job is started and sent
    to the tasks; special tokens are ordinary text.
    """
    content = docs.sparkSession.sparkContext.broadcast(_file_content(ranks_path))

    def make():
        encode, findall = _encoder(content.value).encode_piece, regex.compile(pattern).findall

        def split(part: str) -> list[str]:
            word = letters_and_marks(part[1:]) if pattern == SPLIT_PATTERN and part[:1] == " " else None
            return [" " + word[0], word[1]] if word else findall(part)

        def encode_parts(parts: list[str]) -> list[bytes]:
            return [array("i", [i for piece in split(part) if piece for i in encode(piece)]).tobytes()
                    for part in parts]

        words = WordIds(encode_parts)

        def convert(keys, texts):
            ids, ends = words.of_lists(split_parts(texts))
            return keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"`{id_col}` {kind}, ids array<int>", make)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Columns ``id_col``, ``ids`` and ``data`` (binary): the bytes that the ids stand for."""
    content = encoded.sparkSession.sparkContext.broadcast(_file_content(ranks_path))

    def make():
        decode = _encoder(content.value).decode
        return lambda keys, ids: (keys, ids, [decode(x) for x in as_list(ids)])

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_columns(encoded, [id_col, "ids"], f"`{id_col}` {kind}, ids array<int>, data binary", make)


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), path)
    content = spark.sparkContext.broadcast(_file_content(path))

    def make():
        encoder = _encoder(content.value)
        decimals = list(map(str, range(len(encoder.parts))))

        def convert(keys, lists):
            ids = as_list(lists)
            return (keys, list(map(len, ids)),
                    [hashlib.sha256(",".join(map(decimals.__getitem__, x)).encode()).hexdigest() for x in ids],
                    [hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids])

        return convert

    return map_columns(encoded, ["doc_id", "ids"],
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", make)
