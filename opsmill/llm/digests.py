"""Digests of texts that stay close when a text is edited.

Every three neighbouring bytes are hashed to one of ``BUCKETS`` counters.  The
digest holds the length on a logarithmic scale and, for each counter, the quarter
of all counters that it falls into, so it does not depend on how long the text is.  Two
digests are compared by how far their quarters and lengths lie apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import byte_slices, text_bytes
from opsmill.session import ship_package

#: Counters of a digest, a power of two; two bits of the digest each.
BUCKETS = 512
#: Steps of the length for each doubling, and the most that a difference in length counts, in counters.
LENGTH_STEPS, LENGTH_WEIGHT = 8, BUCKETS // 4
#: Bytes of text in one range of documents, and bytes handled at once.
RANGE_BYTES, SLICE_BYTES = 32 << 20, 4 << 20


def quarters(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The quarter (0 to 3) of every counter, for each of the texts that end at ``ends`` in ``data``."""
    # Two zero bytes stand between texts, so that each byte starts a triplet and none spans two texts.
    sizes = np.diff(ends)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(data) + 2 * len(sizes), "u4")
    at = np.arange(len(data)) + 2 * text
    padded[at] = data
    code = (padded[at] << 16 | padded[at + 1] << 8 | padded[at + 2]) * np.uint32(2654435761)
    bucket = (code ^ code >> 15) * np.uint32(2246822519) >> (32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(text * BUCKETS + bucket, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
    bounds = np.sort(counts, 1)[:, BUCKETS // 4 - 1:-1:BUCKETS // 4]
    return (counts[:, :, None] > bounds[:, None]).sum(2).astype("u1")


def digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of bytes for each text: its length, then four counters in each byte."""
    four = quarters(data, ends).reshape(len(ends) - 1, -1, 4)
    length = np.minimum(255, np.round(LENGTH_STEPS * np.log2(1 + np.diff(ends)))).astype("u1")
    return np.concatenate([length[:, None], (four << np.array([6, 4, 2, 0], "u1")).sum(2).astype("u1")], 1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, down to 0 for those as far apart as unrelated texts or farther; row by row."""
    def unpack(x):
        return (x[:, 1:, None] >> np.array([6, 4, 2, 0], "u1") & 3).reshape(len(x), -1).astype("i4")

    apart = np.abs(unpack(a) - unpack(b)).sum(1)
    length = np.minimum(LENGTH_WEIGHT, np.abs(a[:, 0].astype("i4") - b[:, 0]))
    # Quarters drawn at random lie 1.25 apart on average.
    return np.maximum(0.0, 1 - (apart + length) / (1.25 * BUCKETS))


def _digests_of(texts: list[str]) -> np.ndarray:
    return digests(*text_bytes(pa.array(texts, pa.string())))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the next one."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _follow(batches):
    """Digests of each document, of its edited text and of the next document; rows come in order."""
    waiting = None
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE_BYTES):
            ids, texts = part["doc_id"].to_pylist(), part["text"].to_pylist()
            places = list(zip(part["range"].to_pylist(), part["guest"].to_pylist()))
            if waiting is not None:
                ids, texts, places = [waiting[0], *ids], [waiting[1], *texts], [waiting[2], *places]
            waiting = ids[-1], texts[-1], places[-1]
            # A guest is the first document of the next range and only ends its own.
            own = [i for i in range(len(ids) - 1) if not places[i][1]]
            if not own:
                continue
            changed = [edited(texts[i], texts[i + 1]) for i in own]
            all_digests, new = _digests_of(texts), _digests_of(changed)
            at = np.array(own)
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                pa.array([all_digests[i].tobytes().hex() for i in own]), pa.array([d.tobytes().hex() for d in new]),
                pa.array(likeness(all_digests[at], new)), pa.array(likeness(all_digests[at], all_digests[at + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_digests(docs: DataFrame) -> DataFrame:
    """Digest of every document, and its likeness to an edited form of it and to the next document.

    The edited form ends with the start of the next document by ``doc_id``; the
    first document follows the last.  Null texts count as empty.  Documents of equal ids follow
    each other by text, those without an id come last.  A single document is followed by itself.

    Documents are dealt into ranges of ids, each of which is read in order as a
    stream; only the first document of a range is needed in two of them.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # One number for each range travels to the driver, for 32 MB of text each.
    n = total // RANGE_BYTES + 1
    cuts = sorted(set(own.approxQuantile("doc_id", [i / (n + 1) for i in range(1, n + 1)], 0.1 / n))) or [0.0]
    placed = own.withColumn("_id", F.col("doc_id").cast("double"))
    placed = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_id", outputCol="_range").transform(placed)
    placed = placed.select("doc_id", "text", F.coalesce(F.col("_range").cast("int"), F.lit(len(cuts) + 1)).alias("range"))
    heads = sorted(placed.groupBy("range").agg(F.min("doc_id")).collect())
    before = [(*head, earlier[0]) for head, earlier in zip(heads, [*heads[-1:], *heads[:-1]])]
    targets = F.broadcast(docs.sparkSession.createDataFrame(before, "_range int, _first long, target int"))
    found = placed.join(targets, (F.col("range") == F.col("_range")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    places = F.array(F.struct("range", F.lit(False).alias("guest")),
                     F.struct(F.col("target").alias("range"), F.lit(True).alias("guest")))
    dealt = found.select("doc_id", "text", F.explode(places).alias("at")).where("at.range is not null")
    ordered = dealt.select("doc_id", "text", "at.*").repartition("range").sortWithinPartitions(
        "range", "guest", F.col("doc_id").asc_nulls_last(), "text")
    return ordered.mapInArrow(_follow, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def digest_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the documents and how near edited and unrelated texts are."""
    return document_digests(spark.read.parquet(f"{root}/documents.parquet"))
