"""Near-duplicate vectors by spherical-cap filters with structured directions.

A filter is a direction; a vector belongs to it if their inner product exceeds
a limit, so it lies in the filter's cap of the sphere.  Directions are the
combinations of a few short codes, one for each part of the (rotated) vector.
All directions a vector exceeds are found part by part, dropping each beginning
that no ending can bring above the limit.  Vectors with a high cosine share
caps; those that meet in one are compared exactly.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import map_columns, saved, whole_groups
from opsmill.llm.components import components, local_roots

COSINE = 0.98
#: Parts of a vector and short codes for each part; their combinations are the directions.
PARTS, CODES = 2, 256
#: A vector belongs to all caps from this inner product on, and to all within ``MARGIN`` of its best.  Both
#: are in standard deviations of the inner product of random directions, so caps stay few in any dimension.
CAP_FROM, MARGIN = 3.5, 0.32
#: Vectors of one cap that are compared with one another in one task; more are split into blocks.
BLOCK_ROWS = 2000
#: What the vectors that one comparison needs have in common.
PAIR_KEYS = ["label", "size", "cap", "first", "second"]


@functools.lru_cache(maxsize=16)
def directions(size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation for vectors of ``size`` components, and the codes of each part; always the same."""
    rng = np.random.default_rng(size)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    parts = [len(p) for p in np.array_split(np.arange(size), min(PARTS, size))]
    # A part of few components has few directions that are worth telling apart.
    codes = [rng.normal(size=(n, min(CODES, 4 ** n))) for n in parts]
    return rotation, [c / np.linalg.norm(c, axis=0) / np.sqrt(len(parts)) for c in codes]


def caps_of(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and cap numbers: every cap of each row of unit vectors, in order of rows."""
    rotation, codes = directions(unit.shape[1])
    parts = np.split(unit @ rotation, np.cumsum([len(c) for c in codes])[:-1], axis=1)
    scores = [p @ c for p, c in zip(parts, codes)]
    # What the parts after each one can add at most.
    rest = [np.sum([s.max(1) for s in scores[i:]], axis=0) if i < len(scores) else np.zeros(len(unit))
            for i in range(len(scores) + 1)]
    limit = np.minimum(CAP_FROM, rest[0] * np.sqrt(unit.shape[1]) - MARGIN) / np.sqrt(unit.shape[1])
    rows, caps, total = np.arange(len(unit)), np.zeros(len(unit), "i8"), np.zeros(len(unit))
    for i, score in enumerate(scores):
        reach = total[:, None] + score[rows]
        at, code = np.nonzero(reach + rest[i + 1][rows][:, None] >= limit[rows][:, None])
        rows, caps, total = rows[at], caps[at] * CODES + code, reach[at, code]
    return rows, caps


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; divided by their greatest component first, so no square overflows."""
    vectors = vectors.astype("f8")
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _new_pairs(x: np.ndarray, y: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """Which pairs share none of their ``earlier`` caps."""
    return np.fromiter((not len(earlier[i]) or not len(earlier[j]) or set(earlier[i].tolist()).isdisjoint(
        earlier[j].tolist()) for i, j in zip(x.tolist(), y.tolist())), bool, len(x))


def _compare(cosine: float):
    """Compares the vectors of each pair of blocks; gives their numbers of links and smallest partners.

    A pair that shares several caps counts in the one with the smallest number.
    """
    def compare(batches):
        for table, bounds in whole_groups(batches, PAIR_KEYS):
            cap, first, second, block, ids, copies = (
                table[c].to_numpy() for c in ("cap", "first", "second", "block", "id", "copies"))
            vectors, caps = (table[c].combine_chunks() for c in ("vector", "caps"))
            values, at = vectors.flatten().to_numpy(), vectors.offsets.to_numpy()
            numbers, cap_at = caps.flatten().to_numpy(), caps.offsets.to_numpy()
            at, cap_at = at - at[0], cap_at - cap_at[0]
            out = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                n = end - start
                if n < 2:
                    continue
                unit = _units(values[at[start]:at[end]].reshape(n, -1))
                if first[start] == second[start]:
                    x, y = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
                else:  # sorted by block
                    cut = int(np.searchsorted(block[start:end], second[start]))
                    x, y = np.nonzero(unit[:cut] @ unit[cut:].T >= cosine)
                    y = y + cut
                if not len(x):
                    continue
                own = [numbers[a:b] for a, b in zip(cap_at[start:end], cap_at[start + 1:end + 1])]
                new = _new_pairs(x, y, [c[:np.searchsorted(c, cap[start])] for c in own])
                x, y, i, c = x[new], y[new], ids[start:end], copies[start:end]
                links = np.bincount(x, c[y], n) + np.bincount(y, c[x], n)
                order = np.argsort(i, kind="stable")
                place = np.argsort(order)
                root = i[order][local_roots(n, place[x], place[y])][place]
                some = np.flatnonzero(links)
                out.append((i[some], links[some].astype("i8"), root[some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "n", "tied"])

    return compare


def link_vectors(vectors: DataFrame, cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vec_id``, ``embedding``, ``label``.

    Vectors link if their labels are equal and not null and their cosine is at
    least ``cosine``.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of different
    length.  Equal vectors are compared once and counted as often as they occur.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    distinct = saved(vectors.where(usable).groupBy(same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                     "distinct_vectors")

    def make():
        def convert(ids, vectors):
            values, at = vectors.flatten().to_numpy(), vectors.offsets.to_numpy()
            at = at - at[0]
            out: list = [None] * len(ids)
            for size in np.unique(np.diff(at)).tolist():
                own = np.flatnonzero(np.diff(at) == size)
                rows, caps = caps_of(_units(values[at[own][:, None] + np.arange(size)]))
                for i, found in zip(own.tolist(), np.split(caps, np.searchsorted(rows, np.arange(1, len(own))))):
                    out[i] = np.sort(found)
            return ids, out

        return convert

    caps = saved(map_columns(distinct, ["id", "embedding"], "id long, caps array<long>", make), "caps")
    size = F.size("embedding").alias("size")
    in_caps = distinct.join(caps, "id").select("id", "label", size, F.col("embedding").alias("vector"), "copies",
                                               "caps", F.explode("caps").alias("cap"))
    key = ["label", "size", "cap"]
    # Caps with one vector have nothing to compare; large ones are dealt into pairs of blocks.
    counts = distinct.join(caps, "id").select("label", size, F.explode("caps").alias("cap")).groupBy(key).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"), F.count("*").alias("rows")).where("rows > 1")
    dealt = in_caps.join(counts.drop("rows"), key).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select(*key, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                         "id", "vector", "copies", "caps", "block")
    found = saved(pairs.repartition(*PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS, "block").mapInArrow(
        _compare(cosine), "id long, n long, tied long"), "vector_links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("id").alias("a"), F.col("tied").alias("b"))).select(
        F.col("node").alias("id"), "root")
    result = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        *(F.col(c).alias(f"_{c}") for c in same), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    able = vectors.select("vec_id", *same, usable.alias("usable"))
    linked = able.where("usable").join(
        result, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")))
    columns = ["vec_id", "n_links", "component_id"]
    return linked.select(columns).union(able.where("usable is not true").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; the one with the smallest id is kept."""
    found = link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
