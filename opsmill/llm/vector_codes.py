"""Short codes for vectors: codebooks for each part of a vector, fitted by Lloyd's rounds over cover trees.

The vectors are read once.  Each batch of them becomes one cover tree for each
part, and the trees are written to the shared folder, where every round reads
them.  A node of a tree stands for a run of neighbouring points: it has a centre
and the distance of its farthest point.  If, by the triangle inequality, one
codebook entry is nearest to all of them, the whole run is assigned at once and
adds its cumulative sum to that entry; other nodes hand the question to their
children, down to comparisons of single points.  All of it is exact: components
are whole numbers, and the result is that of comparing every point with every entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import saved
from opsmill.session import ship_package

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components become whole numbers of this fraction, and stay within ``LIMIT`` (65,536 before scaling).
SCALE, LIMIT = 1024, 1 << 26
#: Vectors in one tree; points below which a node has no children; rows compared at once.
TREE_ROWS, LEAF, BLOCK = 4096, 16, 64

TREE = ("struct<points array<int>, place array<int>, start array<int>, stop array<int>, radius array<double>, "
        "first array<int>, last array<int>>")


def whole_components(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component."""
    return np.clip(np.floor(values.astype("f8") * SCALE), -LIMIT, LIMIT).astype("i8")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    top = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if 4 * int(top) ** 2 * a.shape[1] < 1 << 53:  # every sum is then exact in double precision, which is faster
        a, b = a.astype("f8"), b.astype("f8")
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def _net(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart, and for each point its nearest centre within it, by number of centre."""
    owner, centres, rest = np.zeros(len(points), "i8"), [], np.arange(len(points))
    while len(rest):
        block = rest[:BLOCK]
        near = squared_distances(points[block], points[block]) <= radius * radius
        free, chosen = np.ones(len(block), bool), []
        for i in range(len(block)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        apart = squared_distances(points[rest], points[block[chosen]])
        best = apart.argmin(1)
        within = apart[np.arange(len(rest)), best] <= radius * radius
        owner[rest[within]] = best[within] + len(centres)
        centres.extend(block[chosen].tolist())
        rest = rest[~within]
    return np.array(centres), owner


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The points in the order of a cover tree, their ``place`` before, and its nodes.

    Node ``i`` holds the points ``start[i]:stop[i]``, the first of them its
    centre, all within ``radius[i]`` of it; its children are the nodes
    ``first[i]:last[i]``, whose radius is half as large at most.
    """
    place = np.arange(len(points))
    start, stop, first, last = [0], [len(points)], [], []
    radius = [float(np.sqrt(squared_distances(points, points[:1]).max(initial=0)))]
    node = 0
    while node < len(start):
        a, b = start[node], stop[node]
        first.append(len(start))
        if b - a > LEAF and radius[node] > 0:
            own = place[a:b]
            inside = points[own]
            centres, owner = _net(inside, radius[node] / 2)
            other = np.ones(b - a, bool)
            other[centres] = False
            order = np.lexsort((other, owner))
            place[a:b], inside, owner = own[order], inside[order], owner[order]
            ends = np.cumsum(np.bincount(owner))
            begins = ends - np.bincount(owner)
            gap = inside - inside[begins][owner]
            start += (a + begins).tolist()
            stop += (a + ends).tolist()
            radius += np.sqrt(np.maximum.reduceat((gap * gap).sum(1), begins)).tolist()
        last.append(len(start))
        node += 1
    return {"points": points[place], "place": place, "start": np.array(start), "stop": np.array(stop),
            "radius": np.array(radius), "first": np.array(first), "last": np.array(last)}


def nearest_entries(tree: dict[str, np.ndarray], codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``start:stop`` of the tree's points and the codebook entry nearest to each; ties go to the lower number."""
    points, starts, stops, codes = tree["points"], [], [], []

    def settle(start, stop, code):
        starts.append(start), stops.append(stop), codes.append(code)

    nodes, single = np.arange(min(1, len(points))), []
    while len(nodes):
        doubtful = []
        for at in range(0, len(nodes), 4096):
            own = nodes[at:at + 4096]
            apart = squared_distances(points[tree["start"][own]], codebook)
            code, radius = apart.argmin(1), tree["radius"][own]
            whole = radius == 0
            if len(codebook) > 1:
                two = np.sqrt(np.partition(apart, 1, axis=1)[:, :2].astype("f8"))
                # The margin covers rounding, so that only certain runs are settled.
                whole |= two[:, 1] - two[:, 0] > 2 * radius + 1e-6 * (1 + two[:, 1])
            else:
                whole[:] = True
            settle(tree["start"][own[whole]], tree["stop"][own[whole]], code[whole])
            doubtful.append(own[~whole])
        nodes = np.concatenate(doubtful)
        childless = tree["first"][nodes] == tree["last"][nodes]
        single.append(spans(tree["start"][nodes[childless]], tree["stop"][nodes[childless]]))
        nodes = spans(tree["first"][nodes[~childless]], tree["last"][nodes[~childless]])
    rest = np.concatenate(single) if single else np.zeros(0, "i8")
    for at in range(0, len(rest), 4096):
        own = rest[at:at + 4096]
        settle(own, own + 1, squared_distances(points[own], codebook).argmin(1))
    return tuple(np.concatenate(x) if x else np.zeros(0, "i8") for x in (starts, stops, codes))


def spans(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start:stop``, one after the other."""
    size = stop - start
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def _lists(arrays: list, kind: pa.DataType | None = None) -> pa.ListArray:
    """One list for each of the arrays."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _plant(size: int):
    """Makes trees of the vectors, filled up with zeros to ``size`` components."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                vectors, all_rows = part["embedding"], pa.array([0, part.num_rows], pa.int32())
                sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
                points = np.zeros((len(sizes), size), "i8")
                points[np.arange(size) < sizes[:, None]] = whole_components(flat)
                trees = [cover_tree(p) for p in np.split(points, PARTS, axis=1)]
                fields = {k: _lists([t[k].ravel() for t in trees], pa.float64() if k == "radius" else pa.int32())
                          for k in trees[0]}
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(all_rows, part[c]) for c in ("vec_id", "label")),
                     pa.ListArray.from_arrays(pa.array([0, PARTS], pa.int32()),
                                              pa.StructArray.from_arrays(list(fields.values()), list(fields)))],
                    ["ids", "labels", "trees"])

    return run


def _trees(row: dict) -> list[dict[str, np.ndarray]]:
    """The trees of one row of the tree table, as arrays."""
    trees = [{k: v.values.to_numpy(zero_copy_only=False) for k, v in tree.items()} for tree in row["trees"]]
    for tree in trees:
        tree["points"] = tree["points"].astype("i8").reshape(len(tree["place"]), -1)
    return trees


def _gather(codebooks: list[np.ndarray]):
    """Adds up the points nearest to each entry: one row for each entry and position of a task."""
    def run(batches):
        sums = [np.zeros_like(c) for c in codebooks]
        counts = [np.zeros(len(c), "i8") for c in codebooks]
        for batch in batches:
            for row in range(batch.num_rows):
                for tree, codebook, total, count in zip(
                        _trees({"trees": batch["trees"][row]}), codebooks, sums, counts):
                    start, stop, code = nearest_entries(tree, codebook)
                    before = np.concatenate([np.zeros((1, codebook.shape[1]), "i8"), np.cumsum(tree["points"], 0)])
                    np.add.at(total, code, before[stop] - before[start])
                    np.add.at(count, code, stop - start)
        for part, (total, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            entry, position = (x.ravel() for x in np.meshgrid(used, np.arange(total.shape[1]), indexing="ij"))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(entry), part, "i4")), pa.array(entry.astype("i4")), pa.array(position.astype("i4")),
                pa.array(total[used].ravel()), pa.array(np.repeat(count[used], total.shape[1]))],
                ["part", "entry", "position", "total", "points"])

    return run


def _encode(codebooks: list[np.ndarray]):
    """Codes and squared distances of the vectors in the trees."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, own = batch["ids"][row].values, batch["labels"][row].values
                codes, error = np.zeros((len(ids), len(codebooks)), "u1"), np.zeros(len(ids), "i8")
                for part, (tree, codebook) in enumerate(zip(_trees({"trees": batch["trees"][row]}), codebooks)):
                    start, stop, code = nearest_entries(tree, codebook)
                    point, code = spans(start, stop), np.repeat(code, stop - start)
                    gap = tree["points"][point] - codebook[code]
                    place = tree["place"][point]
                    codes[place, part] = code
                    error[place] += (gap * gap).sum(1)
                text = codes.tobytes().hex()
                width = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()),
                     pa.array(error), own], ["vec_id", "code", "error", "label"])

    return run


def usable(vector: Column) -> Column:
    """Vectors that are not null and have only finite components."""
    return vector.isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    Takes ``vec_id``, ``embedding`` and ``label``; gives ``vec_id``, ``code`` (two
    hex digits for each part), ``error`` (squared distance from what the code stands
    for, in steps of ``1 / SCALE``) and ``label``.  Null vectors and those with null
    or non-finite components are left out.  Shorter vectors count as filled up with
    zeros, so all have the length of the longest, rounded up to a multiple of
    ``PARTS``.  The first codebooks are the vectors with the smallest ids, of equal ids the
    smaller vector first, null ids last; of fewer than ``ENTRIES`` vectors all.  Repeated rows count as often
    as they occur.  Without usable vectors the codebooks are empty, as is the result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding", "label").where(usable(F.col("embedding")))
    kind = kept.schema["label"].dataType.simpleString()
    first = [r[0] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()]
    size = max(1, kept.agg(F.max(F.size("embedding"))).first()[0] or 0)
    size = -(-size // PARTS) * PARTS
    start = np.zeros((len(first), size), "i8")
    for row, vector in zip(start, first):
        row[:len(vector)] = whole_components(np.array(vector, "f8"))
    codebooks = np.split(start, PARTS, axis=1)
    schema = f"ids array<long>, labels array<{kind}>, trees array<{TREE}>"
    trees = saved(kept.mapInArrow(_plant(size), schema), "cover_trees")
    for _ in range(rounds if first else 0):
        gathered = trees.select("trees").mapInArrow(
            _gather(codebooks), "part int, entry int, position int, total long, points long")
        # At most one row for each component of the codebooks.
        rows = np.array(gathered.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("points")).collect(), "i8")
        codebooks = [c.copy() for c in codebooks]
        for part, codebook in enumerate(codebooks):
            _, entry, position, total, points = rows[rows[:, 0] == part].T
            codebook[entry, position] = total // points
    return trees.mapInArrow(_encode(codebooks), f"vec_id long, code string, error long, label {kind}"), codebooks


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the embeddings, with the error of each label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = saved(coded, "vector_codes")
    # Added up as decimals, so that no sum overflows; sums beyond a long count as the greatest long.
    largest = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(
        F.least(F.sum(F.col("error").cast("decimal(20,0)")), largest).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
