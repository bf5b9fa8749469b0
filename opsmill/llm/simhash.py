"""Near-duplicates by SimHash: a self-join of binary tries that follows pairs of nodes.

Two fingerprints within ``max_bits`` differing bits agree on one of
``max_bits + 1`` equal stretches of bits.  So there is one trie for each
stretch, which reads that stretch first, and the pairs of nodes to follow start
below it, at single nodes.  A pair goes down bit by bit, adds up where the two
sides differ, and ends once that exceeds the budget.  Node pairs with many
fingerprints are split by Spark over their children; the others are followed to
the leaves within tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import map_columns, saved
from opsmill.llm.components import components, local_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints under a pair of nodes that one task follows to the leaves.
NODE_ROWS = 50_000
#: Bits by which a larger pair of nodes is split.
SPLIT_BITS = 4
_NO_ID = (1 << 63) - 1


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if most of the text's shingle hashes have it set."""
    hashes, sizes = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        # On bytes, both work on ASCII alone.
        words = text.encode().lower().split() if text else []
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(words)] if words else []
        own = [digest(s, 42) for s in shingles]
        sizes.append(len(own))
        hashes += own
    out = np.zeros(len(texts), "<u8")
    sizes = np.array(sizes)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(sizes[full]) - sizes[full]
        counts = np.add.reduceat(bits, starts, axis=0, dtype="i4")
        out[full] = np.packbits(2 * counts > sizes[full][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def follow_pairs(codes: np.ndarray, left: np.ndarray, right: np.ndarray, spent: np.ndarray,
                 depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``codes`` whose codes differ in at most ``max_bits`` bits.

    ``left`` and ``right`` hold the ranges (start, end) of the node pairs to
    follow; the codes of a range are sorted and agree on their first ``depth``
    bits.  ``spent`` says in how many of these the two sides differ.
    """
    for bit in range(63 - depth, -1, -1):
        ones = np.concatenate([[0], np.cumsum(codes >> np.uint64(bit) & np.uint64(1), dtype="i8")])
        cut_left = left[:, 1] - (ones[left[:, 1]] - ones[left[:, 0]])
        cut_right = right[:, 1] - (ones[right[:, 1]] - ones[right[:, 0]])
        l0, l1 = np.column_stack([left[:, 0], cut_left]), np.column_stack([cut_left, left[:, 1]])
        r0, r1 = np.column_stack([right[:, 0], cut_right]), np.column_stack([cut_right, right[:, 1]])
        apart = left[:, 0] != right[:, 0]  # of a node with itself, the children are paired once
        left = np.concatenate([l0, l1, l0, l1[apart]])
        right = np.concatenate([r0, r1, r1, r0[apart]])
        spent = np.concatenate([spent, spent, spent + 1, spent[apart] + 1])
        same = left[:, 0] == right[:, 0]
        alive = ((spent <= max_bits) & (left[:, 1] - left[:, 0] > same) & (right[:, 1] > right[:, 0]))
        left, right, spent = left[alive], right[alive], spent[alive]
    return left[:, 0], right[:, 0]


def _links_below(depth: int, max_bits: int):
    """Joins whole node pairs; gives each fingerprint's tie to the smallest one linked within the task."""
    def join(batches):
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pd.concat(rows, ignore_index=True)
        rows["code"] = rows["code"].to_numpy("i8").view("u8")
        rows = rows.sort_values(["trie", "left", "right", "side", "code"], ignore_index=True)
        key = rows[["trie", "left", "right"]].to_numpy()
        side = rows["side"].to_numpy()
        new_pair = np.r_[True, (key[1:] != key[:-1]).any(1)]
        new_node = new_pair | np.r_[True, side[1:] != side[:-1]]
        starts = np.flatnonzero(new_node)
        nodes = np.column_stack([starts, np.r_[starts[1:], len(rows)]])
        first = np.flatnonzero(new_pair[starts])  # the left node of each pair
        last = np.r_[first[1:], len(starts)] - 1
        single = (rows["left"] == rows["right"]).to_numpy()[starts[first]]
        use = np.where(single, nodes[first, 1] - nodes[first, 0] > 1, last > first)
        left, right = nodes[first[use]], nodes[last[use]]
        spent, codes = rows["spent"].to_numpy("i8")[left[:, 0]], rows["code"].to_numpy()
        # A bounded number of node pairs is followed at once.
        size = np.cumsum(left[:, 1] - left[:, 0] + right[:, 1] - right[:, 0]) // (4 * NODE_ROWS)
        found = []
        for k in np.unique(size):
            own = size == k
            # Pairs follow each other in the rows, so a chunk reads only its own stretch of codes.
            start, stop = left[own][0, 0], right[own][-1, 1]
            a, b = follow_pairs(codes[start:stop], left[own] - start, right[own] - start, spent[own], depth, max_bits)
            found.append((a + start, b + start))
        if not found:
            return
        a, b = (np.concatenate(x) for x in zip(*found))
        root = local_roots(len(rows), a, b)
        tied = np.flatnonzero(root != np.arange(len(rows)))
        ids, prints = rows["id"].to_numpy(), rows["fingerprint"].to_numpy()
        yield pd.DataFrame({"a_id": ids[tied], "a_print": prints[tied],
                            "b_id": ids[root[tied]], "b_print": prints[root[tied]]})

    return join


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Edges ``a``-``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    Takes distinct ``fingerprint`` (long) with an ``id``; nodes are structs of
    both.  The edges have the same components as the links, not all links.
    """
    stretch = 64 // (max_bits + 1)

    def rotated(k: int):
        turn = k * stretch
        f = F.col("fingerprint")
        return f if not turn else F.shiftleft(f, turn).bitwiseOR(F.shiftrightunsigned(f, 64 - turn))

    tries = F.explode(F.array(*(F.struct(F.lit(k).alias("trie"), rotated(k).alias("code"))
                                for k in range(max_bits + 1))))
    state = prints.select("id", "fingerprint", tries.alias("t")).select("id", "fingerprint", "t.*")
    prefix = F.shiftrightunsigned("code", 64 - stretch)
    state = state.select("*", prefix.alias("left"), prefix.alias("right"), F.lit(0).alias("spent"),
                         F.lit(0).alias("side"))
    depth, key, edges = stretch, ["trie", "left", "right"], None
    schema = "a_id long, a_print long, b_id long, b_print long"
    while True:
        sizes = state.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > node_rows)
        large = saved(sizes.drop("n"), "large_nodes") if depth < 64 else None
        small = state if large is None or large.isEmpty() else state.join(large, key, "left_anti")
        found = small.repartition(*key).mapInPandas(_links_below(depth, max_bits), schema)
        edges = found if edges is None else edges.union(found)
        if small is state:
            break
        # Each fingerprint goes to the pairs of its child with all children within the budget.
        bits = min(SPLIT_BITS, 64 - depth)
        own = F.shiftrightunsigned("code", 64 - depth - bits).bitwiseAND(F.lit((1 << bits) - 1))
        flips = F.explode(F.array(*(F.lit(x) for x in range(1 << bits) if x.bit_count() <= max_bits)))
        other = F.col("own").bitwiseXOR(F.col("flip"))
        shifted = lambda node: F.shiftleft(node, bits)
        state = state.join(large, key).withColumn("own", own).withColumn("flip", flips).withColumn(
            "spent", F.col("spent") + F.bit_count("flip")).where(F.col("spent") <= max_bits)
        apart = F.col("left") != F.col("right")
        on_left = F.when(apart, F.col("side") == 0).otherwise(F.col("own") <= other)
        state = saved(state.select(
            "id", "fingerprint", "trie", "code", "spent", F.when(on_left, 0).otherwise(1).alias("side"),
            (shifted("left") + F.when(on_left, F.col("own")).otherwise(other)).alias("left"),
            (shifted("right") + F.when(on_left, other).otherwise(F.col("own"))).alias("right")), "node_pairs")
        depth += bits
    node = lambda x: F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_print").alias("fingerprint")).alias(x)
    return edges.select(node("a"), node("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    node_rows: int = NODE_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``doc_id``, ``text``.

    Null texts and texts without a word have fingerprint 0 and are linked like
    any other.  Rows with one id or one text each give their own row; a
    component without any id has the id null.
    """
    def make():
        return lambda keys, texts: (keys, fingerprints(texts.to_pylist(), shingle_words).view("<i8"))

    own = saved(map_columns(docs, ["doc_id", "text"], "doc_id long, fingerprint long", make), "fingerprints")
    # Copies are one node, so their number does not matter from here on.
    distinct = saved(own.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("id")),
                     "distinct_fingerprints")
    linked = components(linked_fingerprints(distinct, max_bits, node_rows)).select(
        F.col("node.fingerprint").alias("fingerprint"), F.col("root.id").alias("root"))
    roots = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.nullif(F.coalesce("root", "id"), F.lit(_NO_ID)).alias("component_id"))
    return own.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    Of rows that repeat this id, one stays; documents without an id stay.
    """
    found = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    first = docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.union(docs.where(F.col("doc_id").isNull()))
