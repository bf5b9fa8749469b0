"""How the words of each source differ from the rest of its language.

Terms are counted on packed bytes: up to 8 bytes are one 64-bit word, up to 16
are two, and such terms are radix-sorted by number; longer ones go to buckets of
similar length and are sorted as bytes.  In sorted order the number of a term's
neighbours is its count.  Spark adds up the counts, and the comparison of sources
runs over blocks of terms, so that no task holds a whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsmill.llm.batches import byte_slices, saved, text_bytes
from opsmill.session import ship_package

#: Documents of a language that must hold a term; added to every count; ranks returned of a group's own terms.
IN_DOCUMENTS, SMOOTHING, TOP = 30, 5, 50
#: Shares are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Bytes of text counted at once; counts of terms compared in one task; cells of its table filled at once.
SLICE_BYTES, BLOCK_COUNTS, CELLS = 8 << 20, 50_000, 4_000_000

#: The byte of a term that each byte stands for: A-Z in lower case, other letters and all bytes from 128 as they are, else 0.
TERM_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], "u1")


def term_places(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of every term in the term bytes of texts that end at ``ends``."""
    inside, cut = data != 0, np.zeros(len(data) + 1, bool)
    cut[ends] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, stops - starts, np.searchsorted(ends, starts, "right") - 1


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by several unsigned numbers, the last one first; sorts 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> np.array(shift, key.dtype)).astype("u2")
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, group: np.ndarray, text: np.ndarray, keys: list[np.ndarray]):
    """First row, group, rows and texts of every run of equal group and keys, in an order that sorts by them."""
    group, text, new = group[order], text[order], np.ones(len(order), bool)
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first, other = np.flatnonzero(new), new.copy()
    other[1:] |= text[1:] != text[:-1]
    return order[first], group[first], np.diff(first, append=len(order)), np.add.reduceat(other.astype("i8"), first)


def count_terms(data: np.ndarray, ends: np.ndarray, groups: np.ndarray):
    """Term, group, occurrences and texts of every term in each group of texts; yields once for each range of lengths."""
    low = TERM_BYTE[data]
    starts, sizes, texts = term_places(low, ends)
    # Filled up, so that words and long terms can be read from any place.
    low = np.concatenate([low, np.zeros(max(16, 2 * int(sizes.max(initial=0))), "u1")])
    word_at = np.ndarray(len(low) - 7, ">u8", low, strides=(1,))
    owner = groups[texts].astype("u4")

    def words(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return word_at[start].astype("u8") >> (64 - 8 * size).astype("u8") << (64 - 8 * size).astype("u8")

    for least, most in ((1, 8), (9, 16)):
        own = np.flatnonzero((sizes >= least) & (sizes <= most))
        if len(own):
            start, size = starts[own], sizes[own]
            keys = [words(start, size)] if most == 8 else [words(start + 8, size - 8), word_at[start].astype("u8")]
            first, group, n, docs = _runs(radix_order(*keys, owner[own]), owner[own], texts[own], keys)
            packed = np.stack([k[first] for k in reversed(keys)], 1).astype(">u8")
            yield packed.view(f"S{most}")[:, 0].tolist(), group, n, docs
    widths = np.where(sizes > 16, np.ceil(np.log2(np.maximum(sizes, 1))), 0).astype("i8")
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        rows = np.lib.stride_tricks.sliding_window_view(low, 1 << width)[starts[own]]
        rows[np.arange(1 << width) >= sizes[own][:, None]] = 0
        terms = rows.view(f"S{1 << width}")[:, 0]
        order = np.argsort(terms, kind="stable")
        order = order[radix_order(owner[own][order])]
        first, group, n, docs = _runs(order, owner[own], texts[own], [terms])
        yield terms[first].tolist(), group, n, docs


def _count(batches):
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE_BYTES):
            keys = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"])
            names = {}
            groups = np.array([names.setdefault(tuple(k.values()), len(names)) for k in keys.to_pylist()], "u4")
            lang, source = (pa.array(x, pa.string()) for x in zip(*names))
            # Every group once without a term, so that groups of empty texts are known.
            nothing = pa.array(np.zeros(len(names), "i8"))
            yield pa.RecordBatch.from_arrays([lang, source, pa.array([""] * len(names)), nothing, nothing],
                                             ["lang", "source", "term", "n", "docs"])
            for terms, group, n, docs in count_terms(*text_bytes(part["text"]), groups):
                group = pa.array(group)
                yield pa.RecordBatch.from_arrays(
                    [lang.take(group), source.take(group), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed count's share of a group's counts, as a whole number of ``1 / UNIT``, at least 1."""
    # Decimals, because the product passes the range of a long in a large corpus.
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.floor((above - above % below) / below).cast("long") + 1


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Differences of every two sources, summed over the terms of one block."""
    lang = key[0].as_py()
    base = table.filter(pa.compute.is_null(table["term"])).sort_by("source")
    sources, start = base["source"].combine_chunks(), base["p"].to_numpy()
    counted = table.filter(pa.compute.is_valid(table["term"]))
    row = pa.compute.index_in(counted["source"], sources).to_numpy()
    coded = counted["term"].combine_chunks().dictionary_encode()
    column, p = coded.indices.to_numpy(), counted["p"].to_numpy()
    order = np.argsort(column, kind="stable")
    row, column, p = row[order], column[order], p[order]
    n, width = len(sources), max(1, CELLS // max(1, len(sources)))
    sums = np.zeros((n, n), "i8")
    for at in range(0, len(coded.dictionary), width):
        own = slice(*np.searchsorted(column, [at, at + width]))
        cells = np.repeat(start[:, None], min(width, len(coded.dictionary) - at), 1)
        cells[row[own], column[own] - at] = p[own]
        for i in range(n - 1):
            sums[i, i + 1:] += np.abs(cells[i + 1:] - cells[i]).sum(1)
    a, b = np.triu_indices(n, 1)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": sources.take(pa.array(a)),
                     "b": sources.take(pa.array(b)), "value": sums[a, b]})


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every language and source that occur.

    A term is a run of letters A-Z, in lower case, and of characters beyond ASCII; those in fewer than
    ``IN_DOCUMENTS`` documents of a language are left out.  Part ``pair`` ranks
    the other sources of the language by how much their shares of all terms
    differ; part ``term`` ranks the ``TOP`` terms that are more frequent in the source
    than in its language.  Null ``text``, ``lang`` and ``source`` count as empty;
    repeated rows count as documents of their own.  Ties are ranked by item.
    """
    ship_package(docs.sparkSession)
    own = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = own.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = saved(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= IN_DOCUMENTS).drop("docs")
    kept = saved(counts.drop("docs").join(terms, ["lang", "term"]), "kept_terms")
    # One row for each language and source.
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0)
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))

    blocks = -(-kept.count() // BLOCK_COUNTS) or 1
    # Every source is in every block, with the share of terms that it does not have.
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    base = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), absent.alias("p"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    compared = shares.drop("q").withColumn("block", block).unionByName(base).groupBy("lang", "block").applyInArrow(
        _compare, "lang string, a string, b string, value long")
    pairs = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x")
    pairs = pairs.select("lang", both, "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    marked = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(marked.withColumn("rank", rank).where(F.col("rank") <= TOP))


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Sources and terms that set each source of the documents apart."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
