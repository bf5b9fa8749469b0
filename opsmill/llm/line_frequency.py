"""Quality rules on words and lines; the main rule is how many documents of a host share a line.

Lines are normalised and hashed; a line that too many distinct documents of one
host hold is boilerplate.  A document that loses most of its text with such
lines is rejected.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import saved

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated if the text has it twice.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate if more distinct documents of its host hold it than both limits.
MAX_DOCUMENTS, MAX_SHARE = 20, 0.001
#: A document is rejected if less than this share of its characters is left.
LEFT_SHARE = 0.1


def text_words(text: Column) -> Column:
    """The words of a text: longest runs without the characters in ``SPACES``; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words covered by the windows (hashes in text order) that occur twice or more."""
    # Equal windows stand side by side once sorted; each covers its words up to the next one's.
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = _with(order, lambda o: F.sort_array(F.transform(F.filter(F.transform(o, lambda x, k: F.struct(
        x["i"].alias("i"), (F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
        lambda x: x["twice"]), lambda x: x["i"])))
    return _with(places, lambda p: F.aggregate(F.transform(p, lambda i, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words which the text has twice or more."""
    def paired(left: Column, right: Column, by: int) -> Column:
        """Hashes of stretches of words, each joined with the one that starts ``by`` words later."""
        return F.zip_with(F.slice(left, 1, F.size(right) - by), F.slice(right, by + 1, F.size(right)),
                          lambda x, y: F.xxhash64(x, y))

    def count(h: Column) -> Column:
        windows = _with(paired(h, h, 1), lambda two: _with(paired(two, two, 2), lambda four: paired(four, h, 4)))
        return F.when(F.size(h) <= WINDOW, 0).otherwise(_with(windows, lambda x: F.when(
            F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(_covered(x))))

    # Windows of five words: two pairs and one more word.
    words = F.transform(words, lambda w: F.xxhash64(w))
    return _with(words, count).cast("long")


def _plain(text: Column) -> Column:
    """The text in lower case with numbers as 0; its lines stay in place."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def document_figures(docs: DataFrame, host_col: str) -> DataFrame:
    """Counts for the word rules, the text and the hashes of its lines for every row.

    ``content``, the hash of the whole text, stands for the document when lines
    are counted.  Exact copies count once; a text is not boilerplate because it
    was copied.
    """
    def with_words(lines: Column) -> Column:
        return F.filter(lines, lambda x: F.btrim(x, F.lit(SPACES)) != "")

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = with_words(F.split(text, "\n"))
    hashed = F.transform(with_words(F.split(_plain(text), "\n")), _line_hash)
    figures = docs.select("doc_id", F.col(host_col).alias("host"), "text", lines.alias("plain_lines"),
                          text_words(F.col("text")).alias("words"), hashed.alias("lines"))
    return figures.select(
        "doc_id", "host", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split(F.coalesce("text", F.lit("")), f"[{SYMBOLS}]")) - 1).cast("long").alias("n_symbols"),
        (F.size("plain_lines") - F.size(F.array_distinct("plain_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), "lines",
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))


def boilerplate_lines(documents: DataFrame) -> DataFrame:
    """``host`` and ``common``, the lines in more distinct documents of the host than the limits allow.

    The share limit bounds the list: a host has at most ``1 / MAX_SHARE`` such
    lines for each line of its average document.
    """
    lines = documents.select("host", "content", F.explode("lines").alias("line"))
    # Two steps, so that a line that all documents share is counted where they are read.
    counts = lines.groupBy("host", "line", "content").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(
        F.sum("one").alias("n")).where(F.col("n") > MAX_DOCUMENTS)
    sizes = documents.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("n_host"))
    return counts.join(sizes, F.col("host").eqNullSafe(F.col("_host"))).where(
        F.col("n") > MAX_SHARE * F.col("n_host")).groupBy("host").agg(F.collect_list("line").alias("common"))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hash is in ``hashes``; all others stay as they are."""
    left = F.zip_with(F.split(text, "\n"), F.split(_plain(text), "\n"), lambda own, plain: F.when(
        ~F.array_contains(hashes, _line_hash(plain)), own))
    return F.when(F.size(hashes) == 0, text).otherwise(F.array_join(left, "\n"))


def judge_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Figures, verdict and ``clean_text`` for every row of ``doc_id``, ``text`` and the host column.

    ``clean_text`` is the text without its boilerplate lines.  A null text has no
    words, fails the word rules and stays null.  Documents without a host count
    as one host.  Repeated rows each give their own row.
    """
    figures = document_figures(docs, host_col)
    # Saved, so that its size is known and a small table is sent to the texts, not the texts to it.
    common = saved(boilerplate_lines(figures), "boilerplate_lines").withColumnRenamed("host", "_host")
    found = F.coalesce(F.array_intersect("lines", "common"), F.array().cast("array<bigint>"))
    cleaned = figures.join(common, F.col("host").eqNullSafe(F.col("_host")), "left").withColumn(
        "found", found).withColumn("clean_text", without_lines(F.col("text"), F.col("found")))
    left = F.length(F.translate("clean_text", SPACES, ""))
    share = F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (share <= 1 - LEFT_SHARE)).alias("kept"),
        F.size(F.filter("lines", lambda x: F.array_contains("found", x))).cast("long").alias("n_boilerplate_lines"),
        share.alias("boilerplate_share"), "clean_text")


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word figures, line-frequency verdict and cleaned text of every document; its source is its host."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
