"""Pipeline stages on any columns, token ids against the tokenizer library, odd pages and random keys; all made up."""

from __future__ import annotations

import os
import random
import string
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from opsmill.llm import compression, language, packing, pages, secret_scan, simhash

#: Letters of several scripts, composed and decomposed, letters whose lower case is longer, spaces of all kinds, marks, digits.
ODD = "aAbÉéeÀßİıΣσςжЖ語の한가ǅﬁ̣́ \t\n\x85\xa0 ​\x1c\x00.,!?;:*#$%&|'-_<>019²½🙂"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    whole = Tokenizer.from_str(content)
    whole.encode_special_tokens = True
    return whole, packing._words(content)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(st.sampled_from(ODD), max_size=12) | st.sampled_from(["<|endoftext|>", "don't", "WE'LL", ""]), max_size=6))
def test_token_ids_equal_the_tokenizer_library(tokenizer, texts):
    whole, words = tokenizer
    texts = texts + [" ".join(texts)]
    ids, ends = words.of_lists(packing.split_words(pa.array(texts)))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids


ARTICLE = "A paragraph of the article that goes on for a while, so that nobody takes it for a menu entry. " * 2


@pytest.mark.parametrize("tag", ["aside", "footer", "form", "nav", "div class=ad", "section id=comments"])
def test_boilerplate_after_an_open_paragraph(tag):
    html = f"<body><main><p>{ARTICLE}<{tag}><p>Some more words here<p>and there</{tag.split()[0]}><p>{ARTICLE}</main>"
    assert pages.main_text(html).split("\n") == [ARTICLE.strip()] * 2


@pytest.mark.parametrize("name", ["share-price-story", "header-image-wrap", "socialWidgetBox"])
def test_vague_names_of_wrappers_do_not_empty_a_page(name):
    html = (f'<body><nav><a href=x>Home</a></nav><div class="{name}"><h1>The title</h1><p>{ARTICLE}<p>{ARTICLE}</div>'
            f'<div class="{name}"><a href=y>Share</a> this</div><footer>2024</footer>')
    assert pages.main_text(html).split("\n") == ["The title", *[ARTICLE.strip()] * 2]


def test_end_tags_without_a_start_cost_little():
    start = time.process_time()
    assert pages.main_text("<div>" * 8000 + f"<p>{ARTICLE}" + "</span>" * 100_000) == ARTICLE.strip()
    assert time.process_time() - start < 5


@pytest.mark.parametrize("letters", [string.ascii_letters, string.ascii_letters + string.digits])
def test_random_keys_are_found_with_and_without_digits(letters):
    rng = random.Random(1)
    found = sum(bool(secret_scan.find_spans("key " + "".join(rng.choices(letters, k=24)) + " end")) for _ in range(2000))
    assert found > 1950
    assert secret_scan.find_spans("AbstractProxyFactoryBeanManager some_long_identifier_name donaudampfschifffahrtskapitaen") == []


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in two made-up languages, good and bad ones, with columns named like outputs; and the folder of labels."""
    rng = random.Random(2)
    stems = {"aa": ["ra", "ten", "lo", "mi", "sur", "vek"], "bb": ["шо", "жа", "кри", "бун", "тё"]}

    def text(lang, good):
        words = ["".join(rng.choices(stems[lang], k=rng.randint(2, 4))) for _ in range(120)]
        return " ".join(words) if good else " ".join(["win cash $$$ now", *words[:3]] * 25)

    rows = []
    for i in range(900):
        lang, good = rng.choice(["aa", "bb"]), i % 3 > 0
        rows.append((i, text(lang, good), lang, "s", None, 1.5, "x", i, int(good)))
    rows += [(900, None, "aa", None, None, None, None, None, 1), (901, "", None, "s", None, None, None, None, 0),
             (None, rows[1][1], None, None, None, None, None, None, 1), (*rows[4][:-1], 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Score double, "
                                        "lang_pred string, _id long, good int")
    folder = str(tmp_path_factory.mktemp("corpus"))
    table.select("doc_id", F.col("good").alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    docs = table.drop("good")
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs, folder


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_take_documents_with_any_columns(spark, corpus, name):
    docs, folder = corpus
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    good = {i for i in range(900) if i % 3 > 0}
    if name == "quality":
        assert len(ids & good) > 0.97 * len(good) and len(ids - good) < 20
    else:
        assert good <= ids
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, corpus, tokenizer):
    docs, folder = corpus
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.collect()}
    assert len({i for i in range(900) if i % 3 > 0} & ids) > 580 and packed.where("length > 4096").count() == 0


def test_held_out_rows_never_teach(spark, corpus):
    docs, folder = corpus
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = compression.is_held_out(F.col("doc_id"))
    before = compression.train(docs, labels)
    other = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert compression.train(docs.withColumn("text", F.when(held, F.lit("changed")).otherwise(F.col("text"))), other) == before
    held = language.is_held_out(F.col("doc_id"))
    networks = [language.train(d) for d in (docs, docs.withColumn("lang", F.when(held, F.lit("cc")).otherwise(F.col("lang"))))]
    assert networks[0].languages == networks[1].languages == ("aa", "bb")
    assert (networks[0].out == networks[1].out).all()


def test_fingerprints_equal_a_bitwise_count():
    import xxhash

    texts = ["One two THREE four one two three", "one two", "", None, "á B\x0bc  d"]
    for text, got in zip(texts, simhash.fingerprints(texts, 3).tolist()):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            words = words.replace(space, " ")
        words = [w for w in words.split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert got % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
