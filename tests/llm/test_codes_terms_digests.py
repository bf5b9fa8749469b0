"""Vector codes, source divergence and text digests against plain versions that look at everything."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsmill.llm import digests, term_divergence, vector_codes


def plain_codes(rows, rounds=4):
    """Lloyd's rounds that compare every part with every entry."""
    points = np.floor(np.array([v for _, v, _ in rows], "f8") * 1024).astype("i8")
    codes, error, books = [], 0, []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()

        def nearest():
            return ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)

        for _ in range(rounds):
            code = nearest()
            for entry in set(code.tolist()):
                own = part[code == entry]
                book[entry] = own.sum(0) // len(own)
        codes.append(nearest())
        error = error + ((part - book[codes[-1]]) ** 2).sum(1)
        books += book.ravel().tolist()
    text = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(rows))]
    return text, error.tolist(), hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_vector_codes_equal_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(40, 8))
    rows = [(i, (middles[i % 40] + rng.normal(0, 0.02, 8)).astype("f4").tolist(), i % 3 or None) for i in range(700)]
    rows += [(700 + i, rows[5][1], 1) for i in range(300)]  # a large group of copies
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 2), (-4, [float("inf")] * 8, None)]
    write(spark, [(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string",
          tmp_path, "embeddings")
    got = {r.vec_id: r for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    text, error, digest = plain_codes(rows)
    by_label = Counter()
    for (_, _, label), e in zip(rows, error):
        by_label[label] += e
    assert len(got) == len(rows)
    for (i, _, label), code, e in zip(rows, text, error):
        assert tuple(got[i]) == (i, code, e, by_label[label], digest)


def test_cover_tree_settles_whole_runs():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(20, 4)) * 1000)[rng.integers(0, 20, 3000)].astype("i8") + rng.integers(0, 3, (3000, 4))
    tree = vector_codes.cover_tree(points)
    assert np.array_equal(points[tree["place"]], tree["points"])
    for a, b, r in zip(tree["start"], tree["stop"], tree["radius"]):
        assert (((tree["points"][a:b] - tree["points"][a]) ** 2).sum(1) <= r * r + 1e-6).all()
    start, stop, code = vector_codes.nearest_entries(tree, points[:30])
    assert len(start) < 1000  # far fewer than the points
    want = vector_codes.squared_distances(tree["points"], points[:30]).argmin(1)
    assert np.array_equal(np.repeat(code, stop - start), want[vector_codes.spans(start, stop)])
    assert sorted(vector_codes.spans(start, stop)) == list(range(3000))


def test_vectors_of_odd_sizes_and_none(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label string"
    rows = [(None, [1.0], "a"), (1, [], "a"), (1, [3e38, 1.0, 2.0], None), (1, [3e38, 1.0, 2.0], None)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0, 0] and [b.shape for b in books] == [(4, 1)] * 4
    write(spark, [], schema, tmp_path, "embeddings")
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0


def plain_divergence(rows):
    term, low = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    counts, documents, out = {}, {}, []
    for text, lang, source in rows:
        found = [w.translate(low) for w in term.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= 30]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: c for (x, s), c in counts.items() if x == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up words of all lengths, some beyond 16 bytes, some with letters of several bytes.
    words = ["".join(rng.choice("abÀéж語Z") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 60]))) for _ in range(90)]
    rows = [(" -\n1".join(rng.choices(words, range(1, 91), k=rng.randrange(40))), rng.choice(["a", "b", None]),
             rng.choice(["s", "t", "u", None])) for _ in range(900)]
    rows += [(None, "a", "none"), ("", "c", "only"), ("", "c", "other"), ("x", "d", "alone")] + rows[:5] * 40
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    want = plain_divergence(rows)
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, term_divergence.source_divergence(docs).collect())) == want
    monkeypatch.setattr(term_divergence, "BLOCK_COUNTS", 50)
    monkeypatch.setattr(term_divergence, "CELLS", 20)
    assert sorted(map(tuple, term_divergence.source_divergence(docs).collect())) == want
    assert term_divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_end_with_their_text():
    texts = ["ab", "", "cd ab", "x" * 70_000, "AB"]
    data = np.frombuffer("".join(texts).encode(), "u1")
    found = {t: (int(n), int(d)) for terms, _, ns, ds in term_divergence.count_terms(
        data, np.cumsum([0, *map(len, texts)]), np.zeros(5, "u4")) for t, n, d in zip(terms, ns, ds)}
    assert found == {b"ab": (3, 3), b"cd": (1, 1), b"x" * 70_000: (1, 1)}


@pytest.mark.parametrize("range_bytes", [1 << 25, 3000])
def test_digests_of_edited_and_next_texts(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(digests, "RANGE_BYTES", range_bytes)
    rng = random.Random(4)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    rows = []
    for i in range(60):  # each text has words of its own
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(40)]
        rows.append((7 * i - 50, " ".join(rng.choices(words, k=rng.randrange(100, 300)))))
    rows += [(1000, None), (1001, ""), (1002, "é"), (1003, "long " * 50_000), (1003, "twice"), (None, "no id")]
    got = digests.document_digests(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, range int")).collect()
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    got = {(r.doc_id, r.n_chars): r for r in got}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        r, n = got[i, len(text)], len(text) // 4
        new = text[:len(text) - n] + following[:n]
        three = digests.digests(*digests.text_bytes(pa.array([text, new, following])))
        assert r.edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == tuple(x.tobytes().hex() for x in three[:2])
        assert r.near_edited == digests.likeness(three[:1], three[1:2])[0]
        assert r.near_next == digests.likeness(three[:1], three[2:])[0]
        if i is not None and i < 300:
            assert r.near_edited > 0.4 > r.near_next


def test_digest_counts_every_triplet():
    text = "abcabcab, ünd".encode()
    single = digests.quarters(np.frombuffer(text, "u1"), np.array([0, len(text)]))[0]
    padded, marked = text + b"\0\0", Counter()
    for i in range(len(text)):  # each triplet alone falls into the counter it has in the text
        marked[int(digests.quarters(np.frombuffer(padded[i:i + 3], "u1"), np.array([0, 3]))[0].argmax())] += 1
    assert single.max() == 3 and (single > 0).sum() <= len(set(padded[i:i + 3] for i in range(len(text))))


def test_digests_of_one_document_and_of_none(spark):
    schema = "doc_id long, text string"
    one = digests.document_digests(spark.createDataFrame([(1, "abcdefgh")], schema)).first()
    assert one.near_next == 1.0 and one.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
    assert digests.document_digests(spark.createDataFrame([], schema)).count() == 0
