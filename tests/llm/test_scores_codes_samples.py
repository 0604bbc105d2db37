"""Language-model scores, vector codes and fill-in-the-middle samples against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import fill_middle, language_model, vector_codes

WORDS = ["the", "The", "a", "sea", "é", "É", "x,", "1", "<P>", "<", "S>"]


def made_up_texts(seed: int, amount: int = 150) -> list[str | None]:
    rng = random.Random(seed)
    gaps = [" ", " ", "\n", "\n\n", "\t", " "]
    texts = ["".join(rng.choice(WORDS[:8]) + rng.choice(gaps) for _ in range(rng.randint(0, 40))) for _ in range(amount)]
    return texts + texts[:9] + [None, "", " ", "\n", "a\n\nb", "<P>a", "<", "é" * 5000]


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 10


@pytest.mark.parametrize("block_bytes", [1 << 24, 900])
def test_scores_match_counted_words_and_pairs(spark, monkeypatch, block_bytes):
    weights = np.random.default_rng(1).dirichlet([1, 1, 1], 65)
    weights[0] = 0, 0.7, 0.3
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "_tuned", lambda *_: weights)
    texts = made_up_texts(1)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    trained = [words for i, words in enumerate(tokens) if fold(i)]
    count = Counter(w for words in trained for w in words)
    pairs = Counter(p for words in trained for p in zip([None, *words], words))
    n, v = sum(count.values()), len(count)
    crc = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in language_model.score_texts(docs, crc == 0, crc == 1).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(tokens):
        row, model = found[i], 0.0
        for before, word in zip([None, *words], words):
            chance = [pairs[before, word] / max(count[before], 1), count[word] / n, 1 / (v + 1)]
            model += math.log10(sum(chance * weights[math.frexp(count[before])[1]]))
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (not fold(i), len(words), n)
        assert row.n_known == sum(count[w] > 0 for w in words)
        assert (row.base_score, row.score) == pytest.approx((base, model), rel=1e-9)


def test_weights_are_learned_on_texts_left_out_of_the_counts(spark):
    rng = random.Random(5)
    follows = {a: rng.sample(range(200), 3) for a in range(200)}  # a made-up language: three words may follow each
    texts = []
    for i in range(600):
        words = [rng.randrange(200)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        texts.append((i, " ".join(map(str, words))))
    crc = F.col("doc_id") % 10
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), crc == 0, crc == 1).where("held_out").collect()
    per_word = sum(r.score for r in rows) / sum(r.n_tokens for r in rows)
    assert math.log10(1 / 3) - 0.15 < per_word < math.log10(1 / 3) + 0.05


def test_a_large_block_is_scored_in_little_memory():
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 50_000, 2000))) for _ in range(1000)]
    block = language_model._Block(pa.table({"text": texts}))
    counts = np.unique(block.every, return_counts=True)[1]
    tracemalloc.start()
    try:
        tokens = sum(len(estimates[0]) for estimates in block.estimates(counts, np.array([block.tokens, 50_000])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens == block.tokens == 2_001_000
    assert most < 70 * tokens


def test_places_of_keys_take_little_more_than_the_keys():
    keys = np.random.default_rng(4).integers(0, 2**64, 500_000, np.uint64)
    keys = np.concatenate([keys, keys, keys[:7].repeat(1000)])
    expected = np.unique(keys, return_inverse=True)[1]
    tracemalloc.start()
    try:
        places = language_model._places(keys)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (places == expected).all()
    assert most < 10 * len(keys)


@pytest.mark.parametrize("largest, size", [(3, 1), (70_000, 3), (2**40, 6)])
def test_counts_take_only_the_bytes_they_need(largest, size):
    counts = np.random.default_rng(6).integers(0, largest, 1000, endpoint=True)
    counts[7] = largest
    rows = [language_model._pack(part) for part in (counts[:600], counts[:0], counts[600:])]
    assert len(rows[0]) == 600 * size + 1
    found = language_model._unpack(pa.chunked_array([rows[2:], rows[:2]], pa.binary()), [1, 2, 0])
    assert (found == counts).all() and found.itemsize == (4 if size <= 4 else 8)


def test_mix_weights_are_recovered():
    rng = np.random.default_rng(2)
    truth = np.array([0.5, 0.3, 0.2])
    shares = rng.dirichlet([0.2] * 30, 3).T  # three made-up word distributions
    tokens = rng.multinomial(200_000, shares @ truth)
    fitted = language_model.fit_weights(np.full(30, 7), shares, tokens.astype(float), steps=400)
    assert fitted[7] == pytest.approx(truth, abs=0.02)
    assert fitted[20] == pytest.approx(fitted[7]) and fitted[0][0] == 0


def plain_codes(rows: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int):
    whole = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(whole[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in whole]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for row in cut:
                members.setdefault(nearest(row[p], book)[1], []).append(row[p])
            books[p] = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    found = {}
    for (i, _), row in zip(whole, cut):
        best = [nearest(part, book) for part, book in zip(row, books)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(error for error, _ in best)
    return found, books


@pytest.mark.parametrize("leaf, scale", [(48, 1.0), (1, 1.0), (3, 5000.0)])
def test_vector_codes_match_plain_rounds(spark, monkeypatch, leaf, scale):
    rng = random.Random(leaf)
    values = [0.0, 0.001, -0.001, 0.25, -0.5, 1.0]
    rows = [(i * 3, [rng.choice(values) * scale if rng.random() < 0.7 else rng.gauss(0, scale) for _ in range(12)]) for i in range(260)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    unusable = [(5000, None), (5001, [float("nan")] * 12), (5002, [None] * 12), (5003, [float("inf")] * 12)]
    monkeypatch.setattr(vector_codes, "LEAF_PARTS", leaf)  # a small leaf makes a deep trie
    expected, books = plain_codes(rows, 4, 20, 3)
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").repartition(5)
    coded, found_books = vector_codes.compress_vectors(table, entries=20, rounds=3)
    assert {row.vec_id: (row.code, row.error) for row in coded.collect()} == expected
    assert found_books.tolist() == books


def test_deep_tries_find_the_nearest_entries():
    rng = np.random.default_rng(3)
    parts, book = rng.integers(-3, 3, (3000, 6)), rng.integers(-3, 3, (9, 6))
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    best, error = vector_codes.nearest_entries(parts, book)
    assert (best == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def plain_sample(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark):
    texts = made_up_texts(4) + ["S>a\n<\nP>", "<S\n>"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, form string")
    rows = fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == plain_sample(row.doc_id, text)
        assert row.restored == text


def test_ambiguous_markers_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for markers in (("<P>", "<P>", "<M>"), ("<P>", "<PS>", "<"), ("ab", "ba", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_middle.fill_in_middle(docs, markers=markers)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).collect() == []
    assert language_model.score_texts(docs, F.lit(False), F.lit(False)).collect() == []
    assert vector_codes.compress_vectors(vectors)[0].collect() == []


def test_odd_rows_have_defined_results(spark):
    rows = [(None, None), (1, "a b"), (1, "a b"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(fill_middle.fill_in_middle(docs).collect()) == 4
    untrained = language_model.score_texts(docs, F.lit(True), F.lit(False)).collect()
    assert len(untrained) == 4 and all(r.score == 0 and r.base_score == pytest.approx(0) and r.n_known == 0 for r in untrained)
    trained = language_model.score_texts(docs, F.lit(None).cast("boolean"), F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in trained) == [1, 1, 3, 3] and not any(r.held_out for r in trained)
    vectors = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [1.0, 2.0, 3.0, 4.0, 5.0]), (2, []), (3, [1e30])], "vec_id long, embedding array<float>")
    coded = vector_codes.compress_vectors(vectors)[0].collect()
    assert len(coded) == 5 and all(row.error == 0 for row in coded)
