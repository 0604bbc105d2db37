"""Every operator on empty tables, nulls, empty and very long texts, repeats and clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, jaccard, mixing, near_vectors, nearest, page_text, personal_data, quality, secret_scan, toxicity
from tessera.llm.store import in_sample

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LONG = "one two three four five six seven eight " * 6000
COLUMNS = "doc_id long, text string, source string, node long, content string, _mix int, secrets string, quality int, size int, block int, Words string"
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, LONG, "b"), (4, LONG, "b"), (5, "word", "a"), (6, "word", None),
    (None, "a text without an id that is long enough", "a"), (7, None, None), (8, "!!! ???", "b"),
]


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    rows = [(*r, 1, "x", 2, "y", 3, 4, 5, "z") for r in ROWS] if request.param == "rows" else []
    return spark.createDataFrame(rows, COLUMNS)


DOCUMENT_JOBS = {
    "quality": quality.score_quality,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic")).limit(3)),
    "near duplicates": jaccard.jaccard_links,
    "tokens": lambda docs: bpe.token_digests(docs, RANKS),
    "personal data": personal_data.personal_data_digests,
    "secrets": secret_scan.find_secrets,
    "masked": secret_scan.mask_secrets,
    "mix": mixing.mix_plan,
}


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_a_row_for_each_document(docs, job):
    result = DOCUMENT_JOBS[job](docs).collect()
    key = lambda value: (value is not None, value)
    assert sorted((row.doc_id for row in result), key=key) == sorted((row.doc_id for row in docs.collect()), key=key)


def test_filtering_jobs_keep_the_columns(docs):
    for job in (quality.good_documents, jaccard.one_of_each, mixing.mix_sources):
        result = job(docs)
        assert result.columns == docs.columns
        result.collect()


def test_one_of_each_repeated_row_stays(spark):
    rows = [(*r, 1, "x", 2, "y", 3, 4, 5, "z") for r in ROWS]
    kept = jaccard.one_of_each(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sum(row.doc_id == 4 for row in kept) == 1
    assert sum(row.text == "word" for row in kept) == 1
    assert any(row.doc_id is None for row in kept)


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [], 0), (3, [0.0, 0.0], 0), (4, [1.0, None], 0), (5, [float("nan"), 1.0], 0), (6, [2.0, 0.0], 0), (6, [2.0, 0.0], 0), (7, [1e300, 1.0], 0), (50, [1.0, 1.0], 0)]])
def test_vectors_without_a_direction(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    links = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in near_vectors.similar_vectors(table).collect()}
    near = [(row.rank, row.vec_id) for row in nearest.nearest_vectors(table, F.col("vec_id") == 50).orderBy("rank").collect()]
    if rows:
        assert links == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (0, 4, True), 5: (0, 5, True), 6: (2, 6, True), 7: (2, 6, False), 50: (0, 50, True)}
        assert near == [(1, 6), (2, 7)]
    else:
        assert not links and not near


def test_pages_without_text(spark):
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "u", "<nav>a</nav>", 0), (3, "u", "<nav>a</nav>", 0), (None, "u", "<article><p>Text</article", 0)]
    result = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted(row.text for row in result) == ["", "", "", "", "Text"]


@pytest.mark.parametrize("named", [0, 1])
def test_near_duplicates_without_an_id(spark, named):
    common = " ".join(f"w{i}" for i in range(100))
    texts = [common, f"{common} end", f"{common}  end", f"{common} end", "quite another text of some words"]
    rows = [(7 if i < named else None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(row.n_links for row in jaccard.jaccard_links(docs).collect()) == [0, 3, 3, 3, 3]
    kept = jaccard.one_of_each(docs).collect()
    assert len(kept) == 2 and texts[-1] in {row.text for row in kept}
    assert not named or (7, common) in kept


def test_a_text_with_very_many_secrets(spark):
    # made-up checksums and keys
    parts = [f"{i:032x} file{i}" if i % 3 else f"é token={i:032x}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(parts)), (2, "a" * 30), (3, "token=" + "b" * 30 + "!")], "doc_id long, text string")
    masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs).collect()}
    assert masked[1].split("\n") == [f"[secret] file{i}" if i % 3 else "é [secret]" for i in range(60_000)]
    assert masked[2] == "[secret]" and masked[3] == "[secret]!"


def test_a_private_key_is_masked_whole(spark):
    # not a real key
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\nMIIabc+/=\nxyz=\n-----END RSA PRIVATE KEY-----"
    docs = spark.createDataFrame([(1, f"a {key} b"), (2, f"{key[:40]}. No end")], "doc_id long, text string")
    assert [row.text[:12] for row in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] b", "[secret]\nPro"]


def test_a_small_share_of_a_huge_table_is_not_empty(spark):
    assert spark.range(1000).where(in_sample("id", 1.0)).count() == 1000
    assert 0 < spark.range(20_000_000).where(in_sample("id", 5e-7)).count() < 30


def test_unusual_markup_loses_no_text():
    long = "This is a sentence of the article that is long enough to be read by all of us. "
    page = f"""<body><div class="ad-box">Buy this</div><article><p title=Don't>{long}</p><p>One <svg class="i"/>two.</p>
    <p class="ad-hoc">It's {long}</p><div id='share-prices'>{long}</div><div class="share">Share</div><svg><text>drawn</text></svg></article>
    <div class="sidebar-left x">More</div></body>"""
    assert page_text.main_text(page) == f"{long}One two. It's {long}{long}".strip()
