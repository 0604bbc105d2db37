"""The typed school table, the search over reviews and click depths: SQL, plain versions and small cases."""

from __future__ import annotations

import glob
import os
import re

import pytest

from tessera.operators import school_facts, search
from tessera.operators.depths import shortest_ways
from tessera.plans import links, reviews, schools
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CELLS = "row_key string, family string, qualifier string, value string, ts long"


@pytest.mark.parametrize("job, sql", [(schools.school_directory, schools.SCHOOL_DIRECTORY_SQL), (reviews.search_reviews, reviews.SEARCH_REVIEWS_SQL)], ids=["schools", "search"])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_jobs_match_their_sql(spark, root, job, sql, folder):
    base = os.path.join(root, folder)
    rows = spark_rows(job(spark, base), 7)
    assert rows
    assert_same_rows(rows, duck_rows(base, sql, 7))


def test_unreadable_facts_are_set_aside(spark):
    values = [("Total Students", " 012 "), ("Charter", "YES"), ("Magnet", "maybe"), ("Student/Teacher Ratio", "1.5x"), ("Total Teachers (FTE)", "N/A"), ("Phone", " none"), ("Type", " a  b "), ("Other", "?")]
    cells = [("s$1", "property", name, value, 1) for name, value in values] + [("s$2", "property", "Other", None, 1), ("s$3", "meta", "Type", "x", 1)]
    facts = school_facts.school_facts(spark.createDataFrame(cells, CELLS))
    first, second = school_facts.school_table(facts).orderBy("row_key").collect()
    assert first.asDict() == dict(
        row_key="s$1", name=None, school_id=None, type="a  b", locale=None, address=None, county=None, phone=None,
        students=12, teachers=None, ratio=None, charter=True, magnet=None, n_unreadable=2,
    )
    assert second.row_key == "s$2" and set(second[1:-1]) == {None} and second.n_unreadable == 0
    assert sorted(map(tuple, school_facts.unreadable_facts(facts).collect())) == [("s$1", "Magnet", "maybe"), ("s$1", "Student/Teacher Ratio", "1.5x")]


def test_terms_are_ascii_letters_found_without_a_step_for_each_term(spark):
    texts = spark.createDataFrame([("Don't STOP\u212aing, \u0130t's na\u00efve 2Go''",), ("",), (None,)], "text string")
    terms = texts.select(search.terms_of("text").alias("terms"))
    assert [row.terms for row in terms.collect()] == [["dont", "stop", "ing", "ts", "na", "ve", "go"], [], None]
    assert "lambda" not in terms._jdf.queryExecution().toString()


def test_search_of_small_texts(spark):
    texts = [("b", "Don't stop"), ("a", "dont STOP"), ("c", "stop stop and more words of other kinds"), ("d", None), ("e", "42")]
    weights = search.term_weights(search.term_counts(spark.createDataFrame(texts, "doc string, text string"), "doc", "text"), "doc")
    phrases = spark.createDataFrame([("dont, dont!",), ("dont, dont!",), ("DON'T",), ("none of these?",), ("1",), (None,)], "phrase string")
    found = search.best_matches(weights, phrases, "phrase", "doc", k=2).orderBy("phrase", "position").collect()
    assert [(row.phrase, row.position, row.doc) for row in found] == [("DON'T", 1, "a"), ("DON'T", 2, "b"), ("dont, dont!", 1, "a"), ("dont, dont!", 2, "b"), ("none of these?", 1, "c")]


def test_a_stored_index_is_searched_without_the_reviews(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    first = spark_rows(reviews.search_reviews(spark, base, scratch))
    [index] = glob.glob(f"{scratch}/run-*/index")
    again = reviews.search_reviews(spark, base, index=index)
    assert not any("listing_cells" in path for path in again.inputFiles())
    assert_same_rows(spark_rows(again), first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_click_depths_match_a_plain_search(spark, root, folder):
    base, follows, names = os.path.join(root, folder), {}, set()
    for row in spark.read.parquet(f"{base}/link_lines.parquet").collect():
        page, *targets = re.findall(r"[^ \t\n\x0b\f\r]+", row.line or "") or [None]
        if page:
            names.update([page, *targets])
            follows.setdefault(page, set()).update(targets)
    ways, level = {links.START_PAGE: (0, None)} if links.START_PAGE in names else {}, [links.START_PAGE]
    while level:
        depth = ways.get(level[0], (0,))[0] + 1
        ahead = {}
        for page in sorted(level):
            for target in follows.get(page, ()):
                if target not in ways:
                    ahead.setdefault(target, (depth, page))
        ways |= ahead
        level = list(ahead)
    found = {row.page: (row.depth, row.previous) for row in links.click_depths(spark, base).collect()}
    assert found == {name: ways.get(name, (None, None)) for name in names}


def test_without_a_start_nothing_is_reached(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("a", "a")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    assert spark_rows(shortest_ways(edges, nodes, "z", f"{scratch}/z")) == [("a", None, None), ("b", None, None)]
    assert spark_rows(shortest_ways(edges, nodes, "a", f"{scratch}/a")) == [("a", 0, None), ("b", 1, "a")]
