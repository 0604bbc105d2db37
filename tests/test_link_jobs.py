"""PageRank jobs against unrolled SQL, the worked small graphs, and resumption."""

from __future__ import annotations

import os

import pytest

from tessera.operators.pagerank import RankRun, link_graph
from tessera.plans import links
from tests.helpers import assert_same_rows, duck_rows, spark_rows

FOLDERS = ("sf0.001", "odd", "sf0.01")

CASES = [
    (links.parse_link_lists, links.PARSE_LINK_LISTS_SQL),
    (links.link_node_kinds, links.LINK_NODE_KINDS_SQL),
    (links.initial_link_ranks, links.INITIAL_LINK_RANKS_SQL),
    (links.initial_rank_contributions, links.INITIAL_RANK_CONTRIBUTIONS_SQL),
    (links.pagerank_first_iteration, links.PAGERANK_FIRST_ITERATION_SQL),
    (links.pagerank_fixed_iterations, links.PAGERANK_FIXED_ITERATIONS_SQL),
    (links.pagerank_step_deltas, links.PAGERANK_STEP_DELTAS_SQL),
    (links.pagerank_links, links.PAGERANK_LINKS_SQL),
    (links.pagerank_scaled_mean, links.PAGERANK_SCALED_MEAN_SQL),
    (links.pagerank_redistribute_dangling, links.PAGERANK_REDISTRIBUTE_DANGLING_SQL),
    (links.top_ranked_pages, links.TOP_RANKED_PAGES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same_rows(spark_rows(job(spark, base), 8), duck_rows(base, sql, 8))


def _run(spark, lines, folder, mode="drop"):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return RankRun(spark, folder, link_graph(df), mode)


def _ranks(run, i):
    return {r["node"]: r["rank"] for r in run.ranks(i).collect()}


def test_four_page_graph(spark, scratch):
    run = _run(spark, ["A B C", "B C", "C A", "D C"], f"{scratch}/g")
    assert _ranks(run, 1) == pytest.approx({"A": 0.25, "B": 0.14375, "C": 0.56875, "D": 0.0375}, abs=1e-9)
    assert _ranks(run, 2) == pytest.approx({"A": 0.5209375, "B": 0.14375, "C": 0.2978125, "D": 0.0375}, abs=1e-9)
    assert run.stats(1)[1] == pytest.approx(0.159, abs=1e-12)
    assert run.stats(2)[1] == pytest.approx(0.135, abs=1e-12)
    assert run.run_until(0.01, "scaled_mean") == 8
    assert _ranks(run, 8) == pytest.approx({"A": 0.370440, "B": 0.200366, "C": 0.391694, "D": 0.0375}, abs=1e-6)


def test_dangling_and_target_only_pages(spark, scratch):
    run = _run(spark, ["A B X", "B"], f"{scratch}/g")
    assert run.n == 2
    assert _ranks(run, 1) == pytest.approx({"A": 0.075, "B": 0.2875, "X": 0.2875}, abs=1e-12)
    assert _ranks(run, 2)["B"] == pytest.approx(0.106875, abs=1e-12)


def test_redistributed_ranks_sum_to_one(spark, scratch):
    run = _run(spark, ["A B X", "B", "C A A"], f"{scratch}/g", mode="redistribute")
    steps = run.run_until(0.01, "l1")
    assert sum(_ranks(run, steps).values()) == pytest.approx(1.0, abs=1e-12)


def test_resume_continues_stored_iterations(spark, scratch):
    lines = ["A B C", "B C", "C A", "D C"]
    first = _run(spark, lines, f"{scratch}/g")
    first.ranks(3)
    first.close()
    again = _run(spark, lines, f"{scratch}/g")
    assert again.completed() == 3
    assert _ranks(again, 3) == _ranks(first, 3)


def test_leftover_temporary_folders_are_ignored(spark, scratch):
    lines = ["A B C", "B C", "C A", "D C"]
    run = _run(spark, lines, f"{scratch}/g")
    run.ranks(2)
    os.makedirs(f"{scratch}/g/iter=00003.tmp-crashed")
    again = _run(spark, lines, f"{scratch}/g")
    assert again.completed() == 2
    assert _ranks(again, 3) == pytest.approx(_ranks(_run(spark, lines, f"{scratch}/h"), 3), abs=1e-12)
