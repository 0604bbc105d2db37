"""PageRank jobs over ``link_lines`` (``page target target ...``).

All jobs that drop the rank of pages without links share one stored iteration sequence per
input, so the first job computes the steps and later ones (a fixed count, a different stop rule,
the per-step deltas, the top pages) reuse them. The folder lives under the session's checkpoint
folder and is keyed by the input files, so a changed input starts a new sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera
from tessera.operators.depths import shortest_ways
from tessera.operators.pagerank import (
    DAMPING,
    RankRun,
    all_nodes,
    contributions,
    link_graph,
    node_kinds,
    step_deltas,
)
from tessera.session import run_folder, state_folder
from tessera.sources import fs
from tessera.sources.tables import read_lines, table_path

TOLERANCE = 0.01
MAX_STEPS = 50
FIXED_STEPS = 10
TOP_PAGES = 100
START_PAGE = "n10000000000001"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "link_lines")


def rank_run(spark: SparkSession, base: str, mode: str = "drop", damping: float = DAMPING, folder: str | None = None) -> RankRun:
    """The stored iteration sequence for the link lines of ``base``."""
    src = table_path(base, "link_lines")
    graph_folder = None
    if folder is None:
        identity = (tessera.__version__, fs.qualified(spark, src), fs.file_stamp(spark, src))
        folder = state_folder(spark, f"pagerank_{mode}", *identity, damping)
        graph_folder = state_folder(spark, "pagerank_graph", *identity)
    return RankRun(spark, folder, link_graph(_lines(spark, base)), mode, damping, graph_folder)


def _final(run: RankRun, steps: int, with_iteration: bool = True) -> DataFrame:
    ranks = run.ranks(steps).select("node", "rank")
    run.close()
    return ranks.withColumn("iteration", F.lit(steps).cast("int")) if with_iteration else ranks


def parse_link_lists(spark: SparkSession, base: str) -> DataFrame:
    """Distinct directed links with their number of occurrences, self-links kept."""
    return link_graph(_lines(spark, base)).links


_GRAPH_SQL = r"""
WITH f AS (SELECT regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM link_lines),
l AS (SELECT f[1] AS page, f[2:] AS targets FROM f WHERE len(f) > 0),
o AS (SELECT page AS src, unnest(targets) AS dst FROM l),
links AS (SELECT src, dst, count(*) AS n_links FROM o GROUP BY src, dst),
pages AS (SELECT DISTINCT page AS node FROM l),
nodes AS (SELECT node, bool_or(d) AS declared, NOT bool_or(s) AS dangling FROM (
  SELECT node, true AS d, false AS s FROM pages UNION ALL SELECT dst, false, false FROM o UNION ALL SELECT src, false, true FROM o)
  GROUP BY node),
outdeg AS (SELECT src, count(*) AS outdeg FROM o GROUP BY src),
edges AS (SELECT src, dst, n_links::DOUBLE / outdeg AS w FROM links JOIN outdeg USING (src)),
n AS (SELECT count(*) AS n FROM pages)
"""

PARSE_LINK_LISTS_SQL = _GRAPH_SQL + "SELECT * FROM links"


def link_node_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Every node: lines starting with it, out- and in-link occurrences, and whether it is declared."""
    return node_kinds(_lines(spark, base))


LINK_NODE_KINDS_SQL = _GRAPH_SQL + """
SELECT node, coalesce(nl, 0) AS n_lines, coalesce(ol, 0) AS out_links, coalesce(il, 0) AS in_links, coalesce(nl, 0) > 0 AS declared
FROM (SELECT node FROM nodes) LEFT JOIN (SELECT page AS node, count(*) AS nl, sum(len(targets))::BIGINT AS ol FROM l GROUP BY page) USING (node)
LEFT JOIN (SELECT dst AS node, count(*) AS il FROM o GROUP BY dst) USING (node)
"""


def initial_link_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Starting ranks: one over the number of declared pages, 0 for target-only pages; ``n`` on every row.

    These are iteration 0 of the stored PageRank sequence for the same input.
    """
    run = rank_run(spark, base)
    start = run.ranks(0).select("node", "rank", F.lit(run.n).cast("bigint").alias("n"))
    run.close()
    return start


INITIAL_LINK_RANKS_SQL = _GRAPH_SQL + """
SELECT node, CASE WHEN declared THEN 1.0 / (SELECT n FROM n) ELSE 0.0 END AS rank, (SELECT n FROM n) AS n FROM nodes
"""


def initial_rank_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Rank each page receives along its in-links from the starting ranks."""
    run = rank_run(spark, base)
    start = run.ranks(0)
    return contributions(start, run.edge_table()).select("node", "share")


INITIAL_RANK_CONTRIBUTIONS_SQL = _GRAPH_SQL + """
SELECT dst AS node, sum(w / (SELECT n FROM n)) AS share FROM edges GROUP BY dst
"""


def _steps_sql(steps: int, redistribute: bool = False) -> str:
    """Unrolled PageRank steps as chained CTEs ``r0 .. r<steps>`` (cross-check statements)."""
    size = "(SELECT count(*) FROM nodes)" if redistribute else "(SELECT n FROM n)"
    start = "1.0 / " + size if redistribute else f"CASE WHEN declared THEN 1.0 / {size} ELSE 0.0 END"
    parts = [f", r0 AS MATERIALIZED (SELECT node, {start} AS rank, NULL::DOUBLE AS prev_rank, dangling FROM nodes)"]
    for i in range(1, steps + 1):
        spread = f" + (SELECT sum(rank) FROM r{i - 1} WHERE dangling) / {size}" if redistribute else ""
        parts.append(
            f", r{i} AS MATERIALIZED (SELECT r.node, 0.15 / {size} + 0.85 * (coalesce(s.share, 0.0){spread}) AS rank, "
            f"r.rank AS prev_rank, r.dangling FROM r{i - 1} r LEFT JOIN (SELECT e.dst AS node, sum(p.rank * e.w) AS share "
            f"FROM edges e JOIN r{i - 1} p ON p.node = e.src GROUP BY e.dst) s ON s.node = r.node)"
        )
    return "".join(parts) + "\n"


def _deltas_sql(steps: int, count: str = "(SELECT n FROM n)") -> str:
    rows = [
        f"SELECT {i} AS iteration, sum(abs(rank - prev_rank)) AS l1, "
        f"sum(abs(trunc(1000 * (prev_rank - rank))))::DOUBLE / 1000 / {count} AS scaled_mean FROM r{i}"
        for i in range(1, steps + 1)
    ]
    return ", d AS (" + " UNION ALL ".join(rows) + ")\n"


def _converged_sql(steps: int, metric: str, redistribute: bool = False) -> str:
    count = "(SELECT count(*) FROM nodes)" if redistribute else "(SELECT n FROM n)"
    pick = f"(SELECT coalesce(min(iteration) FILTER (WHERE {metric} < {TOLERANCE}), {steps}) FROM d)"
    union = " UNION ALL ".join(f"SELECT {i} AS iteration, node, rank FROM r{i}" for i in range(1, steps + 1))
    return (
        _GRAPH_SQL + _steps_sql(steps, redistribute) + _deltas_sql(steps, count)
        + f", final AS (SELECT node, rank, iteration::INTEGER AS iteration FROM ({union}) WHERE iteration = {pick})\n"
    )


def pagerank_first_iteration(spark: SparkSession, base: str) -> DataFrame:
    """Ranks after exactly one damped step."""
    return _final(rank_run(spark, base), 1, with_iteration=False)


PAGERANK_FIRST_ITERATION_SQL = _GRAPH_SQL + _steps_sql(1) + "SELECT node, rank FROM r1"


def pagerank_fixed_iterations(spark: SparkSession, base: str) -> DataFrame:
    """Ranks after exactly ten damped steps, each step stored so lineage is cut between them."""
    return _final(rank_run(spark, base), FIXED_STEPS, with_iteration=False)


PAGERANK_FIXED_ITERATIONS_SQL = _GRAPH_SQL + _steps_sql(FIXED_STEPS) + f"SELECT node, rank FROM r{FIXED_STEPS}"


def pagerank_step_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Both convergence measures after each of the first ten steps, read from the stored steps."""
    run = rank_run(spark, base)
    run.ranks(FIXED_STEPS)
    per_step = [
        step_deltas(spark.read.parquet(run.iter_path(i)), run.n).select(F.lit(i).cast("int").alias("iteration"), "l1", "scaled_mean")
        for i in range(1, FIXED_STEPS + 1)
    ]
    run.close()
    return reduce(DataFrame.unionByName, per_step)


PAGERANK_STEP_DELTAS_SQL = _GRAPH_SQL + _steps_sql(FIXED_STEPS) + _deltas_sql(FIXED_STEPS) + (
    "SELECT iteration::INTEGER AS iteration, l1, scaled_mean FROM d"
)


def pagerank_links(spark: SparkSession, base: str) -> DataFrame:
    """Damped PageRank until the total rank change of a step is below 0.01 (at most 50 steps)."""
    run = rank_run(spark, base)
    return _final(run, run.run_until(TOLERANCE, "l1", MAX_STEPS))


PAGERANK_LINKS_SQL = _converged_sql(MAX_STEPS, "l1") + "SELECT * FROM final"


def pagerank_scaled_mean(spark: SparkSession, base: str) -> DataFrame:
    """Damped PageRank stopped by the truncated mean change per declared page falling below 0.01."""
    run = rank_run(spark, base)
    return _final(run, run.run_until(TOLERANCE, "scaled_mean", MAX_STEPS))


PAGERANK_SCALED_MEAN_SQL = _converged_sql(MAX_STEPS, "scaled_mean") + "SELECT * FROM final"


def pagerank_redistribute_dangling(spark: SparkSession, base: str) -> DataFrame:
    """Textbook PageRank over every node, spreading the rank of pages without links evenly."""
    run = rank_run(spark, base, mode="redistribute")
    return _final(run, run.run_until(TOLERANCE, "l1", MAX_STEPS))


PAGERANK_REDISTRIBUTE_DANGLING_SQL = _converged_sql(MAX_STEPS, "l1", redistribute=True) + "SELECT * FROM final"


def top_ranked_pages(spark: SparkSession, base: str, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` highest-ranked pages after convergence, ordered by rank, then node; 1-based position."""
    ranks = pagerank_links(spark, base)
    best = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(k)
    ordered = best.agg(F.sort_array(F.collect_list(F.struct((-F.col("rank")).alias("neg"), "node", "rank"))).alias("top"))
    return ordered.select(F.posexplode("top").alias("i", "t")).select(
        (F.col("i") + 1).cast("int").alias("position"), F.col("t.node").alias("node"), F.col("t.rank").alias("rank")
    )


TOP_RANKED_PAGES_SQL = _converged_sql(MAX_STEPS, "l1") + (
    f"SELECT row_number() OVER (ORDER BY rank DESC, node)::INTEGER AS position, node, rank FROM final ORDER BY position LIMIT {TOP_PAGES}"
)


def click_depths(spark: SparkSession, base: str, start: str = START_PAGE) -> DataFrame:
    """How many clicks every page is away from ``start``, and the page before it on a shortest way."""
    graph = link_graph(_lines(spark, base))
    return shortest_ways(graph.links, all_nodes(graph), start, run_folder(spark, "click_depths")).withColumnRenamed("node", "page")
