"""PageRank over link lists, iterated as a sequence of stored Spark jobs.

Graph: declared pages start a line; every target occurrence is a link, so repeats and self-links
weigh in and out-degree counts occurrences. Nodes are the declared pages plus target-only pages.

Step (``drop`` mode): ``r'(v) = (1 - d) / N + d * sum(r(u) * w(u, v))`` with ``w = n_links / outdeg``
and ``N`` the number of declared pages; rank of pages without links is not passed on.
Step (``redistribute`` mode): ``N`` is every node, and the rank ``D`` held by nodes without links is
spread evenly, ``r'(v) = (1 - d) / N + d * (sum(...) + D / N)``, so ranks keep summing to 1.

Every iteration is written as its own Parquet folder ``iter=NNNNN`` holding ``rank`` and
``prev_rank``; the step's convergence measures are observed metrics of that same write, so no
second pass over the ranks is needed. The next step reads the previous folder, so the plan stays the same size however
many steps run, a lost executor costs at most one step, and a stopped run resumes from the last
complete folder. Each folder is written under a temporary name and renamed into place, so a
crash or a concurrent run never leaves a half-written iteration. The weighted edges are hash-partitioned by source once and kept, so each step
shuffles only the rank table and the partial sums, never the edges. The links of a page with very many are
dealt by their targets into several parts, and its rank is sent to each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.sources import fs
from tessera.sources.lines import link_lists, link_occurrences

DAMPING = 0.85
HUB_LINKS = 1_000_000
MAX_BROADCAST_HUBS = 100_000


@dataclass(frozen=True)
class LinkGraph:
    pages: DataFrame
    links: DataFrame


def link_graph(lines: DataFrame) -> LinkGraph:
    """Declared pages ``(node)`` and distinct links ``(src, dst, n_links)`` of link-list lines."""
    pages = link_lists(lines).select(F.col("page").alias("node")).distinct()
    links = link_occurrences(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    return LinkGraph(pages, links)


def node_kinds(lines: DataFrame) -> DataFrame:
    """Per node: lines starting with it, its link occurrences out and in, and whether it is declared.

    Each line contributes one row for its page and one per target from a single exploded array,
    so the lines are scanned once and summed in one partially aggregated ``groupBy``.
    """
    def entry(node, n_lines, out_links, in_links):
        return F.struct(node.alias("node"), n_lines.alias("l"), out_links.alias("o"), in_links.alias("i"))

    lists = link_lists(lines)
    one, zero = F.lit(1), F.lit(0)
    page_entry = entry(F.col("page"), one, F.size("targets"), zero)
    target_entries = F.transform("targets", lambda t: entry(t, zero, zero, one))
    rows = lists.select(F.inline(F.concat(F.array(page_entry), target_entries)))
    per_node = rows.groupBy("node").agg(
        F.sum("l").cast("bigint").alias("n_lines"), F.sum("o").cast("bigint").alias("out_links"), F.sum("i").cast("bigint").alias("in_links")
    )
    return per_node.withColumn("declared", F.col("n_lines") > 0)


def weighted_edges(links: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with ``w = n_links / outdeg(src)``: the share of a page's rank per link."""
    outdeg = links.groupBy("src").agg(F.sum("n_links").alias("outdeg"))
    return links.join(outdeg, "src").select("src", "dst", (F.col("n_links") / F.col("outdeg")).alias("w"))


def all_nodes(graph: LinkGraph) -> DataFrame:
    """Every node with ``declared`` and ``dangling`` (no outgoing link) flags."""
    declared = graph.pages.select("node", F.lit(1).alias("d"), F.lit(0).alias("s"))
    targets = graph.links.select(F.col("dst").alias("node"), F.lit(0).alias("d"), F.lit(0).alias("s"))
    sources = graph.links.select(F.col("src").alias("node"), F.lit(0).alias("d"), F.lit(1).alias("s"))
    flags = declared.unionByName(targets).unionByName(sources).groupBy("node").agg(F.max("d").alias("d"), F.max("s").alias("s"))
    return flags.select("node", (F.col("d") == 1).alias("declared"), (F.col("s") == 0).alias("dangling"))


def initial_ranks(nodes: DataFrame, mode: str, n: int) -> DataFrame:
    """Iteration 0: ``1/N`` for declared pages and 0 for target-only ones (``drop``), or ``1/N`` for all."""
    start = F.lit(1.0 / n) if mode == "redistribute" else F.when(F.col("declared"), F.lit(1.0 / n)).otherwise(F.lit(0.0))
    return nodes.select("node", start.alias("rank"), F.lit(None).cast("double").alias("prev_rank"), "dangling")


def contributions(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, share)``: rank received along in-links; partial sums are combined before the shuffle."""
    sent = edges.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
    return sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("share"))


def hub_parts(edges: DataFrame, hub_links: int = HUB_LINKS) -> DataFrame:
    """``(src, parts)`` of the pages with more than ``hub_links`` distinct targets: enough parts to fall below that."""
    links = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_links")).where(F.col("_links") > hub_links)
    return links.select("src", F.ceil(F.col("_links") / hub_links).cast("int").alias("parts"))


def deal_hubs(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """``edges`` with the ``part`` of its source that each one belongs to, by its target; 0 for ordinary pages."""
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    return edges.join(hubs, "src", "left").select(*edges.columns, part.alias("part"))


def rank_step(
    ranks: DataFrame,
    edges: DataFrame,
    n: int,
    damping: float = DAMPING,
    dangling_mass: float = 0.0,
    partitions: int | None = None,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """One step: new ``rank`` per node, with the old one kept as ``prev_rank`` for the deltas.

    The shares sent along the edges and each node's own previous row are summed in one
    ``groupBy('node')`` with partial aggregation, so a page that receives a large share of all
    links is reduced on the map side and no second join is needed. With ``partitions`` (the
    partition count of ``edges``, hash-partitioned by source) the rank table is partitioned to
    match the edges, so the edges are not shuffled. With ``hubs``, ``edges`` come from :func:`deal_hubs`.
    """
    senders, on = ranks.select(F.col("node").alias("src"), "rank"), ["src"]
    if hubs is not None:
        every_part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        senders, on = senders.join(hubs, "src", "left").select("src", "rank", every_part.alias("part")), ["src", "part"]
    if partitions:
        senders = senders.repartition(partitions, *on)
    sent = edges.join(senders, on).select(
        F.col("dst").alias("node"),
        (F.col("rank") * F.col("w")).alias("share"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(None).cast("int").alias("flag"),
    )
    own = ranks.select("node", F.lit(0.0).alias("share"), F.col("rank").alias("prev"), F.col("dangling").cast("int").alias("flag"))
    summed = sent.unionByName(own).groupBy("node").agg(
        F.sum("share").alias("share"), F.max("prev").alias("prev_rank"), F.max("flag").alias("flag")
    )
    new = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("share") + F.lit(dangling_mass / n))
    return summed.select("node", new.alias("rank"), "prev_rank", (F.col("flag") == 1).alias("dangling"))


def delta_columns(n: int) -> list:
    """Aggregates of one step: ``l1`` (total absolute change), ``scaled_mean`` (changes truncated to
    thousandths, summed and divided by ``n``) and ``dangling_mass`` (rank held by pages without links)."""
    diff = F.col("prev_rank") - F.col("rank")
    return [
        F.sum(F.abs(diff)).alias("l1"),
        (F.sum(F.abs((diff * 1000).cast("bigint"))) / 1000 / F.lit(n)).cast("double").alias("scaled_mean"),
        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling_mass"),
    ]


def step_deltas(ranks: DataFrame, n: int) -> DataFrame:
    """One row with the :func:`delta_columns` of a stored step."""
    return ranks.agg(*delta_columns(n))


@dataclass
class RankRun:
    """Handle on a stored iteration sequence; iterations are computed on demand and kept.

    Iterations live in ``folder``; the graph tables (links, pages, nodes, weighted edges) in
    ``graph_folder``, which defaults to ``folder``.
    """

    spark: SparkSession
    folder: str
    graph: LinkGraph
    mode: str = "drop"
    damping: float = DAMPING
    graph_folder: str | None = None
    hub_links: int = HUB_LINKS

    def __post_init__(self) -> None:
        if self.mode not in ("drop", "redistribute"):
            raise ValueError("mode must be 'drop' or 'redistribute'")
        self._edges: DataFrame | None = None
        self._hubs: DataFrame | None = None
        self._n: int | None = None
        self._stats: dict[int, tuple[float, float, float]] = {}

    def iter_path(self, i: int) -> str:
        return f"{self.folder}/iter={i:05d}"

    def _stored(self, name: str, build) -> DataFrame:
        """A graph table stored once (in ``graph_folder`` when given, so runs in different modes
        over the same input share it); later calls and resumed runs read it."""
        path = f"{self.graph_folder or self.folder}/{name}"
        if not fs.is_complete(self.spark, path):
            fs.publish(self.spark, lambda tmp: build().write.parquet(tmp), path)
        return self.spark.read.parquet(path)

    def links(self) -> DataFrame:
        return self._stored("links", lambda: self.graph.links)

    def nodes(self) -> DataFrame:
        stored = LinkGraph(self._stored("pages", lambda: self.graph.pages), self.links())
        return self._stored("nodes", lambda: all_nodes(stored))

    @property
    def n(self) -> int:
        if self._n is None:
            nodes = self.nodes()
            row = nodes.agg(F.count_if(F.col("declared")).alias("declared"), F.count(F.lit(1)).alias("all")).first()
            self._n = int(row["all"] if self.mode == "redistribute" else row["declared"])
        return self._n

    def edge_table(self) -> DataFrame:
        """The stored weighted edges ``(src, dst, w)``, read from the run's folder."""
        return self._stored("edges", lambda: weighted_edges(self.links()))

    def _partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def edges(self) -> DataFrame:
        """The weighted edges partitioned by source and cached for the steps (see :meth:`close`).

        Sources with more than ``hub_links`` targets are spread over several partitions.
        """
        if self._edges is None:
            stored, keys = self.edge_table(), ["src"]
            hubs = self._stored(f"hubs-{self.hub_links}", lambda: hub_parts(stored, self.hub_links))
            n_hubs = hubs.count()
            if n_hubs:
                self._hubs = F.broadcast(hubs) if n_hubs <= MAX_BROADCAST_HUBS else hubs
                stored, keys = deal_hubs(stored, self._hubs), ["src", "part"]
            self._edges = stored.repartition(self._partitions(), *keys).persist(StorageLevel.MEMORY_AND_DISK)
        return self._edges

    def completed(self) -> int:
        """The last iteration stored completely, or -1 when none is."""
        done = -1
        for name in fs.child_names(self.spark, self.folder):
            if name.startswith("iter=") and name[5:].isdigit() and fs.is_complete(self.spark, f"{self.folder}/{name}"):
                done = max(done, int(name[5:]))
        return done

    def ranks(self, i: int) -> DataFrame:
        """Ranks after ``i`` steps, computing and storing any missing iterations first."""
        done = self.completed()
        if done < 0:
            if self.n == 0:
                raise ValueError("the link graph has no declared pages")
            start = initial_ranks(self.nodes(), self.mode, self.n)
            fs.publish(self.spark, lambda tmp: start.write.parquet(tmp), self.iter_path(0))
            done = 0
        while done < i:
            prev = self.spark.read.parquet(self.iter_path(done))
            mass = self.stats(done)[2] if (self.mode == "redistribute" and done > 0) else (
                self._initial_mass(prev) if self.mode == "redistribute" else 0.0
            )
            step = rank_step(prev, self.edges(), self.n, self.damping, mass, self._partitions(), self._hubs)
            observed = Observation(f"pagerank-step-{done + 1}")
            watched = step.observe(observed, *delta_columns(self.n))
            fs.publish(self.spark, lambda tmp: watched.write.parquet(tmp), self.iter_path(done + 1))
            done += 1
            m = observed.get
            self._stats[done] = (float(m["l1"] or 0.0), float(m["scaled_mean"] or 0.0), float(m["dangling_mass"] or 0.0))
        return self.spark.read.parquet(self.iter_path(i))

    def _initial_mass(self, ranks: DataFrame) -> float:
        row = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("m")).first()
        return float(row["m"] or 0.0)

    def stats(self, i: int) -> tuple[float, float, float]:
        """``(l1, scaled_mean, dangling_mass)`` of step ``i`` (``i >= 1``), from its stored folder."""
        if i not in self._stats:
            row = step_deltas(self.ranks(i), self.n).first()
            self._stats[i] = (float(row["l1"] or 0.0), float(row["scaled_mean"] or 0.0), float(row["dangling_mass"] or 0.0))
        return self._stats[i]

    def run_until(self, tol: float | None, metric: str = "l1", max_iter: int = 50) -> int:
        """Steps until the first one whose ``metric`` is below ``tol`` (or ``max_iter``); returns the count."""
        index = {"l1": 0, "scaled_mean": 1}[metric]
        i = 0
        while i < max_iter:
            i += 1
            if tol is not None and self.stats(i)[index] < tol:
                break
        self.ranks(i)
        return i

    def close(self) -> None:
        if self._edges is not None:
            self._edges.unpersist()
            self._edges = None
