"""Approximate nearest neighbours with balanced posting lists.

An index is fitted on a bounded sample: the sample is halved again and again across its direction of
greatest spread, which gives lists of equal size, each with a centroid. Every vector is filed under its
nearest centroid, and near a boundary also under others that are almost as near. The centroids form a
small graph in memory, which is searched greedily. A query looks into the lists whose centroids are not
much further away than the nearest one, and compares itself with all their vectors exactly. How much
further is measured on the sample, as the least ratio that finds the neighbours of its vectors there.

Equal vectors are filed and looked up once, with the smallest of their ids. Long lists are compared in
blocks of bounded size, of both their vectors and their queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import whole_groups
from tessera.llm.store import stored
from tessera.llm.vectors import directions, matrix, usable_vectors

SAMPLE_VECTORS = 20_000
LIST_ROWS = 400
MOST_LISTS = 1024
LIST_BLOCK = 4000
SLICE_PAIRS, SLICE_NUMBERS = 1 << 20, 1 << 22
GRAPH_DEGREE = 12
FILED_UNDER, FILED_RATIO = 4, 1.08
EXPLORE_RATIO = 1.15
RECALL, TRIAL_QUERIES = 0.95, 256


class CentroidGraph:
    """Centroids of balanced lists, each linked with its nearest ones and a few at random."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 3):
        parts = [sample]
        while len(parts) < lists and min(map(len, parts)) > 1:
            parts = [half for part in parts for half in self._halves(part)]
        self.centroids = np.stack([part.mean(axis=0) for part in parts])
        near = np.argsort(-self.centroids @ self.centroids.T - np.eye(len(parts)) * 9, axis=1)[:, 1 : GRAPH_DEGREE + 1]
        far = np.random.default_rng(seed).integers(len(parts), size=(len(parts), 4))
        self.links = np.concatenate([near, far], axis=1)

    @staticmethod
    def _halves(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = part - part.mean(axis=0)
        spread = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ spread, kind="stable")
        return part[order[: len(part) // 2]], part[order[len(part) // 2 :]]

    def within(self, unit: np.ndarray, ratio: float, most: int | None = None, explore: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and list: centroids at most ``ratio`` times as far as the nearest one found.

        The search starts at a few centroids and goes on to the neighbours of every centroid that
        qualifies, until none is new. ``most`` keeps only so many of the nearest. A larger ratio ``explore``
        goes on from more centroids than it returns, so that the search doesn't end far from the nearest one.
        """
        count = len(self.centroids)
        seen = np.zeros((len(unit), count), bool)
        opened = np.zeros((len(unit), count), bool)
        distance = np.full((len(unit), count), np.inf)
        vector, centroid = np.indices((len(unit), min(8, count))).reshape(2, -1)
        centroid = centroid * (count // min(8, count))
        squares = (self.centroids**2).sum(axis=1)
        while len(vector):
            seen[vector, centroid] = True
            distance[vector, centroid] = np.sqrt(np.maximum(0, 1 + squares[centroid] - 2 * np.einsum("ij,ij->i", unit[vector], self.centroids[centroid])))
            good = (distance <= max(ratio, explore) * distance.min(axis=1, keepdims=True)) & ~opened
            opened |= good
            vector, at = np.nonzero(good)
            vector, centroid = np.repeat(vector, self.links.shape[1]), self.links[at].ravel()
            fresh = ~seen[vector, centroid]
            vector, centroid = np.divmod(np.unique(vector[fresh] * count + centroid[fresh]), count)
        good = distance <= ratio * distance.min(axis=1, keepdims=True)
        if most and most < count:
            good &= distance <= np.partition(distance, most - 1, axis=1)[:, most - 1 : most]
        return np.nonzero(good)

    def ratio_for(self, sample: np.ndarray, k: int, recall: float = RECALL) -> float:
        """The least search ratio that finds this share of the ``k`` nearest of some vectors of ``sample``.

        In the whole table the nearest ones are nearer still, so they are found at least as often.
        """
        asking = np.unique(np.linspace(0, len(sample) - 1, TRIAL_QUERIES).astype(int))
        cosine = sample[asking] @ sample.T
        cosine[np.arange(len(asking)), asking] = -np.inf
        k = min(k, len(sample) - 1)
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(asking), 0), int)
        distance = np.sqrt(np.maximum(0, 1 + (self.centroids**2).sum(axis=1) - 2 * sample[asking] @ self.centroids.T))
        needed = np.full((len(asking) * k, len(self.centroids)), np.inf)
        vector, at = self.within(sample[near.ravel()], FILED_RATIO, FILED_UNDER) if k else np.zeros((2, 0), int)
        needed[vector, at] = (distance / distance.min(axis=1, keepdims=True))[vector // max(1, k), at]
        return float(np.quantile(needed.min(axis=1), recall, method="higher")) + 1e-9 if k else 1.0


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows nearest to each query row found.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries. ``score`` is the cosine
    of the original vectors in double precision; equal scores are ranked by ``vec_id``. A row isn't its
    own neighbour. Vectors without a direction (see ``usable_vectors``) take no part.

    At most SAMPLE_VECTORS vectors fit the index and its search ratio; all are filed in it.
    """
    rows = usable_vectors(table).where("vector is not null").withColumns({"asks": F.coalesce(is_query, F.lit(False)), "node": F.xxhash64("vector")})
    rows = stored(rows, "indexed-vectors")
    # of equal vectors only the first k can be neighbours, and one more, as a query leaves itself out
    first = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    ids = rows.select("node", "vec_id").distinct().withColumn("first", first).where(F.col("first") <= k + 1)
    ids = ids.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("vec_id")))["vec_id"].alias("ids"))
    nodes = stored(rows.groupBy("node").agg(F.any_value("vector").alias("vector"), F.max("asks").alias("asks")).join(ids, "node"), "distinct-vectors")
    total = nodes.count()
    chosen = nodes.orderBy("node").limit(SAMPLE_VECTORS) if total > SAMPLE_VECTORS else nodes
    sample = chosen.select("vector").toArrow()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    unit = directions(sample.column(0))
    graph = CentroidGraph(unit, min(MOST_LISTS, max(1, total // LIST_ROWS)))
    search_ratio = graph.ratio_for(unit, k)

    def filed(ratio: float, most: int | None, explore: float = 1.0):
        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    vector, at = graph.within(directions(part.column("vector")), ratio, most, explore)
                    taken = part.take(pa.array(vector))
                    yield pa.RecordBatch.from_arrays([pa.array(at), *(taken.column(c) for c in ("node", "ids", "vector"))], names=["list", "node", "ids", "vector"])

        return file

    kind = "list long, node long, ids array<long>, vector array<double>"
    postings = stored(nodes.select("node", "ids", "vector").mapInArrow(filed(FILED_RATIO, FILED_UNDER), kind), "postings")
    queries = stored(nodes.where("asks").select("node", "ids", "vector").mapInArrow(filed(search_ratio, None, EXPLORE_RATIO), kind), "list-queries")
    # long lists are dealt into parts, and so are their queries; each part of one meets each part of the other
    both = postings.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    parts = [F.greatest(F.lit(1), F.ceil(F.count_if(kind) / F.lit(LIST_BLOCK))).cast("int").alias(name) for name, kind in (("parts", ~F.col("asks")), ("query_parts", F.col("asks")))]
    sizes = stored(both.groupBy("list").agg(*parts), "list-sizes")
    own, other = F.when(F.col("asks"), F.col("query_parts")).otherwise(F.col("parts")), F.when(F.col("asks"), F.col("parts")).otherwise(F.col("query_parts"))
    both = both.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("node", F.lit(11)), own).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    block = F.when(F.col("asks"), F.xxhash64("list", "other", "part")).otherwise(F.xxhash64("list", "part", "other"))
    both = both.select(block.alias("block"), "asks", "node", "ids", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "block"):
            keys, asks, nodes = (whole.column(c).to_numpy() for c in ("block", "asks", "node"))
            vectors, ids = matrix(whole.column("vector")), whole.column("ids").combine_chunks()
            first = pc.fill_null(pc.list_element(ids, 0), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            for a, b in zip(bounds, bounds[1:]):
                split = a + int((~asks[a:b]).sum())
                some = max(1, SLICE_PAIRS // max(1, split - a))
                for start in range(split, b if a < split else split, some):
                    end = min(b, start + some)
                    at, candidate, score = _best(first[a:split], vectors[a:split], vectors[start:end], k + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[start:end][at]), ids.take(pa.array(candidate + a)), pa.array(score)], names=["asked", "ids", "score"])

    found = both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(compare, "asked long, ids array<long>, score double")
    found = found.select("asked", F.explode("ids").alias("vec_id"), "score").groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k + 1)
    found = stored(found.groupBy("asked").agg(F.collect_list(F.struct("vec_id", "score")).alias("near")), "nearest-of-distinct")

    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("asked")).distinct()
    best = asking.join(found, "asked").select("query_id", F.inline("near")).where(~F.col("vec_id").eqNullSafe(F.col("query_id")))
    best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of some vectors for each query: positions of both, with exact scores."""
    lengths, own = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    rough = (queries @ vectors.T) / np.outer(own, lengths)
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
    at, candidate = np.nonzero(rough >= least[:, None] - 1e-9)  # ties, and whatever rounding may have moved
    score = np.empty(len(at))
    some = max(1, SLICE_NUMBERS // vectors.shape[1])
    for start in range(0, len(at), some):
        i, j = at[start : start + some], candidate[start : start + some]
        score[start : start + some] = (queries[i] * vectors[j]).sum(axis=1) / (own[i] * lengths[j])
    order = np.lexsort((ids[candidate], -score, at))
    at, candidate, score = at[order], candidate[order], score[order]
    top = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[top], candidate[top], score[top]


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest rows of the table ``embeddings`` to each row whose ``vec_id`` is divisible by 50."""
    return nearest_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
