"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors lexicographically by many concatenated random hashes, the signs of random
projections, so that similar vectors tend to stand close together. Every vector is compared with its
neighbours in a bounded window. The windows hold the vectors rounded to a byte a component, which is a
fraction of what the vectors take, and the threshold there is lower by the rounding. Where many vectors point roughly the same way, it takes more hashes to
get a partner into the window. So each pass also tells which vectors would have met an imagined partner
right at the threshold, and regions of a density at which too few have met theirs go through more passes.
Once comparing the remaining vectors with each other costs less than the passes they still need, that is
done instead. The pairs are united to groups. Within a group all vectors are then compared in full, in
blocks, which verifies its links and gives each vector its full number of them however large the group is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.groups import components, in_blocks, roots, whole_groups
from tessera.llm.store import stored
from tessera.llm.vectors import directions, usable_vectors

WINDOW = 512
BLOCK_ROWS = 1500
HASHES = 64
PASSES_AT_ONCE = 16  # bounds the disk that the sorted copies of the vectors take at a time
LANDMARKS, DENSITIES = 256, 10
PASS_ROWS = 512  # a pass costs a vector about as much as a comparison with so many others


def passes_for(rows: int, threshold: float, recall: float) -> int:
    """How many passes bring a pair right at the threshold into one window with the given chance.

    Two vectors at an angle agree in a hash with chance 1 - angle / pi, and they come close once they
    agree in as many leading hashes as it takes to thin the table out to a window. This holds for
    vectors that point evenly in all directions; others may need more.
    """
    leading = max(1.0, math.log2(max(2, rows / WINDOW)) + 1)
    together = (1 - math.acos(threshold) / math.pi) ** leading
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def similar_vectors(table: DataFrame, threshold: float = 0.9, recall: float = 0.99, seed: int = 5) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id``, ``embedding``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` reachable over links, and the row that has it is kept.
    Vectors without a direction (see ``usable_vectors``) link with nothing.
    """
    rows = stored(usable_vectors(table).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")
    groups = components(_neighbours(nodes, threshold, recall, seed))
    grouped = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    links = stored(_exact(nodes.join(grouped, "node"), threshold), "vector-links")

    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    by_node = nodes.drop("vector").join(components(links.select("node", "root")), "node", "left").join(degree, "node", "left")
    by_node = by_node.withColumn("component", F.coalesce("component", "node"))
    smallest = by_node.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    by_node = by_node.join(smallest, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", "node")
        .join(by_node, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def _neighbours(nodes: DataFrame, threshold: float, recall: float, seed: int) -> DataFrame:
    """Links (``node``, ``root``) that join every two similar vectors, each pair with the chance ``recall``."""
    rows, done = nodes.count(), 0
    if rows < 2:
        return nodes.select("node", F.col("node").alias("root"))
    passes = passes_for(rows, threshold, recall)
    landmarks = directions(nodes.orderBy("node").limit(LANDMARKS).select("vector").toArrow().column(0))
    waiting, links = _placed(nodes.select("node", "vector"), landmarks).withColumn("met", F.lit(False)), []
    while not done or rows > PASS_ROWS * passes:
        passes = min(passes, PASSES_AT_ONCE)
        seen = stored(_passes(waiting, range(done, done + passes), landmarks, threshold, seed).distinct(), "window-links")
        links.append(seen.where("node <> root"))
        now = seen.where("node = root").select("node", F.lit(True).alias("now"))
        waiting = waiting.join(now, "node", "left").withColumn("met", F.col("met") | F.col("now").isNotNull()).drop("now")
        regions = waiting.groupBy("density").agg(F.count("*").alias("rows"), F.count_if("met").alias("met")).collect()
        sparse = [region for region in regions if region.met < recall * region.rows]
        rows, met = sum(region.rows for region in sparse), sum(region.met for region in sparse)
        if not rows:
            return reduce(DataFrame.unionByName, links)
        waiting = stored(waiting.where(F.col("density").isin([region.density for region in sparse])), "waiting-vectors")
        done += passes
        needed = done * math.log(1 - recall) / min(math.log(1 - met / rows), -1e-9)
        passes = max(4, done // 8, math.ceil(needed - done))
    every = waiting.select("node", "vector", F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("component"))
    return reduce(DataFrame.unionByName, [*links, _exact(every, threshold).select("node", "root")])


def _placed(nodes: DataFrame, landmarks: np.ndarray) -> DataFrame:
    """Adds the nearest other landmark (``toward``) and how near it is, in steps (``density``)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = directions(batch.column("vector")) @ landmarks.T
                cosine[cosine > 1 - 1e-12] = -1
                density = np.floor(cosine.max(axis=1) * DENSITIES).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosine.argmax(axis=1)), pa.array(density)], names=["node", "vector", "toward", "density"])

    return nodes.mapInArrow(place, "node long, vector array<double>, toward long, density long")


def _passes(nodes: DataFrame, passes: range, landmarks: np.ndarray, threshold: float, seed: int) -> DataFrame:
    """Links (``node``, ``root``) between similar vectors that were near each other in some pass.

    A vector is linked with itself if it would have met its imagined partner, which lies right at the
    threshold in the direction of the landmark ``toward``, and so within the same dense region.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = directions(batch.column("vector"))
            aside = landmarks[batch.column("toward").to_numpy()]
            aside = aside - (aside * unit).sum(axis=1, keepdims=True) * unit
            aside /= np.maximum(np.sqrt((aside * aside).sum(axis=1, keepdims=True)), 1e-300)
            partner = threshold * unit + math.sqrt(1 - threshold**2) * aside
            rounded = _rounded(unit)
            for k in passes:
                planes = np.random.default_rng((seed, k)).standard_normal((unit.shape[1], HASHES))
                above = unit @ planes > 0
                apart = above != (partner @ planes > 0)
                agree = np.where(apart.any(axis=1), apart.argmax(axis=1), HASHES)
                order = np.packbits(above, axis=1).view(">i8").ravel().astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), k)), pa.array(order), pa.array(agree), batch.column("node"), rounded], names=["pass", "order", "agree", "node", "rounded"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_nodes, last_unit, last_slack, places = np.zeros(0, np.int64), None, np.zeros(0, np.float32), []
        for batch in batches:
            if not len(batch):
                continue
            unit, slack = _from_rounded(batch.column("rounded"))
            nodes, slack = np.concatenate([last_nodes, batch.column("node").to_numpy()]), np.concatenate([last_slack, slack])
            unit = unit if last_unit is None else np.concatenate([last_unit, unit])
            left, right = [], []
            for start in range(0, len(nodes), WINDOW):
                here, near = slice(start, start + WINDOW), slice(start, start + 2 * WINDOW)
                i, j = np.nonzero(unit[here] @ unit[near].T >= threshold - slack[here, None] - slack[near])
                later = j > i
                left.append(i[later] + start)
                right.append(j[later] + start)
            root = roots(len(nodes), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["node", "root"])
            last_nodes, last_unit, last_slack = nodes[-WINDOW:], unit[-WINDOW:], slack[-WINDOW:]
            order = batch.column("order").to_numpy().view(np.uint64)
            places.append((batch.column("node").to_numpy(), batch.column("pass").to_numpy(), order, batch.column("agree").to_numpy()))
        if places:
            nodes, number, order, agree = (np.concatenate(x) for x in zip(*places))
            met = pa.array(nodes[agree >= _leading(number, order, WINDOW)])
            yield pa.RecordBatch.from_arrays([met, met], names=["node", "root"])

    ordered = nodes.select("node", "vector", "toward").mapInArrow(hashed, "pass long, order long, agree long, node long, rounded binary")
    return ordered.repartitionByRange("pass", "order").sortWithinPartitions("pass", "order").mapInArrow(compare, "node long, root long")


def _rounded(unit: np.ndarray) -> pa.Array:
    """Each row scaled so that its largest component is 127, as one signed byte a component."""
    scaled = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
    return pa.array([row.tobytes() for row in scaled], pa.binary())


def _from_rounded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rounded vectors at length 1, and for each one the share it may have in the error of a cosine.

    Rounding errors are spread evenly over one step and mostly cancel out. Together the shares of two
    vectors are over five standard deviations.
    """
    scaled = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    length = np.sqrt((scaled * scaled).sum(axis=1))
    return scaled / length[:, None], 1.2 / length


def _leading(number: np.ndarray, order: np.ndarray, window: int) -> np.ndarray:
    """How many leading hashes a vector must share with another to have it in its window for sure.

    ``number`` (the pass) and ``order`` are those of the sorted rows of one partition. What lies beyond
    its ends isn't known, so a vector there must differ from the outermost row.
    """
    every = np.arange(len(order))
    shared = np.full(len(order), -1)
    for outside in (np.maximum(every - window - 1, 0), np.minimum(every + window + 1, len(order) - 1)):
        bits = HASHES - np.frexp((order ^ order[outside]).astype(np.float64))[1]
        shared = np.maximum(shared, np.where(number == number[outside], bits, -1))
    return shared + 1


def _exact(members: DataFrame, threshold: float) -> DataFrame:
    """Per vector and block: how many rows it links with there (``links``) and its root among them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, every, copies, part = (table.column(c).to_numpy() for c in ("block", "node", "copies", "part"))
            unit = directions(table.column("vector"))
            bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            for a, b in zip(bounds, bounds[1:]):
                linked = unit[a:b] @ unit[a:b].T >= threshold
                np.fill_diagonal(linked, False)
                if not table.column("alone")[int(a)].as_py():
                    linked &= part[a:b, None] != part[a:b]
                root = roots(b - a, *np.nonzero(linked))
                yield pa.RecordBatch.from_arrays([pa.array(every[a:b]), pa.array(every[a:b][root]), pa.array(linked @ copies[a:b])], names=["node", "root", "links"])

    blocks = in_blocks(members.withColumn("one", F.lit(1)), "component", "node", "one", BLOCK_ROWS)
    dealt = blocks.select("block", "node", "copies", "part", "alone", "vector").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(compare, "node long, root long, links long")


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings``; see ``similar_vectors``."""
    return similar_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
