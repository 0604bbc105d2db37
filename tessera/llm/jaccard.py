"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-grams, by chosen paths.

Each text is the set of its runs of five words. A set is first reduced to 64 MinHash coordinates of
one byte. Every run of the join splits the sketches recursively: a tree node picks a few random
coordinates, and a sketch follows each of them to the child named by its value there, so that on
average a similar pair stays together in one child per level. Buckets that are small enough are
compared by brute force, larger ones are split further; those that splitting cannot thin out, such as
thousands of copies of one text, are compared in blocks. As many runs are made as the target recall
asks for (Christiani and Pagh, "Set similarity search beyond MinHash", 2017).

Sketches only propose groups. All texts of a proposed group are then compared exactly on their full
sets, again in blocks, so the links found are exactly those at or above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.groups import components, in_blocks, roots, whole_groups
from tessera.llm.store import stored, unused_name
from tessera.llm.words import Words, mix, text_slices

COORDINATES = 64
FIRST_DEPTH, LAST_DEPTH = 2, 5
BUCKET_ROWS = 400
MATRIX_CELLS = 1 << 21
BLOCK_WORDS = 400_000
_SLOPES = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

SET_TYPE = "doc_id long, content long, node long, shingles long, words long, sketch binary"
BUCKET_TYPE = "bucket long, node long, sketch binary"


def jaccard_links(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with these columns:

    - ``doc_id`` and ``content``, a 64-bit hash of the text,
    - ``class_id``: the smallest ``doc_id`` reachable over links,
    - ``n_links``: the number of other rows whose n-gram sets have a similarity of at least
      ``threshold``; repeated rows and equal texts are links too,
    - ``first``: whether it is the text with the smallest ``doc_id`` of the class, or a repeat of that row.

    A text of one to four words has one n-gram of all its words. Null texts and texts without words
    link with nothing. ``recall`` is the chance to find a pair right at the threshold; more similar
    pairs are found more often, and so are pairs that are also connected through others.
    """
    sets = stored(_sets(docs, words), "shingle-sets")
    nodes = stored(
        sets.where("shingles > 0")
        .groupBy("node", "shingles", "sketch")
        .agg(F.min(_order()).alias("own"), F.count("*").alias("copies"), F.max("words").alias("words"))
        .select("node", "shingles", "sketch", "own.doc_id", "own.content", "copies", "words"),
        "distinct-sets",
    )
    groups = components(_proposed(nodes, threshold, recall))
    links = stored(_exact(docs, nodes, groups, words, threshold), "exact-links")
    found = components(links.select("node", "root"))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    by_node = nodes.join(found, "node", "left").join(degree, "node", "left")
    by_node = by_node.select("node", "doc_id", "content", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    chosen = by_node.groupBy("component").agg(F.min(_order()).alias("chosen"))
    by_node = by_node.join(chosen, "component").select("node", "chosen", "n_links")
    blank, chosen = F.col("chosen").isNull(), F.col("chosen")
    return (
        sets.select("doc_id", "content", F.when(F.col("shingles") > 0, F.col("node")).alias("node"))
        .join(by_node, "node", "left")
        .select(
            "doc_id",
            F.when(blank, F.col("doc_id")).otherwise(chosen["doc_id"]).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "content",
            (blank | ((chosen["content"] == F.col("content")) & chosen["doc_id"].eqNullSafe(F.col("doc_id")))).alias("first"),
        )
    )


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each class of near duplicates; the settings are those of ``jaccard_links``.

    Repeated rows count as near duplicates. Different texts under one ``doc_id`` are different documents.
    """
    content, first = unused_name(docs, "_content"), unused_name(docs, "_first")
    links = jaccard_links(docs, **settings).where("first").select(F.col("content").alias(content), F.col("doc_id").alias(first)).distinct()
    rows = docs.withColumn(content, _content()).join(links, content).where(F.col("doc_id").eqNullSafe(F.col(first)))
    return rows.dropDuplicates([content, first]).select(*(f"`{c}`" for c in docs.columns))


def _order() -> Column:
    """What the first text of several is chosen by: the smallest ``doc_id``, texts without one last."""
    return F.struct(F.col("doc_id").isNull(), "doc_id", "content")


def _content() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of the table ``documents``; see ``jaccard_links``."""
    return jaccard_links(spark.read.parquet(f"{base}/documents.parquet")).select("doc_id", "class_id", "n_links")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per text: a 64-bit digest of its n-gram set (``node``), the set's size and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text = Words(part.column("text"))
                hashes, bounds = text.shingles(words)
                node, sizes, sketches = [], [], []
                for i in range(len(part)):
                    own = np.unique(hashes[bounds[i] : bounds[i + 1]])
                    node.append(mix(own * np.uint64(3)).sum(dtype=np.uint64))
                    sizes.append(len(own))
                    sketches.append(_sketch(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("content"), pa.array(np.array(node, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(text.counts.astype(np.int64)), pa.array(sketches, pa.binary())],
                    names=["doc_id", "content", "node", "shingles", "words", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), _content().alias("content"), F.col("text").cast("string")).mapInArrow(sketch, SET_TYPE)


def _sketch(hashes: np.ndarray) -> bytes:
    """One byte of the smallest value of each of the random functions over the set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[start : start + 2048, None] * _SLOPES).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def runs_for(recall: float, threshold: float) -> int:
    """How many runs find a pair at the threshold with the given chance, even in the largest buckets.

    Those are compared LAST_DEPTH levels down. A pair survives a level if some coordinate that its
    sketches share is picked and the pair survives below it. All runs use the same sketches, so the
    chance is taken for each number of shared coordinates.
    """
    agree = threshold + (1 - threshold) / 256
    shared = np.arange(1, COORDINATES + 1)
    share = np.array([math.comb(COORDINATES, s) * agree**s * (1 - agree) ** (COORDINATES - s) for s in shared.tolist()])
    share /= share.sum()
    alive = np.ones(COORDINATES)
    for _ in range(LAST_DEPTH):
        alive = 1 - (1 - alive / (threshold * COORDINATES)) ** shared
    runs = 1
    while share @ (1 - alive) ** runs > 1 - recall:
        runs += 1
    return runs


def _follow(sketches: np.ndarray, rows: np.ndarray, keys: np.ndarray, levels: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of the tree nodes that the given (row, tree node) pairs reach ``levels`` below."""
    chosen = np.uint64(int(2**32 / (threshold * COORDINATES)))
    for _ in range(levels):
        draw = mix(keys[:, None] + _SLOPES)
        at, coordinate = np.nonzero(draw >> np.uint64(32) < chosen)
        rows, keys = rows[at], mix(draw[at, coordinate] + sketches[rows[at], coordinate].astype(np.uint64) + np.uint64(1))
    return rows, keys


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _split(levels: int, threshold: float, runs: int = 0):
    """Task code: move sketches down the trees, from the roots of ``runs`` trees or from ``bucket``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                sketches = _matrix(part.column("sketch"))
                every = np.arange(len(part))
                begins = [np.full(len(part), run + 1, np.uint64) for run in range(runs)] or [part.column("bucket").to_numpy().view(np.uint64)]
                for begin in begins:
                    rows, keys = _follow(sketches, every, mix(begin), levels, threshold)
                    taken = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), part.column("node").take(taken), part.column("sketch").take(taken)], names=["bucket", "node", "sketch"]
                    )

    return split


def _proposed(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (``node``, ``root``) that join every two sets whose sketches met and look similar."""
    rows = nodes.select("node", "sketch").mapInArrow(_split(FIRST_DEPTH, threshold, runs_for(recall, threshold)), BUCKET_TYPE)
    links = None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        large = stored(rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS).select("bucket"), "large-buckets")
        some = not large.isEmpty()
        small = rows.join(large, "bucket", "left_anti") if some else rows
        small = small.withColumns({"block": F.col("bucket"), "part": F.lit(0), "alone": F.lit(True)}).drop("bucket")
        found = _similar(small, threshold)
        if some and depth == LAST_DEPTH:
            found = found.unionByName(_similar(in_blocks(rows.join(large, "bucket").withColumn("one", F.lit(1)), "bucket", "node", "one", BUCKET_ROWS), threshold))
        links = found if links is None else links.unionByName(found)
        if not some:
            break
        rows = stored(rows.join(large, "bucket").mapInArrow(_split(1, threshold), BUCKET_TYPE), "split-buckets")
    return links


def _similar(blocks: DataFrame, threshold: float) -> DataFrame:
    """Links between sketches of one block that agree in nearly as many places as the threshold asks."""
    least = math.floor(COORDINATES * threshold - 3.5 * math.sqrt(COORDINATES * threshold * (1 - threshold)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, nodes, part, alone = (table.column(c).to_numpy() for c in ("block", "node", "part", "alone"))
            sketches = _matrix(table.column("sketch"))
            left, right = [], []
            apart = 1
            while len(first := np.flatnonzero(keys[apart:] == keys[:-apart])):
                first = first[alone[first] | (part[first] != part[first + apart])]
                for some in np.array_split(first, len(first) // 65536 + 1):
                    near = some[(sketches[some] == sketches[some + apart]).sum(axis=1) >= least]
                    left.append(near)
                    right.append(near + apart)
                apart += 1
                if apart >= len(keys):
                    break
            if left:
                root = roots(len(keys), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(root != np.arange(len(keys)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["node", "root"])

    dealt = blocks.select("block", "node", "part", "alone", "sketch").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(compare, "node long, root long")


def _exact(docs: DataFrame, nodes: DataFrame, groups: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per set and block: how many rows it links with there (``links``) and its root among them."""
    grouped = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = stored(nodes.join(grouped, "node").select("component", "node", "doc_id", "content", "copies", "words"), "proposed-groups")
    wanted = stored(members.select("doc_id").distinct(), "proposed-documents")  # small enough to broadcast unless most texts have copies
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = rows.join(wanted, "doc_id", "left_semi").join(members.drop("content"), "doc_id").select("node", "copies", "text")
    nameless = rows.where("doc_id is null").withColumn("content", _content()).join(members.where("doc_id is null").drop("doc_id"), "content")
    texts = texts.unionByName(nameless.select("node", "copies", "text").dropDuplicates(["node"]))
    blocks = in_blocks(members, "component", "node", "words", BLOCK_WORDS).select("node", "block", "part", "alone")
    dealt = texts.select("node", "copies", "text").join(blocks, "node").repartition("block").sortWithinPartitions("block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys = table.column("block").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            out = [_block_links(table.slice(a, b - a), words, threshold) for a, b in zip(bounds, bounds[1:]) if b > a + 1]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["node", "root", "links"])

    return dealt.select("block", "node", "copies", "part", "alone", "text").mapInArrow(compare, "node long, root long, links long")


def _block_links(block: pa.Table, words: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact links of one block: nodes, their roots, and the number of rows each one links with."""
    hashes, bounds = Words(block.column("text").combine_chunks()).shingles(words)
    sets, kept = [], {}
    nodes = block.column("node").to_numpy()
    for i, node in enumerate(nodes):
        own = np.unique(hashes[bounds[i] : bounds[i + 1]])
        if node not in kept and mix(own * np.uint64(3)).sum(dtype=np.uint64).view(np.int64) == node:
            kept[node] = i  # repeated rows, or another text under the same doc_id, are left out
            sets.append(own)
    at = np.fromiter(kept.values(), np.int64, len(kept))
    if len(at) < 2:
        return nodes[:0], nodes[:0], nodes[:0]
    copies, part = block.column("copies").to_numpy()[at], block.column("part").to_numpy()[at]
    sizes = np.array([len(x) for x in sets])
    alone, links, root = block.column("alone")[0].as_py(), np.zeros(len(at), np.int64), np.arange(len(at))
    for start, shared in _shared(sets):
        own = slice(start, start + len(shared))
        linked = shared >= threshold * (sizes[own, None] + sizes - shared) - 1e-9
        linked[np.arange(len(shared)), np.arange(start, own.stop)] = False
        if not alone:
            linked &= part[own, None] != part
        links[own] = linked @ copies
        left, right = np.nonzero(linked)
        apart = root[left + start] != root[right]
        if apart.any():
            root = roots(len(at), np.concatenate([np.arange(len(at)), left[apart] + start]), np.concatenate([root, right[apart]]))
    some = np.flatnonzero(links)
    return nodes[at[some]], nodes[at[root[some]]], links[some]


def _shared(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """How many elements each set shares with every other one, for some sets at a time, and the first of these.

    These are products of 0/1 matrices over slices of the elements. No matrix has more than about
    ``MATRIX_CELLS`` cells, however many sets there are.
    """
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = count[column] > 1
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rows, width = (max(least, MATRIX_CELLS // len(sets)) for least in (1, 256))
    for start in range(0, len(sets), rows):
        mine = np.zeros(len(count), bool)
        mine[column[(owner >= start) & (owner < start + rows)]] = True
        held = mine[column]
        sets_held, place = owner[held], np.cumsum(mine)[column[held]] - 1
        shared = np.zeros((min(rows, len(sets) - start), len(sets)), np.float32)
        for first in range(0, int(mine.sum()), width):
            a, b = np.searchsorted(place, [first, first + width])
            some = np.zeros((len(sets), width), np.float32)
            some[sets_held[a:b], place[a:b] - first] = 1
            shared += some[start : start + rows] @ some.T
        yield start, shared
