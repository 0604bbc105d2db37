"""Groups of linked rows: whole groups from sorted batches, large groups in blocks, components.

Links stay linear in the rows: a task reports for each member one link to the root of its part, and
the components of all parts are found by alternating star contraction (Kiveris et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by the never-null column ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        if held and held[0].column(key)[0].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        cut = pc.index(keys, keys[-1]).as_py() if keys[0].as_py() != last else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item connected to it by the given links."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        while (label[label] != label).any():
            label = label[label]
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    return label


def in_blocks(members: DataFrame, group: str, item: str, weight: str, limit: int) -> DataFrame:
    """Every pair of one group's members meets in exactly one block of bounded weight.

    A group heavier than ``limit`` is dealt into parts by a hash of ``item``, and each block holds two
    parts (or one, with itself). Adds ``block`` (long), ``part`` (int) and ``alone`` (whether the block
    holds one part only). A row is copied as often as its group has parts.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("_all"), F.count("*").alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_all") / F.lit(limit)).cast("int")
    dealt = members.join(sizes.select(group, F.greatest(parts, F.lit(1)).alias("_parts")), group).withColumn(
        "part", F.pmod(F.xxhash64(item, F.lit(7)), F.col("_parts")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other")
    return dealt.select("*", other).select(
        *members.columns,
        "part",
        (F.col("part") == F.col("_other")).alias("alone"),
        F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other")).alias("block"),
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes that aren't it.

    ``links`` has two long columns; their order, repeats and self-links don't matter.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        sign = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if sign == seen or not sign[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = sign
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(inner.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
