"""Mix sources to target weights: exact quotas of blocks, split among output shards by a random tree.

The documents of a source fall into blocks by a hash, and a random order of its blocks says which of
them are drawn once more than the others, so that the source's words meet its target. All drawn blocks
then go down a binary tree: each node deals a random half of its blocks to either side, so the numbers
per source on a side follow the multivariate hypergeometric distribution, and every block lands in
exactly one shard. Within a shard the documents stand in random order.

Only sums per block are gathered; documents meet the plan in one join with that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 512
PART_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` for ``sizes`` (``source``, ``source_size``).

    The sources, in order and null last, take ``weights`` in turn and share ``share`` times all words.
    None gets more than ``most`` times its own size; what it leaves is shared by the others by weight.
    Filling the sources in the order in which they reach their limits gives the common level directly.
    """
    names, limits = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))) + 1).cast("int"))
    filling = (
        sizes.withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("used", F.coalesce(F.sum("limit").over(limits.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(limits.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * share)
        .withColumn("level", (F.col("total") - F.col("used")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"])
    )
    return filling.select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, depth: int = 5, seed: int = 17) -> DataFrame:
    """``docs`` with ``_mix``: size, source_size, target and ``shards``, one entry for each copy drawn.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. There are 2^depth shards. The draw depends on
    ``doc_id`` and ``seed`` only, so reruns agree; rows with the same ``doc_id`` and source are drawn
    together. Null and blank texts have no words and are not drawn. The words drawn from a source miss
    its target by about half a document at most.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    block, place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)), F.xxhash64("doc_id", F.lit(seed + 1))
    sized = docs.select(F.col("doc_id"), F.col("source"), size.alias("size"), block.alias("block"), place.alias("place"))
    sized = stored(sized, "document-sizes")
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "block-sizes")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    drawn = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit(seed)), "block")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        blocks.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "block", "words", "source_size", "target", rounds.alias("rounds"))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size") - F.sum("words").over(drawn) + F.col("words"))
    )
    plan = stored(plan, "block-quotas")

    # the one block of a source that is drawn in part: up to which place its documents are taken
    split = plan.where("rest > 0 and rest < words").select(F.col("source").alias("of"), F.col("block").alias("at"), "rest")
    partly = sized.join(split, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select("of", "at", "rest", "place", "size")
    last = (
        _running_totals(partly, ["of", "at"], ["place"], "size")
        .where(F.col("so_far") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("of", "at")
        .agg(F.max("place").alias("last"))
    )
    extra = F.when(F.col("rest") >= F.col("words"), F.lit(2**63 - 1)).otherwise(F.col("last"))
    quotas = plan.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left").select(
        "source", "block", "source_size", "target", "rounds", extra.alias("last")
    )
    copies = F.explode_outer(F.filter(F.sequence(F.lit(1), F.col("rounds") + 1), lambda k: (k <= F.col("rounds")) | F.col("last").isNotNull()))
    shards = _split_tree(quotas.select("*", copies.alias("copy")), depth, seed)
    table = stored(
        shards.groupBy("source", "block", "source_size", "target", "rounds", "last").agg(
            F.sort_array(F.collect_list(F.when(F.col("copy").isNotNull(), F.struct("copy", "shard")))).alias("draws")
        ),
        "drawn-blocks",
    )

    mix = unused_name(docs, "_mix")
    taken = F.filter("p.draws", lambda d: (size > 0) & ((d["copy"] <= F.col("p.rounds")) | (place <= F.col("p.last"))))
    return docs.alias("d").join(table.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (block == F.col("p.block"))).select(
        "d.*", F.struct(size.alias("size"), "p.source_size", "p.target", F.transform(taken, lambda d: d["shard"]).alias("shards")).alias(mix)
    )


def _running_totals(rows: DataFrame, groups: list[str], order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``so_far``, the sum of ``amount`` in their group up to and with each row, and ``whole``, all of it.

    The first column of ``order`` is a hash. Its leading bits cut every group into parts, whose sums say
    where each part starts, so no task has to order a whole group.
    """
    parts = rows.withColumn("part", F.shiftright(order[0], 64 - PART_BITS))
    group = Window.partitionBy(*groups)
    sums = parts.groupBy(*groups, "part").agg(F.sum(amount).alias("own"))
    before = F.coalesce(F.sum("own").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select(*groups, "part", before.alias("before"), F.sum("own").over(group).alias("whole"))
    same = [F.col(f"r.{name}").eqNullSafe(F.col(f"s.{name}")) for name in (*groups, "part")]
    inner = Window.partitionBy(*(f"r.{name}" for name in (*groups, "part"))).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.alias("r").join(sums.alias("s"), same).select("r.*", "whole", (F.col("before") + F.sum(amount).over(inner)).alias("so_far")).drop("part")


def _split_tree(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """``blocks`` with ``shard``: at every node of a binary tree a random half of its blocks goes left.

    One random order of all drawn blocks serves the whole tree. A node holds a run of it, and as the order
    within each half of a run is as random as before the cut, so are the halves of that half.
    """
    ranked = blocks.withColumns({"order": F.xxhash64("source", "block", "copy", F.lit(seed)), "drawn": F.col("copy").isNotNull().cast("long")})
    ranked = _running_totals(stored(ranked, "block-order"), [], ["order", "source", "block", "copy"], "drawn")

    def halve(node, _):
        left = F.floor(node["size"] / 2)
        right = node["place"] >= left
        return F.struct(
            F.when(right, node["place"] - left).otherwise(node["place"]).alias("place"),
            F.when(right, node["size"] - left).otherwise(left).alias("size"),
            (node["shard"] * 2 + right.cast("long")).alias("shard"),
        )

    root = F.struct((F.col("so_far") - 1).alias("place"), F.col("whole").alias("size"), F.lit(0).cast("long").alias("shard"))
    shard = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), root, halve)["shard"] if depth else F.lit(0).cast("long")
    return ranked.withColumn("shard", shard).drop("order", "drawn", "so_far", "whole")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy drawn, dealt and shuffled by shard.

    The settings are those of ``mix_plan``.
    """
    planned = mix_plan(docs, **settings)
    mix, shard = planned.columns[-1], unused_name(planned, "_shard")
    rows = planned.select("*", F.posexplode(F.col(f"`{mix}`.shards")).alias(unused_name(planned, "_copy"), shard))
    order = F.xxhash64("doc_id", f"`{rows.columns[-2]}`")
    return rows.repartition(F.col(f"`{shard}`"), F.pmod(order, F.lit(BLOCKS))).sortWithinPartitions(f"`{shard}`", order).select(*(f"`{c}`" for c in docs.columns))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each row of ``documents`` the default mix takes."""
    planned = mix_plan(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source"))
    mix = planned.columns[-1]
    return planned.select("doc_id", f"{mix}.size", f"{mix}.source_size", f"{mix}.target", (F.size(f"{mix}.shards") * F.col(f"{mix}.size")).alias("taken"))
