"""Shortest ways through a link graph, found level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = "node string, depth int, previous string"


def shortest_ways(links: DataFrame, nodes: DataFrame, start: str, folder: str) -> DataFrame:
    """``depth`` and ``previous`` for every ``node``: its distance from ``start`` and the node before it.

    ``links`` has ``src`` and ``dst``. Of several nodes before it on shortest ways, the smallest is given.
    Both are null for nodes that can't be reached. Each level is written to the new ``folder``, so a lost
    executor never costs earlier levels, and only the nodes found last follow their links. As long as
    those are few, the links aren't shuffled.
    """
    spark = links.sparkSession

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def found() -> DataFrame:
        return spark.read.schema(LEVEL).parquet(*(f"{folder}/depth-{i}" for i in range(depth + 1)))

    links, depth = store(links.select("src", "dst"), "links"), 0
    level = store(nodes.where(F.col("node") == start).select("node", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("previous")), "depth-0")
    while not level.isEmpty():
        ahead = level.select(F.col("node").alias("src")).join(links, "src").groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("previous"))
        new = ahead.join(found(), "node", "left_anti").select("node", F.lit(depth + 1).alias("depth"), "previous")
        level = store(new, f"depth-{depth + 1}")
        depth += 1
    return nodes.select("node").join(found(), "node", "left")
