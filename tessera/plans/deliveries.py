"""Jobs that bring stored snapshots of the cell dumps up to date instead of rebuilding them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import newest_cells
from tessera.operators.snapshots import merge_delivery
from tessera.plans.common import CELL_DUMPS, current_cells_sql, materialize, new_output
from tessera.session import state_folder
from tessera.sources import fs
from tessera.sources.tables import CELL_COLUMNS, CELL_SCHEMA, read_cells, table_path

#: The crawl of 2021 and later, in milliseconds.
NEW_CRAWL_SINCE = 1_609_459_200_000


def _dumps(spark: SparkSession, base: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_cells(spark, base, t).withColumn("source", F.lit(t)) for t in CELL_DUMPS])


def apply_new_crawl(spark: SparkSession, base: str, out: str | None = None, since: int = NEW_CRAWL_SINCE) -> DataFrame:
    """What the crawl since ``since`` added or changed, compared with the snapshot of everything before.

    The run folder holds the old state's snapshot in ``before`` and the refreshed one in ``after``, which is
    made from ``before`` and the crawl alone.
    """
    folder = new_output(spark, "apply_new_crawl", out)
    cells, is_new = _dumps(spark, base), F.coalesce("ts", F.lit(0)) >= since
    before = materialize(newest_cells(cells.where(~is_new), ["source"]), f"{folder}/before")
    after = materialize(merge_delivery(before, cells.where(is_new), ["source"]), f"{folder}/after")
    return after.where(F.col("change").isNotNull())


def _state_sql(table: str, where: str) -> str:
    return f"(SELECT '{table}' AS source, * FROM {current_cells_sql(table, where)})"


APPLY_NEW_CRAWL_SQL = " UNION ALL ".join(
    f"""SELECT n.source, n.row_key, n.family, n.qualifier,
       CASE WHEN o.source IS NULL THEN 'added' WHEN o.value IS DISTINCT FROM n.value THEN 'changed' ELSE 'same' END AS change,
       o.value AS old_value, n.value, n.ts
FROM {_state_sql(t, f'coalesce(ts, 0) >= {NEW_CRAWL_SINCE}')} n
LEFT JOIN {_state_sql(t, f'coalesce(ts, 0) < {NEW_CRAWL_SINCE}')} o USING (row_key, family, qualifier)"""
    for t in CELL_DUMPS
)


def _delivered(spark: SparkSession, base: str) -> DataFrame:
    """Every file of the cell dumps with its size and time, listed by Spark without reading it."""
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(base, t))
        .select(F.lit(t).alias("source"), "path", "length", "modificationTime")
        for t in CELL_DUMPS
    ]
    return reduce(DataFrame.unionByName, files)


def incremental_cell_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The current version of every cell of all four dumps, kept up to date file by file.

    Each state ``<out>/state-<number>`` has the ``cells`` and a record of the ``files`` in them. Only files that
    aren't in the newest state's record are read and merged into its cells. If a recorded file is gone or
    has changed, the snapshot is built anew, as its old versions can't be taken out again.
    """
    folder = out.rstrip("/") if out else state_folder(spark, "incremental_cells", fs.qualified(spark, base))
    states = [n for n in fs.child_names(spark, folder) if n.startswith("state-") and n[6:].isdigit() and fs.is_complete(spark, f"{folder}/{n}/files")]
    delivered, cells = _delivered(spark, base), None
    fresh = delivered
    if states:
        state = f"{folder}/{states[-1]}"
        recorded = spark.read.parquet(f"{state}/files")
        if recorded.join(delivered, recorded.columns, "left_anti").isEmpty():
            fresh, cells = delivered.join(recorded, recorded.columns, "left_anti"), spark.read.parquet(f"{state}/cells")
    paths: dict[str, list[str]] = {}
    for source, path in fresh.select("source", "path").collect():
        paths.setdefault(source, []).append(path)
    if cells is not None and not paths:
        return cells
    read = [spark.read.schema(CELL_SCHEMA).parquet(*p).select(F.lit(source).alias("source"), *CELL_COLUMNS) for source, p in paths.items()]
    merged = newest_cells(reduce(DataFrame.unionByName, read if cells is None else [cells, *read]), ["source"])
    state = f"{folder}/state-{int(states[-1][6:]) + 1 if states else 0:09d}"

    def write(tmp: str) -> None:
        merged.write.parquet(f"{tmp}/cells")
        delivered.write.parquet(f"{tmp}/files")

    return spark.read.parquet(f"{fs.publish(spark, write, state, marker='files/_SUCCESS')}/cells")
