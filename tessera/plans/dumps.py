"""Jobs over all four cell dumps: versioning, exact repeats, malformed row keys, and a compacted snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import cell_version_stats, malformed_keys, newest_cells, repeated_rows
from tessera.operators.history import value_periods
from tessera.plans.common import CELL_DUMPS, current_cells_sql
from tessera.session import state_folder
from tessera.sources import fs
from tessera.sources.sinks import snapshot_path
from tessera.sources.tables import CELL_COLUMNS, read_cells, table_path


def _per_dump(spark: SparkSession, base: str, op) -> DataFrame:
    """``op`` over all four dumps stacked with their table name as ``source``: one scan, one plan."""
    stacked = reduce(
        DataFrame.unionByName, [read_cells(spark, base, t).withColumn("source", F.lit(t)) for t in CELL_DUMPS]
    )
    return op(stacked)


def cell_version_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cells with several rows or versions in any dump: rows, distinct versions and newest ts."""
    stats = _per_dump(spark, base, cell_version_stats)
    return stats.where((F.col("n_versions") >= 2) | (F.col("n_rows") >= 2))


CELL_VERSION_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, row_key, family, qualifier, count(*) AS n_rows,
       count(DISTINCT (ts IS NULL, coalesce(ts, 0), value IS NULL, coalesce(value, ''))) AS n_versions, max(ts) AS max_ts
FROM {t} GROUP BY row_key, family, qualifier HAVING count(*) >= 2 OR n_versions >= 2"""
    for t in CELL_DUMPS
)


def repeated_cell_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows identical in all five columns that occur more than once in a dump."""
    return _per_dump(spark, base, repeated_rows)


REPEATED_CELL_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, row_key, family, qualifier, value, ts, count(*) AS n_copies
FROM {t} GROUP BY row_key, family, qualifier, value, ts HAVING count(*) >= 2"""
    for t in CELL_DUMPS
)


def cell_value_history(spark: SparkSession, base: str) -> DataFrame:
    """Which value every cell of the dumps held, from when until when."""
    return _per_dump(spark, base, lambda cells: value_periods(cells, ["source"]))


CELL_VALUE_HISTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, row_key, family, qualifier, value, valid_from,
       lead(valid_from) OVER (PARTITION BY row_key, family, qualifier ORDER BY valid_from) AS valid_to
FROM (SELECT *, lag(value) OVER w IS DISTINCT FROM value OR row_number() OVER w = 1 AS is_change
      FROM (SELECT row_key, family, qualifier, coalesce(ts, 0) AS valid_from, max(value) AS value FROM {t} GROUP BY ALL)
      WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY valid_from)) WHERE is_change"""
    for t in CELL_DUMPS
)


def row_keys_without_entity(spark: SparkSession, base: str) -> DataFrame:
    """Row keys whose form does not give a clean entity id, per dump, with their number of rows."""
    return _per_dump(spark, base, malformed_keys)


ROW_KEYS_WITHOUT_ENTITY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS source, row_key,
       CASE WHEN NOT contains(row_key, '$') THEN 'no_segment'
            WHEN split_part(row_key, '$', 2) = '' THEN 'empty_segment'
            WHEN length(row_key) - length(replace(row_key, '$', '')) >= 2 THEN 'extra_segment' END AS kind,
       count(*) AS n_rows
FROM {t} GROUP BY row_key) WHERE kind IS NOT NULL"""
    for t in CELL_DUMPS
)


def _family_folder(family: Column) -> Column:
    """A name for the folder of a family, in letters that any storage takes."""
    return F.concat(F.substring(F.regexp_replace(family, "[^A-Za-z0-9]", "_"), 1, 40), F.lit("-"), F.crc32(F.encode(family, "UTF-8")))


def compact_cell_snapshot(spark: SparkSession, base: str, out: str | None = None, family: str | None = None) -> DataFrame:
    """The current version of every cell of all four dumps, stored once by family for later jobs.

    The snapshot belongs to the dumps as they are now: changed dumps get another one. Operators on cells take
    its rows in place of the dumps. With ``family`` only the folder of that family is read.
    """
    folder = out.rstrip("/") if out else state_folder(spark, "compact_cells", fs.qualified(spark, base))
    inputs = [table_path(base, table) for table in CELL_DUMPS]
    path = snapshot_path(spark, folder, "cells", inputs)
    if not fs.is_complete(spark, path):
        cells = [newest_cells(read_cells(spark, base, table)).select(F.lit(table).alias("source"), *CELL_COLUMNS) for table in CELL_DUMPS]
        every = reduce(DataFrame.unionByName, cells).withColumn("family_folder", _family_folder(F.col("family")))
        fs.publish(spark, lambda tmp: every.write.partitionBy("family_folder").parquet(tmp), path)
    stored = spark.read.parquet(path)
    if family is not None:
        stored = stored.where((F.col("family_folder") == _family_folder(F.lit(family))) & (F.col("family") == family))
    return stored.select("source", *CELL_COLUMNS)


COMPACT_CELL_SNAPSHOT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS source, * FROM {current_cells_sql(t)}" for t in CELL_DUMPS)
