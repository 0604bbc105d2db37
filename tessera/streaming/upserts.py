"""A keyed table kept up to date from a stream: every micro-batch adds only the rows it changed.

A batch writes its updated rows to a new folder ``v=<batch_id>.<attempt>``, and readers take for each
key the row of the latest batch. A batch that runs again after a failure writes another attempt with the
same rows, of which readers take one complete one (with ``_SUCCESS``), so together with the query's
checkpoint this gives exactly-once results. Nothing is rewritten or deleted.

So that readers needn't open a folder for every batch ever written, each ``FOLD`` batches are folded into one
folder ``v=<first>-<last>.<attempt>`` with one row for a key, each ``FOLD`` of these into one, and so on. A
row is thus written again only once for each level. Until a fold is complete, readers take the folders
it was made from, so a stop midway loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import fs

BATCH = "_batch"
FOLD = 16


def complete_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """One complete attempt of every batch."""
    found: dict[int, str] = {}
    for first, last, path in _folders(spark, table):
        if first == last and first not in found and fs.is_complete(spark, path):
            found[first] = path
    return found


def _folders(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """First and last batch and path of every folder, complete or not; the latest and widest come first."""
    found = []
    for name in fs.child_names(spark, table):
        first, _, last = name[2:].split(".", 1)[0].partition("-")
        if name.startswith("v=") and first.isdigit() and (last.isdigit() or not last):
            found.append((int(first), int(last or first), f"{table}/{name}"))
    return sorted(found, key=lambda f: (-f[1], f[0]))


def folders_to_read(spark: SparkSession, table: str, since: int = 0, until: int | None = None) -> list[str]:
    """The fewest complete folders that hold all batches from ``since`` to ``until``."""
    chosen, missing = [], until
    for first, last, path in _folders(spark, table):
        if first >= since and (missing is None or last <= missing) and fs.is_complete(spark, path):
            chosen.append(path)
            missing = first - 1
    return chosen


def _latest(spark: SparkSession, paths: list[str], schema: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key, and that batch."""
    rows = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(*paths)
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return latest.select(*(F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns))


def read_latest(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of ``table``, or an empty table with ``schema``."""
    paths = folders_to_read(spark, table)
    return _latest(spark, paths, schema, keys).drop(BATCH) if paths else spark.createDataFrame([], schema)


def upsert_batch(updates: DataFrame, batch_id: int, table: str, schema: str, keys: Sequence[str] = ()) -> None:
    """Add the rows of ``updates``, at most one for a key, as batch ``batch_id`` of ``table``.

    With ``keys``, the batches that are due are folded too.
    """
    spark = updates.sparkSession
    columns = spark.createDataFrame([], schema).columns
    rows = updates.select(*columns, F.lit(batch_id).cast("bigint").alias(BATCH))
    rows.write.mode("errorifexists").parquet(f"{table}/v={batch_id:012d}.{uuid.uuid4().hex[:12]}")
    if keys:
        fold_batches(spark, batch_id, table, schema, keys)


def fold_batches(spark: SparkSession, batch_id: int, table: str, schema: str, keys: Sequence[str]) -> None:
    """Fold every range of ``FOLD``, ``FOLD * FOLD``, ... batches that ``batch_id`` completes."""
    span = FOLD
    while (batch_id + 1) % span == 0:
        first = batch_id - span + 1
        paths = folders_to_read(spark, table, first, batch_id)
        if len(paths) > 1:
            folded = _latest(spark, paths, schema, keys)
            folded.write.mode("errorifexists").parquet(f"{table}/v={first:012d}-{batch_id:012d}.{uuid.uuid4().hex[:12]}")
        span *= FOLD
