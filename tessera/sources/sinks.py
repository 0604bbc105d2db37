"""Sinks: plain lines, key/value lines, dated exports, grouped reports and table snapshots.

All writers go through Spark's DataFrame writer, so every partition is written and a failed task is
retried; none collects data to the driver.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import fs


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists") -> None:
    """One value per line, no header and no quoting."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.cast("string").alias("value")).write.mode(mode).text(path)


def write_key_values(df: DataFrame, cols: list[str], path: str) -> None:
    """Tab-separated ``key<TAB>value...`` lines into the new folder ``path``.

    Existing output is never deleted: a job that replaces earlier results writes a new run folder,
    and the newest run folder holds the current output.
    """
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def dated_export_path(folder: str, name: str, run_date: date) -> str:
    """``<folder>/file<name>-<year>-<month>-<day>``, month and day without padding."""
    return f"{folder.rstrip('/')}/file{name}-{run_date.year}-{run_date.month}-{run_date.day}"


def write_dated_export(
    df: DataFrame, line: str, order_by: list[str], folder: str, name: str, run_date: date | None = None
) -> str:
    """Headerless lines in ``order_by`` order into a dated folder; fails if that folder exists.

    The global order comes from a range-partitioned sort, so every partition is written and the
    part files follow one another in order.
    """
    path = dated_export_path(folder, name, run_date or date.today())
    df.orderBy(*order_by).select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_grouped_report(
    df: DataFrame, key: str, order: list[Column], line: Column, rule: str, path: str, mode: str = "errorifexists"
) -> None:
    """Each key's lines in ``order``, preceded by one ``rule`` line, groups in key order.

    Marker rows are unioned in and sorted before their group's data rows. Range partitioning
    covers the order columns too, so a very large group is spread over several tasks instead of
    landing in one.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.select(F.col(key).alias("_k"), F.lit(1).alias("_data"), *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], line.alias("_line"))
    markers = (
        df.select(F.col(key).alias("_k")).distinct()
        .select("_k", F.lit(0).alias("_data"), *[F.lit(None).cast(keyed.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order_cols))], F.lit(rule).alias("_line"))
    )
    sort_cols = ["_k", "_data"] + [f"_o{i}" for i in range(len(order_cols))]
    (
        keyed.unionByName(markers)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(F.col("_line").alias("value"))
        .write.mode(mode)
        .text(path)
    )


def snapshot_path(spark: SparkSession, folder: str, name: str, inputs: list[str], *settings: object) -> str:
    """Where the snapshot of these inputs, as they are now, made with these settings belongs in ``folder``."""
    parts = [p for i in inputs for p in (fs.qualified(spark, i), fs.file_stamp(spark, i))]
    return f"{folder}/{name}-{hashlib.sha1(repr((parts, settings)).encode()).hexdigest()[:16]}"


def write_snapshot(df: DataFrame, path: str, inputs: list[str] = ()) -> str:
    """A Parquet snapshot at ``path``, written once; refuses a destination that holds one of its inputs.

    Overwriting a table that the same plan reads would delete the data before it is read, so the
    destination must differ from every input. The snapshot is written under a temporary name and
    renamed into place, so ``path`` is either complete or absent; if a complete snapshot is
    already there (a rerun after a stop), it is kept and returned unchanged; take the path from
    :func:`snapshot_path`, so that other inputs or settings have another one.
    """
    spark = df.sparkSession
    dest = fs.qualified(spark, path).rstrip("/")
    for src in inputs:
        s = fs.qualified(spark, src).rstrip("/")
        if dest == s or dest.startswith(s + "/") or s.startswith(dest + "/"):
            raise ValueError(f"snapshot destination {path} overlaps its input {src}")
    if not fs.is_complete(spark, path):
        fs.publish(spark, lambda tmp: df.write.parquet(tmp), path)
    return path


def write_lines_once(df: DataFrame, line: Column | str, path: str) -> str:
    """Like :func:`write_lines`, but a complete earlier output at ``path`` is kept (reruns are no-ops)."""
    if not fs.is_complete(df.sparkSession, path):
        fs.publish(df.sparkSession, lambda tmp: write_lines(df, line, tmp), path)
    return path
