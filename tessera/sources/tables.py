"""Reading the input tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "ts")
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, ts bigint"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_cells(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A cell dump (one row per cell version) with the five cell columns, in their usual order."""
    df = read_table(spark, base, name)
    missing = [c for c in CELL_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks cell columns {missing}")
    return df.select(*CELL_COLUMNS)


def read_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A text source stored as a table with one ``line`` column."""
    return read_table(spark, base, name).select("line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain or gzip-compressed text files (``.gz``) as one ``line`` per row.

    Files whose names start with ``_`` or ``.`` are skipped, as Spark does for markers.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")
