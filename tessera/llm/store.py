"""Intermediate tables written to the shared folder of the session."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    This cuts the lineage, so a lost executor costs a reread rather than a recomputation, and tells
    the planner the true size of the table when it chooses between a broadcast and a shuffle.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_sample(key: str, share: float) -> Column:
    """Whether a row belongs to a sample of about this share of the values of ``key``, however small."""
    return F.pmod(F.xxhash64(key), F.lit(2**53)) < math.ceil(min(1.0, share) * 2**53)


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name in any case."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
