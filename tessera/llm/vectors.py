"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles), null where ``embedding`` has no direction.

    That is so for vectors that are null, empty or zero, or hold null or non-finite components. Should
    lengths differ, shorter vectors are continued with zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), F.when(finite & F.exists(vector, lambda x: x != 0), vector).alias("vector"))
    longest, shortest = rows.agg(F.max(F.size("vector")), F.min(F.when(F.col("vector").isNotNull(), F.size("vector")))).first()
    if longest == shortest or shortest is None:
        return rows
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each vector of a non-empty column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column at length 1. Scaling by the largest component first avoids overflow."""
    rows = matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
