"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so distances, sums and codes are exact and reruns agree. To find the nearest
entries, the distinct parts of a batch are sorted and walked as a trie, dimension by dimension: parts
with the same first components share the distances to all entries over these components. Groups of few
parts are leaves and finish their remaining dimensions together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.vectors import matrix

LEAF_PARTS = 48
#: Whole components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 2**26
#: Up to this bound, sums of squares are exact in double precision too, which multiplies matrices faster.
EXACT_DOUBLE = 2**21


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each row of ``parts``, the lower of equals, and the squared distance."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ranked = parts[order]
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    distinct = ranked[new]
    largest = max(np.abs(distinct).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if largest <= EXACT_DOUBLE and parts.shape[1] <= 512 else np.int64
    distinct, book = distinct.astype(kind), book.astype(kind)
    rest = np.cumsum((book * book)[:, ::-1], axis=1)[:, ::-1] if book.shape[1] else book
    best, error = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    open_nodes = [(0, len(distinct), 0, np.zeros(len(book), kind))]
    while open_nodes:
        start, stop, depth, known = open_nodes.pop()
        rows = distinct[start:stop, depth:]
        if stop - start > LEAF_PARTS and rows.shape[1]:
            values, firsts = np.unique(rows[:, 0], return_index=True)
            shared = known + (values[:, None] - book[:, depth]) ** 2
            open_nodes += zip(start + firsts, [*(start + firsts[1:]), stop], [depth + 1] * len(firsts), shared)
            continue
        distances = np.broadcast_to(known, (len(rows), len(book)))
        if rows.shape[1]:
            distances = distances + rest[:, depth] + (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ book[:, depth:].T)
        best[start:stop] = distances.argmin(axis=1)
        error[start:stop] = distances.min(axis=1)
    return best[place], error[place]


def whole_vectors(table: DataFrame, scale: int, parts: int, carry: Sequence[str]) -> tuple[DataFrame, int]:
    """``vec_id``, the ``carry`` columns and ``whole`` (32-bit integers) of all usable vectors, and their length.

    The length is a multiple of ``parts``; shorter vectors are continued with zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.select(F.col("vec_id").cast("long"), *carry, vector.alias("whole")).where(vector.isNotNull() & finite)
    longest = usable.agg(F.max(F.size("whole"))).first()[0] or 0
    length = -(-longest // parts) * parts
    padded = F.concat("whole", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("whole")))
    typed = usable.withColumn("whole", F.lit(b""))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numbers = np.floor(matrix(batch.column(batch.num_columns - 1)) * scale) if length else np.zeros((len(batch), 0))
            data = np.clip(numbers, -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([row.tobytes() for row in data], pa.binary())], names=batch.schema.names)

    return usable.withColumn("whole", padded).mapInArrow(convert, typed.schema), length


def _parts(column: pa.Array, count: int, width: int) -> np.ndarray:
    """The integers of a batch of ``whole`` vectors by part, vector and position."""
    rows = np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)
    return rows.reshape(len(column), count, width).swapaxes(0, 1)


def next_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Every task sends one row for each number of the codebooks, whatever it has read.
    """
    count, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            for part, (rows, book) in enumerate(zip(_parts(batch.column("whole"), count, width), books)):
                best, _ = nearest_entries(rows, book)
                np.add.at(total[part], best, np.column_stack((rows, np.ones(len(rows), np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    totals = np.zeros((count, entries, width + 1), np.int64)
    for cell, total in vectors.select("whole").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    amounts = totals[:, :, -1:]
    return np.where(amounts > 0, totals[:, :, :-1] // np.maximum(amounts, 1), books)


def compress_vectors(
    table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, carry: Sequence[str] = ()
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the ``carry`` columns, ``code`` and ``error`` of every usable vector, and the codebooks.

    A component ``x`` counts as the whole number ``floor(scale * x)``, held within ``LARGEST``. The parts
    of the ``entries`` (at most 256) vectors with the smallest ``vec_id`` start the codebooks, and each of the
    ``rounds`` moves every entry to the mean of its parts. ``code`` has two hexadecimal digits for each
    part, and ``error`` is the squared distance between a vector and its entries. Vectors that are null or
    hold null or non-finite components are left out; repeated rows are coded alike.
    """
    vectors, length = whole_vectors(table, scale, parts, carry)
    vectors, width = stored(vectors, "whole-vectors"), length // parts
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(entries).collect()
    books = _parts(pa.array([bytes(row.whole) for row in first], pa.binary()), parts, width)
    for _ in range(rounds if first else 0):
        books = next_books(vectors, books)
    typed = vectors.drop("whole").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})

    names = typed.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [nearest_entries(rows, book) for rows, book in zip(_parts(batch.column(batch.num_columns - 1), parts, width), books)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            columns = [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    return vectors.mapInArrow(encode, typed.schema), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks by part, entry and position, in decimal, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of the table ``embeddings``, with the summed error of all vectors that have the same label."""
    coded, books = compress_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), carry=["label"])
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
