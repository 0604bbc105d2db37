"""Byte-level BPE by tree reduction: encodings of neighbouring byte strings combine like a monoid.

A byte string is halved until its parts are short, the parts are merged by rank, and two neighbours
are joined by encoding a window around their boundary anew. The window grows until the token pair at
each of its edges is stable, that is, until the two tokens' bytes encode to just these two tokens.
A sequence in which all neighbours are stable is the encoding of its bytes, so nothing outside the
window can change. One very long run of letters therefore costs about as much as many short ones.

Ordinary words take the same way: new words are mostly made of known halves, so the encodings of short
parts and the stability of token pairs are remembered and merging by rank stays rare.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

#: The split pattern of the vocabulary: no token spans two matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 6
REMEMBERED_BYTES = 64
REMEMBERED, REMEMBERED_PARTS = 100_000, 130_000


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class Vocabulary(dict):
    """Token ranks of a vocabulary file, and as a mapping the ids of pieces of text (remembered).

    Remembered ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(PATTERN)
        self.stable = lru_cache(REMEMBERED_PARTS)(self._stable)
        self.leaf = lru_cache(REMEMBERED_PARTS)(self._merge)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        ids = pack_ids(self.encode_bytes(data) if rank is None else (rank,))
        if len(data) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def packed(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        half = len(data) // 2
        return self._join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        if self.stable(left[-1], right[0]):
            return left + right
        before = after = 1
        while True:
            middle = self.leaf(self.decode(left[-before:] + right[:after]))
            open_left = before < len(left) and not self.stable(left[-before - 1], middle[0])
            open_right = after < len(right) and not self.stable(middle[-1], right[after])
            if not open_left and not open_right:
                return left[:-before] + middle + right[after:]
            before, after = before * (1 + open_left), after * (1 + open_right)

    def _stable(self, left: int, right: int) -> bool:
        return self._merge(self.tokens[left] + self.tokens[right]) == (left, right)

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, the leftmost of equals, until none is left."""
        size, rank_of = len(data), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = after[start]
            if middle < 0 or middle >= size or after[middle] != stop:
                continue  # one of the two parts has been merged meanwhile
            after[start], after[middle] = stop, -1
            if stop < size:
                before[stop] = start
                if (rank := rank_of(data[start : after[stop]])) is not None:
                    heappush(pairs, (rank, start, after[stop]))
            if before[start] >= 0 and (rank := rank_of(data[before[start] : stop])) is not None:
                heappush(pairs, (rank, before[start], stop))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[data[start : after[start]]])
            start = after[start]
        return tuple(ids)


@cache
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def _read(ranks_file: str) -> bytes:
    with open(ranks_file, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole ``text``: token ids as little-endian unsigned 32-bit integers.

    ``ranks_file`` is read where the job is started. Null texts are empty, and so are their ids.
    Special tokens are ordinary text.
    """
    lines = _read(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(lines)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [vocabulary.packed(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""
    lines = _read(ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(lines)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                data = [vocabulary.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(data, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, ranks_file), ranks_file).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``token_digests`` of the table ``documents`` with the multilingual vocabulary.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{base}/documents.parquet"), ranks_file)
