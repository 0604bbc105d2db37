"""Words of whole Arrow batches as arrays: bounds and hashes without a Python loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes of any byte range follow from one running sum over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES.bit_length(), keep=False)


def _powers(bits: int, keep: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse; only those that an ordinary slice needs are kept in memory."""
    if keep and bits <= SLICE_BYTES.bit_length():
        return _slice_powers()
    return _powers_of(BASE, bits), _powers_of(pow(BASE, -1, 1 << 64), bits)


class Words:
    """The words of the texts in one Arrow string column; null counts as empty.

    ``starts`` and ``ends`` are byte bounds in ``data``, ``owner`` the text a word belongs to,
    ``first`` the index of each text's first word (one entry more than texts). ``gaps`` says for each
    byte value whether it separates words.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray = SPACE):
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = everything[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        inside = ~gaps[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        opens[edges] = inside[edges]
        lasts = edges[1:] - 1
        closes[lasts] = inside[lasts]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(column)), self.counts)
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes."""
        powers, inverse = _powers((max(SLICE_BYTES, len(self.data)) - 1).bit_length())
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words and the bounds of each text in them.

        A text of fewer words, but at least one, has one shingle of all its words.
        """
        words = self.hashes(self.starts, self.ends)
        amounts = np.where(self.counts > 0, np.maximum(self.counts - length + 1, 1), 0)
        bounds = np.concatenate(([0], np.cumsum(amounts)))
        begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.first[:-1], amounts)
        stop = np.repeat(self.first[1:], amounts)
        out = np.zeros(bounds[-1], np.uint64)
        for k in range(length):
            at = begin + k
            known = at < stop
            part = words[np.where(known, at, 0)] if len(words) else np.zeros(0, np.uint64)
            out = out * np.uint64(BASE) + np.where(known, part, np.uint64(k))
        return mix(out), bounds
