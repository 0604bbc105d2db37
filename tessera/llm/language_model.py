"""Language-model scores of texts by deleted interpolation of word n-grams.

The chance of a word after another mixes three estimates: how often it followed that word, how often it
occurs at all, and one share for every known word and one for all unknown ones. The weights of the mix
depend on how often the word before has been seen, and expectation maximisation learns them on texts
that were left out of the counts.

Counting and looking up take two exchanges of about the corpus' size. Texts are dealt into blocks of bounded
size. A block sends each of its distinct n-grams once, as sorted hashes, to the task that counts this range
of hashes, and gets back the counts alone, in the same order. A word that makes up a third of all text thus
is one number for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.words import BASE, Words, mix, text_slices

BLOCK_BYTES = 8 << 20
SLICE_TOKENS = 1 << 18
#: Texts that are only scored, those that set the weights of the mix, and those that are counted for it.
SCORED, TUNING, COUNTED = range(3)
BINS = 4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_END = np.uint64(BASE)


class _Block:
    """Hashes of all words and word pairs of some texts; ``keys`` holds each distinct one once, sorted.

    Each text ends with a token of its own, which also stands before its first word. Hashes of words are
    even, those of pairs odd.
    """

    def __init__(self, texts: pa.Table):
        found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in texts.select(["text"]).to_batches():
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                words.data = _LOWER[words.data]
                tokens = np.full(len(words.starts) + len(part), _END)
                tokens[np.arange(len(words.starts)) + words.owner] = words.hashes(words.starts, words.ends)
                found.append(tokens)
                sizes.append(words.counts + 1)
        self.sizes = np.concatenate(sizes)
        words = np.concatenate(found)
        del found
        self.tokens = size = len(words)
        self.every = np.empty(2 * size, np.uint64)
        before = _END
        for first in range(0, size, SLICE_TOKENS):
            part = words[first : first + SLICE_TOKENS]
            pairs = np.concatenate(([before], part[:-1])) * np.uint64(BASE) + part
            self.every[first : first + len(part)] = part & ~np.uint64(1)
            self.every[size + first : size + first + len(part)] = mix(pairs) | np.uint64(1)
            before = part[-1]

    def estimates(self, counts: np.ndarray, totals: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Of each token: its count, that of the token before it, and its three estimates.

        They come in slices of ``SLICE_TOKENS``, as the estimates of a whole block take many times its size.
        The hashes are given up for them.
        """
        places = _places(self.every)
        del self.every
        word, pair = places[: self.tokens], places[self.tokens :]
        before = np.empty_like(word)
        before[1:] = word[:-1]
        starts = np.cumsum(self.sizes) - self.sizes
        before[starts] = word[starts + self.sizes - 1]
        for first in range(0, self.tokens, SLICE_TOKENS):
            w, b, p = (counts[x[first : first + SLICE_TOKENS]] for x in (word, before, pair))
            shares = [p / np.maximum(b, 1), w / max(totals[0], 1), np.full(len(w), 1 / (totals[1] + 1))]
            yield w, b, np.stack(shares, axis=1)


def _places(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones in ascending order.

    Keys are sorted in ranges by their highest bits, so that the helper tables stay small.
    """
    places = np.empty(len(keys), np.int32)
    ranges = keys.astype("<u8", copy=False).view(np.uint8)[7::8] >> 4
    smaller = 0
    for i in range(16):
        mine = np.flatnonzero(ranges == i)
        if len(mine):
            part = keys[mine]
            order = np.argsort(part)
            ranked = np.cumsum(_is_new(part[order]), dtype=np.int32)
            places[mine[order]] = ranked + np.int32(smaller - 1)
            smaller += int(ranked[-1])
    return places


def _is_new(ordered: np.ndarray) -> np.ndarray:
    """Whether each of some sorted keys is the first of its kind."""
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return is_new


def _pack(counts: np.ndarray) -> bytes:
    """How many bytes the largest count needs, then the lowest bytes of all counts, and so on."""
    size = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    return bytes([size]) + counts.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:size].tobytes()


def _unpack(column: pa.ChunkedArray, order: Iterable[int]) -> np.ndarray:
    """The counts of all rows in this order, one row after another, in four bytes each if they fit."""
    rows = [np.frombuffer(column[int(row)].as_buffer(), np.uint8) for row in order]
    rows = [row[1:].reshape(int(row[0]), -1) for row in rows]
    counts = np.zeros(sum(row.shape[1] for row in rows), "<u4" if max(map(len, rows), default=1) <= 4 else "<i8")
    start = 0
    for row in rows:
        counts[start : start + row.shape[1]].view(np.uint8).reshape(-1, counts.itemsize)[:, : len(row)] = row.T
        start += row.shape[1]
    return counts


def _in_blocks(docs: DataFrame, held_out: Column, tuning: Column) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``held_out`` and a ``block`` of texts with one role, and the number of blocks."""
    role = F.when(held_out, SCORED).when(tuning, TUNING).otherwise(COUNTED)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"), role.alias("role"))
    sizes = dict(texts.groupBy("role").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).collect())
    blocks = [-(-sizes.get(role, 0) // BLOCK_BYTES) + 1 for role in range(3)]
    amount = F.element_at(F.array(*map(F.lit, blocks)), F.col("role") + 1)
    block = F.pmod(F.xxhash64("doc_id", "text"), amount) * 3 + F.col("role")
    return texts.select("doc_id", "text", "held_out", block.alias("block")), sum(blocks)


def _counted(texts: DataFrame, parts: int) -> DataFrame:
    """For each block and range of hashes the ``counts`` of its keys in all texts but the scored ones.

    Blocks of tuning texts also get ``others``, the counts without tuning texts. One row of each range
    adds its ``totals``: tokens and distinct words, then both without tuning texts.
    """
    firsts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def ask(group: pa.Table) -> pa.Table:
        keys = _Block(group).every
        keys.sort()
        begins = np.flatnonzero(_is_new(keys))
        amounts, keys = np.diff(begins, append=len(keys)), keys[begins]
        bounds = [*np.searchsorted(keys, firsts), len(keys)]
        spans = list(zip(bounds, bounds[1:]))
        columns = [[group["block"][0].as_py()] * parts, range(parts), [keys[a:b].tobytes() for a, b in spans], [_pack(amounts[a:b]) for a, b in spans]]
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names=["block", "part", "keys", "amounts"])

    def answer(group: pa.Table) -> pa.Table:
        asked = [np.frombuffer(keys.as_buffer(), np.uint64) for keys in group["keys"]]
        sizes = [len(keys) for keys in asked]
        keys = np.concatenate(asked)
        del asked
        place = _places(keys)
        words = np.zeros(place.max(initial=-1) + 1, bool)
        words[place] = keys % 2 == 0
        del keys
        amounts, role = _unpack(group["amounts"], range(len(group))), np.repeat((group["block"].to_numpy() % 3).astype(np.int8), sizes)
        others, tuning = (np.bincount(place[role == r], amounts[role == r], len(words)).astype(np.int64) for r in (COUNTED, TUNING))
        del amounts, role
        counts = others + tuning
        totals = [int(f(x[words])) for x in (counts, others) for f in (np.sum, np.count_nonzero)]
        spans = np.split(place, np.cumsum(sizes)[:-1])
        blocks = group["block"].to_pylist()
        columns = [
            pa.array(blocks, pa.int64()), group["part"],
            pa.array([_pack(counts[span]) for span in spans], pa.binary()),
            pa.array([_pack(others[span]) if block % 3 == TUNING else None for block, span in zip(blocks, spans)], pa.binary()),
            pa.array([totals] + [None] * (len(blocks) - 1), pa.list_(pa.int64())),
        ]
        return pa.table(columns, names=["block", "part", "counts", "others", "totals"])

    asked = texts.groupBy("block").applyInArrow(ask, "block long, part int, keys binary, amounts binary")
    return asked.groupBy("part").applyInArrow(answer, "block long, part int, counts binary, others binary, totals array<long>")


def _bucket(before: np.ndarray) -> np.ndarray:
    """0 for words never seen, else one more than the whole binary logarithm of their count."""
    return np.frexp(before.astype(float))[1]


def fit_weights(bucket: np.ndarray, shares: np.ndarray, tokens: np.ndarray, steps: int = 50) -> np.ndarray:
    """The weights of the three estimates for each bucket, by expectation maximisation.

    A bucket leans on the weights of the one before by as much as ten tokens, and takes them over where
    it has none of its own.
    """
    weights = np.zeros((65, 3))
    lean = np.array([0, 0.9, 0.1])
    for b in range(len(weights)):
        mine = bucket == b
        lean = weights[b] = lean if b != 1 else np.array([0.3, 0.6, 0.1])
        for _ in range(steps if mine.any() else 0):
            chance = shares[mine] * weights[b]
            chance *= (tokens[mine] / np.maximum(chance.sum(axis=1), 1e-300))[:, None]
            found = chance.sum(axis=0) + 10 * lean
            weights[b] = found / found.sum()
        lean = weights[b]
    return weights


def _tuned(texts: DataFrame, counts: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Weights learned on the tuning texts. They are summed up in cells of nearly equal estimates."""

    def sort(group: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        for _, before, shares in _Block(group).estimates(_unpack(known["others"], np.argsort(known["part"])), totals):
            with np.errstate(divide="ignore"):
                bins = np.maximum(np.rint(BINS * np.log2(shares[:, :2])), -1e4).astype(np.int64) + (1 << 14)
            found.append(np.unique(_bucket(before).astype(np.int64) << 32 | bins[:, 0] << 16 | bins[:, 1], return_counts=True))
        cells, place = np.unique(np.concatenate([cells for cells, _ in found]), return_inverse=True)
        tokens = np.bincount(place, np.concatenate([tokens for _, tokens in found])).astype(np.int64)
        columns = [cells >> 32, (cells >> 16 & 0xFFFF) - (1 << 14), (cells & 0xFFFF) - (1 << 14), tokens]
        return pa.table([*map(pa.array, columns)], names=["bucket", "follows", "occurs", "tokens"])

    is_tuning = F.col("block") % 3 == TUNING
    cells = (
        texts.where(is_tuning).groupBy("block").cogroup(counts.where(is_tuning).groupBy("block"))
        .applyInArrow(sort, "bucket long, follows long, occurs long, tokens long")
        .groupBy("bucket", "follows", "occurs").agg(F.sum("tokens")).collect()
    )
    table = np.array(cells, float).reshape(-1, 4)
    shares = np.column_stack([2.0 ** (table[:, 1:3] / BINS), np.full(len(table), 1 / (totals[1] + 1))])
    return fit_weights(table[:, 0], shares, table[:, 3])


def score_texts(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    A word is a run of characters other than ASCII white space, with A to Z in lower case, and every text
    ends with a token of its own; null counts as empty. Texts where ``held_out`` holds teach the model
    nothing; those where ``tuning`` holds first set the weights of the mix and then are counted too.
    ``n_known`` counts the tokens seen in training, of which there were ``train_tokens``. Both scores are
    base-10 logarithms of the text's chance: ``base_score`` by single tokens with 0.1 added to each count,
    ``score`` by the model. Repeated rows are scored alike, and without any training text all scores are 0.
    """
    texts, parts = _in_blocks(docs, held_out, tuning)
    counts = stored(_counted(texts, parts), "ngram-counts")
    sums = counts.agg(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(4)]).first()
    totals, others = np.array(sums[:2]), np.array(sums[2:])
    weights = _tuned(texts, counts, others)
    if not totals[0]:
        weights[:] = 0, 0, 1

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(group)
        seen, base, model = (np.empty(block.tokens, kind) for kind in (bool, float, float))
        first = 0
        for word, before, shares in block.estimates(_unpack(known["counts"], np.argsort(known["part"])), totals):
            here = slice(first, first := first + len(word))
            seen[here] = word > 0
            base[here] = np.log10((word + 0.1) / (totals[0] + 0.1 * (totals[1] + 1)))
            model[here] = np.log10((shares * weights[_bucket(before)]).sum(axis=1))
        starts = np.cumsum(block.sizes) - block.sizes
        known_tokens, base, model = (np.add.reduceat(x, starts, dtype=kind) for x, kind in ((seen, np.int64), (base, float), (model, float)))
        columns = [group["doc_id"], group["held_out"], block.sizes, known_tokens, np.full(len(group), totals[0]), base, model]
        return pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the table ``documents``; a tenth of it is held out and another tenth tunes the mix."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"), fold == 0, fold == 1)
