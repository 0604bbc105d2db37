"""Text quality from weak labels: heuristic labellers, their estimated accuracies, a hashed scorer.

Several simple labellers each call a text good or bad, or abstain. How often each combination of votes
occurs is counted over all texts, and expectation maximisation estimates from these counts how reliable
every labeller is and how likely each combination marks a good text. These posterior labels train a
linear scorer on hashed features of the words: their shapes, and whether they repeat words just before
them. No hand-made labels are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import in_sample, unused_name
from tessera.llm.words import Words, mix, text_slices

FEATURES = 1024
SAMPLE_TEXTS = 8000
ADDED_WORDS = 5
BAD, ABSTAIN, GOOD = 0, 1, 2
#: What the broader labellers look at: repeats, signs and letters, the look of words, and most of it.
PROSE = ([0, 1, 3], [0, 2, 4, 6], [0, 2, 3, 4], [0, 1, 2, 3, 5])
_UPPER, _DIGIT, _SIGN, _LETTER = 1, 2, 3, 0
_CLASS = np.full(256, _SIGN, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = _LETTER
_CLASS[128:] = _LETTER
_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_CLASS[ord("0") : ord("9") + 1] = _DIGIT


class _Texts:
    """Counts per word and text that the labellers and the features share."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column)
        kind = _CLASS[words.data]
        self.letters, self.capitals, self.signs = (self._per_word(kind == k) for k in (_LETTER, _UPPER, _SIGN))
        self.sizes = words.ends - words.starts
        self.hashes = words.hashes(words.starts, words.ends)
        self.repeats = np.zeros(len(self.sizes), np.uint8)
        for back in (3, 2, 1):
            same = (self.hashes[back:] == self.hashes[:-back]) & (words.owner[back:] == words.owner[:-back])
            self.repeats[back:][same] = back

    def _per_word(self, chosen: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(chosen, dtype=np.int32)))
        return total[self.words.ends] - total[self.words.starts]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value over the words of each text as a share of its length.

        A few ordinary words are thought added, so that one odd word doesn't decide a short text.
        """
        return np.bincount(self.words.owner, values, len(self.words.counts)) / (self.words.counts + ADDED_WORDS)

    def votes(self) -> np.ndarray:
        """One column for each labeller: seven for one kind of junk each, then broader ones for prose."""
        plain = self.letters + self.capitals
        shares = [
            # value, fine up to, bad from
            (self.per_text(self.repeats == 1), 0.08, 0.2),
            (self.per_text(self.repeats > 1), 0.12, 0.3),
            (self.per_text(self.signs == self.sizes), 0.02, 0.1),
            (self.per_text((self.signs > 1) & (plain > 0)), 0.05, 0.15),
            (self.per_text((self.capitals > 1) & (self.capitals * 2 > self.sizes)), 0.05, 0.15),
            (self.per_text(plain == 0), 0.05, 0.2),
            (np.abs(np.log(self.per_text(self.sizes - 6) / 6 + 1)), 0.7, 1.2),
        ]
        junk = np.stack([np.where(value >= bad, BAD, ABSTAIN) for value, _, bad in shares])
        fine = np.stack([value <= good for value, good, _ in shares])
        prose = [np.where((junk[k] == BAD).any(axis=0), BAD, np.where(fine[k].all(axis=0), GOOD, ABSTAIN)) for k in PROSE]
        votes = np.stack([*junk, *prose], axis=1)
        votes[self.words.counts == 0] = BAD
        return votes

    def features(self) -> np.ndarray:
        """The hashed feature of each word: signs, capitals and digits in it, and how it repeats."""
        shape = np.stack([np.minimum(self.signs, 4), np.minimum(self.capitals, 3), np.minimum(self.sizes - self.letters - self.capitals - self.signs, 2), np.minimum(self.letters, 2), self.repeats])
        return (mix(np.tensordot(5 ** np.arange(5), shape, 1).astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)


def vote_counts(docs: DataFrame) -> DataFrame:
    """How many texts got each combination of ``votes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                votes, texts = np.unique(_Texts(part.column("text")).votes(), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(votes.tolist(), pa.list_(pa.int32())), pa.array(texts)], names=["votes", "texts"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "votes array<int>, texts long").groupBy("votes").agg(F.sum("texts").alias("texts"))


def label_model(votes: np.ndarray, texts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote combination marks a good text, and the accuracy of each labeller.

    A labeller is right with the same chance whenever it votes, and better than a coin; whether it
    votes says nothing. Votes are independent given the class.
    """
    side = votes.astype(float) - ABSTAIN
    accuracy, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(steps):
        score = np.log(share / (1 - share)) + side @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        right = np.where(votes == GOOD, good[:, None], 1 - good[:, None]) * np.abs(side)
        accuracy = np.clip((texts @ right + 8) / (texts @ np.abs(side) + 10), 0.55, 0.99)
        share = np.clip((texts @ good + 1) / (texts.sum() + 2), 0.05, 0.95)
    return good, accuracy


def train_scorer(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weights of the hashed features, and the bias last.

    The votes of all texts fit the label model; about ``sample`` texts, chosen by a hash of their
    content, fit the scorer to its posterior labels.
    """
    counted = vote_counts(docs).collect()  # at most 2 ** 11 combinations and one for texts without words
    if not counted:
        return np.zeros(FEATURES + 1)
    seen = np.array([row.votes for row in counted])
    texts = np.array([row.texts for row in counted])
    posterior = dict(zip(map(tuple, seen.tolist()), label_model(seen, texts)[0]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                known = _Texts(part.column("text"))
                cells, amounts = np.unique(known.words.owner * FEATURES + known.features(), return_counts=True)
                bounds = np.searchsorted(cells, np.arange(len(part) + 1) * FEATURES)
                lists = [(cells[a:b] % FEATURES, amounts[a:b] / (n + ADDED_WORDS)) for a, b, n in zip(bounds, bounds[1:], known.words.counts)]
                labels = [posterior[tuple(v)] for v in known.votes().tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([x[k].tolist() for x in lists]) if k < 2 else pa.array(labels) for k in range(3)], names=["at", "share", "label"])

    chosen = docs.select(F.col("text").cast("string")).where(in_sample("text", sample / texts.sum()))
    rows = chosen.mapInArrow(describe, "at array<long>, share array<double>, label double").orderBy(F.hash("at", "share")).limit(2 * sample).collect()
    table = np.zeros((len(rows), FEATURES + 1))
    table[:, -1] = 1
    for i, row in enumerate(rows):
        table[i, row.at] = row.share
    return fit_logistic(table, np.array([row.label for row in rows]))


def fit_logistic(table: np.ndarray, labels: np.ndarray, penalty: float = 0.02, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton steps; the last column is the bias."""
    weights = np.zeros(table.shape[1])
    keep = np.flatnonzero(table.any(axis=0)) if len(table) else np.zeros(0, int)
    table, ridge = table[:, keep], np.where(keep == len(weights) - 1, 1e-3, penalty)
    for _ in range(steps if len(keep) else 0):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights[keep], -30, 30)))
        slope = table.T @ (chance - labels) + ridge * weights[keep]
        bend = (table * (chance * (1 - chance) + 1e-6)[:, None]).T @ table + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights[keep] -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_quality(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """``docs`` with a last column ``quality``, from 0 to 1; from 0.5 a text counts as good.

    Null texts and texts without words score 0. The scorer is trained on ``docs`` itself.
    """
    weights = train_scorer(docs, sample)
    name = unused_name(docs, "quality")
    text, extra = docs.columns.index("text"), F.lit(0.0).alias(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, batch.schema.names[text]):
                known = _Texts(part.column(text))
                values = 1 / (1 + np.exp(-np.clip(known.per_text(weights[known.features()]) + weights[-1], -30, 30)))
                values[known.words.counts == 0] = 0
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(values)], names=part.schema.names)

    typed = docs.withColumn("text", F.col("text").cast("string")).select("*", extra)
    return typed.mapInArrow(score, typed.schema)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that count as good, unchanged."""
    scored = score_quality(docs)
    return scored.where(F.col(scored.columns[-1]) >= 0.5).drop(scored.columns[-1])


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id``, ``score`` and ``keep`` for every row of the table ``documents``."""
    scored = score_quality(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("keep"))
