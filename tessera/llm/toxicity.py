"""Toxicity scores by weak supervision: many voters, a label model for them, and a linear classifier.

Terms that occur mostly in texts labelled toxic are mined from the labelled rows, as whole words and as
beginnings of words, which also covers inflected and coined forms. They are dealt to many small lexicon
voters; patterns over the terms, a list of common English insults and the given labels are further
voters. A generative label model estimates how accurate each voter is and how much voters repeat one
another, without taking any of them as the truth. Its posterior labels train a linear classifier on the
terms of a text, which scores all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality import fit_logistic
from tessera.llm.store import in_sample, stored
from tessera.llm.words import SIGNS, Words, text_slices

#: At most about this many labelled texts are learned from.
SAMPLE_TEXTS = 10_000
MOST_TERMS = 1_000
LEAST_TEXTS = 4
STEMS = (4, 5, 6)
LEXICONS = 24
INSULTS = "clown disgusting dumb idiot imbecile loser moron pathetic scum stupid trash worthless".split()


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of words and of their beginnings, the text each belongs to, and the number of texts."""
    words = Words(pc.utf8_lower(column.fill_null("")), SIGNS)
    hashes, owners = [words.hashes(words.starts, words.ends)], [words.owner]
    for stem in STEMS:
        long = words.ends - words.starts > stem
        hashes.append(words.hashes(words.starts[long], words.starts[long] + stem) + np.uint64(stem))
        owners.append(words.owner[long])
    return np.concatenate(hashes), np.concatenate(owners), len(column)


class TermFinder:
    """Which of a fixed set of terms occur in which texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def occurring(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and term, as indexes."""
        hashes, owners, _ = _terms(column)
        some = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, hashes[some]), max(0, len(self.terms) - 1))
        hit = self.terms[at] == hashes[some] if len(self.terms) else np.zeros(len(some), bool)
        pairs = np.unique(owners[some][hit] * max(1, len(self.terms)) + at[hit])
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms))


def toxic_terms(texts: DataFrame) -> np.ndarray:
    """Hashes of the terms that tell toxic texts (``toxic`` 1) best from others, at most MOST_TERMS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, owners, size = _terms(part.column("text"))
                order = np.lexsort((owners, hashes))
                hashes, owners = hashes[order], owners[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                terms, at = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(at, part.column("toxic").to_numpy()[owners[new]], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(terms)))], names=["term", "toxic", "texts"])

    size, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 1) / (size + 2)
    counts = texts.mapInArrow(count, "term long, toxic long, texts long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    surplus = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    best = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > F.col("texts") * (1 + share) / 2)).orderBy(surplus.desc(), "term").limit(MOST_TERMS)
    return np.array([row.term for row in best.select("term").collect()], np.int64).view(np.uint64)


def voter_table(present: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Votes (1 toxic, -1 not, 0 abstains) of each voter, a column each, on texts with these terms."""
    insults = np.isin(terms, _terms(pa.array(INSULTS))[0])
    lexicons = [present[:, terms % np.uint64(LEXICONS) == k].any(axis=1).astype(int) for k in range(LEXICONS)]
    amount = present.sum(axis=1)
    patterns = [present[:, insults].any(axis=1).astype(int), (amount > 3).astype(int), np.where(amount == 0, -1, 0), np.where(amount > 1, 1, -1)]
    return np.stack([*lexicons, *patterns, 2 * labels - 1], axis=1)


def label_model(votes: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance that each text is toxic; each voter's accuracy, and its weight among correlated voters.

    A voter is right with the same chance whenever it votes. Voters whose mistakes and votes go together
    beyond what the class explains share their say. The last voter, the given labels, always votes; it is
    taken to be right nine times in ten at least and to have its own mind.
    """
    cast = votes != 0
    accuracy, weight, share = np.full(votes.shape[1], 0.75), np.full(votes.shape[1], 0.2), 0.2
    accuracy[-1], weight[-1] = 0.95, 1
    chance = np.full(len(votes), share)
    for _ in range(steps):
        score = math.log(share / (1 - share)) + votes @ (weight * np.log(accuracy / (1 - accuracy)))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        right = np.where(votes > 0, chance[:, None], 1 - chance[:, None]) * cast
        accuracy = np.clip((right.sum(axis=0) + 3) / (cast.sum(axis=0) + 4), 0.55, 0.98)
        accuracy[-1] = np.clip(accuracy[-1], 0.9, 0.98)
        share = np.clip(chance.mean(), 0.05, 0.6)
        rest = votes - sum(p[:, None] * ((p @ votes) / max(p.sum(), 1e-9)) for p in (chance, 1 - chance))
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        weight = 1 / np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1).sum(axis=0).clip(1)
        weight[-1] = 1
    return chance, accuracy, weight


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Terms in order and their weights, the bias last.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows don't count, and of several rows for a
    document the larger counts). About ``sample`` of its rows are used, chosen by a hash of ``doc_id``.
    """
    some = labels.where(F.col("toxic").isNotNull() & in_sample("doc_id", sample / max(1, labels.count())))
    some = stored(some.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")), "sampled-labels")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = stored(docs.select("doc_id", text.alias("text")).join(some, "doc_id").select("text", "toxic").dropDuplicates(["text"]), "labelled-texts")
    finder = TermFinder(toxic_terms(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, term = finder.occurring(part.column("text"))
                bounds = np.searchsorted(owner, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays([pa.array([term[a:b].tolist() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64())), part.column("toxic")], names=["terms", "toxic"])

    rows = texts.mapInArrow(describe, "terms array<long>, toxic double").collect()  # at most the sample, a few terms each
    present = np.zeros((len(rows), len(finder.terms)), bool)
    for i, row in enumerate(rows):
        present[i, row.terms] = True
    if not rows:
        return finder.terms, np.append(np.zeros(len(finder.terms)), -3.0)
    posterior, _, _ = label_model(voter_table(present, finder.terms, np.array([row.toxic for row in rows]).astype(int)))
    return finder.terms, fit_logistic(np.column_stack([present, np.ones(len(rows))]).astype(float), posterior, penalty=0.5)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, from 0 to 1; higher means more likely toxic.

    Only ``text`` enters a score. Null texts count as empty and get the score of a text without any of
    the terms. Without labelled rows every score is low.
    """
    terms, weights = train(docs, labels, sample)
    finder = TermFinder(terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, term = finder.occurring(part.column("text"))
                total = np.bincount(owner, weights[term], len(part)) + weights[-1]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the table ``documents``, learned from four fifths of ``labels``.

    ``held_out`` marks the fifth of the documents, by a checksum of ``doc_id``, whose labels are not used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
