"""Full-text search: a stored index of weighted terms, and the best matches of many phrases at once.

A term weighs more in a document the rarer it is among all documents and the more often it occurs there,
compared with the document's length (Okapi BM25, Robertson et al., 1994). The index holds the finished
weights, so a search joins the terms of its phrases with it and adds up.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_k_per_group

SATURATION, LENGTH_SHARE = 1.2, 0.75


def terms_of(text: Column | str) -> Column:
    """Runs of ASCII letters in lower case, after apostrophes are dropped (``Don't`` gives ``dont``)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(text, f"{ascii_uppercase}'", ascii_lowercase), F.lit("[a-z]+"), F.lit(0))


def term_counts(texts: DataFrame, document: str, text: str) -> DataFrame:
    """How often (``f``) each ``term`` occurs in all texts of a document together."""
    return texts.select(document, F.explode(terms_of(text)).alias("term")).groupBy(document, "term").agg(F.count("*").alias("f"))


def term_weights(counts: DataFrame, document: str) -> DataFrame:
    """``term``, ``document`` and ``weight`` for every row of ``term_counts``, in the order of the terms."""
    lengths = counts.groupBy(document).agg(F.sum("f").alias("length"))
    documents, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    holding = counts.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / F.lit(mean)
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + length)
    weighted = counts.join(lengths, document).join(holding, "term").select("term", document, weight.alias("weight"))
    return weighted.repartitionByRange("term", document).sortWithinPartitions("term", document)


def best_matches(weights: DataFrame, phrases: DataFrame, phrase: str, document: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each distinct phrase best: ``phrase``, ``position``, document, ``score``.

    Ties go to the smaller document. Phrases of the same terms are searched once. Phrases without a
    term that any document holds have no rows.
    """
    asked = phrases.select(phrase).distinct().withColumn("terms", F.sort_array(F.array_distinct(terms_of(phrase))))
    wanted = asked.select("terms").distinct().select("terms", F.explode("terms").alias("term"))
    scores = wanted.join(weights, "term").groupBy("terms", document).agg(F.round(F.sum("weight"), 9).alias("score"))
    best = top_k_per_group(scores, "terms", [F.desc("score"), F.asc(document)], k, "position")
    return asked.join(best, "terms").select(phrase, "position", document, "score")
