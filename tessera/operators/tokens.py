"""Corpus tokens: whitespace tokenisation, the Bloom filter's cleaning rule, and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import TOKEN_SEPARATORS, clean_token, runs_of


def raw_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token occurrence: runs of characters other than space, tab, LF, CR and FF."""
    return lines.select(F.explode(runs_of(line, TOKEN_SEPARATORS)).alias("token"))


def clean_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """Token occurrences after cleaning (apostrophes dropped, non-letters blanked); empty ones dropped.

    Cleaning happens inside the exploded array, so the cleaned token is the generator's output
    column: filters on it (such as a Bloom probe with several hash positions) read the column
    instead of re-running the regular expression once per reference.
    """
    cleaned = F.transform(runs_of(line, TOKEN_SEPARATORS), clean_token)
    return lines.select(F.explode(cleaned).alias("token")).where(F.col("token") != "")


def token_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def members(member_lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct member words (every non-null line, verbatim) with the number of lines holding each."""
    return member_lines.where(F.col(line).isNotNull()).groupBy(F.col(line).alias("member")).agg(
        F.count(F.lit(1)).alias("n_member_lines")
    )
