"""Token jobs over ``corpus_lines`` and the member words of ``member_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tokens import clean_tokens, members, raw_tokens, token_counts
from tessera.sources.tables import read_lines


def raw_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every whitespace-separated corpus token, verbatim and case-sensitive."""
    return token_counts(raw_tokens(read_lines(spark, base, "corpus_lines")))


_TOKENS_SQL = r"""
WITH r AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM corpus_lines),
c AS (SELECT regexp_replace(replace(token, '''', ''), '[^a-zA-Z]', ' ', 'g') AS token FROM r),
k AS (SELECT token FROM c WHERE token <> ''),
m AS (SELECT line AS member, count(*) AS n_member_lines FROM member_lines WHERE line IS NOT NULL GROUP BY line)
"""

RAW_TOKEN_COUNTS_SQL = _TOKENS_SQL + "SELECT token, count(*) AS n FROM r GROUP BY token"


def clean_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every corpus token after the cleaning rule that blanks non-letters."""
    return token_counts(clean_tokens(read_lines(spark, base, "corpus_lines")))


CLEAN_TOKEN_COUNTS_SQL = _TOKENS_SQL + "SELECT token, count(*) AS n FROM k GROUP BY token"


def exact_member_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned token occurrences exactly equal to a member word: the filter's result without errors.

    Tokens are counted first and then matched, so the join sees one row per distinct token.
    """
    counts = token_counts(clean_tokens(read_lines(spark, base, "corpus_lines")))
    words = members(read_lines(spark, base, "member_lines")).select(F.col("member").alias("token"))
    return counts.join(words, "token", "left_semi")


EXACT_MEMBER_TOKENS_SQL = _TOKENS_SQL + "SELECT token, count(*) AS n FROM k WHERE token IN (SELECT member FROM m) GROUP BY token"


def member_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per member word: member lines holding it and its occurrences in the cleaned corpus."""
    counts = token_counts(clean_tokens(read_lines(spark, base, "corpus_lines")))
    words = members(read_lines(spark, base, "member_lines"))
    joined = words.join(counts, words["member"] == counts["token"], "left")
    return joined.select("member", "n_member_lines", F.coalesce(F.col("n"), F.lit(0)).alias("n_occurrences"))


MEMBER_TOKEN_COUNTS_SQL = _TOKENS_SQL + """
SELECT member, n_member_lines, coalesce(n, 0) AS n_occurrences
FROM m LEFT JOIN (SELECT token, count(*) AS n FROM k GROUP BY token) t ON t.token = m.member
"""
