"""Search over what guests wrote about the rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import filter_family, newest_cells
from tessera.operators.search import best_matches, term_counts, term_weights
from tessera.plans.common import current_cells_sql, materialize, new_output
from tessera.sources.tables import read_cells, read_lines

MATCHES = 10


def index_reviews(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The search index of the current guest reviews: the weight of every term for every listing that has it."""
    folder = new_output(spark, "index_reviews", out)
    reviews = filter_family(read_cells(spark, base, "listing_cells")).where(F.col("qualifier").rlike(r"\Acomment[0-9]+\z"))
    written = newest_cells(reviews).where(F.col("value") != "none")
    counts = materialize(term_counts(written, "row_key", "value"), f"{folder}/counts")
    return materialize(term_weights(counts, "row_key"), f"{folder}/index")


def search_reviews(spark: SparkSession, base: str, out: str | None = None, index: str | None = None) -> DataFrame:
    """The ten listings whose reviews match each line of ``member_lines`` best.

    ``index`` names a stored index (the folder ``index`` of an earlier run) to search without reading
    the reviews; without it a new one is written to the run folder.
    """
    weights = spark.read.parquet(index) if index else index_reviews(spark, base, out)
    phrases = read_lines(spark, base, "member_lines").withColumnRenamed("line", "phrase")
    return best_matches(weights, phrases, "phrase", "row_key", MATCHES)


SEARCH_REVIEWS_SQL = f"""
WITH r AS (SELECT row_key, value FROM {current_cells_sql('listing_cells', "family = 'property'")}
           WHERE regexp_full_match(qualifier, 'comment[0-9]+') AND value <> 'none'),
t AS (SELECT row_key, lower(unnest(regexp_extract_all(replace(value, chr(39), ''), '[A-Za-z]+'))) AS term FROM r),
f AS (SELECT row_key, term, count(*) AS f FROM t GROUP BY row_key, term),
l AS (SELECT row_key, sum(f) AS len FROM f GROUP BY row_key),
n AS (SELECT term, count(*) AS n FROM f GROUP BY term),
s AS (SELECT count(*) AS total, avg(len) AS mean FROM l),
o AS (SELECT DISTINCT line AS phrase, lower(unnest(regexp_extract_all(replace(line, chr(39), ''), '[A-Za-z]+'))) AS term FROM member_lines),
m AS (SELECT phrase, row_key, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 9) AS score
      FROM o JOIN f USING (term) JOIN l USING (row_key) JOIN n USING (term), s GROUP BY phrase, row_key)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, row_key)::INT AS position, row_key, score
FROM m QUALIFY position <= {MATCHES}
"""
