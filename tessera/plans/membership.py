"""Bloom-filter jobs: sizing and storing the member filter, filtering corpus tokens, and a
Bloom-reduced join of the listing cells to the entities the host table knows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera

from tessera.operators import bloom, profiles
from tessera.operators.tokens import clean_tokens
from tessera.plans.common import materialize, output_folder, site_cells_sql
from tessera.session import state_folder
from tessera.sources import fs
from tessera.sources.sinks import write_lines
from tessera.sources.tables import read_cells, read_lines, table_path

FPP = bloom.DEFAULT_FPP


def _members(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "member_lines").select(F.col("line").alias("member"))


def bloom_filter_size(spark: SparkSession, base: str) -> DataFrame:
    """``n_members``, ``m`` and ``k`` of the member filter at a 1% false-positive target."""
    return bloom.bloom_size(_members(spark, base), "member", FPP)


BLOOM_FILTER_SIZE_SQL = f"""
SELECT n AS n_members, m, CASE WHEN n > 0 THEN greatest(1, floor(m::DOUBLE / n::DOUBLE * {bloom.LN2!r} + 0.5))::INTEGER ELSE 1 END AS k
FROM (SELECT n, greatest(1, floor(-(n::DOUBLE) * {math.log(FPP)!r} / {bloom.LN2 * bloom.LN2!r}))::BIGINT AS m
      FROM (SELECT count(DISTINCT line) AS n FROM member_lines))
"""


def member_filter_folder(spark: SparkSession, base: str) -> str:
    """Where the member filter of ``base`` is stored; the same member input maps to the same folder."""
    src = table_path(base, "member_lines")
    return state_folder(
        spark, "member_bloom", tessera.__version__, fs.qualified(spark, src), fs.file_stamp(spark, src), FPP, bloom.HASH_NAME
    )


def ensure_member_filter(spark: SparkSession, base: str) -> str:
    """Build and store the member filter unless an identical one is already stored; return its folder."""
    path = member_filter_folder(spark, base)
    if not fs.is_complete(spark, f"{path}/params"):
        params, words = bloom.build_bloom(_members(spark, base), "member", FPP)
        bloom.persist_bloom(spark, params, words, path)
    return path


def persist_bloom_filter(spark: SparkSession, base: str) -> DataFrame:
    """Build the member filter once and store it with its parameters; returns the stored parameters,
    the folder and the number of set bits."""
    path = ensure_member_filter(spark, base)
    params = spark.read.parquet(f"{path}/params")
    words = spark.read.parquet(f"{path}/words")
    set_bits = words.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("n_bits_set"))
    n_bits = set_bits.first()["n_bits_set"]
    return params.withColumn("n_bits_set", F.lit(n_bits).cast("bigint")).withColumn("path", F.lit(path))


def bloom_filter_tokens(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every cleaned corpus token occurrence that the stored member filter says may be a member.

    The filter is built once (see :func:`ensure_member_filter`) and loaded here; kept tokens are
    written one per line to ``<out>/tokens``.
    """
    folder = output_folder(spark, "bloom_filter_tokens", out)
    params, words = bloom.load_bloom(spark, ensure_member_filter(spark, base))
    tokens = clean_tokens(read_lines(spark, base, "corpus_lines"))
    kept = bloom.bloom_filter_rows(tokens, "token", params, words)
    result = materialize(kept, f"{folder}/table")
    write_lines(result, "token", f"{folder}/tokens")
    return result


def bloom_join_site_entities(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current listing property cells whose entity also has current host property cells.

    A filter over the host entity ids is built and stored in ``<out>/filter``, then applied to the
    listing cells before the exact semi join, so most listing cells of unknown entities never
    reach the join's shuffle. The result is exact.
    """
    folder = output_folder(spark, "bloom_join_site_entities", out)
    listing = profiles.site_cells([read_cells(spark, base, "listing_cells")])
    host_ids = profiles.site_cells([read_cells(spark, base, "host_cells")]).select("entity_id").distinct()
    host = materialize(host_ids, f"{folder}/host_ids")
    params, words = bloom.build_bloom(host, "entity_id", FPP)
    bloom.persist_bloom(spark, params, words, f"{folder}/filter")
    params, words = bloom.load_bloom(spark, f"{folder}/filter")
    joined = bloom.bloom_join(listing, host, "entity_id", params, words, how="left_semi")
    return joined.select("row_key", "family", "qualifier", "value", "ts", "entity_id")


BLOOM_JOIN_SITE_ENTITIES_SQL = f"""
WITH c AS {site_cells_sql()}
SELECT row_key, family, qualifier, value, ts, entity_id FROM c
WHERE source_idx = 0 AND entity_id IN (SELECT entity_id FROM c WHERE source_idx = 1)
"""
