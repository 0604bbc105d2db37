"""Key/value, corpus and Bloom-filter jobs: SQL cross-checks, recorded examples and properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import bloom
from tessera.operators.tokens import clean_tokens
from tessera.plans import corpus, keyvalues, membership
from tessera.sources.sinks import write_grouped_report
from tests.helpers import assert_same_rows, duck_rows, spark_rows

FOLDERS = ("sf0.001", "odd", "sf0.01")

CASES = [
    (keyvalues.parse_key_values, keyvalues.PARSE_KEY_VALUES_SQL),
    (keyvalues.invalid_kv_lines, keyvalues.INVALID_KV_LINES_SQL),
    (keyvalues.sorted_key_groups, keyvalues.SORTED_KEY_GROUPS_SQL),
    (corpus.raw_token_counts, corpus.RAW_TOKEN_COUNTS_SQL),
    (corpus.clean_token_counts, corpus.CLEAN_TOKEN_COUNTS_SQL),
    (corpus.exact_member_tokens, corpus.EXACT_MEMBER_TOKENS_SQL),
    (corpus.member_token_counts, corpus.MEMBER_TOKEN_COUNTS_SQL),
    (membership.bloom_filter_size, membership.BLOOM_FILTER_SIZE_SQL),
    (membership.bloom_join_site_entities, membership.BLOOM_JOIN_SITE_ENTITIES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_cleaning_rule(spark):
    got = spark_rows(clean_tokens(_lines(spark, ["don't red1 2blue 42 ' café"])))
    assert sorted(got) == sorted([("dont",), ("red ",), (" blue",), ("  ",), ("caf ",)])


def test_token_filter_small_example(spark):
    members = _lines(spark, ["river", "stone", "moss", "river"]).select(F.col("line").alias("member"))
    params, words = bloom.build_bloom(members, "member", 0.01, capacity=10)
    assert (params.m, params.k) == (95, 7)
    probes = clean_tokens(_lines(spark, ["river bank", "moss on stone", "riverbed mossy", "ri7ver moss"]))
    kept = bloom.bloom_filter_rows(probes, "token", params, words)
    assert sorted(r[0] for r in kept.collect()) == ["moss", "moss", "river", "stone"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bloom_tokens_keep_members_and_few_others(spark, root, folder):
    base = os.path.join(root, folder)
    kept = membership.bloom_filter_tokens(spark, base)
    exact = corpus.exact_member_tokens(spark, base)
    counts = {r["token"]: r["n"] for r in kept.groupBy("token").count().withColumnRenamed("count", "n").collect()}
    for r in exact.collect():
        assert counts.get(r["token"]) == r["n"], r["token"]
    all_tokens = {r[0] for r in corpus.clean_token_counts(spark, base).select("token").collect()}
    members = {r[0] for r in exact.select("token").collect()}
    non_members = all_tokens - members
    false_pos = set(counts) - members
    assert len(false_pos) <= 0.02 * max(1, len(non_members))
    clean = {r["token"]: r["n"] for r in corpus.clean_token_counts(spark, base).collect()}
    assert all(clean[t] == n for t, n in counts.items())


def test_filter_keeps_the_same_rows_at_every_size(spark):
    members = spark.range(300).select(F.col("id").cast("string").alias("member"))
    params, words = bloom.build_bloom(members, "member", 0.2)
    probes = spark.range(3000).select(F.col("id").cast("string").alias("token")).union(spark.sql("SELECT NULL"))
    shipped = spark_rows(bloom.bloom_filter_rows(probes, "token", params, words))
    assert len(shipped) > 400  # false positives too
    assert spark_rows(bloom.bloom_filter_rows(probes, "token", params, words, max_literal_words=0)) == shipped
    assert spark_rows(bloom.bloom_filter_rows(probes, "token", params, words, max_words=0)) == shipped


@pytest.mark.parametrize("max_words", [0, 1 << 20])
def test_inner_bloom_join(spark, max_words):
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, s string")
    large = spark.createDataFrame([(1, 10), (3, 30), (2, 20), (2, 21), (None, 0)], "k int, v int")
    params, words = bloom.build_bloom(small, "k")
    joined = bloom.bloom_join(large, small, "k", params, words, how="inner", max_words=max_words)
    assert spark_rows(joined) == [(1, 10, "a"), (1, 10, "b"), (2, 20, "c"), (2, 21, "c")]


def test_stored_filter_round_trip(spark, scratch):
    members = _lines(spark, ["x", "y", "z"]).select(F.col("line").alias("member"))
    params, words = bloom.build_bloom(members, "member")
    bloom.persist_bloom(spark, params, words, f"{scratch}/f")
    loaded, loaded_words = bloom.load_bloom(spark, f"{scratch}/f")
    assert loaded == params
    assert spark_rows(loaded_words) == spark_rows(words)


def test_sorted_groups_report_order(spark, scratch):
    rows = spark.createDataFrame([("b", 3), ("a", 10), ("a", 9), ("b", -1), ("a", 9)], "key string, value int")
    line = F.concat(F.col("key"), F.lit("\t"), F.col("value").cast("string"))
    write_grouped_report(rows, "key", [F.col("value")], line, "-" * 22, f"{scratch}/r")
    got = [r[0] for r in spark.read.text(f"{scratch}/r").collect()]
    rule = "-" * 22
    assert got == [rule, "a\t9", "a\t9", "a\t10", rule, "b\t-1", "b\t3"]


@pytest.mark.parametrize("literal_words", [0, 1 << 12])
def test_probe_tiers_agree(spark, root, literal_words):
    base = os.path.join(root, "odd")
    members = spark.read.parquet(os.path.join(base, "member_lines.parquet")).select(F.col("line").alias("member"))
    params, words = bloom.build_bloom(members, "member")
    tokens = clean_tokens(spark.read.parquet(os.path.join(base, "corpus_lines.parquet")))
    tiered = bloom.bloom_filter_rows(tokens, "token", params, words, max_literal_words=literal_words)
    exact = tokens.join(members.withColumnRenamed("member", "token").distinct(), "token", "left_semi")
    got = {r[0] for r in tiered.collect()}
    assert {r[0] for r in exact.collect()} <= got
    assert spark_rows(tiered) == spark_rows(bloom.bloom_filter_rows(tokens, "token", params, words))
