"""Streaming jobs: final tables equal the batch results, also across a restart with new files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tessera.plans import corpus, houses, membership, sites
from tessera.streaming import jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files, rows in their original order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_newest_cells_stream_matches_batch(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    got = jobs.stream_newest_listing_cells(spark, base, out=f"{scratch}/out")
    assert_same_rows(spark_rows(got), duck_rows(base, sites.NEWEST_LISTING_CELLS_SQL))


def test_newest_cells_stream_restarts_without_loss(spark, root, scratch):
    base = os.path.join(root, "odd")
    staged = _split(os.path.join(base, "listing_cells.parquet"), f"{scratch}/staged", 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    for name in staged[:2]:
        os.link(name, os.path.join(src, os.path.basename(name)))
    jobs.stream_newest_cells(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    for name in staged[2:]:
        os.link(name, os.path.join(src, os.path.basename(name)))
    got = jobs.stream_newest_cells(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duck_rows(base, sites.NEWEST_LISTING_CELLS_SQL))
    again = jobs.stream_newest_cells(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    assert spark_rows(again) == spark_rows(got)


def test_house_url_stream_matches_batch(spark, root, scratch):
    base = os.path.join(root, "odd")
    staged = _split(os.path.join(base, "house_cells.parquet"), f"{scratch}/src", 3)
    assert len(staged) == 3
    got = jobs.stream_house_urls(spark, f"{scratch}/src", f"{scratch}/out", max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duck_rows(base, houses.EXPORT_HOUSE_URLS_SQL))


def test_token_stream_matches_batch_filter(spark, root, scratch):
    base = os.path.join(root, "odd")
    _split(os.path.join(base, "corpus_lines.parquet"), f"{scratch}/src", 3)
    filter_path = membership.ensure_member_filter(spark, base)
    got = jobs.stream_filtered_tokens(spark, f"{scratch}/src", filter_path, f"{scratch}/out", max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(membership.bloom_filter_tokens(spark, base))
    exact = {r["token"] for r in corpus.exact_member_tokens(spark, base).collect()}
    assert exact <= {r["token"] for r in got.collect()}


def test_replayed_batch_rewrites_the_same_version(spark, scratch):
    from tessera.streaming.upserts import read_latest, upsert_batch

    schema = "k string, v string"
    first = spark.createDataFrame([("a", "1"), ("b", "1")], schema)
    second = spark.createDataFrame([("b", "2"), ("c", "2")], schema)
    upsert_batch(first, 0, f"{scratch}/t", schema)
    upsert_batch(second, 1, f"{scratch}/t", schema)
    once = spark_rows(read_latest(spark, f"{scratch}/t", schema, ["k"]))
    upsert_batch(second, 1, f"{scratch}/t", schema)
    assert spark_rows(read_latest(spark, f"{scratch}/t", schema, ["k"])) == once == [("a", "1"), ("b", "2"), ("c", "2")]
