"""What large inputs take instead of the plain way gives the same results: filters, hubs, folded batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators import bloom
from tessera.operators.pagerank import RankRun, deal_hubs, hub_parts, link_graph
from tessera.plans import sites
from tessera.streaming import upserts
from tests.helpers import spark_rows


def test_a_filter_of_many_blocks(spark):
    members = spark.range(20_000).select(F.col("id").cast("string").alias("member"))
    params, words = bloom.build_bloom(members, "member")
    assert params.n_blocks > 40 and params.n_blocks * params.width < params.m + 64 * params.n_blocks
    probes = spark.range(60_000).select(F.col("id").cast("string").alias("token"))
    kept = spark_rows(bloom.bloom_filter_rows(probes, "token", params, words))
    assert sum(int(token) < 20_000 for (token,) in kept) == 20_000
    assert len(kept) - 20_000 < 0.02 * 40_000
    looked_up = bloom.bloom_filter_rows(probes, "token", params, words, max_words=0)
    assert spark_rows(looked_up) == kept


def test_hubs_are_spread_and_ranks_stay(spark, scratch):
    lines = ["hub " + " ".join(f"p{i}" for i in range(60)), "p1 hub p2 p3", "p2 hub", "p3 p1 p1 hub", "far p1"]
    graph = link_graph(spark.createDataFrame([(line,) for line in lines], "line string"))
    plain, dealt = (RankRun(spark, f"{scratch}/{n}", graph, hub_links=n) for n in (1000, 7))
    assert spark_rows(dealt.ranks(3)) == spark_rows(plain.ranks(3))
    edges = dealt.edge_table()
    parts = deal_hubs(edges, hub_parts(edges, 7)).where("src = 'hub'").groupBy("part").count().collect()
    assert len(parts) == 9 and max(row["count"] for row in parts) < 20


def test_any_qualifier_can_be_exported(spark, scratch):
    cells = [("p$1", "property", q, v, 1) for q, v in [("entity_id", "x"), ("price", "1"), ("Price", "2"), ("a.b`c", "3")]]
    base = f"{scratch}/tables"
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, ts long").write.parquet(f"{base}/house_cells.parquet")
    arguments = ("house_cells", "entity_id%price%Price%a.b`c%row_key%price", "|", "odd")
    [row] = sites.export_table_by_arguments(spark, base, f"{scratch}/out", arguments).collect()
    assert row.line == "1\t|x|1|2|3||1"


def test_reading_many_batches_opens_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(upserts, "FOLD", 3)
    table, schema, expected = f"{scratch}/t", "k string, v string", {}
    for batch in range(20):
        rows = {f"k{batch % 4}": str(batch), f"only{batch}": "x"}
        expected |= rows
        upserts.upsert_batch(spark.createDataFrame(list(rows.items()), schema), batch, table, schema, ["k"])
        if batch == 10:  # a fold that was stopped before it was complete is passed over
            os.makedirs(f"{table}/v=000000000000-000000000010.stopped")
    opened = upserts.folders_to_read(spark, table)
    assert len(opened) == 4  # batches 0-8, 9-17, 18 and 19
    assert dict(spark_rows(upserts.read_latest(spark, table, schema, ["k"]))) == expected
    upserts.upsert_batch(spark.createDataFrame([("k1", "17"), ("only17", "x")], schema), 17, table, schema, ["k"])
    assert dict(spark_rows(upserts.read_latest(spark, table, schema, ["k"]))) == expected
