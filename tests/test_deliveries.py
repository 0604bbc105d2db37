"""Snapshots brought up to date by deliveries equal snapshots built from everything."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import newest_cells
from tessera.operators.snapshots import merge_delivery
from tessera.plans import deliveries, dumps
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CELLS = "row_key string, family string, qualifier string, value string, ts long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawl_report_and_refreshed_snapshot(spark, root, scratch, folder):
    base = os.path.join(root, folder)
    assert_same_rows(spark_rows(deliveries.apply_new_crawl(spark, base, scratch)), duck_rows(base, deliveries.APPLY_NEW_CRAWL_SQL))
    [run] = os.listdir(scratch)
    after = spark.read.parquet(f"{scratch}/{run}/after").select("source", *deliveries.CELL_COLUMNS)
    assert_same_rows(spark_rows(after), duck_rows(base, dumps.COMPACT_CELL_SNAPSHOT_SQL))


def test_deliveries_may_repeat_and_come_late(spark):
    def cells(*rows):
        return spark.createDataFrame([("k", "f", q, v, t) for q, v, t in rows], CELLS)

    snapshot = cells(("a", "1", 10), ("b", None, 10), ("c", "x", None))
    delivery = cells(("a", "0", 5), ("b", "", 11), ("b", None, 3), ("c", "x", 4), ("d", None, 1))
    once = merge_delivery(snapshot, delivery)
    changes = {row.qualifier: (row.change, row.old_value, row.value, row.ts) for row in once.collect()}
    assert changes == {"a": ("same", "1", "1", 10), "b": ("changed", None, "", 11), "c": ("same", "x", "x", 4), "d": ("added", None, None, 1)}
    again = merge_delivery(once, delivery)
    assert {row.change for row in again.collect()} == {"same"}
    assert spark_rows(again.select(*once.columns[:3], "value", "ts")) == spark_rows(once.select(*once.columns[:3], "value", "ts"))


def test_only_new_files_are_read(spark, root, scratch):
    base, out = f"{scratch}/tables", f"{scratch}/out"
    for table in deliveries.CELL_DUMPS:
        os.makedirs(f"{base}/{table}.parquet")
        shutil.copyfile(os.path.join(root, "odd", f"{table}.parquet"), f"{base}/{table}.parquet/first.parquet")
    deliveries.incremental_cell_snapshot(spark, base, out)
    shutil.copyfile(os.path.join(root, "sf0.001", "house_cells.parquet"), f"{base}/house_cells.parquet/second.parquet")
    updated = deliveries.incremental_cell_snapshot(spark, base, out)
    everything = deliveries._dumps(spark, base)
    assert_same_rows(spark_rows(updated), spark_rows(newest_cells(everything, ["source"])))
    assert deliveries.incremental_cell_snapshot(spark, base, out).inputFiles() == updated.inputFiles()
    assert len(os.listdir(out)) == 2
    shutil.copyfile(f"{base}/host_cells.parquet/first.parquet", f"{base}/house_cells.parquet/first.parquet")  # changed: all is built anew
    rebuilt = deliveries.incremental_cell_snapshot(spark, base, out)
    assert_same_rows(spark_rows(rebuilt), spark_rows(newest_cells(deliveries._dumps(spark, base), ["source"])))


def test_a_family_is_read_from_its_folder_alone(spark, root, scratch):
    base = os.path.join(root, "odd")
    every = dumps.compact_cell_snapshot(spark, base, scratch)
    meta = dumps.compact_cell_snapshot(spark, base, scratch, family="meta")
    assert_same_rows(spark_rows(meta), spark_rows(every.where(F.col("family") == "meta")))
    plan = meta._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(family_folder" in plan
