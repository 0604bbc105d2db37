"""Lossless exports, the compacted cell snapshot and the support vector machine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera.__main__ import main
from tessera.plans import dumps, points, sites
from tests.helpers import assert_same_rows, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [
    (sites.export_profiles_csv, sites.MERGE_LISTING_PROFILES_SQL),
    (sites.export_table_by_arguments, sites.EXPORT_TABLE_BY_ARGUMENTS_SQL),
    (dumps.compact_cell_snapshot, dumps.COMPACT_CELL_SNAPSHOT_SQL),
])
def test_jobs_match_their_statement(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def test_profile_csv_keeps_difficult_text(spark, scratch):
    schema = "row_key string, family string, qualifier string, value string, ts bigint"
    texts = ['a "b", c', "line\nbreak", "back\\slash\\", "\ttab ", " é😀 ", "x\r\ny", '\\"', ","]
    rows = [(f"l${i}", "property", name, text, 1) for i, text in enumerate(texts) for name in ("name", "comment0")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/listing_cells.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/host_cells.parquet")
    got = {r["entity_id"]: (r["name"], list(r["guest_comments"])) for r in sites.export_profiles_csv(spark, scratch).collect()}
    assert got == {str(i): (text, [text]) for i, text in enumerate(texts)}


def test_export_from_the_command_line(spark, root, scratch):
    assert main(["export", os.path.join(root, "sf0.001"), "school_cells", "Phone%Type", ";", "chosen", "--out", scratch]) == 0
    assert [name.startswith("filechosen-") for name in os.listdir(scratch)] == [True]


def test_support_vector_machine(spark, root):
    watched = Observation()  # a session that has observed metrics can't be sent to tasks
    spark.range(1).observe(watched, F.count("*")).collect()
    result = points.svm_train(spark, os.path.join(root, "sf0.01")).toPandas()
    held = result[result.held_out & result.label.notna()]
    assert (held.prediction == held.label).mean() > 0.85
    assert ((result.margin > 0) == (result.prediction == 1)).all() and result.point_id.is_unique
