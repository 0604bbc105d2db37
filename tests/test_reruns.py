"""What is stored by earlier runs: replaced, kept apart or continued, never lost or mistaken."""

from __future__ import annotations

import os
import shutil
from datetime import date

import pytest
from tessera.plans import houses, sites
from tessera.sources import fs
from tessera.streaming import jobs, upserts
from tests.helpers import spark_rows


def _write(spark, n):
    return lambda path: spark.range(n).write.parquet(path)


def test_publish_replaces_an_unfinished_folder(spark, scratch):
    path = f"{scratch}/t"
    _write(spark, 3)(path)
    os.remove(f"{path}/_SUCCESS")
    fs.publish(spark, _write(spark, 100), path)
    assert spark.read.parquet(path).count() == 100
    fs.publish(spark, _write(spark, 5), path)
    assert spark.read.parquet(path).count() == 100  # a finished one stays


def test_publish_keeps_new_data_if_the_rename_fails(spark, scratch, monkeypatch):
    class NoRename:
        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            return (lambda *paths: False) if name == "rename" else getattr(self.files, name)

    plain = fs._path
    monkeypatch.setattr(fs, "_path", lambda spark, path: (NoRename(plain(spark, path)[0]), plain(spark, path)[1]))
    with pytest.raises(OSError, match="finished data is in") as error:
        fs.publish(spark, _write(spark, 7), f"{scratch}/t")
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[1]).count() == 7


def test_snapshots_follow_input_and_parameters(spark, root, scratch):
    small, odd = (os.path.join(root, d) for d in ("sf0.001", "odd"))
    first = spark_rows(houses.enrich_house_urls(spark, small, out=scratch, run_ts=5))
    assert spark_rows(houses.enrich_house_urls(spark, small, out=scratch, run_ts=5)) == first
    other_url = houses.enrich_house_urls(spark, small, out=scratch, run_ts=5, base_url="https://maps.example/?q")
    assert other_url.where("value LIKE 'https://maps.example/%'").count() > 0
    assert spark_rows(houses.enrich_house_urls(spark, odd, out=scratch, run_ts=5)) != first


def test_exports_of_two_days_stand_side_by_side(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    for day in (1, 2):
        sites.export_listing_table(spark, base, out=scratch, run_date=date(2024, 3, day))
    assert sorted(os.listdir(scratch)) == ["filelisting-2024-3-1", "filelisting-2024-3-2"]
    with pytest.raises(Exception):
        sites.export_listing_table(spark, base, out=scratch, run_date=date(2024, 3, 2))


def test_a_new_file_continues_the_stream(spark, scratch):
    os.makedirs(f"{scratch}/house_cells.parquet")

    def add(name, row):
        spark.createDataFrame([row], "row_key string, family string, qualifier string, value string, ts bigint").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{part}", f"{scratch}/house_cells.parquet/{name}.parquet")

    add("one", ("p$1", "property", "house_address0", "1 Main St", 1))
    assert jobs.stream_house_url_upserts(spark, scratch).count() == 1
    add("two", ("p$2", "property", "house_address0", "2 Main St", 1))
    assert jobs.stream_house_url_upserts(spark, scratch).count() == 2
    folder = jobs._folder(spark, "stream_house_url_upserts", f"{scratch}/house_cells.parquet", None)
    batches = upserts.complete_batches(spark, f"{folder}/table")
    sizes = [spark.read.parquet(path).count() for _, path in sorted(batches.items())]
    assert [n for n in sizes if n] == [1, 1]  # the second run wrote only what it changed


def test_submitted_settings_survive(monkeypatch):
    from pyspark.sql import SparkSession

    from tessera.session import build_session

    asked = {}

    class Builder:
        def appName(self, name):
            return self

        def master(self, value):
            asked["master"] = value
            return self

        def config(self, key, value):
            asked[key] = value
            return self

        def getOrCreate(self):
            return self

    monkeypatch.setattr(SparkSession, "builder", Builder())
    build_session()
    assert "master" not in asked and "spark.sql.shuffle.partitions" not in asked
    build_session("local[2]", 5)
    assert asked["master"] == "local[2]" and asked["spark.sql.shuffle.partitions"] == "5"
