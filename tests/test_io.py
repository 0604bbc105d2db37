"""Sources and sinks, checked by round trips through a new folder."""

from __future__ import annotations

import gzip
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tessera.sources.lines import link_lists, parse_key_values, split_valid_int_pairs
from tessera.sources.sinks import dated_export_path, write_dated_export, write_key_values, write_lines
from tessera.sources.tables import read_text_lines
from tests.helpers import spark_rows


def test_plain_and_gzip_text_lines(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("one\ntwo\n")
    with gzip.open(os.path.join(folder, "b.txt.gz"), "wt") as f:
        f.write("three\n")
    with open(os.path.join(folder, "_SUCCESS"), "w") as f:
        f.write("")
    assert sorted(r[0] for r in read_text_lines(spark, folder).collect()) == ["one", "three", "two"]


def test_dated_export_name_order_and_refusal(spark, scratch):
    df = spark.createDataFrame([("b", "2\tb"), ("a", "1\ta"), ("c", "3\tc")], "row_key string, line string")
    path = write_dated_export(df.repartition(3), "line", ["row_key"], scratch, "school", date(2024, 3, 5))
    assert path == dated_export_path(scratch, "school", date(2024, 3, 5))
    assert path.endswith("/fileschool-2024-3-5")
    assert [r[0] for r in spark.read.text(path).collect()] == ["1\ta", "2\tb", "3\tc"]
    with pytest.raises(Exception):
        write_dated_export(df, "line", ["row_key"], scratch, "school", date(2024, 3, 5))


def test_key_value_lines_keep_existing_output(spark, scratch):
    df = spark.createDataFrame([("a", "b", 2)], "a string, b string, n bigint")
    write_key_values(df, ["a", "b", "n"], f"{scratch}/kv")
    with pytest.raises(Exception):
        write_key_values(df.withColumn("n", F.lit(3)), ["a", "b", "n"], f"{scratch}/kv")
    assert [r[0] for r in spark.read.text(f"{scratch}/kv").collect()] == ["a\tb\t2"]


def test_lines_keep_spaces_and_empty_values(spark, scratch):
    df = spark.createDataFrame([(" padded ",), ("",)], "v string")
    write_lines(df, "v", f"{scratch}/l")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/l").collect()) == ["", " padded "]


def test_key_value_parsing_edge_cases(spark):
    # made-up lines covering each kind of defect
    lines = ["k1\t42", "k2", "k3\t", "k4\t 42", "k5\t4.5", "k6\tn/a", "k7\t2147483648", "k8\t1\t2", "k9\t-2147483648", "k10\t+7"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = dict((r[0], (r[1], r[2])) for r in spark_rows(parse_key_values(df)))
    assert parsed["k2"] == ("", False) and parsed["k8"] == ("1\t2", True)
    valid, invalid = split_valid_int_pairs(df)
    assert spark_rows(valid) == [("k1", 42), ("k10", 7), ("k9", -2147483648)]
    assert len(invalid.collect()) == 7


def test_link_line_fields(spark):
    df = spark.createDataFrame([("a b\tc",), ("",), ("   ",), ("d",), ("e e e",)], "line string")
    got = spark_rows(link_lists(df))
    assert got == [("a", ("b", "c")), ("d", ()), ("e", ("e", "e"))]


def test_school_csv_round_trip(spark, root, scratch):
    from tessera.plans import schools

    base = os.path.join(root, "odd")
    table = schools.export_school_csv(spark, base, out=f"{scratch}/x")
    back = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .schema(table.schema).csv(f"{scratch}/x/csv")
    )
    got = {r["row_key"]: tuple(r) for r in back.collect()}
    want = {r["row_key"]: tuple(r) for r in table.collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert tuple("" if v is None else v for v in row) == tuple("" if v is None else v for v in got[k])


def test_command_line_lists_and_runs_jobs(spark, root, scratch, capsys):
    from tessera.__main__ import _jobs, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "merge_listing_profiles:" in listed and "export_cell_table" not in listed
    assert len(_jobs()) >= 60
    base = os.path.join(root, "sf0.001")
    assert main(["run", "bloom_filter_size", base, "--show", "0", "--save", f"{scratch}/size"]) == 0
    assert spark.read.parquet(f"{scratch}/size").count() == 1
