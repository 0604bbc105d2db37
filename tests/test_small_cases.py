"""Small exact cases for the cell operators, built in the test, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import clean_token, entity_id, legacy_encode
from tessera.operators import addresses, profiles
from tessera.operators.cells import (
    delete_rows,
    delimited_records,
    flag_blank_rows,
    newest_cells,
    pivot_newest,
    populated_rows,
    upsert_cells,
)
from tessera.plans import houses
from tessera.plans.schools import prune_blank_rows
from tests.helpers import spark_rows

SCHEMA = "row_key string, family string, qualifier string, value string, ts bigint"


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_export_lines_group_by_full_key(spark):
    # made-up school names and phone numbers for the test
    cells = _cells(spark, [
        ("s$1", "property", "Institution Name", "North High", 1),
        ("s$1", "property", "Phone", "555-0100", 1),
        ("s$1", "property", "Phone", "555-0199", 2),
        ("s$2", "property", "Locale", "City", 1),
        ("t$1", "property", "Institution Name", "Annex", 1),
        ("plain", "property", "Phone", "555-0111", 1),
    ])
    cols = ["Institution Name", "Phone"]
    wide = pivot_newest(cells, cols).withColumn("id", entity_id("row_key"))
    lines = dict(spark_rows(wide.select("row_key", delimited_records(wide, "id", cols, ";"))))
    assert lines == {"plain": "plain\t;;555-0111", "s$1": "1\t;North High;555-0199", "s$2": "2\t;;", "t$1": "1\t;Annex;"}


def test_newest_version_rules(spark):
    cells = _cells(spark, [
        ("a", "f", "q", "old", 5), ("a", "f", "q", "new", 7), ("a", "f", "q", "new", 7),
        ("b", "f", "q", None, 3), ("b", "f", "q", "x", 3),
        ("c", "f", "q", "late", None), ("c", "f", "q", "early", 0),
        ("d", "f", "q", None, None),
    ])
    got = spark_rows(newest_cells(cells))
    assert got == [("a", "f", "q", "new", 7), ("b", "f", "q", "x", 3), ("c", "f", "q", "late", None), ("d", "f", "q", None, None)]


def test_profile_merge_example(spark):
    # made-up listing and host cells for the test
    rows = [
        (0, "a$7", "property", "name", "Kim", 1), (0, "a$7", "property", "commentnum", "(3)", 1),
        (0, "a$7", "property", "locality", "Oslo", 1), (0, "a$7", "meta", "edu", "Hidden", 1),
        (0, "a$7", "property", "comment0", "Nice", 1), (0, "a$7", "property", "comment1", "Nice", 1),
        (0, "a$7", "property", "comment2", "", 1), (0, "a$7", "property", "comment10", "Lost", 1),
        (1, "b$7", "property", "host_comment0", "Tidy", 1), (1, "b$7", "property", "locality", "", 1),
        (1, "b$8", "property", "commentnum", "()", 1), (1, "b$9", "meta", "name", "Absent", 1),
    ]
    tables = [
        spark.createDataFrame([r[1:] for r in rows if r[0] == i], SCHEMA) for i in (0, 1)
    ]
    merged = profiles.merge_profiles(profiles.site_cells(tables))
    assert spark_rows(merged) == [
        ("7", "3", "none", "none", "Kim", ("Tidy",), ("Nice",)),
        ("8", "", "none", "none", "none", (), ()),
    ]
    lines = dict(spark_rows(profiles.profile_lines(merged)))
    assert lines == {"7": '7"\t3"none"none"Kim"Tidy"Nice', "8": '8"\t"none"none"none'}


def test_url_styles(spark):
    # made-up addresses for the test
    base = "https://example.com/find?v=1"
    cells = _cells(spark, [
        ("h$1", "property", "house_address0", "12 Oak St", 1), ("h$1", "property", "house_address1", "Salem, OR", 1),
        ("h$2", "property", "house_address0", "Apt #4 & B", 1), ("h$2", "property", "house_address1", "Reno,NV", 1),
        ("h$3", "property", "house_address0", "Elm", 1),
    ])
    legacy = dict(spark_rows(addresses.legacy_urls(cells, base)))
    form = dict(spark_rows(addresses.form_urls(addresses.house_addresses(cells), base)))
    assert legacy == {
        "h$1": base + "&street=12+Oak+St&where=Salem%2C+OR",
        "h$2": base + "&street=Apt+#4+&+B&where=Reno%2NV",
        "h$3": base + "&street=Elm&where=null",
    }
    assert form == {
        "h$1": base + "&street=12+Oak+St&where=Salem%2C+OR",
        "h$2": base + "&street=Apt+%234+%26+B&where=Reno%2CNV",
        "h$3": base + "&street=Elm&where=",
    }


def test_blank_row_rules(spark):
    rows = []
    spec = {"r$1": ["none"] * 6, "r$2": ["none"] * 5 + ["real"], "r$3": ["none"] * 7, "r$4": ["none"] * 6 + ["real"], "r$5": ["none"] * 5 + [""]}
    for key, values in spec.items():
        rows += [(key, "property", f"q{i}", v, 1) for i, v in enumerate(values)]
        rows += [(key, "meta", f"m{i}", "x", 1) for i in range(5)]
    current = newest_cells(_cells(spark, rows))
    listed = {r[0] for r in spark_rows(populated_rows(current))}
    kept = {r[0] for r in spark_rows(flag_blank_rows(current)) if not r[2]}
    assert listed == {"r$2", "r$3", "r$5"}
    assert kept == {"r$2", "r$4"}


def test_edge_case_columns(spark):
    df = spark.createDataFrame([("a$1$z", "a     b", "don't"), ("plain", "a,  b", "red1"), ("a$", "x", "2blue")], "k string, s string, t string")
    got = spark_rows(df.select(entity_id("k"), legacy_encode("s"), clean_token("t")))
    assert got == [("1", "a++b", "dont"), ("a$", "x", " blue"), ("plain", "a%2C++b", "red ")]


def test_upsert_and_delete(spark):
    cells = _cells(spark, [("r", "p", "a", "1", 1), ("r", "p", "b", "2", 1), ("s", "p", "a", "3", 1)])
    updates = _cells(spark, [("r", "p", "a", "9", 2), ("t", "p", "a", "4", 2)])
    assert spark_rows(upsert_cells(cells, updates)) == [
        ("r", "p", "a", "9", 2), ("r", "p", "b", "2", 1), ("s", "p", "a", "3", 1), ("t", "p", "a", "4", 2)
    ]
    keys = spark.createDataFrame([("r",), ("r",)], "row_key string")
    assert spark_rows(delete_rows(cells, keys)) == [("s", "p", "a", "3", 1)]


def test_enrich_is_stable_on_its_own_output(spark, root, scratch):
    import os

    base = os.path.join(root, "odd")
    first = houses.enrich_house_urls(spark, base, out=f"{scratch}/one", run_ts=1)
    os.makedirs(f"{scratch}/copy")
    first.write.parquet(f"{scratch}/copy/house_cells.parquet")
    second = houses.enrich_house_urls(spark, f"{scratch}/copy", out=f"{scratch}/two", run_ts=1)
    assert spark_rows(second) == spark_rows(first)
    urls = first.where((F.col("family") == "property") & (F.col("qualifier") == "Ewalkurl"))
    assert urls.count() == spark.read.parquet(os.path.join(base, "house_cells.parquet")).select("row_key").distinct().count()


def test_prune_removes_nothing_more_on_rerun(spark, root, scratch):
    import os

    cells = spark.read.parquet(os.path.join(root, "odd", "school_cells.parquet"))
    once = prune_blank_rows(spark, cells, f"{scratch}/a", [])
    twice = prune_blank_rows(spark, once, f"{scratch}/b", [])
    assert spark_rows(twice) == spark_rows(once)


def test_snapshot_refuses_its_own_input(spark, scratch):
    import pytest

    from tessera.sources.sinks import write_snapshot

    df = spark.range(3)
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(f"{scratch}/t"), f"{scratch}/t", [f"{scratch}/t"])


def test_named_cell_helpers(spark):
    from tessera.operators.cells import cells_from_wide, classify_with_rules, drop_missing, strip_count_parens

    wide = spark.createDataFrame([(1, "Kim", None), (2, "", "(3,120)")], "id int, name string, commentnum string")
    cells = cells_from_wide(wide, "id", "property")
    assert spark_rows(cells) == [("1", "property", "name", "Kim", 0), ("2", "property", "commentnum", "(3,120)", 0), ("2", "property", "name", "", 0)]
    filled = cells.withColumn("value", F.coalesce(F.nullif("value", F.lit("")), F.lit("none")))
    assert len(drop_missing(filled).collect()) == 2
    assert [r[0] for r in strip_count_parens(cells.where("qualifier = 'commentnum'"), "value").select("value").collect()] == ["3,120"]
    rules = [("host", "host_comment"), ("guest", r"\Acomment[0-9]\z")]
    q = spark.createDataFrame([("host_comment12",), ("comment1",), ("comment10",), ("Comment1",)], "q string")
    assert [r[0] for r in q.select(classify_with_rules("q", rules)).collect()] == ["host", "guest", "scalar", "scalar"]


def test_legacy_enrich_style(spark, scratch):
    cells = _cells(spark, [("h$3", "property", "house_address0", "Elm", 1)])
    out = addresses.url_cells(cells, 5, "https://example.com/find?v=1", style="legacy")
    urls = [r["value"] for r in out.where("qualifier = 'Ewalkurl'").collect()]
    assert urls == ["https://example.com/find?v=1&street=Elm&where=null"]


def test_rerun_with_same_folder_returns_the_same_snapshot(spark, root, scratch):
    import os

    base = os.path.join(root, "odd")
    first = spark_rows(houses.enrich_house_urls(spark, base, out=f"{scratch}/e", run_ts=1))
    again = spark_rows(houses.enrich_house_urls(spark, base, out=f"{scratch}/e", run_ts=2))
    assert again == first
    from tessera.plans import schools

    once = spark_rows(schools.prune_blank_schools(spark, base, out=f"{scratch}/p"))
    assert spark_rows(schools.prune_blank_schools(spark, base, out=f"{scratch}/p")) == once


def test_row_key_forms(spark):
    from tessera.functions import key_form

    keys = ["l$12", "plain", "a$", "a$$1", "l$12$v2", "$5", "$"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = dict((r[0], r[1]) for r in df.select("k", key_form("k")).collect())
    assert got == {
        "l$12": None, "plain": "no_segment", "a$": "empty_segment", "a$$1": "empty_segment",
        "l$12$v2": "extra_segment", "$5": None, "$": "empty_segment",
    }
    ids = dict((r[0], r[1]) for r in df.select("k", entity_id("k")).collect())
    assert ids == {"l$12": "12", "plain": "plain", "a$": "a$", "a$$1": "a$$1", "l$12$v2": "12", "$5": "5", "$": "$"}
