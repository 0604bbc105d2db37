"""Properties checked against brute-force Python versions and across partition counts."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import clean_token, entity_id, is_int32_text, legacy_encode
from tessera.plans import houses, sites
from tests.helpers import duck_rows, spark_rows

TEXT = st.text(alphabet=st.sampled_from(list("ab Z9'$,\t\n-+é😀 ")), max_size=12)


def _py_clean(t: str) -> str:
    return "".join(c if ("a" <= c <= "z" or "A" <= c <= "Z") else " " for c in t.replace("'", ""))


def _py_int32(v: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**31) <= int(v) < 2**31


def _py_entity(k: str) -> str:
    parts = k.split("$")
    return parts[1] if len(parts) > 1 and parts[1] != "" else k


def _py_legacy(s: str) -> str:
    s = re.sub(r",[ \t\n\x0b\f\r]", "%2C+", s)
    s = re.sub(r"[ \t\n\x0b\f\r]{1,4}", "+", s)
    return s.replace(",", "%2")


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", clean_token("v"), is_int32_text("v"), entity_id("v"), legacy_encode("v")).collect()
    for v, c, i, e, lg in got:
        assert (c, i, e, lg) == (_py_clean(v), _py_int32(v), _py_entity(v), _py_legacy(v)), v


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789+- x")), max_size=12), min_size=1, max_size=30))
def test_integer_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for v, ok in df.select("v", is_int32_text("v")).collect():
        assert ok == _py_int32(v), v


def test_results_do_not_depend_on_partition_count(spark, root):
    base = os.path.join(root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(sites.merge_listing_profiles(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = spark_rows(sites.merge_listing_profiles(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_enrich_urls_equal_export_urls(spark, root, scratch):
    base = os.path.join(root, "odd")
    snap = houses.enrich_house_urls(spark, base, out=scratch, run_ts=7)
    urls = snap.where((F.col("qualifier") == "Ewalkurl") & (F.col("family") == "property")).select("row_key", "value")
    assert spark_rows(urls) == duck_rows(base, houses.EXPORT_HOUSE_URLS_SQL)


def test_wide_to_cells_to_wide_round_trip(spark):
    from tessera.operators.cells import cells_from_wide, pivot_newest

    # made-up school rows for the test, with spaces, commas, non-ASCII and a missing value
    wide = spark.createDataFrame(
        [("s$1", "North, High", " 12 "), ("s$2", "Åsa Skola", None), ("s$3", "", "7")],
        "row_key string, `Institution Name` string, Phone string",
    )
    back = pivot_newest(cells_from_wide(wide, "row_key", "property"), ["Institution Name", "Phone"], fill=None)
    assert spark_rows(back) == spark_rows(wide)


def test_upsert_is_idempotent(spark, root):
    from tessera.operators.cells import newest_cells, upsert_cells

    cells = newest_cells(spark.read.parquet(os.path.join(root, "odd", "house_cells.parquet")))
    updates = cells.where(F.col("qualifier") == "price").withColumn("value", F.lit("$1"))
    once = upsert_cells(cells, updates)
    assert spark_rows(upsert_cells(once, updates)) == spark_rows(once)
    assert once.count() == cells.count()
