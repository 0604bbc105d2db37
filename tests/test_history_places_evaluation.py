"""Value histories, localities and the evaluation of friend recommendations: SQL and small cases."""

from __future__ import annotations

import glob
import hashlib
import os
import random

import pytest
from tessera.operators import localities
from tessera.operators.history import value_periods
from tessera.plans import dumps
from tests.helpers import assert_same_rows, spark_rows
CELLS = "row_key string, family string, qualifier string, value string, ts long"


@pytest.mark.parametrize("max_versions", [1_000_000, 3])
def test_periods_of_a_cell(spark, max_versions):
    versions = [("a", 5), ("a", 7), ("b", 9), (None, 10), (None, 12), ("", 13), ("b", 14), ("a", 14), ("b", 20), ("b", None), ("a", 30), ("a", 31)]
    cells = [("k", "f", "q", value, ts) for value, ts in versions] + [("k", "f", "r", None, None), ("k", "f", "r", None, None)]
    rows = value_periods(spark.createDataFrame(cells, CELLS), max_versions=max_versions).collect()
    periods = sorted(((row.valid_from, row.valid_to, row.value) for row in rows if row.qualifier == "q"), key=lambda p: p[0])
    assert periods == [(0, 5, "b"), (5, 9, "a"), (9, 10, "b"), (10, 13, None), (13, 14, ""), (14, 30, "b"), (30, None, "a")]
    assert [tuple(row)[3:] for row in rows if row.qualifier == "r"] == [(None, 0, None)]


def test_periods_do_not_depend_on_how_cells_are_cut(spark, root):
    cells = spark.read.parquet(os.path.join(root, "sf0.001", "listing_cells.parquet"))
    assert_same_rows(spark_rows(value_periods(cells, max_versions=4)), spark_rows(value_periods(cells)))


def test_versions_are_dealt_out_and_sorted_once(spark):
    cells = spark.createDataFrame([("k", "f", "q", "a", 1), ("k", "f", "q", "b", 2)], CELLS)
    plan = value_periods(cells)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_periods_of_odd_rows_do_not_depend_on_how_cells_are_cut(spark):
    names = [("k", "f", "q"), ("k", "f", None), (None, None, None)]
    cells = [(*name, value, ts) for name in names for value, ts in [("a", 3), ("a", 3), (None, 3), (None, None), ("b", 0), ("b", 4), ("c", 5)]]
    rows = spark.createDataFrame(cells + [("once", "f", "q", None, None)] * 2, CELLS)
    periods = [("b", 0, 3), ("a", 3, 4), ("b", 4, 5), ("c", 5, None)]
    expected = [(*name, *period) for name in names for period in periods] + [("once", "f", "q", None, 0, None)]
    for max_versions in (1, 2, 5, 1000):
        assert sorted(map(tuple, value_periods(rows, max_versions=max_versions).collect()), key=str) == sorted(expected, key=str)
    assert value_periods(rows.limit(0)).collect() == []


def test_places_are_read_from_each_table(spark):
    listings = spark.createDataFrame([("l$1", "property", "locality", " Ayr ", 1), ("l$2", "property", "locality", "none", 1), ("l$3", "meta", "locality", "ayr", 1)], CELLS)
    houses = spark.createDataFrame(
        [("p$1", "property", "house_address1", "AYR, QL", 1), ("p$1", "property", "price", "$100", 1), ("p$2", "property", "house_address1", "ayr", 1), ("p$2", "property", "price", "$$5", 1), ("p$3", "property", "price", "7", 1)], CELLS
    )
    schools = spark.createDataFrame([("s$1", "property", "Mailing Address", "1 High St, Bo", 1), ("s$1", "property", "Total Students", "1234567890", 1), ("s$2", "property", "Mailing Address", "Ayr", 1)], CELLS)
    merged = localities.merge_places(localities.listing_places(listings), localities.house_places(houses), localities.school_places(schools))
    assert sorted(map(tuple, merged.collect())) == [("ayr", 1, 2, 0, 100.0, None), ("bo", 0, 0, 1, None, None)]
