"""Plan shape: no Python evaluation in the jobs, filters pushed to the scan, partial aggregation."""

from __future__ import annotations

import os

import pytest

from tessera.operators.cells import newest_cells
from tessera.plans import dumps, links, sites
from tessera.sources.tables import read_cells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_family_filter_reaches_the_scan(spark, root):
    plan = _plan(sites.cross_site_entities(spark, os.path.join(root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,property)]" in plan


def test_version_resolution_aggregates_before_the_shuffle(spark, root):
    plan = _plan(newest_cells(read_cells(spark, os.path.join(root, "sf0.001"), "listing_cells")))
    assert "partial_max" in plan
    assert plan.count("Exchange") == 1


def test_export_reads_one_aggregation(spark, root):
    from tessera.operators.cells import pivot_newest

    cells = read_cells(spark, os.path.join(root, "sf0.001"), "school_cells")
    plan = _plan(pivot_newest(cells, ["Phone", "Locale"]))
    assert plan.count("Exchange") == 1
