"""Cell-table jobs against their SQL statements, over the small, medium and odd test tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import dumps, houses, schools, sites
from tests.helpers import assert_same_rows, duck_rows, spark_rows

FOLDERS = ("sf0.001", "odd", "sf0.01")

CASES = [
    (sites.newest_listing_cells, sites.NEWEST_LISTING_CELLS_SQL),
    (sites.union_site_cells, sites.UNION_SITE_CELLS_SQL),
    (sites.entity_cell_bags, sites.ENTITY_CELL_BAGS_SQL),
    (sites.entity_cells_exploded, sites.ENTITY_CELLS_EXPLODED_SQL),
    (sites.classify_listing_qualifiers, sites.CLASSIFY_LISTING_QUALIFIERS_SQL),
    (sites.latest_attribute_values, sites.LATEST_ATTRIBUTE_VALUES_SQL),
    (sites.distinct_entity_comments, sites.DISTINCT_ENTITY_COMMENTS_SQL),
    (sites.ignored_comment_cells, sites.IGNORED_COMMENT_CELLS_SQL),
    (sites.cross_site_entities, sites.CROSS_SITE_ENTITIES_SQL),
    (sites.merge_listing_profiles, sites.MERGE_LISTING_PROFILES_SQL),
    (sites.profile_record_lines, sites.PROFILE_RECORD_LINES_SQL),
    (sites.export_listing_table, sites.EXPORT_LISTING_TABLE_SQL),
    (schools.school_missing_counts, schools.SCHOOL_MISSING_COUNTS_SQL),
    (schools.flag_blank_schools, schools.FLAG_BLANK_SCHOOLS_SQL),
    (schools.list_populated_schools, schools.LIST_POPULATED_SCHOOLS_SQL),
    (schools.prune_blank_schools, schools.PRUNE_BLANK_SCHOOLS_SQL),
    (schools.export_school_table, schools.EXPORT_SCHOOL_TABLE_SQL),
    (schools.export_school_csv, schools.EXPORT_SCHOOL_CSV_SQL),
    (houses.find_address_cells, houses.FIND_ADDRESS_CELLS_SQL),
    (houses.houses_without_address, houses.HOUSES_WITHOUT_ADDRESS_SQL),
    (houses.encoded_house_addresses, houses.ENCODED_HOUSE_ADDRESSES_SQL),
    (houses.export_house_urls, houses.EXPORT_HOUSE_URLS_SQL),
    (houses.export_house_urls_legacy, houses.EXPORT_HOUSE_URLS_LEGACY_SQL),
    (dumps.cell_version_counts, dumps.CELL_VERSION_COUNTS_SQL),
    (dumps.repeated_cell_rows, dumps.REPEATED_CELL_ROWS_SQL),
    (dumps.row_keys_without_entity, dumps.ROW_KEYS_WITHOUT_ENTITY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))
