"""Jobs that bring the rental, home and school tables together by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import localities
from tessera.plans.common import current_cells_sql
from tessera.sources.tables import read_cells


def profile_localities(spark: SparkSession, base: str) -> DataFrame:
    """What each place offers: listings, homes with their mean price, and schools with their students."""
    return localities.merge_places(
        localities.listing_places(read_cells(spark, base, "listing_cells")),
        localities.house_places(read_cells(spark, base, "house_cells")),
        localities.school_places(read_cells(spark, base, "school_cells")),
    )


def _cell_sql(table: str, qualifier: str) -> str:
    return f"(SELECT row_key, value FROM {current_cells_sql(table, "family = 'property'")} WHERE qualifier = '{qualifier}')"


PROFILE_LOCALITIES_SQL = f"""
WITH named AS (
  SELECT 'l' AS kind, value AS place, NULL AS number FROM {_cell_sql('listing_cells', 'locality')}
  UNION ALL SELECT 'h', split_part(a.value, ',', 1), CASE WHEN p.value LIKE '$%' THEN substr(p.value, 2) ELSE p.value END
    FROM {_cell_sql('house_cells', 'house_address1')} a LEFT JOIN {_cell_sql('house_cells', 'price')} p USING (row_key)
  UNION ALL SELECT 's', CASE WHEN contains(a.value, ',') THEN split_part(a.value, ',', -1) END, n.value
    FROM {_cell_sql('school_cells', 'Mailing Address')} a LEFT JOIN {_cell_sql('school_cells', 'Total Students')} n USING (row_key)),
clean AS (SELECT kind, lower(trim(place, ' ')) AS place,
                 CASE WHEN regexp_full_match(number, '[0-9]{{1,9}}') THEN number::BIGINT END AS number FROM named)
SELECT place, count(*) FILTER (WHERE kind = 'l') AS n_listings, count(*) FILTER (WHERE kind = 'h') AS n_houses,
       count(*) FILTER (WHERE kind = 's') AS n_schools, avg(number) FILTER (WHERE kind = 'h') AS mean_price,
       (sum(number) FILTER (WHERE kind = 's'))::BIGINT AS n_students
FROM clean WHERE place NOT IN ('', 'none') GROUP BY place
"""
