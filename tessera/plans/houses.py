"""Jobs over the house table: address audits and the lookup URL built from the two address cells."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.urls import DEFAULT_LOOKUP_BASE
from tessera.operators import addresses
from tessera.operators.cells import newest_cells
from tessera.plans.common import current_cells_sql, materialize, output_folder
from tessera.sources.sinks import snapshot_path, write_lines, write_snapshot
from tessera.sources.tables import read_cells, table_path


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_cells(spark, base, "house_cells")


def find_address_cells(spark: SparkSession, base: str) -> DataFrame:
    """Current house cells whose family, qualifier or value mentions ``house_address``."""
    return addresses.address_cells(newest_cells(_cells(spark, base)))


FIND_ADDRESS_CELLS_SQL = f"""
SELECT * FROM {current_cells_sql('house_cells')}
WHERE contains(family, 'house_address') OR contains(qualifier, 'house_address') OR coalesce(contains(value, 'house_address'), false)
"""

_ADDRESS_SQL = f"""
SELECT row_key,
  max(CASE WHEN family = 'property' AND qualifier = 'house_address0' THEN 1 END) AS has0,
  arg_max_null(value, (coalesce(ts, 0), value IS NOT NULL, value)) FILTER (WHERE family = 'property' AND qualifier = 'house_address0') AS street,
  arg_max_null(value, (coalesce(ts, 0), value IS NOT NULL, value)) FILTER (WHERE family = 'property' AND qualifier = 'house_address1') AS place
FROM house_cells GROUP BY row_key
"""


def houses_without_address(spark: SparkSession, base: str) -> DataFrame:
    """House rows whose lookup URL would lack a street or a place."""
    return addresses.missing_address_parts(addresses.house_addresses(_cells(spark, base)))


HOUSES_WITHOUT_ADDRESS_SQL = f"""
SELECT row_key, coalesce(street <> '', false) AS has_street, coalesce(place <> '', false) AS has_where
FROM ({_ADDRESS_SQL}) WHERE NOT coalesce(street <> '', false) OR NOT coalesce(place <> '', false)
"""


def encoded_house_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Each house's two address parts in both URL encodings, to audit the lookup links."""
    return addresses.encoded_addresses(addresses.house_addresses(_cells(spark, base)))


def _legacy_sql(x: str) -> str:
    return (
        f"replace(regexp_replace(regexp_replace({x}, ',[ \\t\\n\\x0B\\f\\r]', '%2C+', 'g'), "
        f"'[ \\t\\n\\x0B\\f\\r]{{1,4}}', '+', 'g'), ',', '%2')"
    )


def _form_sql(x: str) -> str:
    return f"replace(replace(replace(url_encode({x}), '%20', '+'), '~', '%7E'), '%2A', '*')"


ENCODED_HOUSE_ADDRESSES_SQL = f"""
SELECT row_key, street, place, {_form_sql('street')} AS street_form, {_form_sql('place')} AS place_form,
       {_legacy_sql('street')} AS street_legacy, {_legacy_sql('place')} AS place_legacy
FROM ({_ADDRESS_SQL})
"""


def export_house_urls(
    spark: SparkSession, base: str, out: str | None = None, base_url: str = DEFAULT_LOOKUP_BASE
) -> DataFrame:
    """One form-encoded lookup URL per house row key, also written one URL per line without the key."""
    folder = output_folder(spark, "export_house_urls", out)
    urls = materialize(addresses.form_urls(addresses.house_addresses(_cells(spark, base)), base_url), f"{folder}/urls")
    write_lines(urls, "url", f"{folder}/lines")
    return urls


EXPORT_HOUSE_URLS_SQL = f"""
SELECT row_key, '{DEFAULT_LOOKUP_BASE}&street=' || coalesce({_form_sql('street')}, '') || '&where=' || coalesce({_form_sql('place')}, '') AS url
FROM ({_ADDRESS_SQL})
"""


def export_house_urls_legacy(
    spark: SparkSession, base: str, out: str | None = None, base_url: str = DEFAULT_LOOKUP_BASE
) -> DataFrame:
    """Lookup URLs with the older matching and escaping, byte for byte, one per line."""
    folder = output_folder(spark, "export_house_urls_legacy", out)
    urls = materialize(addresses.legacy_urls(newest_cells(_cells(spark, base)), base_url), f"{folder}/urls")
    write_lines(urls, "url", f"{folder}/lines")
    return urls


def _legacy_pick(n: str) -> str:
    hit = f"(contains(family, '{n}') OR contains(qualifier, '{n}') OR coalesce(contains(value, '{n}'), false))"
    return f"arg_max_null(value, (family, qualifier)) FILTER (WHERE {hit})"


EXPORT_HOUSE_URLS_LEGACY_SQL = f"""
SELECT row_key, '{DEFAULT_LOOKUP_BASE}&street=' || coalesce({_legacy_sql('s')}, 'null') || '&where=' || coalesce({_legacy_sql('w')}, 'null') AS url
FROM (SELECT row_key, {_legacy_pick('house_address0')} AS s, {_legacy_pick('house_address1')} AS w
      FROM {current_cells_sql('house_cells')} GROUP BY row_key)
"""


def enrich_house_urls(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    base_url: str = DEFAULT_LOOKUP_BASE,
    run_ts: int | None = None,
    style: str = "form",
) -> DataFrame:
    """A new snapshot of the house table with a fresh ``property:Ewalkurl`` cell on every row key.

    Stale URL cells are replaced and the other cells keep their value and ts. The snapshot is
    published whole to ``<out>/snapshot-<id>``, never over the table being read; the id stands for the
    input, the URL's base and its style, so only a rerun with the same ones returns the same snapshot, and enriching the snapshot again gives
    the same cells (the URL cells' ts is the run's time).
    """
    folder = output_folder(spark, "enrich_house_urls", out)
    ts = int(time.time() * 1000) if run_ts is None else run_ts
    snapshot = addresses.url_cells(newest_cells(_cells(spark, base)), ts, base_url, style)
    inputs = [table_path(base, "house_cells")]
    path = snapshot_path(spark, folder, "snapshot", inputs, base_url, style)
    return spark.read.parquet(write_snapshot(snapshot, path, inputs))
