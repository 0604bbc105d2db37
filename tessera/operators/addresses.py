"""Lookup URLs built from a house's two address cells, and their write-back as a cell.

The street is the current ``property:house_address0`` cell and the place the current
``property:house_address1`` cell. One ``groupBy('row_key')`` with partial aggregation resolves both,
so a row key with many address versions is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.urls import DEFAULT_LOOKUP_BASE, form_encode, legacy_encode, lookup_url
from tessera.operators.cells import CELL_KEY, find_cells, version_order

STREET = "house_address0"
PLACE = "house_address1"
URL_QUALIFIER = "Ewalkurl"


def _current_value(family: str, qualifier: str):
    is_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max(F.when(is_cell, version_order()))


def house_addresses(cells: DataFrame) -> DataFrame:
    """One row per row key with its current ``street`` and ``place`` (null when absent)."""
    return cells.groupBy("row_key").agg(
        _current_value("property", STREET).alias("_s"), _current_value("property", PLACE).alias("_p")
    ).select("row_key", F.col("_s.value").alias("street"), F.col("_p.value").alias("place"))


def encoded_addresses(addresses: DataFrame) -> DataFrame:
    """Both address parts in form encoding and in the legacy escaping."""
    return addresses.select(
        "row_key",
        "street",
        "place",
        form_encode("street").alias("street_form"),
        form_encode("place").alias("place_form"),
        legacy_encode("street").alias("street_legacy"),
        legacy_encode("place").alias("place_legacy"),
    )


def form_urls(addresses: DataFrame, base: str = DEFAULT_LOOKUP_BASE) -> DataFrame:
    """``row_key, url`` with form-encoded parts; an absent or null part gives an empty one."""
    street = F.coalesce(form_encode("street"), F.lit(""))
    place = F.coalesce(form_encode("place"), F.lit(""))
    return addresses.select("row_key", lookup_url(street, place, base).alias("url"))


def missing_address_parts(addresses: DataFrame) -> DataFrame:
    """Row keys whose URL would lack a street or a place (null or ``''``; spaces count as present)."""
    has_street = F.coalesce(F.col("street") != "", F.lit(False))
    has_where = F.coalesce(F.col("place") != "", F.lit(False))
    return addresses.select("row_key", has_street.alias("has_street"), has_where.alias("has_where")).where(
        ~F.col("has_street") | ~F.col("has_where")
    )


def legacy_urls(current: DataFrame, base: str = DEFAULT_LOOKUP_BASE) -> DataFrame:
    """URLs with the older matching and escaping, byte for byte.

    A part is taken from any current cell whose family, qualifier or value contains the address
    qualifier's name; among several, the greatest ``(family, qualifier)`` wins. Missing or null
    parts are written as ``null``.
    """
    def pick(needle: str):
        hit = F.coalesce(F.col("family").contains(needle), F.lit(False)) | F.coalesce(
            F.col("qualifier").contains(needle), F.lit(False)
        ) | F.coalesce(F.col("value").contains(needle), F.lit(False))
        return F.max(F.when(hit, F.struct("family", "qualifier", "value")))

    parts = current.groupBy("row_key").agg(pick(STREET).alias("_s"), pick(PLACE).alias("_p"))
    street = F.coalesce(legacy_encode(F.col("_s.value")), F.lit("null"))
    place = F.coalesce(legacy_encode(F.col("_p.value")), F.lit("null"))
    return parts.select("row_key", lookup_url(street, place, base).alias("url"))


def address_cells(current: DataFrame) -> DataFrame:
    """Current cells that mention either address qualifier in family, qualifier or value."""
    return find_cells(current, "house_address")


def url_cells(current: DataFrame, run_ts: int, base: str = DEFAULT_LOOKUP_BASE, style: str = "form") -> DataFrame:
    """The new snapshot: current cells without old URL cells, plus one fresh URL cell per row key.

    ``style='form'`` builds the URL from the exact address cells with form encoding; ``'legacy'``
    uses the older matching (any family, qualifier or value mentioning the address qualifier),
    escaping and ``null`` for missing parts, for compatibility with links made that way.
    """
    if style == "form":
        built = form_urls(house_addresses(current), base)
    elif style == "legacy":
        built = legacy_urls(current, base)
    else:
        raise ValueError("style must be 'form' or 'legacy'")
    urls = built.select(
        "row_key",
        F.lit("property").alias("family"),
        F.lit(URL_QUALIFIER).alias("qualifier"),
        F.col("url").alias("value"),
        F.lit(run_ts).cast("bigint").alias("ts"),
    )
    is_url = (F.col("family") == "property") & (F.col("qualifier") == URL_QUALIFIER)
    kept = current.where(~is_url).select(*CELL_KEY, "value", "ts")
    return kept.unionByName(urls)
