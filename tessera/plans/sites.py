"""Jobs over the listing and host cell tables, which describe the same rental entities.

Both tables are resolved to their current cells separately (listing is source 0, host source 1)
and then combined per entity: bags of cells, per-site counts, winning attributes, distinct
comments and the merged profile with its text layout.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import entity_id
from tessera.operators import profiles
from tessera.operators.cells import current_values, delimited_values, newest_cells, union_cells
from tessera.operators.ordering import positions_within_groups
from tessera.plans.common import (
    CELL_DUMPS,
    BUCKET_SQL,
    ENTITY_SQL,
    SITE_TABLES,
    current_cells_sql,
    materialize,
    new_output,
    output_folder,
    site_cells_sql,
)
from tessera.session import run_folder
from tessera.sources.sinks import write_dated_export, write_lines
from tessera.sources.tables import read_cells

LISTING_EXPORT_COLUMNS = ("name", "locality", "edu", "commentnum")


def _site_cells(spark: SparkSession, base: str) -> DataFrame:
    return profiles.site_cells([read_cells(spark, base, t) for t in SITE_TABLES])


def newest_listing_cells(spark: SparkSession, base: str) -> DataFrame:
    """The listing dump reduced to the current version of every cell, as a table scan returns it."""
    return newest_cells(read_cells(spark, base, "listing_cells"))


NEWEST_LISTING_CELLS_SQL = f"SELECT * FROM {current_cells_sql('listing_cells')}"


def union_site_cells(spark: SparkSession, base: str) -> DataFrame:
    """Listing and host dumps stacked into one cell table with ``source_idx`` and ``entity_id``."""
    stacked = union_cells([read_cells(spark, base, t) for t in SITE_TABLES])
    return stacked.withColumn("entity_id", entity_id("row_key"))


UNION_SITE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS source_idx, row_key, family, qualifier, value, ts, {ENTITY_SQL} AS entity_id FROM {t}"
    for i, t in enumerate(SITE_TABLES)
)


def entity_cell_bags(spark: SparkSession, base: str) -> DataFrame:
    """Per entity, every current property cell of both tables in one sorted array."""
    return profiles.entity_cell_bags(_site_cells(spark, base))


ENTITY_CELL_BAGS_SQL = f"""
SELECT entity_id,
       list({{'source_idx': source_idx::INTEGER, 'row_key': row_key, 'qualifier': qualifier, 'value': value}}
            ORDER BY source_idx, row_key, qualifier) AS cells
FROM {site_cells_sql()} GROUP BY entity_id
"""


def entity_cells_exploded(spark: SparkSession, base: str) -> DataFrame:
    """Every current property cell of both tables with its 1-based position within its entity,
    in ``(source_idx, row_key, qualifier)`` order: the content of :func:`entity_cell_bags` as rows.

    Positions are computed without gathering an entity into one task, so entities with millions
    of cells are handled like small ones.
    """
    cells = _site_cells(spark, base).select(
        "entity_id", F.col("source_idx").cast("int").alias("source_idx"), "row_key", "qualifier", "value"
    )
    placed = positions_within_groups(cells, "entity_id", ["source_idx", "row_key", "qualifier"], pos_col="position")
    return placed.select("entity_id", F.col("position").cast("bigint").alias("position"), "source_idx", "row_key", "qualifier", "value")


ENTITY_CELLS_EXPLODED_SQL = f"""
SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY source_idx, row_key, qualifier) AS position,
       source_idx::INTEGER AS source_idx, row_key, qualifier, value
FROM {site_cells_sql()}
"""


def classify_listing_qualifiers(spark: SparkSession, base: str) -> DataFrame:
    """Every property qualifier of both tables with its profile bucket and number of current cells."""
    return profiles.qualifier_buckets(_site_cells(spark, base))


CLASSIFY_LISTING_QUALIFIERS_SQL = f"""
SELECT qualifier, {BUCKET_SQL} AS bucket, count(*) AS n_cells FROM {site_cells_sql()} GROUP BY qualifier
"""


def latest_attribute_values(spark: SparkSession, base: str) -> DataFrame:
    """Per entity and scalar attribute, the one value that wins across both tables."""
    return profiles.latest_attributes(_site_cells(spark, base))


LATEST_ATTRIBUTE_VALUES_SQL = f"""
SELECT entity_id, qualifier, arg_max(coalesce(nullif(value, ''), 'none'), (source_idx, row_key)) AS value,
       max(source_idx)::INTEGER AS source_idx
FROM {site_cells_sql()} WHERE {BUCKET_SQL} = 'scalar' GROUP BY entity_id, qualifier
"""


def distinct_entity_comments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct host and guest comments of every entity across both tables."""
    return profiles.entity_comments(_site_cells(spark, base))


DISTINCT_ENTITY_COMMENTS_SQL = f"""
SELECT DISTINCT entity_id, {BUCKET_SQL} AS bucket, coalesce(nullif(value, ''), 'none') AS comment
FROM {site_cells_sql()} WHERE {BUCKET_SQL} IN ('host', 'guest') AND coalesce(nullif(value, ''), 'none') <> 'none'
"""


def ignored_comment_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per listing entity, guest comment cells numbered 10 and up, which the profile merge ignores."""
    current = profiles.site_cells([read_cells(spark, base, "listing_cells")])
    return profiles.ignored_comments(current)


IGNORED_COMMENT_CELLS_SQL = f"""
SELECT {ENTITY_SQL} AS entity_id,
       count(*) FILTER (WHERE regexp_full_match(qualifier, 'comment[0-9]{{2,}}')) AS n_ignored,
       count(*) FILTER (WHERE regexp_full_match(qualifier, 'comment[0-9]')) AS n_kept
FROM {current_cells_sql('listing_cells', "family = 'property'")}
GROUP BY 1 HAVING n_ignored > 0
"""


def cross_site_entities(spark: SparkSession, base: str) -> DataFrame:
    """Per entity, its number of current property cells in the listing and in the host table."""
    return profiles.cells_per_site(_site_cells(spark, base))


CROSS_SITE_ENTITIES_SQL = f"""
SELECT entity_id, count(*) FILTER (WHERE source_idx = 0) AS n_listing, count(*) FILTER (WHERE source_idx = 1) AS n_host
FROM {site_cells_sql()} GROUP BY entity_id
"""


def merge_listing_profiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One profile per entity, written also as quote-separated lines under ``out``.

    The profile table is stored as Parquet in ``<out>/profiles`` and the text layout in
    ``<out>/lines``; the folder must not exist yet.
    """
    folder = output_folder(spark, "merge_listing_profiles", out)
    merged = materialize(profiles.merge_profiles(_site_cells(spark, base)), f"{folder}/profiles")
    write_lines(profiles.profile_lines(merged), "line", f"{folder}/lines")
    return merged


_PROFILE_SQL = f"""
WITH c AS {site_cells_sql()},
e AS (SELECT DISTINCT entity_id FROM c),
a AS (SELECT entity_id,
        arg_max(coalesce(nullif(value, ''), 'none'), (source_idx, row_key)) FILTER (WHERE qualifier = 'commentnum') AS commentnum,
        arg_max(coalesce(nullif(value, ''), 'none'), (source_idx, row_key)) FILTER (WHERE qualifier = 'edu') AS edu,
        arg_max(coalesce(nullif(value, ''), 'none'), (source_idx, row_key)) FILTER (WHERE qualifier = 'locality') AS locality,
        arg_max(coalesce(nullif(value, ''), 'none'), (source_idx, row_key)) FILTER (WHERE qualifier = 'name') AS name
      FROM c GROUP BY entity_id),
m AS (SELECT DISTINCT entity_id, {BUCKET_SQL} AS bucket, coalesce(nullif(value, ''), 'none') AS comment
      FROM c WHERE {BUCKET_SQL} IN ('host', 'guest') AND coalesce(nullif(value, ''), 'none') <> 'none'),
h AS (SELECT entity_id, list(comment ORDER BY comment) FILTER (WHERE bucket = 'host') AS host_comments,
             list(comment ORDER BY comment) FILTER (WHERE bucket = 'guest') AS guest_comments FROM m GROUP BY entity_id),
p AS (SELECT e.entity_id, replace(replace(coalesce(commentnum, 'none'), '(', ''), ')', '') AS commentnum,
        coalesce(edu, 'none') AS edu, coalesce(locality, 'none') AS locality, coalesce(name, 'none') AS name,
        coalesce(host_comments, []::VARCHAR[]) AS host_comments, coalesce(guest_comments, []::VARCHAR[]) AS guest_comments
      FROM e LEFT JOIN a USING (entity_id) LEFT JOIN h USING (entity_id))
"""

MERGE_LISTING_PROFILES_SQL = _PROFILE_SQL + "SELECT * FROM p"


def export_profiles_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The merged profiles as quoted CSV with a header, each comment list as a JSON array.

    Nothing is lost: the table returned is read back from the CSV in ``csv``, in a new run folder below
    ``out``.
    """
    folder = new_output(spark, "export_profiles_csv", out)
    merged = profiles.merge_profiles(_site_cells(spark, base))
    lists = [f.name for f in merged.schema.fields if f.dataType.typeName() == "array"]
    # profiles hold no nulls; a null marker that no text contains keeps empty values from being read as null
    layout = {"nullValue": "\x01null\x01", "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    flat = merged.withColumns({c: F.to_json(c) for c in lists})
    flat.write.options(**layout, quoteAll=True).csv(f"{folder}/csv")
    back = spark.read.schema(flat.schema).options(**layout, multiLine=True).csv(f"{folder}/csv")
    return back.withColumns({c: F.from_json(c, "array<string>") for c in lists})


def profile_record_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merged profiles rendered as ``id"<TAB>field"field...`` lines, written as plain text."""
    folder = output_folder(spark, "profile_record_lines", out)
    lines = materialize(profiles.profile_lines(profiles.merge_profiles(_site_cells(spark, base))), f"{folder}/records")
    write_lines(lines, "line", f"{folder}/lines")
    return lines


PROFILE_RECORD_LINES_SQL = _PROFILE_SQL + (
    "SELECT entity_id, entity_id || '\"' || chr(9) || array_to_string("
    "list_concat([commentnum, edu, locality, name], host_comments, guest_comments), '\"') AS line FROM p"
)


def export_listing_table(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    columns: tuple[str, ...] = LISTING_EXPORT_COLUMNS,
    sep: str = ",",
    name: str = "listing",
    run_date: date | None = None,
) -> DataFrame:
    """The listing table's scalar attributes as one delimited line per row key, exported by date."""
    return export_cell_table(spark, base, "listing_cells", columns, sep, name, out, run_date)


def export_cell_table(
    spark: SparkSession,
    base: str,
    table: str,
    columns: tuple[str, ...],
    sep: str,
    name: str,
    out: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export of a cell table: ``entity_id<TAB>`` then ``sep + value`` per column, one line per row key.

    Columns are qualifiers, whatever their text; one may occur twice. Values are the current ones; absent columns give empty fields and a row key holding none of
    the columns still gets its line. Lines are written in row-key order into
    ``<out>/file<name>-<y>-<m>-<d>``, which must not exist.
    """
    folder = output_folder(spark, f"export_{table}", out)
    values = [F.col(f"_values.c{i}") for i in range(len(columns))]
    rows = current_values(read_cells(spark, base, table), columns).withColumn("entity_id", entity_id("row_key"))
    records = rows.select("row_key", "entity_id", delimited_values(F.col("entity_id"), values, sep).alias("line"))
    result = materialize(records, f"{run_folder(spark, f'export_{table}')}/records")
    write_dated_export(result, "line", ["row_key"], folder, name, run_date)
    return result


def export_table_by_arguments(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    arguments: tuple[str, str, str, str] = ("house_cells", "house_address0%house_address1%price%rooms", "|", "houses"),
    run_date: date | None = None,
) -> DataFrame:
    """A dated export of any cell table, chosen by four texts: table, ``%``-separated columns, separator, name."""
    table, columns, sep, name = arguments
    if table not in CELL_DUMPS:
        raise ValueError(f"unknown cell table {table!r}; there are {', '.join(CELL_DUMPS)}")
    return export_cell_table(spark, base, table, tuple(columns.split("%")), sep, name, out, run_date)


def export_lines_sql(table: str, columns: tuple[str, ...], sep: str) -> str:
    """Cross-check statement for :func:`export_cell_table`."""
    picks = ", ".join(
        f"coalesce(arg_max_null(value, (family, coalesce(ts, 0), value IS NOT NULL, value, ts IS NOT NULL, ts)) "
        f"FILTER (WHERE qualifier = '{c}'), '')"
        for c in columns
    )
    fields = " || ".join(f"'{sep}' || f[{i + 1}]" for i in range(len(columns)))
    return f"""
SELECT row_key, {ENTITY_SQL} AS entity_id, {ENTITY_SQL} || chr(9) || {fields} AS line
FROM (SELECT row_key, [{picks}] AS f FROM {table} GROUP BY row_key)
"""


EXPORT_LISTING_TABLE_SQL = export_lines_sql("listing_cells", LISTING_EXPORT_COLUMNS, ",")
EXPORT_TABLE_BY_ARGUMENTS_SQL = export_lines_sql("house_cells", ("house_address0", "house_address1", "price", "rooms"), "|")
