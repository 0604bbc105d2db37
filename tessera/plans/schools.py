"""Jobs over the school directory table: missing-value counts, blank-row rules, pruning, export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import entity_id
from tessera.operators.cells import flag_blank_rows, keep_rows, missing_counts, newest_cells, pivot_newest, populated_rows
from tessera.operators.school_facts import FACTS, READABLE, school_facts, school_table, unreadable_facts
from tessera.plans.common import ENTITY_SQL, current_cells_sql, materialize, new_output, output_folder
from tessera.plans.sites import export_cell_table, export_lines_sql
from tessera.sources.sinks import snapshot_path, write_lines, write_lines_once, write_snapshot
from tessera.sources.tables import read_cells, table_path

SCHOOL_EXPORT_COLUMNS = ("Institution Name", "Phone", "Locale", "Total Students", "Mailing Address")
RESERVED_META_CELLS = 5
BLANK_NONE_COUNT = 6


def _current(spark: SparkSession, base: str) -> DataFrame:
    return newest_cells(read_cells(spark, base, "school_cells"))


def school_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per school row: ``none`` cells, missing cells (``none``, ``''``, null) and all current cells."""
    return missing_counts(_current(spark, base))


_COUNTS_SQL = f"""
SELECT row_key,
       count(*) FILTER (WHERE family = 'property' AND value = 'none') AS n_none,
       count(*) FILTER (WHERE family = 'property' AND (value IS NULL OR value IN ('none', ''))) AS n_missing,
       count(*) AS n_cells
FROM {current_cells_sql('school_cells')} GROUP BY row_key
"""

SCHOOL_MISSING_COUNTS_SQL = _COUNTS_SQL


def flag_blank_schools(spark: SparkSession, base: str) -> DataFrame:
    """Each school row flagged blank when all cells but the five bookkeeping ones are missing."""
    return flag_blank_rows(_current(spark, base), reserved=RESERVED_META_CELLS)


FLAG_BLANK_SCHOOLS_SQL = f"""
SELECT row_key, {ENTITY_SQL} AS entity_id, n_missing = n_cells - {RESERVED_META_CELLS} AS is_blank FROM ({_COUNTS_SQL})
"""


def list_populated_schools(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Entity ids of school rows whose count of ``none`` cells is not exactly six, one per line."""
    folder = output_folder(spark, "list_populated_schools", out)
    ids = materialize(populated_rows(_current(spark, base), n=BLANK_NONE_COUNT), f"{folder}/rows")
    write_lines(ids, "entity_id", f"{folder}/ids")
    return ids


LIST_POPULATED_SCHOOLS_SQL = f"""
SELECT row_key, {ENTITY_SQL} AS entity_id FROM ({_COUNTS_SQL}) WHERE n_none <> {BLANK_NONE_COUNT}
"""


def prune_blank_schools(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A new snapshot of the school table without blank rows, plus the ids of kept rows.

    The input is never touched; the snapshot goes to ``<out>/snapshot-<id>`` and the kept ids to
    ``<out>/kept_ids-<id>``, each published whole, with an id that stands for the input. Rerunning on the
    same input after a stop returns the same snapshot, and pruning the snapshot again removes nothing more.
    """
    folder = output_folder(spark, "prune_blank_schools", out)
    return prune_blank_rows(spark, read_cells(spark, base, "school_cells"), folder, [table_path(base, "school_cells")])


def prune_blank_rows(spark: SparkSession, cells: DataFrame, folder: str, inputs: list[str]) -> DataFrame:
    current = newest_cells(cells)
    flags = flag_blank_rows(current, reserved=RESERVED_META_CELLS)
    kept = flags.where(~F.col("is_blank"))
    snapshot = keep_rows(current, kept)
    result = spark.read.parquet(write_snapshot(snapshot, snapshot_path(spark, folder, "snapshot", inputs), inputs))
    kept_ids = result.select("row_key").distinct().select(entity_id("row_key").alias("id"))
    write_lines_once(kept_ids, "id", snapshot_path(spark, folder, "kept_ids", inputs))
    return result


PRUNE_BLANK_SCHOOLS_SQL = f"""
WITH cur AS {current_cells_sql('school_cells')}
SELECT * FROM cur WHERE row_key IN (SELECT row_key FROM ({_COUNTS_SQL}) WHERE NOT (n_missing = n_cells - {RESERVED_META_CELLS}))
"""


def export_school_table(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    columns: tuple[str, ...] = SCHOOL_EXPORT_COLUMNS,
    sep: str = ";",
    name: str = "school",
    run_date: date | None = None,
) -> DataFrame:
    """The school table as one ``;``-delimited line per row key with the chosen columns, by date."""
    return export_cell_table(spark, base, "school_cells", columns, sep, name, out, run_date)


EXPORT_SCHOOL_TABLE_SQL = export_lines_sql("school_cells", SCHOOL_EXPORT_COLUMNS, ";")


def export_school_csv(
    spark: SparkSession, base: str, out: str | None = None, columns: tuple[str, ...] = SCHOOL_EXPORT_COLUMNS
) -> DataFrame:
    """The school table as a quoted CSV with a header: ``row_key``, ``entity_id`` and one column per
    chosen qualifier (current values, null when absent), in row-key order.

    Unlike the delimited line layout, quoting keeps values that contain the separator, quotes or
    line breaks intact, and leading or trailing spaces are preserved. The CSV goes to
    ``<out>/csv``; the folder must not exist.
    """
    folder = output_folder(spark, "export_school_csv", out)
    wide = pivot_newest(read_cells(spark, base, "school_cells"), columns, fill=None)
    table = wide.select("row_key", entity_id("row_key").alias("entity_id"), *[F.col(f"`{c}`") for c in columns])
    result = materialize(table, f"{folder}/table")
    (
        result.orderBy("row_key")
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/csv")
    )
    return result


def _csv_columns_sql(table: str, columns: tuple[str, ...]) -> str:
    picks = ", ".join(
        f"arg_max_null(value, (family, coalesce(ts, 0), value IS NOT NULL, value, ts IS NOT NULL, ts)) "
        f"FILTER (WHERE qualifier = '{c}') AS \"{c}\""
        for c in columns
    )
    return f"SELECT row_key, {ENTITY_SQL} AS entity_id, {picks} FROM {table} GROUP BY row_key"


EXPORT_SCHOOL_CSV_SQL = _csv_columns_sql("school_cells", SCHOOL_EXPORT_COLUMNS)


def school_directory(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The scraped school facts as one typed row per school.

    The table goes to ``table`` in the run folder. Values that can't be read as their type are null there
    and kept in ``unreadable`` with their row key and qualifier.
    """
    folder = new_output(spark, "school_directory", out)
    facts = materialize(school_facts(read_cells(spark, base, "school_cells")), f"{folder}/facts")
    materialize(unreadable_facts(facts), f"{folder}/unreadable")
    return materialize(school_table(facts), f"{folder}/table")


def _school_directory_sql() -> str:
    checks = {kind: pattern.replace(r"\A", "").replace(r"\z", "") for kind, pattern in READABLE.items()}
    rule = " ".join(f"WHEN qualifier = '{name}' THEN regexp_full_match(fact, '{checks[kind]}')" for name, (_, kind) in FACTS.items() if kind in checks)
    typed = {"string": "VARCHAR", "int": "INT", "double": "DOUBLE", "boolean": "VARCHAR"}
    columns = []
    for name, (column, kind) in FACTS.items():
        pick = f"max(fact) FILTER (WHERE qualifier = '{name}' AND readable)::{typed[kind]}"
        columns.append(f"{f'lower({pick}) = $$yes$$' if kind == 'boolean' else pick} AS {column}")
    return f"""
WITH t AS (SELECT row_key, qualifier, trim(value, ' ') AS v FROM {current_cells_sql('school_cells', "family = 'property'")}),
f AS (SELECT row_key, qualifier, CASE WHEN lower(v) NOT IN ('', 'none', 'n/a') THEN v END AS fact FROM t),
r AS (SELECT *, coalesce(CASE {rule} END, true) AS readable FROM f)
SELECT row_key, {', '.join(columns)}, (count(*) FILTER (WHERE NOT readable))::INT AS n_unreadable FROM r GROUP BY row_key
"""


SCHOOL_DIRECTORY_SQL = _school_directory_sql()
