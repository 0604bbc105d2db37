"""Shared pieces of the jobs: reading sources, materialising results, and SQL fragments."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder
from tessera.sources import fs

SITE_TABLES = ("listing_cells", "host_cells")
CELL_DUMPS = ("listing_cells", "host_cells", "school_cells", "house_cells")


def output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else run_folder(spark, job)


def new_output(spark: SparkSession, job: str, out: str | None) -> str:
    """A new folder for this run's outputs below ``out``, so that a rerun replaces what readers see.

    :func:`current_output` names the newest finished run.
    """
    if not out:
        return run_folder(spark, job)
    return f"{out.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_output(spark: SparkSession, out: str, name: str) -> str | None:
    """The output called ``name`` of the newest run below ``out`` that finished it."""
    runs = [f"{out.rstrip('/')}/{run}/{name}" for run in fs.child_names(spark, out) if run.startswith("run-")]
    return next((path for path in reversed(runs) if fs.is_complete(spark, path)), None)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame over the written files.

    Later sinks then read the stored result instead of recomputing the plan, and the lineage is
    cut, so a lost executor costs a re-read rather than a re-run.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def current_cells_sql(table: str, where: str = "TRUE") -> str:
    """SQL for the current version of every cell of ``table`` (used by the cross-check statements)."""
    return (
        "(SELECT row_key, family, qualifier, value, ts FROM (SELECT *, row_number() OVER ("
        "PARTITION BY row_key, family, qualifier ORDER BY coalesce(ts, 0) DESC, value DESC NULLS LAST, "
        f"ts DESC NULLS LAST) AS rn FROM {table} WHERE {where}) WHERE rn = 1)"
    )


ENTITY_SQL = "coalesce(nullif(split_part(row_key, '$', 2), ''), row_key)"
BUCKET_SQL = (
    "CASE WHEN contains(qualifier, 'host_comment') THEN 'host' "
    "WHEN regexp_full_match(qualifier, 'comment[0-9]') THEN 'guest' ELSE 'scalar' END"
)


def site_cells_sql() -> str:
    """Current property cells of the listing (source 0) and host (source 1) tables with entity ids."""
    parts = [
        f"SELECT {i} AS source_idx, *, {ENTITY_SQL} AS entity_id FROM {current_cells_sql(t, "family = 'property'")}"
        for i, t in enumerate(SITE_TABLES)
    ]
    return "(" + " UNION ALL ".join(parts) + ")"
