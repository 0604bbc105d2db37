"""Entity profiles merged across several cell tables that name the same entities.

Input is the output of :func:`site_cells`: the current cells of each table, tagged with the
table's ``source_idx`` and the row's ``entity_id``. Later tables win over earlier ones, and
within a table the greater row key wins, so ``(source_idx, row_key)`` orders the candidates.

All per-entity work is one ``groupBy('entity_id')`` with partial aggregation. Comment arrays are
sets, deduplicated on the map side, so an entity with very many cells sends each map partition's
distinct comments, not its raw rows, through the shuffle. :func:`entity_cell_bags` keeps every
cell by definition, so its array is as large as the entity's cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import entity_id
from tessera.operators.cells import (
    LATE_COMMENT_PATTERN,
    comment_bucket,
    fill_missing,
    filter_family,
    newest_cells,
    union_cells,
)

PROFILE_ATTRIBUTES = ("commentnum", "edu", "locality", "name")


def site_cells(tables: Sequence[DataFrame], family: str | None = "property") -> DataFrame:
    """Current cells of each table (resolved per table), with ``source_idx`` and ``entity_id``.

    The family filter runs before the version resolution: a cell's family is part of its key, so
    the current version of a ``property`` cell never depends on other families.
    """
    stacked = union_cells(list(tables))
    if family is not None:
        stacked = filter_family(stacked, family)
    return newest_cells(stacked, extra_keys=["source_idx"]).withColumn("entity_id", entity_id("row_key"))


def classified(cells: DataFrame) -> DataFrame:
    return cells.withColumn("bucket", comment_bucket("qualifier"))


def qualifier_buckets(cells: DataFrame) -> DataFrame:
    """Every qualifier with its profile bucket and number of current cells."""
    return classified(cells).groupBy("qualifier", "bucket").agg(F.count(F.lit(1)).alias("n_cells")).select(
        "qualifier", "bucket", "n_cells"
    )


def latest_attributes(cells: DataFrame) -> DataFrame:
    """Per entity and scalar qualifier, the value of the cell with the greatest ``(source_idx, row_key)``.

    Null and ``''`` are shown as ``none``; a real ``none`` also wins.
    """
    scalar = classified(cells).where(F.col("bucket") == "scalar")
    best = F.max(F.struct("source_idx", "row_key", fill_missing("value").alias("value")))
    return scalar.groupBy("entity_id", "qualifier").agg(best.alias("_b")).select(
        "entity_id", "qualifier", F.col("_b.value").alias("value"), F.col("_b.source_idx").alias("source_idx")
    )


def entity_comments(cells: DataFrame) -> DataFrame:
    """Distinct ``(entity_id, bucket, comment)`` for host and guest comments, ``none`` dropped."""
    return (
        classified(cells)
        .where(F.col("bucket").isin("host", "guest"))
        .select("entity_id", "bucket", fill_missing("value").alias("comment"))
        .where(F.col("comment") != "none")
        .distinct()
    )


def merge_profiles(cells: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES) -> DataFrame:
    """One profile per entity: the scalar attributes and sorted distinct host and guest comments.

    Each attribute is the value of its exact qualifier from the greatest ``(source_idx, row_key)``,
    ``none`` when absent or empty; ``commentnum`` then loses its parentheses. Guest comments come
    from ``comment0`` to ``comment9`` only.

    Everything is one ``groupBy('entity_id')``: the attributes are maxima of
    ``(source_idx, row_key, value)`` structs and the comments are sets, which the map side already
    deduplicates, so an entity with very many cells ships its distinct comments, not its rows.
    """
    attrs = list(attributes)
    value = fill_missing("value")
    bucket = comment_bucket("qualifier")
    picks = [
        F.max(F.when(F.col("qualifier") == a, F.struct("source_idx", "row_key", value.alias("value")))).alias(a)
        for a in attrs
    ]
    host = F.when((bucket == "host") & (value != "none"), value)
    guest = F.when((bucket == "guest") & (value != "none"), value)
    merged = cells.groupBy("entity_id").agg(
        *picks,
        F.sort_array(F.collect_set(host)).alias("host_comments"),
        F.sort_array(F.collect_set(guest)).alias("guest_comments"),
    )
    cols = [F.col("entity_id")]
    for a in attrs:
        v = F.coalesce(F.col(f"{a}.value"), F.lit("none"))
        if a == "commentnum":
            v = F.translate(v, "()", "")
        cols.append(v.alias(a))
    return merged.select(*cols, "host_comments", "guest_comments")


def profile_lines(profiles: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES) -> DataFrame:
    """The quote-separated layout: ``id"<TAB>`` then attributes, host and guest comments joined by ``"``."""
    fields = F.concat(F.array(*[F.col(a) for a in attributes]), F.col("host_comments"), F.col("guest_comments"))
    return profiles.select("entity_id", F.concat(F.col("entity_id"), F.lit('"\t'), F.array_join(fields, '"')).alias("line"))


def entity_cell_bags(cells: DataFrame) -> DataFrame:
    """Per entity, all its current cells as one array sorted by ``(source_idx, row_key, qualifier)``."""
    item = F.struct(
        F.col("source_idx").cast("int").alias("source_idx"), "row_key", "qualifier", "value"
    )
    return cells.groupBy("entity_id").agg(F.sort_array(F.collect_list(item)).alias("cells"))


def cells_per_site(cells: DataFrame, n_sources: int = 2, names: Sequence[str] = ("n_listing", "n_host")) -> DataFrame:
    """Per entity, its number of current cells in each source table (0 when none)."""
    return cells.groupBy("entity_id").agg(
        *[F.count_if(F.col("source_idx") == i).alias(names[i]) for i in range(n_sources)]
    )


def ignored_comments(cells: DataFrame) -> DataFrame:
    """Per entity: cells ``comment10`` and up, which profiles ignore, and the ``comment0``-``comment9`` kept."""
    q = F.col("qualifier")
    return (
        classified(cells)
        .groupBy("entity_id")
        .agg(
            F.count_if(q.rlike(LATE_COMMENT_PATTERN)).alias("n_ignored"),
            F.count_if(F.col("bucket") == "guest").alias("n_kept"),
        )
        .where(F.col("n_ignored") > 0)
    )
