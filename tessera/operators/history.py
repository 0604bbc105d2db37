"""The change history of cells: which value a cell held, from when until when.

A cell's versions are put in order with a window. A cell with more than ``max_versions`` rows is cut into
spans of time first, so that its versions are ordered by several tasks; only one row for each span then
meets in one place, to carry the last value into the next span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_KEY
from tessera.session import ensure_checkpoint_dir

MAX_VERSIONS = 1_000_000
MAX_BROADCAST_KEYS = 10_000
#: Buckets in which rows are counted, for each ``max_versions`` rows: most then stay far below that number.
BUCKETS_PER_LIMIT = 10


def _few(table: DataFrame) -> DataFrame:
    """``table`` marked for a broadcast, unless it is too long for one."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table


def _spans(cells: DataFrame, keys: Sequence[str], max_versions: int) -> DataFrame | None:
    """The first times of the later spans of each cell with more than ``max_versions`` rows; none without such cells.

    All rows of a cell fall into one bucket, so only cells in buckets with that many rows are counted one by one.
    The times are stored, so that every later step cuts a cell at the same ones.
    """
    amount = cells.count()
    if amount <= max_versions:
        return None
    ensure_checkpoint_dir(cells.sparkSession)
    rows = F.col("_rows")
    bucket = F.pmod(F.xxhash64(*keys), F.lit(-(-BUCKETS_PER_LIMIT * amount // max_versions)))
    bucketed = cells.withColumn("_bucket", bucket)
    full = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).where(rows > max_versions).select("_bucket").checkpoint(eager=True)
    if full.isEmpty():
        return None
    crowded = bucketed.join(_few(full), "_bucket", "left_semi")
    large = crowded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(rows > max_versions).checkpoint(eager=True)
    if large.isEmpty():
        return None
    most = large.agg(F.max("_rows")).first()[0]
    shares = [i * max_versions / most for i in range(1, -(-most // max_versions))]
    hot = cells.join(_few(large), list(keys))
    starts = F.percentile_approx("valid_from", F.array(*map(F.lit, shares)), F.lit(100 * len(shares) + 100))
    return hot.groupBy(*keys).agg(F.array_distinct(starts).alias("_starts")).checkpoint(eager=True)


def _versions(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*keys, "valid_from").agg(F.max("value").alias("value"))


def _neighbour(rows: DataFrame, keys: Sequence[str], value: Column, before: bool, spanned: bool) -> DataFrame:
    """``rows`` with ``_near``: a struct of ``value`` in the cell's version just before or after, null if there is none.

    Both directions are read in the same order, so rows are sorted once.
    """
    step = F.lag if before else F.lead
    within = Window.partitionBy(*keys, *["_span"] * spanned).orderBy("valid_from")
    near = rows.withColumn("_near", step(F.struct(value.alias("v"))).over(within))
    if not spanned:
        return near
    last = F.max_by if before else F.min_by
    edges = rows.groupBy(*keys, "_span").agg(last(F.struct(value.alias("v")), "valid_from").alias("_edge"))
    edges = edges.withColumn("_edge", step("_edge").over(Window.partitionBy(*keys).orderBy("_span")))
    same = F.lit(True)
    for key in [*keys, "_span"]:
        same = same & near[key].eqNullSafe(edges[key])
    return near.join(edges, same, "left").select(*[near[c] for c in rows.columns], F.coalesce("_near", "_edge").alias("_near"))


def _periods(versions: DataFrame, keys: Sequence[str], spanned: bool) -> DataFrame:
    before = _neighbour(versions, keys, F.col("value"), True, spanned)
    changes = before.where(F.col("_near").isNull() | ~F.col("_near.v").eqNullSafe(F.col("value"))).drop("_near")
    after = _neighbour(changes, keys, F.col("valid_from"), False, spanned)
    return after.select(*keys, "value", "valid_from", F.col("_near.v").alias("valid_to"))


def value_periods(cells: DataFrame, extra_keys: Sequence[str] = (), max_versions: int = MAX_VERSIONS) -> DataFrame:
    """One row for each time a cell changed: its ``value`` from ``valid_from`` until ``valid_to``.

    A null ``ts`` counts as 0. Of several values with one ``ts`` only the greatest counts, null being the
    lowest. A version that repeats the value before it is no change. ``valid_to`` is null for the current
    value, so the periods of a cell leave no gap and don't overlap.
    """
    keys = [*extra_keys, *CELL_KEY]
    timed = cells.select(*keys, "value", F.coalesce("ts", F.lit(0)).alias("valid_from"))
    spans = _spans(timed, keys, max_versions)
    # a cell that isn't cut has few rows, so they are dealt out by cell at once: that serves every later step
    if spans is None:
        return _periods(_versions(timed.repartition(*keys), keys), keys, False)
    # each table of cells that are cut is no longer than rows / max_versions
    spans = _few(spans)
    ordinary = _versions(timed.join(spans, keys, "left_anti").repartition(*keys), keys)
    span = F.size(F.filter("_starts", lambda start: start <= F.col("valid_from")))
    cut = _versions(timed.join(spans, keys).withColumn("_span", span).drop("_starts"), [*keys, "_span"])
    return _periods(ordinary, keys, False).unionByName(_periods(cut, keys, True))
