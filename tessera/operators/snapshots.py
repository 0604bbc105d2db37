"""Keeping a snapshot of current cells up to date: new deliveries are merged into it, old ones aren't read again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_KEY, version_order


def merge_delivery(snapshot: DataFrame, delivery: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The refreshed snapshot, and for each cell of ``delivery`` what it did to it.

    A cell keeps its newest version, wherever it comes from, so a late old version replaces nothing and the
    same delivery may come twice. ``change`` is ``added``, ``changed`` or ``same`` for delivered cells, null
    for all others; ``old_value`` is the value in ``snapshot``. One aggregation does it, and the delivery's many
    versions of one cell are reduced before the shuffle.
    """
    keys = [*extra_keys, *CELL_KEY]
    both = snapshot.select(*keys, "value", "ts", F.lit(False).alias("_new")).unionByName(
        delivery.select(*keys, "value", "ts", F.lit(True).alias("_new"))
    )
    merged = both.groupBy(*keys).agg(
        F.max(version_order()).alias("_v"), F.max(F.when(~F.col("_new"), version_order())).alias("_old"), F.max("_new").alias("_new")
    )
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(~F.col("_old.value").eqNullSafe(F.col("_v.value")), "changed")
        .otherwise("same")
    )
    return merged.select(
        *keys, F.when(F.col("_new"), change).alias("change"), F.col("_old.value").alias("old_value"), F.col("_v.value").alias("value"), F.col("_v.ts").alias("ts")
    )
