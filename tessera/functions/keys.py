"""Row-key expressions for composite keys of the form ``prefix$entity``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_id(row_key: Column | str = "row_key") -> Column:
    """The entity a row key names: its second ``$`` segment, or the whole key when that is absent or empty.

    ``a$1$z`` gives ``1``; ``plain`` and ``a$`` are returned unchanged.
    """
    rk = _col(row_key)
    return F.coalesce(F.nullif(F.split_part(rk, F.lit("$"), F.lit(2)), F.lit("")), rk)


def key_form(row_key: Column | str = "row_key") -> Column:
    """How a row key deviates from ``prefix$entity``; null for a well-formed key.

    ``no_segment``: no ``$`` at all. ``empty_segment``: the second segment is empty (``a$``, ``a$$1``).
    ``extra_segment``: three or more segments with a non-empty second one.
    """
    rk = _col(row_key)
    n_dollars = F.length(rk) - F.length(F.replace(rk, F.lit("$"), F.lit("")))
    return (
        F.when(n_dollars == 0, F.lit("no_segment"))
        .when(F.split_part(rk, F.lit("$"), F.lit(2)) == "", F.lit("empty_segment"))
        .when(n_dollars >= 2, F.lit("extra_segment"))
    )
