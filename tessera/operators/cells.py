"""Operators on cell tables: one row per cell version ``(row_key, family, qualifier, value, ts)``.

A cell is ``(row_key, family, qualifier)``; its current version is the one with the greatest
``ts`` (a null ``ts`` counts as 0), ties going to the greatest value with null lowest. Every
operator here works on the long cell layout, so qualifiers stay data and no schema is inferred.

Aggregations group by the full cell key or by row key and rely on Spark's partial aggregation:
a row key or cell with very many versions is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import entity_id, key_form

CELL_KEY = ("row_key", "family", "qualifier")
MISSING_VALUES = ("none", "")
HOST_COMMENT = "host_comment"
GUEST_COMMENT_PATTERN = r"\Acomment[0-9]\z"
LATE_COMMENT_PATTERN = r"\Acomment[0-9]{2,}\z"


def version_order(value: Column | str = "value", ts: Column | str = "ts") -> Column:
    """A struct whose maximum is the current version: greatest ts (null as 0), then greatest value."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.struct(F.coalesce(t, F.lit(0)).alias("t"), v.alias("value"), t.alias("ts"))


def newest_cells(cells: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The current version of every cell, as a full scan of a versioned table returns it.

    ``extra_keys`` (such as ``source_idx``) are grouped on too, so several tables stacked by
    :func:`union_cells` are resolved each on its own in one aggregation.
    """
    keys = [*extra_keys, *CELL_KEY]
    return (
        cells.groupBy(*keys)
        .agg(F.max(version_order()).alias("_v"))
        .select(*keys, F.col("_v.value").alias("value"), F.col("_v.ts").alias("ts"))
    )


def union_cells(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack cell tables, tagging each row with the position of its table as ``source_idx``."""
    tagged = [t.select(F.lit(i).cast("int").alias("source_idx"), *t.columns) for i, t in enumerate(tables)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def with_entity_id(df: DataFrame, row_key: str = "row_key", name: str = "entity_id") -> DataFrame:
    return df.withColumn(name, entity_id(row_key))


def filter_family(cells: DataFrame, family: str = "property") -> DataFrame:
    """Cells of one column family; exact and case-sensitive, pushed down to the scan."""
    return cells.where(F.col("family") == family)


def select_qualifiers(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cells whose qualifier is one of ``names``, whatever their family."""
    return cells.where(F.col("qualifier").isin(list(names)))


def comment_bucket(qualifier: Column | str = "qualifier") -> Column:
    """``host`` for qualifiers containing ``host_comment``; ``guest`` for exactly ``comment`` plus
    one digit; ``scalar`` otherwise. Case-sensitive, first match wins."""
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return (
        F.when(q.contains(HOST_COMMENT), F.lit("host"))
        .when(q.rlike(GUEST_COMMENT_PATTERN), F.lit("guest"))
        .otherwise(F.lit("scalar"))
    )


def fill_missing(value: Column | str = "value", fill: str = "none") -> Column:
    """Null or ``''`` becomes ``fill``; other values, a real ``none`` included, stay as they are."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.nullif(v, F.lit("")), F.lit(fill))


def is_missing(value: Column | str = "value") -> Column:
    """True for null, ``''`` and ``none`` (exact and case-sensitive)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | v.isin(*MISSING_VALUES)


def find_cells(cells: DataFrame, needle: str, scope: Sequence[str] = ("family", "qualifier", "value")) -> DataFrame:
    """Cells whose columns in ``scope`` contain ``needle`` (case-sensitive substring); null never matches."""
    cond = F.lit(False)
    for c in scope:
        cond = cond | F.coalesce(F.col(c).contains(needle), F.lit(False))
    return cells.where(cond)


def missing_counts(current: DataFrame, family: str = "property") -> DataFrame:
    """Per row key: ``n_none`` (cells of ``family`` equal to ``none``), ``n_missing`` (``none``, ``''``
    or null) and ``n_cells`` (current cells of every family)."""
    in_family = F.col("family") == family
    return current.groupBy("row_key").agg(
        F.count_if(in_family & (F.col("value") == "none")).alias("n_none"),
        F.count_if(in_family & is_missing("value")).alias("n_missing"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def flag_blank_rows(current: DataFrame, reserved: int = 5, family: str = "property") -> DataFrame:
    """``is_blank`` per row key: all cells but the ``reserved`` bookkeeping ones are missing values."""
    counts = missing_counts(current, family)
    return counts.select(
        "row_key", entity_id("row_key").alias("entity_id"), (F.col("n_missing") == F.col("n_cells") - reserved).alias("is_blank")
    )


def populated_rows(current: DataFrame, n: int = 6, family: str = "property") -> DataFrame:
    """Row keys whose count of ``none`` cells in ``family`` is not exactly ``n`` (so ``n + 1`` is kept)."""
    counts = missing_counts(current, family)
    return counts.where(F.col("n_none") != n).select("row_key", entity_id("row_key").alias("entity_id"))


def delete_rows(cells: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Every cell except those of the row keys in ``keys``."""
    return cells.join(keys.select(key).distinct(), key, "left_anti")


def keep_rows(cells: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Only the cells of the row keys in ``keys``; a key listed twice does not repeat cells."""
    return cells.join(keys.select(key), key, "left_semi")


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """``cells`` with the cells of ``updates`` added or replaced; the row's other cells stay."""
    cols = cells.columns
    return cells.join(updates.select(*CELL_KEY), list(CELL_KEY), "left_anti").unionByName(updates.select(*cols))


def cell_version_stats(cells: DataFrame, source: str | None = None) -> DataFrame:
    """Per cell: rows, distinct ``(ts, value)`` versions (null counting as a value) and newest ts.

    ``cells`` may already carry a ``source`` column (stacked tables); otherwise ``source`` names it.
    """
    cells = _with_source(cells, source)
    return cells.groupBy("source", *CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("ts", "value")).alias("n_versions"),
        F.max("ts").alias("max_ts"),
    )


def repeated_rows(cells: DataFrame, source: str | None = None) -> DataFrame:
    """Rows identical in all five columns that occur more than once, with their number of copies."""
    cols = ["source", *CELL_KEY, "value", "ts"]
    return (
        _with_source(cells, source)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def malformed_keys(cells: DataFrame, source: str | None = None) -> DataFrame:
    """Row keys that do not have the form ``prefix$entity``, with their kind and number of rows."""
    return (
        _with_source(cells, source)
        .groupBy("source", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("source", "row_key", key_form("row_key").alias("kind"), "n_rows")
        .where(F.col("kind").isNotNull())
    )


def _with_source(cells: DataFrame, source: str | None) -> DataFrame:
    if source is not None:
        return cells.withColumn("source", F.lit(source))
    if "source" not in cells.columns:
        raise ValueError("pass source= or a table with a source column")
    return cells


def pivot_newest(
    cells: DataFrame, columns: Sequence[str], key: str = "row_key", fill: str | None = ""
) -> DataFrame:
    """One wide row per ``key``: the current value of each qualifier in ``columns``, in that order.

    When several families hold a qualifier, the greatest family name wins. Rows holding none of
    the columns still appear. A single aggregation resolves versions and families at once:
    the maximum of ``(family, ts, value)`` per column, so no intermediate cell table is shuffled.
    """
    names = list(columns)
    if len({n.lower() for n in names}) != len(names) or key.lower() in {n.lower() for n in names}:
        raise ValueError("column names must be distinct (ignoring case) and differ from the key")
    wide = current_values(cells, names, key)
    values = [F.col(f"_values.c{i}") for i in range(len(names))]
    return wide.select(key, *[(v if fill is None else F.coalesce(v, F.lit(fill))).alias(n) for v, n in zip(values, names)])


def current_values(cells: DataFrame, qualifiers: Sequence[str], key: str = "row_key") -> DataFrame:
    """Per ``key`` a struct ``_values`` with the fields ``c0, c1, ...``: the current value of each qualifier.

    Qualifiers are data here, so any text may be one, and one may be asked for twice.
    """
    order = F.struct(F.col("family"), F.coalesce(F.col("ts"), F.lit(0)).alias("t"), F.col("value"), F.col("ts"))
    newest = F.struct(*[F.max(F.when(F.col("qualifier") == q, order)).alias(f"c{i}") for i, q in enumerate(qualifiers)])
    wide = cells.groupBy(key).agg(newest.alias("_newest"))
    return wide.select(key, F.struct(*[F.col(f"_newest.c{i}.value").alias(f"c{i}") for i in range(len(qualifiers))]).alias("_values"))


def delimited_values(key: Column, values: Sequence[Column], sep: str) -> Column:
    """``key``, a tab, then ``sep + value`` for every value, the first included; no quoting, null gives ``''``."""
    return F.concat(key, F.lit("\t"), *[part for v in values for part in (F.lit(sep), F.coalesce(v, F.lit("")))])


def delimited_records(wide: DataFrame, key: str, columns: Sequence[str], sep: str) -> Column:
    """:func:`delimited_values` of a wide table's columns."""
    return delimited_values(F.col(key), [F.col(f"`{c}`") for c in columns], sep)


def drop_missing(cells: DataFrame, sentinel: str = "none", value: str = "value") -> DataFrame:
    """Cells whose value is not the ``sentinel``; apply :func:`fill_missing` first so empty values count."""
    return cells.where(F.col(value) != sentinel)


def strip_count_parens(df: DataFrame, col: str) -> DataFrame:
    """Remove every ``(`` and ``)`` from a count written as ``(n)``; the result stays text (``()`` gives ``''``)."""
    return df.withColumn(col, F.translate(F.col(col), "()", ""))


def cells_from_wide(df: DataFrame, key: str, family: str, ts: Column | None = None) -> DataFrame:
    """A wide table as cells: one ``(row_key, family, qualifier, value, ts)`` row per non-key column.

    Values are cast to text; a null value becomes an absent cell.
    """
    cols = [c for c in df.columns if c != key]
    text = df.select(F.col(key).cast("string").alias("row_key"), *[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    long = text.unpivot("row_key", cols, "qualifier", "value").where(F.col("value").isNotNull())
    stamp = ts if ts is not None else F.lit(0)
    return long.select("row_key", F.lit(family).alias("family"), "qualifier", "value", stamp.cast("bigint").alias("ts"))


def classify_with_rules(qualifier: Column | str, rules: Sequence[tuple[str, str]], default: str = "scalar") -> Column:
    """The bucket of the first rule whose regular expression matches the qualifier, else ``default``.

    The profile default is ``[("host", "host_comment"), ("guest", r"\\Acomment[0-9]\\z")]``: a
    qualifier containing ``host_comment`` is a host comment, exactly ``comment`` plus one digit a
    guest comment.
    """
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    out = None
    for bucket, pattern in rules:
        out = (F.when if out is None else out.when)(q.rlike(pattern), F.lit(bucket))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
