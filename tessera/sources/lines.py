"""Parsers that turn raw text lines into records: key/value pairs, friend lists and link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    FIELD_WHITESPACE,
    FRIEND_SEPARATORS,
    first_tab_key,
    first_tab_value,
    has_tab,
    is_int32_text,
    runs_of,
)
from tessera.operators.ordering import dealt

#: About the fewest bytes that a listed friend takes, with its separator.
NAME_BYTES = 4


def parse_key_values(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key``, ``value`` (text after the first tab, ``''`` without one) and ``has_tab`` per line."""
    return lines.select(
        first_tab_key(line).alias("key"),
        first_tab_value(line).alias("value"),
        has_tab(line).alias("has_tab"),
    )


def split_valid_int_pairs(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Key/value lines split into valid ``(key, value int)`` rows and the invalid lines.

    A value is valid when it is an optional sign then ASCII digits within the 32-bit range; lines
    without a tab, padded, decimal, textual or out-of-range values are invalid.
    """
    parsed = lines.select(
        F.col(line).alias("line"),
        first_tab_key(line).alias("key"),
        first_tab_value(line).alias("value"),
    ).withColumn("valid", has_tab("line") & is_int32_text("value"))
    valid = parsed.where("valid").select("key", F.col("value").cast("int").alias("value"))
    invalid = parsed.where(~F.col("valid")).select("line", "key", "value")
    return valid, invalid


def friend_lists(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per line: ``person`` (text before the first tab, the whole line without one),
    ``friends`` (runs of characters other than space and tab after it) and ``has_tab``."""
    return lines.select(
        first_tab_key(line).alias("person"),
        runs_of(first_tab_value(line), FRIEND_SEPARATORS).alias("friends"),
        has_tab(line).alias("has_tab"),
    )


def listed_friends(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every ``(person, friend)`` occurrence, repeats and self-listings included."""
    return friend_lists(lines, line).select("person", F.explode("friends").alias("friend"))


def friend_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct directed edges ``(src, dst)`` with ``src != dst``: who lists whom.

    A single part of a file may hold many millions of edges. So lines are dealt out by the length of their text
    before they are taken apart, and edges before repeats are dropped.
    """
    text = lines.agg(F.coalesce(F.sum(F.octet_length(line)), F.lit(0))).first()[0]
    edges = (
        listed_friends(dealt(lines.select(line), text // NAME_BYTES, line).distinct(), line)
        .where(F.col("person") != F.col("friend"))
        .select(F.col("person").alias("src"), F.col("friend").alias("dst"))
    )
    return dealt(edges, text // NAME_BYTES, "src", "dst").distinct()


def link_lists(lines: DataFrame, line: str = "line") -> DataFrame:
    """``page`` and ``targets`` per non-blank line: its whitespace-separated fields, first and rest."""
    fields = runs_of(line, FIELD_WHITESPACE)
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") > 0)
        .select(F.get("f", 0).alias("page"), F.slice("f", 2, F.size("f") - 1).alias("targets"))
    )


def link_occurrences(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every link occurrence ``(src, dst)``: repeated targets, repeated lines and self-links all count."""
    return link_lists(lines, line).select(F.col("page").alias("src"), F.explode("targets").alias("dst"))
