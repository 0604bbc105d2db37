"""Key/value line jobs over ``kv_lines`` (``key<TAB>integer``): parsing, quarantine, sorted groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import positions_within_groups
from tessera.plans.common import materialize, output_folder
from tessera.sources.lines import parse_key_values as parse_lines
from tessera.sources.lines import split_valid_int_pairs
from tessera.sources.sinks import write_grouped_report, write_lines
from tessera.sources.tables import read_lines

GROUP_RULE = "-" * 22


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "kv_lines")


def parse_key_values(spark: SparkSession, base: str) -> DataFrame:
    """Every line split at its first tab into key and value text, with whether it had a tab."""
    return parse_lines(_lines(spark, base))


_SPLIT_SQL = """
WITH s AS (SELECT line, split_part(line, chr(9), 1) AS key,
                  CASE WHEN contains(line, chr(9)) THEN substr(line, position(chr(9) IN line) + 1) ELSE '' END AS value,
                  contains(line, chr(9)) AS has_tab FROM kv_lines),
v AS (SELECT *, has_tab AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL AS valid FROM s)
"""

PARSE_KEY_VALUES_SQL = _SPLIT_SQL + "SELECT key, value, has_tab FROM s"


def invalid_kv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines whose value is not a 32-bit integer, with their number of occurrences."""
    _, invalid = split_valid_int_pairs(_lines(spark, base))
    return invalid.groupBy("line", "key", "value").agg(F.count(F.lit(1)).alias("n_lines"))


INVALID_KV_LINES_SQL = _SPLIT_SQL + "SELECT line, key, value, count(*) AS n_lines FROM v WHERE NOT valid GROUP BY ALL"


def sorted_key_groups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Valid lines with the 1-based place of their value within the key, values ascending.

    Invalid lines go to ``<out>/quarantine``; the report in ``<out>/report`` has a rule of 22
    dashes before each key's group, groups in key order and values ascending. Positions are
    computed over range partitions, so a key holding a large share of all lines is still
    sorted by many tasks.
    """
    folder = output_folder(spark, "sorted_key_groups", out)
    valid, invalid = split_valid_int_pairs(_lines(spark, base))
    write_lines(invalid, "line", f"{folder}/quarantine")
    placed = positions_within_groups(valid, "key", ["value"], pos_col="pos")
    result = materialize(placed.select("key", "value", F.col("pos").cast("int").alias("pos")), f"{folder}/table")
    line = F.concat(F.col("key"), F.lit("\t"), F.col("value").cast("string"))
    write_grouped_report(result, "key", [F.col("pos")], line, GROUP_RULE, f"{folder}/report")
    return result


SORTED_KEY_GROUPS_SQL = _SPLIT_SQL + """
SELECT key, value::INTEGER AS value, row_number() OVER (PARTITION BY key ORDER BY value::INTEGER)::INTEGER AS pos FROM v WHERE valid
"""
