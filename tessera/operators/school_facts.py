"""Scraped school facts as typed columns, with the values that can't be read set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import filter_family, newest_cells, select_qualifiers
from tessera.operators.ordering import cast_fields

#: Output column and type of each qualifier.
FACTS = {
    "Institution Name": ("name", "string"),
    "School ID": ("school_id", "string"),
    "Type": ("type", "string"),
    "Locale": ("locale", "string"),
    "Mailing Address": ("address", "string"),
    "District and County": ("county", "string"),
    "Phone": ("phone", "string"),
    "Total Students": ("students", "int"),
    "Total Teachers (FTE)": ("teachers", "double"),
    "Student/Teacher Ratio": ("ratio", "double"),
    "Charter": ("charter", "boolean"),
    "Magnet": ("magnet", "boolean"),
}
#: What a readable value of a type looks like; text is always readable.
READABLE = {
    "int": r"\A[0-9]{1,9}\z",
    "double": r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z",
    "boolean": r"(?i)\A(yes|no)\z",
}
MISSING = ("", "none", "n/a")


def _named(*kinds: str) -> list[str]:
    return [name for name, (_, kind) in FACTS.items() if kind in kinds]


def school_facts(cells: DataFrame) -> DataFrame:
    """Current property cells with their ``fact`` and whether it is ``readable``.

    A fact is the value without outer spaces, null where it is missing. Missing facts are readable.
    """
    text = F.trim("value")
    checks = [F.when(F.col("qualifier").isin(_named(kind)), F.col("fact").rlike(pattern)) for kind, pattern in READABLE.items()]
    return (
        newest_cells(filter_family(cells))
        .withColumn("fact", F.when(~F.lower(text).isin(*MISSING), text))
        .withColumn("readable", F.coalesce(*checks, F.lit(True)))
        .select("row_key", "qualifier", "fact", "readable")
    )


def unreadable_facts(facts: DataFrame) -> DataFrame:
    """``row_key``, ``qualifier`` and ``value`` of the facts that can't be read as their type."""
    return select_qualifiers(facts, _named(*READABLE)).where(~F.col("readable")).select("row_key", "qualifier", F.col("fact").alias("value"))


def school_table(facts: DataFrame) -> DataFrame:
    """One typed row per row key; ``n_unreadable`` counts its facts that are null for being unreadable."""
    columns = [F.max(F.when((F.col("qualifier") == name) & F.col("readable"), F.col("fact"))).alias(column) for name, (column, _) in FACTS.items()]
    wide = facts.groupBy("row_key").agg(*columns, F.count_if(~F.col("readable")).cast("int").alias("n_unreadable"))
    return cast_fields(wide, {column: kind for column, kind in FACTS.values() if kind in READABLE})
