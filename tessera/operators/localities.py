"""Places named by the rental, home and school tables, each in its own way, and what they offer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import filter_family, pivot_newest

NUMBER = r"\A[0-9]{1,9}\z"


def place_name(text: Column) -> Column:
    """``text`` without outer spaces and in lower case; null where it names no place (``''`` and ``none``)."""
    name = F.lower(F.trim(text))
    return F.when(~name.isin("", "none"), name)


def whole_number(text: Column) -> Column:
    """The number written as one to nine ASCII digits, else null."""
    return F.when(text.rlike(NUMBER), text.cast("long"))


def listing_places(cells: DataFrame) -> DataFrame:
    """``place`` of each rental listing: its locality."""
    return pivot_newest(filter_family(cells), ["locality"], fill=None).select(place_name(F.col("locality")).alias("place"))


def house_places(cells: DataFrame) -> DataFrame:
    """``place`` and ``price`` of each home: the town before the region, and a price that may start with ``$``."""
    homes = pivot_newest(filter_family(cells), ["house_address1", "price"], fill=None)
    town = F.substring_index("house_address1", ",", 1)
    return homes.select(place_name(town).alias("place"), whole_number(F.regexp_replace("price", r"\A\$", "")).alias("price"))


def school_places(cells: DataFrame) -> DataFrame:
    """``place`` and ``students`` of each school: what follows the last comma of its address."""
    schools = pivot_newest(filter_family(cells), ["Mailing Address", "Total Students"], fill=None)
    address = F.col("Mailing Address")
    return schools.select(
        place_name(F.when(address.contains(","), F.substring_index(address, ",", -1))).alias("place"),
        whole_number(F.col("Total Students")).alias("students"),
    )


def merge_places(listings: DataFrame, houses: DataFrame, schools: DataFrame) -> DataFrame:
    """One row for each place in any of the tables: their numbers of rows there, mean price and students.

    The three tables are stacked rather than joined: one aggregation sums each up before the shuffle, so a
    large town is a few rows by then, and a place that only one table knows needs no outer join.
    """
    named = {"n_listings": listings, "n_houses": houses, "n_schools": schools}
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [rows.where(F.col("place").isNotNull()).withColumn(name, F.lit(1)) for name, rows in named.items()],
    )
    return stacked.groupBy("place").agg(
        *[F.count(name).alias(name) for name in named], F.avg("price").alias("mean_price"), F.sum("students").alias("n_students")
    )
