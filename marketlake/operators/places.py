"""Places of values within large groups: ranks, medians, medians of all others.

Ordering a group in a window puts all of it into one task.  Here equal values
are counted first, the distinct ones are cut into ranges of about equal size,
and only the ranges' totals are summed up in order, so a group of any size
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a group's distinct values are cut into.
RANGES = 64


def value_places(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every distinct non-null value of each group, with ``n`` (how often it stands there),
    ``before`` (rows with a smaller value) and ``size`` (rows of the group).

    Null is a group key like any other.
    """
    group = list(group)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("n"))
    # Nulls within structs are equal, so null keys find each other.
    counts = counts.select(F.struct(*group).alias("_group"), value, "n")
    cuts = F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 1_000)
    groups = counts.groupBy("_group").agg(cuts.alias("_cuts"), F.sum("n").alias("size"))
    ranged = counts.join(groups, "_group").withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    totals = ranged.groupBy("_group", "_range").agg(F.sum("n").alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return ranged.join(totals, ["_group", "_range"]).select(
        "_group.*", value, "n", (F.col("_earlier") + F.col("_inside")).alias("before"), "size"
    )


def middle_values(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group its ``size`` and the values around its middle: ``low``, ``mid`` and ``high``
    are those at places c - 1, c and c + 1, where c = (size + 1) div 2."""
    places = value_places(rows, group, value)
    middle = F.floor((F.col("size") + 1) / 2)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("before") < place) & (place <= F.col("before") + F.col("n")), F.col(value)))

    return places.groupBy(*group).agg(
        F.max("size").alias("size"), at(middle - 1).alias("low"), at(middle).alias("mid"), at(middle + 1).alias("high")
    )


def median(middle: str) -> Column:
    """The median of a group, from the struct column ``middle`` of its :func:`middle_values`."""
    m = F.col(middle)
    return F.when(m["size"] % 2 == 1, m["mid"]).otherwise((m["mid"] + m["high"]) / 2)


def median_of_others(middle: str, value: Column) -> Column:
    """The median of a group without one row that has ``value``; null if no other is left."""
    m = F.col(middle)
    even = F.when(value <= m["mid"], m["high"]).otherwise(m["mid"])
    low = F.when(value < m["mid"], m["mid"]).otherwise(m["low"])
    high = F.when(value > m["mid"], m["mid"]).otherwise(m["high"])
    return F.when(m["size"] % 2 == 0, even).when(m["size"] > 1, (low + high) / 2)
