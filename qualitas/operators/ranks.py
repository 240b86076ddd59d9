"""Exact values at given ranks of large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _band(value: Column) -> Column:
    """A whole number that never falls as the value rises: bands about 1% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 100)


def values_at_shares(df: DataFrame, key: str, value: str, shares: Sequence[tuple[int, int]]) -> DataFrame:
    """For each ``key``, the ``value`` at rank ceil(n * share) of its n ascending values, one array
    ``at_shares`` in the order of ``shares`` (numerator and denominator). Rows with NULL values are left out.

    Equal values are counted first. Running sums then go over two levels: over bands of values,
    which are few for each key, and over the values of only those bands that hold a wanted rank.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", _band(F.col(value)))
    bands = counts.groupBy(key, "_band").agg(F.sum("_n").alias("_n"))
    up_to = Window.partitionBy(key).orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    placed = bands.withColumn("_end", F.sum("_n").over(up_to)).withColumn("_all", F.sum("_n").over(Window.partitionBy(key)))
    wanted = F.array(*[
        F.struct(F.lit(i).alias("_share"), F.ceil(F.col("_all") * F.lit(top) / F.lit(bottom)).cast("long").alias("_rank"))
        for i, (top, bottom) in enumerate(shares)
    ])
    placed = placed.select(key, "_band", (F.col("_end") - F.col("_n")).alias("_before"), "_end", F.inline(wanted))
    placed = placed.filter("_rank > _before AND _rank <= _end").select(key, "_band", "_before", "_share", "_rank")
    within = Window.partitionBy(key, "_share").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(placed, [key, "_band"]).withColumn("_reached", F.col("_before") + F.sum("_n").over(within)).filter("_reached >= _rank")
    found = reached.groupBy(key, "_share").agg(F.min(value).alias("_value"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("_share", "_value"))), lambda x: x["_value"])
    return found.groupBy(key).agg(in_order.alias("at_shares"))
