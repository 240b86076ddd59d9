"""Months in which something happened, one bit each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date


def reported_months(df: DataFrame, key: str, day: str, first: date | str, last: date | str) -> DataFrame:
    """``key, months``: a bit for each month from ``first`` to ``last`` in which ``key`` has a row, the lowest for the
    first month. Periods of up to 63 months fit. Keys without a row in the period are left out."""
    first, last = as_date(first), as_date(last)
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    if not 0 < count <= 63:
        raise ValueError(f"a period has 1 to 63 months, not {count}")
    month = (F.year(day) - first.year) * 12 + F.month(day) - first.month
    rows = df.select(key, month.alias("_month")).filter(F.col("_month").between(0, count - 1))
    return rows.groupBy(key).agg(F.bit_or(F.expr("shiftleft(1L, _month)")).alias("months"))


def gaps(reported: DataFrame, key: str, first: date | str, last: date | str) -> DataFrame:
    """The longest stretches without a report after a key's first one: ``key, gap_start, gap_end, months``.

    They are read from the bits of ``reported_months``, one row per key, so no window orders the rows of a key."""
    first, last = as_date(first), as_date(last)
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    used = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda m: F.call_function("getbit", F.col("months"), m) == 1)

    def between(month: Column, i: Column) -> Column:
        following = F.coalesce(F.get("_used", i + 1), F.lit(count))
        return F.struct((month + 1).alias("_from"), (following - month - 1).cast("long").alias("months"))

    stretches = reported.select(key, used.alias("_used")).select(key, F.inline(F.transform("_used", between))).filter("months > 0")
    start = F.add_months(F.lit(first.replace(day=1)), F.col("_from"))
    return stretches.select(key, start.alias("gap_start"), F.add_months(start, (F.col("months") - 1).cast("int")).alias("gap_end"), "months")
