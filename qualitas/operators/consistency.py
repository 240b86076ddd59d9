"""Group rules: checks on groups of rows rather than single rows.

They count offending keys, so they cannot flag individual records. Each is a two-level
aggregation (distinct pairs first, then per key), which Spark runs with partial aggregation
on both levels, so a key holding a large share of the rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_as_null, not_blank


def determines(df: DataFrame, keys: Sequence[str], values: Sequence[str], name: str, where: Column | None = None) -> DataFrame:
    """Keys carrying more than one distinct combination of ``values``: ``keys..., name``."""
    rows = df.filter(where) if where is not None else df
    pairs = rows.select(*keys, *values).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def inconsistent_grade_pay(df: DataFrame) -> DataFrame:
    """Organisation and grade pairs with more than one (minimum, maximum) pay band."""
    where = (
        not_blank("organisation") & not_blank("grade")
        & nan_as_null("payscale_min").isNotNull() & nan_as_null("payscale_max").isNotNull()
    )
    return determines(df, ["organisation", "grade"], ["payscale_min", "payscale_max"], "pay_bands", where)


def inconsistent_parent_department(df: DataFrame) -> DataFrame:
    """Organisations reported under more than one exact parent department."""
    where = not_blank("organisation") & not_blank("parent_department")
    return determines(df, ["organisation"], ["parent_department"], "parent_departments", where)


def zero_total(df: DataFrame, key: str, value: str, where: Column | None = None) -> DataFrame:
    """Keys whose ``value`` sums to exactly zero, with their row counts.

    The sum is exact (decimal), so it does not depend on the order in which partial sums
    meet; a value too large for the decimal marks its group as non-zero.
    """
    rows = df.filter(where) if where is not None else df
    exact = F.col(value).try_cast("decimal(38,12)")
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_sum(exact).alias("_total"),
        F.count_if(exact.isNull()).alias("_overflow"),
    )
    return agg.filter((F.col("_total") == 0) & (F.col("_overflow") == 0)).select(key, "rows")


def zero_fte_organisation(df: DataFrame) -> DataFrame:
    where = not_blank("organisation") & nan_as_null("fte").isNotNull()
    return zero_total(df, "organisation", "fte", where)
