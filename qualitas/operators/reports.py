"""Customer activity reports: inactivity, signup cohorts, recency ranks, freshness bands.

Ages are measured from 00:00 UTC of a date to an ``as_of`` instant with exact arithmetic, so
reports do not depend on the session time zone or on the clock.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_micros, as_date, MICROS_PER_DAY, rounded_age_days

PERSON_COLUMNS = ["record_id", "customer_id", "name", "country", "last_active"]


def inactive_rows(df: DataFrame, as_of: datetime | str, days: int = 365, date_col: str = "last_active") -> DataFrame:
    """Rows idle for more than ``days`` (age rounded half away from zero), in no order.

    NULL and future dates never qualify. Use this when the rows feed an aggregate, so no
    global sort is planned.
    """
    idle = rounded_age_days(date_col, as_of).alias("days_inactive")
    return df.select(*PERSON_COLUMNS, idle).filter(F.col("days_inactive") > days)


def longest_idle_first(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("days_inactive").desc(), F.col("record_id").asc())


def inactive(df: DataFrame, as_of: datetime | str, days: int = 365, date_col: str = "last_active") -> DataFrame:
    """The inactivity report: rows idle for more than ``days``, longest idle first."""
    return longest_idle_first(inactive_rows(df, as_of, days, date_col))


def slice_rows(df: DataFrame, column: str, members: Sequence[str | None]) -> DataFrame:
    """Rows whose ``column`` is one of ``members`` (exact); a ``None`` member selects NULLs."""
    values = [m for m in members if m is not None]
    cond = F.col(column).isin(*values) if values else F.lit(False)
    if any(m is None for m in members):
        cond = cond | F.col(column).isNull()
    return df.filter(cond)


def inactive_slice(idle: DataFrame, countries: Sequence[str | None], at_least: int) -> DataFrame:
    """Inactive rows of the chosen countries idle at least ``at_least`` days, longest first."""
    return longest_idle_first(slice_rows(idle, "country", countries).filter(F.col("days_inactive") >= at_least))


def activity_summary(df: DataFrame, as_of: datetime | str, date_col: str = "last_active") -> DataFrame:
    """Per country: row count and mean unrounded days since last activity.

    Ages are summed as exact integer micros (decimal, no overflow) and divided once.
    """
    age = age_micros(date_col, as_of).cast("decimal(38,0)")
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(age).alias("_age_sum"),
        F.count(age).alias("_aged"),
    ).select(
        "country",
        "total_customers",
        F.try_divide(F.col("_age_sum").cast("double"), F.col("_aged").cast("double") * F.lit(float(MICROS_PER_DAY))).alias(
            "avg_days_since_active"
        ),
    )


def mean_by(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per non-NULL ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(alias))


def cohort_counts(df: DataFrame, date_col: str = "signup_date", key: str = "country") -> DataFrame:
    """Rows per signup month (``yyyy-MM``) and ``key``, in no order; NULL months and keys
    are groups."""
    month = F.date_format(F.col(date_col), "yyyy-MM").alias("signup_month")
    return df.groupBy(month, F.col(key)).agg(F.count(F.lit(1)).alias("total_customers"))


def cohorts(df: DataFrame, date_col: str = "signup_date", key: str = "country") -> DataFrame:
    """The cohort report: counts per signup month and ``key``, ordered by both (NULL last)."""
    return cohort_counts(df, date_col, key).orderBy(F.col("signup_month").asc_nulls_last(), F.col(key).asc_nulls_last())


def cohort_matrix(cohort_rows: DataFrame, values: Sequence[str], key: str = "country") -> DataFrame:
    """Month by ``key`` matrix of the listed values; absent cells are 0, months without any
    listed value are absent. Values are passed explicitly, so no extra job discovers them."""
    listed = cohort_rows.filter(F.col(key).isin(*values) & F.col("signup_month").isNotNull())
    wide = listed.groupBy("signup_month").pivot(key, list(values)).agg(F.sum("total_customers"))
    return wide.select(
        "signup_month", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values]
    ).orderBy("signup_month")


def recency_rank(df: DataFrame, key: str = "country", date_col: str = "last_active") -> DataFrame:
    """Rank rows within ``key`` by ``date_col``, newest first, NULL dates last; equal dates
    share a rank and leave gaps.

    A window partitioned by a low-cardinality key would send each key's rows to one task.
    Instead, rows are counted per (key, date) with a partial aggregate, the rank of each date
    is 1 plus the rows at newer dates (a window over the small count table), and the ranks
    are joined back null-safely. Adaptive execution broadcasts the rank table when it is
    small and splits skewed join partitions otherwise.
    """
    counts = df.groupBy(F.col(key).alias("_k"), F.col(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_k").orderBy(F.col("_d").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("_k", "_d", (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank_recent"))
    cond = F.col(key).eqNullSafe(F.col("_k")) & F.col(date_col).eqNullSafe(F.col("_d"))
    return df.select(*PERSON_COLUMNS).join(ranks, cond, "inner").select(*PERSON_COLUMNS, "rank_recent")


def freshness(df: DataFrame, as_of: date | str, date_col: str = "last_active") -> DataFrame:
    """``active`` within 24 months of ``as_of`` (later dates included), ``inactive`` within
    36 months, ``stale`` when older, NULL without a date."""
    day = as_date(as_of)
    d = F.col(date_col)
    band = (
        F.when(d >= F.add_months(F.lit(day), -24), "active")
        .when(d >= F.add_months(F.lit(day), -36), "inactive")
        .when(d.isNotNull(), "stale")
    )
    return df.select("record_id", date_col, band.alias("band"))
