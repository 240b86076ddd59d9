"""Table profiling: NULL counts and rates, shape, duplicates and previews.

Every profile of many columns is one aggregate over the table (a ``count_if`` per column),
unpivoted afterwards, so a 14-column profile is one scan and no shuffle beyond the final
single-row merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_missing, rounded_ratio

FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING)


def _unpivot_one_row(row: DataFrame, names: Sequence[str], value_cols: dict[str, str], label: str) -> DataFrame:
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{prefix}{i}").alias(out) for out, prefix in value_cols.items()])
        for i, n in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count`` for every column; NaN counts as NULL in floating columns."""
    names = list(columns or df.columns)
    aggs = [F.count_if(is_missing(n, _is_floating(df, n))).alias(f"_n{i}") for i, n in enumerate(names)]
    return _unpivot_one_row(df.agg(*aggs), names, {"null_count": "_n"}, "column_name")


def null_percentages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_pct``: 100 x NULL share, 2 decimals, exact ties to even."""
    names = list(columns or df.columns)
    aggs = [F.count_if(is_missing(n, _is_floating(df, n))).alias(f"_n{i}") for i, n in enumerate(names)]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    pct = row.select(*[rounded_ratio(f"_n{i}", "_rows", multiplier=100, scale=2, half_even=True).alias(f"_p{i}") for i in range(len(names))])
    return _unpivot_one_row(pct, names, {"null_pct": "_p"}, "column_name")


def completeness(df: DataFrame, columns: Sequence[str], below: float) -> DataFrame:
    """``column_name, null_rows, null_rate, status``: PASS when the NULL rate is strictly
    under ``below``."""
    names = list(columns)
    aggs = [F.count_if(is_missing(n, _is_floating(df, n))).alias(f"_n{i}") for i, n in enumerate(names)]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = row.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, n in enumerate(names)
    ])))
    rate = F.try_divide(F.col("null_rows").cast("double"), F.col("_rows").cast("double"))
    return long.select(
        "column_name", "null_rows", rate.alias("null_rate"),
        F.when(rate < F.lit(below), "PASS").otherwise("FAIL").alias("status"),
    )


def missing_percent(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """One row with, per column, 100 x NULL share rounded to 2 decimals, ties away from zero.

    ``aliases`` maps output names to columns. NULL when the table is empty.
    """
    cols = list(aliases.items())
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (_, c) in enumerate(cols)])
    return row.select(*[rounded_ratio(f"_n{i}", "_rows", multiplier=100, scale=2).alias(out) for i, (out, _) in enumerate(cols)])


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name``, ``row_count``, ``column_count``."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("row_count"))
    cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name")) for i, n in enumerate(names)])
    return row.select(F.inline(cols), "row_count", F.lit(len(names)).alias("column_count"))


def duplicates(df: DataFrame, key: str, count_name: str = "freq", ordered: bool = True) -> DataFrame:
    """Each non-NULL value of ``key`` found on more than one row, with its row count; most
    frequent first (ties by value) unless ``ordered`` is False."""
    dups = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )
    return dups.orderBy(F.col(count_name).desc(), F.col(key).asc()) if ordered else dups


def count_duplicated_keys(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row ``check_name, failed_rows``: distinct non-NULL keys found on 2+ rows."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    per_key = df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("failed_rows")).select(
        F.lit(name).alias("check_name"), "failed_rows"
    )


def frequency_histogram(spark: SparkSession, dups: DataFrame, freq: str = "freq", label: str = "emails") -> DataFrame:
    """Number of keys at each frequency from 2 to the largest, empty bins as 0.

    The bins come from ``spark.range`` (distributed), so even a very large top frequency is
    spread over many tasks; the per-frequency counts are small and joined in.
    """
    per_freq = dups.groupBy(freq).agg(F.count(F.lit(1)).alias(label))
    top = dups.agg(F.max(freq)).first()[0]
    if top is None:
        return spark.createDataFrame([], f"{freq} bigint, {label} bigint")
    bins = spark.range(2, int(top) + 1).withColumnRenamed("id", freq)
    return (
        bins.join(per_freq, freq, "left")
        .select(F.col(freq).cast("long"), F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label))
        .orderBy(freq)
    )


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """First ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
