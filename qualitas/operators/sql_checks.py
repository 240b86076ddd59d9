"""User-written SQL checks.

Teams extend a suite by writing SQL. Each statement must return exactly one
``(check_name, failed_rows)`` row. The one-row rule is enforced inside the plan (the
statement's rows are counted in the same aggregate that picks its values, and a wrong count
raises), so no statement is run twice and nothing is pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql_checks(spark: SparkSession, statements: Sequence[str], tables: dict[str, DataFrame]) -> DataFrame:
    """Run each statement with ``{name}`` placeholders bound to ``tables`` and stack the rows.

    Column names in statements should be backquoted: Spark SQL reads a double-quoted name as
    a string literal, which would silently compare text instead of a column.
    """
    if not statements:
        raise ValueError("no SQL checks given")
    parts = []
    for i, stmt in enumerate(statements):
        res = spark.sql(stmt, **tables)
        one = res.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.first("check_name").alias("check_name"),
            F.first("failed_rows").alias("failed_rows"),
        )
        message = F.concat(F.lit(f"SQL check {i + 1} returned "), F.col("_rows").cast("string"), F.lit(" rows, expected 1"))
        parts.append(
            one.select(
                F.when(F.col("_rows") == 1, F.col("check_name").cast("string")).otherwise(F.raise_error(message)).alias("check_name"),
                F.col("failed_rows").cast("long").alias("failed_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
