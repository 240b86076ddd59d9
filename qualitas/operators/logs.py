"""Operators over the audit log (check counts per run) and the history log (counts with
row totals and rates per run).

The audit log arrives as text from several writers, so ``typed_audit`` parses its timestamps
once; ``merge_runs`` then collapses retried runs to one row per check per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parse_utc_timestamp, safe_ratio

AUDIT_COLUMNS = ["dataset_name", "check_name", "failed_rows", "check_timestamp"]
HISTORY_COLUMNS = ["run_id", "dataset_name", "check_name", "failed_rows", "total_rows", "pct_failed", "check_timestamp"]


def typed_audit(raw: DataFrame) -> DataFrame:
    """Every audit row, copies kept, with ``check_timestamp`` parsed as a UTC instant."""
    return raw.select(
        "dataset_name",
        "check_name",
        F.col("failed_rows").cast("long").alias("failed_rows"),
        parse_utc_timestamp("check_timestamp").alias("check_timestamp"),
    )


def merge_runs(audit: DataFrame) -> DataFrame:
    """One row per (dataset, check, run time); differing copies keep the largest count
    (NULL only when every copy is NULL)."""
    return audit.groupBy("dataset_name", "check_name", "check_timestamp").agg(
        F.max("failed_rows").alias("failed_rows")
    ).select(*AUDIT_COLUMNS)


def recent_first(audit: DataFrame) -> DataFrame:
    return audit.orderBy(F.col("check_timestamp").desc())


def chronological(history: DataFrame) -> DataFrame:
    return history.orderBy("check_timestamp", "run_id")


def with_failure_rate(history: DataFrame, percent: bool = False) -> DataFrame:
    """Replace the stored rate with ``failed_rows / total_rows`` measured from the row itself,
    as a fraction, or as ``percent_failed`` (x100, unrounded). NULL when there are no rows."""
    if percent:
        rate = safe_ratio("failed_rows", "total_rows", multiplier=100.0).alias("percent_failed")
    else:
        rate = safe_ratio("failed_rows", "total_rows").alias("pct_failed")
    return history.select("run_id", "check_name", "failed_rows", "total_rows", rate, "check_timestamp")


def failure_trend(history: DataFrame, reference_rate: float = 0.05) -> DataFrame:
    """Each check's failure-rate series with a constant reference line, as one long table."""
    return history.select(
        "run_id",
        "check_name",
        "check_timestamp",
        safe_ratio("failed_rows", "total_rows").alias("pct_failed"),
        F.lit(float(reference_rate)).alias("reference_rate"),
    ).orderBy("check_name", "check_timestamp", "run_id")


def mean_by_check(history: DataFrame) -> DataFrame:
    """Runs, mean failed rows and mean failure rate (over runs with rows) per check."""
    rate = F.when(F.col("total_rows") > 0, F.col("failed_rows").cast("double") / F.col("total_rows").cast("double"))
    return history.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("failed_rows").cast("double")).alias("mean_failed_rows"),
        F.avg(rate).alias("mean_pct_failed"),
    )


def dedup_history(history: DataFrame) -> DataFrame:
    """Keep the first copy (smallest ``run_id``) of each check per run.

    A ``min`` over a struct led by ``run_id``: a partial aggregate, so a retried run's copies
    collapse map-side.
    """
    others = [c for c in history.columns if c != "run_id"]
    first = F.min(F.struct("run_id", *others)).alias("_first")
    kept = history.groupBy("dataset_name", "check_name", "check_timestamp").agg(first)
    return kept.select(*[F.col(f"_first.{c}").alias(c) for c in history.columns])


def scorecard(merged: DataFrame) -> DataFrame:
    """Per dataset: its latest run time and, at that time, checks run, checks with failures
    and total failures.

    The latest time per dataset is a tiny aggregate joined back on (dataset, time), so no
    window ever gathers a whole dataset's log into one task.
    """
    latest = merged.groupBy("dataset_name").agg(F.max("check_timestamp").alias("check_timestamp"))
    at_latest = merged.join(latest, ["dataset_name", "check_timestamp"], "left_semi")
    return at_latest.groupBy("dataset_name").agg(
        F.max("check_timestamp").alias("latest_run"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("failed_rows") > 0).alias("failing_checks"),
        F.coalesce(F.sum("failed_rows"), F.lit(0)).cast("long").alias("failed_rows_total"),
    )
