"""Named queries over the audit log, the history log and the policies.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logs, sla
from ..sources.tables import AUDIT_LOG, CHECK_CATALOG, HISTORY_LOG, RATE_LIMITS, SLA_RULES, WORKFORCE, read_table
from . import presets as P


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.typed_audit(read_table(spark, data_dir, AUDIT_LOG))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_LOG)


def _evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla.evaluate_counts(_audit(spark, data_dir), read_table(spark, data_dir, SLA_RULES))


# Audit timestamps parsed as UTC instants, in DuckDB (every offset in the log is +00:00).
_TYPED_AUDIT_SQL = """(SELECT dataset_name, check_name, failed_rows,
  timezone('UTC', CAST(replace(check_timestamp, '+00:00', '') AS TIMESTAMP)) AS check_timestamp FROM audit_log)"""

AUDIT_RECENT_FIRST_SQL = f"SELECT * FROM {_TYPED_AUDIT_SQL} ORDER BY check_timestamp DESC"


def audit_recent_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit log with parsed timestamps, newest run first."""
    return logs.recent_first(_audit(spark, data_dir))


AUDIT_LOG_MERGE_SQL = f"""
SELECT dataset_name, check_name, max(failed_rows) AS failed_rows, check_timestamp
FROM {_TYPED_AUDIT_SQL} GROUP BY dataset_name, check_name, check_timestamp
"""

DATASET_SCORECARD_SQL = f"""
WITH m AS ({AUDIT_LOG_MERGE_SQL}),
l AS (SELECT dataset_name, max(check_timestamp) AS latest_run FROM m GROUP BY dataset_name)
SELECT l.dataset_name, l.latest_run, count(*) AS checks,
  count(*) FILTER (WHERE m.failed_rows > 0) AS failing_checks,
  CAST(coalesce(sum(m.failed_rows), 0) AS BIGINT) AS failed_rows_total
FROM l JOIN m ON m.dataset_name = l.dataset_name AND m.check_timestamp = l.latest_run
GROUP BY l.dataset_name, l.latest_run
"""


def dataset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, its latest run: checks run, checks with failures, total failures."""
    return logs.scorecard(logs.merge_runs(_audit(spark, data_dir)))


FAILURE_COUNT_ANOMALIES_SQL = f"""
WITH m AS ({AUDIT_LOG_MERGE_SQL}),
h AS (
  SELECT dataset_name, check_name, check_timestamp, failed_rows,
    count(failed_rows) OVER w AS n,
    avg(failed_rows) OVER w AS baseline_mean,
    stddev_samp(failed_rows) OVER w AS baseline_stddev
  FROM m WHERE failed_rows IS NOT NULL
  WINDOW w AS (PARTITION BY dataset_name, check_name ORDER BY check_timestamp ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT dataset_name, check_name, check_timestamp, failed_rows, baseline_mean, baseline_stddev FROM h
WHERE n >= 5 AND failed_rows > baseline_mean + 3 * baseline_stddev
"""


def failure_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose failure count jumps far above the check's recent history."""
    merged = logs.merge_runs(_audit(spark, data_dir))
    return sla.count_anomalies(merged, window=P.ANOMALY_WINDOW, min_history=P.ANOMALY_MIN_HISTORY, sigmas=P.ANOMALY_SIGMAS)


def sla_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit log row graded against the count policy."""
    return _evaluated(spark, data_dir)


def sla_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded audit rows that breach their count limit."""
    return sla.violations(_evaluated(spark, data_dir))


def sla_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded audit rows ordered by severity text, descending."""
    return sla.by_severity(_evaluated(spark, data_dir))


def repeated_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents: stretches of two or more consecutive failing runs of one check."""
    return sla.breach_streaks(_evaluated(spark, data_dir), min_runs=2)


def findings_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest findings with their share of the workforce table, dimension and owning team."""
    total = read_table(spark, data_dir, WORKFORCE).select(F.count(F.lit(1))).scalar()
    return sla.annotate(sla.latest(_evaluated(spark, data_dir)), read_table(spark, data_dir, CHECK_CATALOG), total)


HISTORY_CHRONOLOGICAL_SQL = "SELECT * FROM history_log ORDER BY check_timestamp, run_id"


def history_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history log oldest first, as exported after each customer run."""
    return logs.chronological(_history(spark, data_dir))


_RATE_SQL = "CASE WHEN total_rows = 0 THEN NULL ELSE failed_rows / total_rows END"

FAILURE_RATE_SQL = f"""
SELECT run_id, check_name, failed_rows, total_rows, {_RATE_SQL} AS pct_failed, check_timestamp FROM history_log
"""


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's failure rate as a fraction of its own row count."""
    return logs.with_failure_rate(_history(spark, data_dir))


FAILURE_PERCENT_SQL = """
SELECT run_id, check_name, failed_rows, total_rows,
  CASE WHEN total_rows = 0 THEN NULL ELSE 100.0 * failed_rows / total_rows END AS percent_failed, check_timestamp
FROM history_log
"""


def failure_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's failure rate as an unrounded percentage."""
    return logs.with_failure_rate(_history(spark, data_dir), percent=True)


FAILURE_TREND_SQL = f"""
SELECT run_id, check_name, check_timestamp, {_RATE_SQL} AS pct_failed, CAST(0.05 AS DOUBLE) AS reference_rate FROM history_log
ORDER BY check_name, check_timestamp, run_id
"""


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check's failure-rate series beside the fixed 5% reference line."""
    return logs.failure_trend(_history(spark, data_dir), P.TREND_REFERENCE_RATE)


MEAN_FAILURES_BY_CHECK_SQL = """
SELECT check_name, count(*) AS runs, avg(failed_rows) AS mean_failed_rows,
  avg(CASE WHEN total_rows > 0 THEN failed_rows / total_rows END) AS mean_pct_failed
FROM history_log GROUP BY check_name
"""


def mean_failures_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean failed rows and failure rate per check across all logged customer runs."""
    return logs.mean_by_check(_history(spark, data_dir))


SLA_RATE_EVALUATION_SQL = f"""
SELECT h.run_id, h.check_name, h.failed_rows, h.total_rows, {_RATE_SQL} AS pct_failed,
  coalesce(r.max_rate, 0.0) AS max_rate,
  CASE WHEN {_RATE_SQL} <= coalesce(r.max_rate, 0.0) THEN 'PASS' ELSE 'FAIL' END AS sla_status,
  h.check_timestamp
FROM history_log h LEFT JOIN rate_limits r ON r.check_name = h.check_name
"""


def sla_rate_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's failure rate graded against the rate policy (unlisted: 0)."""
    return sla.evaluate_rates(_history(spark, data_dir), read_table(spark, data_dir, RATE_LIMITS))
