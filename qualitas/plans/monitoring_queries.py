"""Monitoring queries across checks, policies and logs.

Root-cause counts per organisation, incidents and anomalies on failure rates, and the
coverage of declared checks by policies and runs. Each function takes ``(spark, data_dir)``;
the ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY
from ..operators import checks, logs, sla
from ..sources.tables import AUDIT_LOG, CHECK_CATALOG, HISTORY_LOG, RATE_LIMITS, SLA_RULES, WORKFORCE, read_table
from . import presets as P
from .log_queries import _TYPED_AUDIT_SQL, SLA_RATE_EVALUATION_SQL
from .workforce_queries import _W_SQL, WORKFORCE_RULE_PREDICATES

WORKFORCE_CHECKS_BY_ORGANISATION_SQL = f"""
WITH {_W_SQL}, c AS (
  SELECT organisation, count(*) AS total_rows,
    {", ".join(f"count(*) FILTER (WHERE {p}) AS r{i}" for i, (_, p) in enumerate(WORKFORCE_RULE_PREDICATES))}
  FROM w GROUP BY organisation
)
""" + "\nUNION ALL\n".join(
    f"SELECT organisation, '{n}' AS check_name, r{i} AS failed_rows, total_rows FROM c"
    for i, (n, _) in enumerate(WORKFORCE_RULE_PREDICATES)
)


def workforce_checks_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten workforce row rules per organisation in one pass, with row totals and zero
    counts, to show which bodies drive each failure."""
    return checks.rule_counts(read_table(spark, data_dir, WORKFORCE), P.WORKFORCE_RULES, by=["organisation"], with_total=True)


RATE_BREACH_STREAKS_SQL = f"""
WITH r AS (
  SELECT check_name, check_timestamp, max(CASE WHEN sla_status = 'FAIL' THEN 1 ELSE 0 END) AS failed
  FROM ({SLA_RATE_EVALUATION_SQL}) GROUP BY check_name, check_timestamp
), l AS (
  SELECT *, sum(1 - failed) OVER (PARTITION BY check_name ORDER BY check_timestamp ROWS UNBOUNDED PRECEDING) AS island FROM r
)
SELECT check_name, min(check_timestamp) AS streak_start, max(check_timestamp) AS streak_end, count(*) AS runs
FROM l WHERE failed = 1 GROUP BY check_name, island HAVING count(*) >= 2
"""


def rate_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents on failure rates: stretches of two or more consecutive customer runs whose
    measured rate breaches the rate policy (copies of a run count once, FAIL if any fails)."""
    graded = sla.evaluate_rates(read_table(spark, data_dir, HISTORY_LOG), read_table(spark, data_dir, RATE_LIMITS))
    return sla.breach_streaks(graded, min_runs=2)


HISTORY_RATE_ANOMALIES_SQL = """
WITH d AS (
  SELECT * FROM history_log
  QUALIFY row_number() OVER (PARTITION BY dataset_name, check_name, check_timestamp ORDER BY run_id) = 1
), m AS (
  SELECT dataset_name, check_name, check_timestamp,
    CASE WHEN total_rows = 0 THEN NULL ELSE failed_rows / total_rows END AS pct_failed FROM d
), h AS (
  SELECT dataset_name, check_name, check_timestamp, pct_failed,
    count(pct_failed) OVER w AS n, avg(pct_failed) OVER w AS baseline_mean, stddev_samp(pct_failed) OVER w AS baseline_stddev
  FROM m WHERE pct_failed IS NOT NULL
  WINDOW w AS (PARTITION BY dataset_name, check_name ORDER BY check_timestamp ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT dataset_name, check_name, check_timestamp, pct_failed, baseline_mean, baseline_stddev FROM h
WHERE n >= 5 AND pct_failed > baseline_mean + 3 * baseline_stddev
"""


def history_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer runs whose measured failure rate jumps far above the check's trailing rates
    (retried copies removed first; runs without rows ignored)."""
    firsts = logs.dedup_history(read_table(spark, data_dir, HISTORY_LOG))
    rates = firsts.select(
        "dataset_name", "check_name", "check_timestamp",
        F.try_divide(F.col("failed_rows").cast("double"), F.col("total_rows").cast("double")).alias("pct_failed"),
    )
    return sla.count_anomalies(
        rates, window=P.ANOMALY_WINDOW, min_history=P.ANOMALY_MIN_HISTORY, sigmas=P.ANOMALY_SIGMAS, value="pct_failed"
    )


CHECK_COVERAGE_SQL = f"""
WITH names AS (
  SELECT check_name FROM check_catalog UNION SELECT check_name FROM sla_rules UNION SELECT check_name FROM rate_limits
  UNION SELECT check_name FROM audit_log UNION SELECT check_name FROM history_log
), a AS (
  SELECT check_name, count(DISTINCT check_timestamp) AS audit_runs, max(check_timestamp) AS last_audit
  FROM {_TYPED_AUDIT_SQL} GROUP BY check_name
), h AS (
  SELECT check_name, count(DISTINCT check_timestamp) AS history_runs, max(check_timestamp) AS last_history
  FROM history_log GROUP BY check_name
)
SELECT n.check_name,
  c.check_name IS NOT NULL AS in_catalog,
  s.check_name IS NOT NULL AS has_count_policy,
  r.check_name IS NOT NULL AS has_rate_policy,
  coalesce(a.audit_runs, 0) AS audit_runs,
  coalesce(h.history_runs, 0) AS history_runs,
  CASE WHEN a.last_audit IS NULL THEN h.last_history WHEN h.last_history IS NULL THEN a.last_audit
       ELSE greatest(a.last_audit, h.last_history) END AS last_run
FROM names n
LEFT JOIN check_catalog c ON c.check_name = n.check_name
LEFT JOIN sla_rules s ON s.check_name = n.check_name
LEFT JOIN rate_limits r ON r.check_name = n.check_name
LEFT JOIN a ON a.check_name = n.check_name
LEFT JOIN h ON h.check_name = n.check_name
"""


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check name found in the catalog, the policies or the logs, with whether it is
    declared and has a count or rate policy, how many distinct runs each log holds for it and
    when it last ran; shows declared checks that never run and logged checks without policy.

    The logs are reduced to one row per check before the joins, and the declaration tables
    are bounded by the number of checks, so every join here is between small tables.
    """
    catalog = read_table(spark, data_dir, CHECK_CATALOG).select("check_name", F.lit(True).alias("in_catalog"))
    counts = read_table(spark, data_dir, SLA_RULES).select("check_name", F.lit(True).alias("has_count_policy"))
    rates = read_table(spark, data_dir, RATE_LIMITS).select("check_name", F.lit(True).alias("has_rate_policy"))
    audit = logs.typed_audit(read_table(spark, data_dir, AUDIT_LOG)).groupBy("check_name").agg(
        F.count_distinct("check_timestamp").alias("audit_runs"), F.max("check_timestamp").alias("_last_audit")
    )
    history = read_table(spark, data_dir, HISTORY_LOG).groupBy("check_name").agg(
        F.count_distinct("check_timestamp").alias("history_runs"), F.max("check_timestamp").alias("_last_history")
    )
    merged = catalog
    for part in (counts, rates, audit, history):
        merged = merged.join(part, "check_name", "full_outer")
    last = F.when(F.col("_last_audit").isNull(), F.col("_last_history")).when(
        F.col("_last_history").isNull(), F.col("_last_audit")
    ).otherwise(F.greatest("_last_audit", "_last_history"))
    return merged.select(
        "check_name",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("has_count_policy", F.lit(False)).alias("has_count_policy"),
        F.coalesce("has_rate_policy", F.lit(False)).alias("has_rate_policy"),
        F.coalesce("audit_runs", F.lit(0)).cast("long").alias("audit_runs"),
        F.coalesce("history_runs", F.lit(0)).cast("long").alias("history_runs"),
        last.alias("last_run"),
    )


WORKFORCE_RULE_TREND_BY_MONTH_SQL = f"""
WITH {_W_SQL}, c AS (
  SELECT CAST(date_trunc('month', reporting_date) AS DATE) AS reporting_month, count(*) AS total_rows,
    {", ".join(f"count(*) FILTER (WHERE {p}) AS r{i}" for i, (_, p) in enumerate(WORKFORCE_RULE_PREDICATES))}
  FROM w WHERE reporting_date IS NOT NULL GROUP BY 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT reporting_month, '{n}' AS check_name, r{i} AS failed_rows, total_rows, r{i} / total_rows AS failure_rate FROM c"
    for i, (n, _) in enumerate(WORKFORCE_RULE_PREDICATES)
)


def workforce_rule_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting month and rule: failing rows, rows and the failure rate over the month's
    rows (copies counted), to chart each rule's quality over the reporting period. Rows
    without a reporting date are left out."""
    df = read_table(spark, data_dir, WORKFORCE).filter(F.col("reporting_date").isNotNull())
    month = F.trunc(F.col("reporting_date"), "month").alias("reporting_month")
    counts = checks.rule_counts(df, P.WORKFORCE_RULES, by=[month], with_total=True)
    return counts.withColumn("failure_rate", F.col("failed_rows").cast("double") / F.col("total_rows").cast("double"))


LATE_ROWS_BY_ORGANISATION_SQL = """
SELECT organisation, count(*) AS "rows",
  count(*) FILTER (WHERE epoch_us(loaded_at) >=
    epoch_us(CAST(reporting_date + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP))) AS late_rows
FROM workforce_records WHERE reporting_date IS NOT NULL GROUP BY organisation
"""


def late_rows_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation (exact text, NULL as a group): rows with a reporting date and those
    loaded after their month's loading window closed (one month plus 30 days after the
    reporting date), to find the bodies that deliver late."""
    df = read_table(spark, data_dir, WORKFORCE).filter(F.col("reporting_date").isNotNull())
    closes = F.unix_date(F.date_add(F.add_months(F.col("reporting_date"), 1), 30)).cast("long") * F.lit(MICROS_PER_DAY)
    return df.groupBy("organisation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.unix_micros(F.col("loaded_at")) >= closes).alias("late_rows"),
    )
