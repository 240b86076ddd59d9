"""Consistency of the workforce table and of delivered files over time.

Naming, pay bands, reporting months and column types, each compared across all rows of a label, a
grade, an organisation or a file. Functions take ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_match, nan_as_null, not_blank
from ..operators import contracts, labels, logs, months, ranks, sla
from ..session import workspace
from ..sources import extracts
from ..sources.store import read_parquet, replace_table
from ..sources.tables import AUDIT_LOG, EXTRACT_LINES, SLA_RULES, WORKFORCE, read_table
from . import presets as P
from .log_queries import AUDIT_LOG_MERGE_SQL

LABEL_COLUMNS = ("parent_department", "organisation", "grade", "office_region")

WORKFORCE_LABEL_REPAIR_JOB_SQL = """
WITH v AS (
  UNPIVOT (SELECT parent_department, organisation, grade, office_region FROM workforce_records)
  ON parent_department, organisation, grade, office_region INTO NAME column_name VALUE value
), c AS (
  SELECT column_name, value, lower(regexp_replace(value, '[ \\t\\r\\n\\x{00A0}]', '', 'g')) AS label, count(*) AS rows FROM v GROUP BY ALL
), p AS (
  SELECT *, first_value(value) OVER (PARTITION BY column_name, label ORDER BY rows DESC, value) AS preferred_value
  FROM c WHERE label <> ''
)
SELECT column_name, value, preferred_value, rows FROM p WHERE value <> preferred_value
"""


def repair_labels(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Write the workforce table with one spelling for each label to ``workforce_records``, and the
    replacements that were made beside it; returns those.

    Rows and other columns stay as they are, and repairing the repaired table replaces nothing.
    """
    found = labels.preferred_spellings(records, LABEL_COLUMNS)
    replace_table(found, f"{out_dir}/replacements")
    replacements = read_parquet(spark, f"{out_dir}/replacements", found.schema)
    replace_table(labels.with_preferred_spellings(records, replacements, LABEL_COLUMNS), f"{out_dir}/workforce_records")
    return replacements


def workforce_label_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments, organisations, grades and regions brought to one spelling each."""
    return repair_labels(spark, read_table(spark, data_dir, WORKFORCE), workspace(spark, data_dir, "workforce_label_repair_job"))


def misspelt_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation names that differ by one or two typing errors, so one body may be reported as two.

    Names are compared trimmed and in lower case. Short names and numbers are left out: most of them are
    within two edits of each other.
    """
    name = F.lower(F.trim("organisation"))
    names = read_table(spark, data_dir, WORKFORCE).groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    return labels.names_with_typing_errors(names.filter((F.length("name") >= 10) & ~full_match("name", "[0-9]+")))


PAY_BAND_OUTLIERS_BY_GRADE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (record_id) record_id, organisation, grade, lower(trim(grade, ' ')) AS g, payscale_max
  FROM workforce_records WHERE payscale_max IS NOT NULL AND NOT isnan(payscale_max) AND trim(grade, ' ') <> ''
), n AS (
  SELECT *, row_number() OVER (PARTITION BY g ORDER BY payscale_max) AS nth, count(*) OVER (PARTITION BY g) AS n FROM r
), q AS (
  SELECT g, max(payscale_max) FILTER (WHERE nth = (n + 3) // 4) AS q1, max(payscale_max) FILTER (WHERE nth = (3 * n + 3) // 4) AS q3
  FROM n GROUP BY g
)
SELECT record_id, organisation, grade, payscale_max, q1 - 3 * (q3 - q1) AS usual_low, q3 + 3 * (q3 - q1) AS usual_high
FROM r JOIN q USING (g) WHERE payscale_max < usual_low OR payscale_max > usual_high
"""


def pay_band_outliers_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose maximum pay lies more than three interquartile ranges outside their grade's quartiles.

    Quartiles are exact and taken across organisations. Copies of a record count once.
    """
    records = read_table(spark, data_dir, WORKFORCE).withColumn("payscale_max", nan_as_null("payscale_max"))
    paid = records.filter(F.col("payscale_max").isNotNull() & not_blank("grade")).withColumn("_grade", F.lower(F.trim("grade")))
    once = paid.select("record_id", "_grade", "payscale_max").dropDuplicates(["record_id"])
    quartiles = ranks.values_at_shares(once, "_grade", "payscale_max", [(1, 4), (3, 4)])
    q1, q3 = F.get("at_shares", F.lit(0)), F.get("at_shares", F.lit(1))
    usual = quartiles.select("_grade", (q1 - (q3 - q1) * 3).alias("usual_low"), (q3 + (q3 - q1) * 3).alias("usual_high"))
    unusual = (F.col("payscale_max") < F.col("usual_low")) | (F.col("payscale_max") > F.col("usual_high"))
    found = paid.select("record_id", "organisation", "grade", "payscale_max", "_grade").join(usual, "_grade").filter(unusual)
    return found.drop("_grade").dropDuplicates(["record_id"])


ORGANISATION_REPORTING_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT lower(trim(organisation, ' ')) AS organisation, CAST(date_trunc('month', reporting_date) AS DATE) AS month
  FROM workforce_records WHERE trim(organisation, ' ') <> '' AND reporting_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), n AS (
  SELECT organisation, month, lead(month, 1, DATE '2026-07-01') OVER (PARTITION BY organisation ORDER BY month) AS following FROM m
)
SELECT organisation, CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start, CAST(following - INTERVAL 1 MONTH AS DATE) AS gap_end,
  datediff('month', month, following) - 1 AS months
FROM n WHERE datediff('month', month, following) > 1
"""


def organisation_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of months without workforce rows after an organisation's first reported month."""
    records = read_table(spark, data_dir, WORKFORCE).filter(not_blank("organisation"))
    records = records.select(F.lower(F.trim("organisation")).alias("organisation"), "reporting_date")
    reported = months.reported_months(records, "organisation", "reporting_date", P.PERIOD_START, P.PERIOD_END)
    return months.gaps(reported, "organisation", P.PERIOD_START, P.PERIOD_END)


HEADCOUNT_DISTORTION_BY_DEPARTMENT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (record_id) CAST(date_trunc('month', reporting_date) AS DATE) AS reporting_month, parent_department,
    CASE WHEN NOT isnan(fte) THEN fte END AS fte FROM workforce_records
)
SELECT reporting_month, parent_department, count(*) AS records, round(coalesce(sum(fte), 0), 6) AS reported_fte,
  round(coalesce(sum(fte) FILTER (WHERE fte BETWEEN 0 AND 1.5), 0), 6) AS realistic_fte,
  count(*) FILTER (WHERE fte < 0 OR fte > 1.5) AS unrealistic_records
FROM r GROUP BY reporting_month, parent_department
"""


def headcount_distortion_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's monthly headcount as reported and without unrealistic full-time equivalents."""
    once = read_table(spark, data_dir, WORKFORCE).select("record_id", "reporting_date", "parent_department", "fte").dropDuplicates(["record_id"])
    fte = nan_as_null("fte")
    realistic = fte.between(0.0, 1.5)

    def total(value: Column) -> Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 6)

    return once.groupBy(F.trunc("reporting_date", "month").alias("reporting_month"), "parent_department").agg(
        F.count(F.lit(1)).alias("records"),
        total(fte).alias("reported_fte"),
        total(F.when(realistic, fte)).alias("realistic_fte"),
        F.count_if(~realistic).alias("unrealistic_records"),
    )


SLA_BREACH_TREND_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', check_timestamp)) AS DATE) AS month, severity, count(*) AS results,
  count(*) FILTER (WHERE failed_rows > max_failed_rows) AS breaches, breaches / results AS breach_rate
FROM ({AUDIT_LOG_MERGE_SQL}) JOIN sla_rules USING (check_name) GROUP BY ALL
"""


def sla_breach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded check results and breaches per month and severity; a retried run counts once."""
    merged = logs.merge_runs(logs.typed_audit(read_table(spark, data_dir, AUDIT_LOG)))
    return sla.breaches_by_month(sla.evaluate_counts(merged, read_table(spark, data_dir, SLA_RULES)))


def extract_retyped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of delivered files whose values no longer have the type that the contract declares."""
    lines = read_table(spark, data_dir, EXTRACT_LINES)

    def retyped(marker: str, declared: dict) -> DataFrame:
        rows = extracts.split_lines(lines, marker).filter(F.col("reason").isNull())
        return contracts.retyped_columns(rows, declared)

    workforce = {name: (extracts.field_of(extracts.WORKFORCE_COLUMNS[name]), "numeric") for name in extracts.WORKFORCE_NUMERIC}
    customers = {"customer_id": (extracts.field_of(("customer_id",)), "integer")}
    customers |= {name: (extracts.field_of((name,)), "date") for name in extracts.CUSTOMER_DATES}
    return retyped(extracts.WORKFORCE_MARKER, workforce).unionByName(retyped(extracts.CUSTOMER_MARKER, customers))
