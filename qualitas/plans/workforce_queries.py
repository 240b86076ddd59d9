"""Named workforce checks, root-cause reports and profiles over a folder of tables.

Each function takes ``(spark, data_dir)``, reads ``workforce_records`` from that folder and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, nan_as_null
from ..operators import checks, consistency, profiling
from ..session import workspace
from ..sources.store import read_parquet, replace_table
from ..sources.tables import WORKFORCE, read_table
from . import presets as P


def _workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORKFORCE)


# The ten workforce row rules in DuckDB, over a view `w` where NaN reads as NULL.
_W_SQL = """w AS (
  SELECT *,
    CASE WHEN isnan(fte) THEN NULL ELSE fte END AS fte_v,
    CASE WHEN isnan(payscale_min) THEN NULL ELSE payscale_min END AS min_v,
    CASE WHEN isnan(payscale_max) THEN NULL ELSE payscale_max END AS max_v
  FROM workforce_records
)"""
WORKFORCE_RULE_PREDICATES = (
    ("missing_parent_department", "(parent_department IS NULL OR trim(parent_department, ' ') = '')"),
    ("missing_organisation", "(organisation IS NULL OR trim(organisation, ' ') = '')"),
    ("missing_grade", "(grade IS NULL OR trim(grade, ' ') = '')"),
    ("missing_job_title", "(generic_job_title IS NULL OR trim(generic_job_title, ' ') = '')"),
    ("missing_office_region", "(office_region IS NULL OR trim(office_region, ' ') = '')"),
    ("invalid_fte_negative", "coalesce(fte_v < 0, false)"),
    ("invalid_fte_unrealistic", "coalesce(fte_v > 5, false)"),
    ("payscale_min_greater_than_max", "coalesce(min_v > max_v, false)"),
    ("senior_role_low_pay",
     "coalesce((contains(lower(generic_job_title), 'director') OR contains(lower(generic_job_title), 'head')"
     " OR contains(lower(generic_job_title), 'chief')) AND max_v < 40000, false)"),
    ("professional_group_without_job_title",
     "(professional_group IS NOT NULL AND trim(professional_group, ' ') <> ''"
     " AND (generic_job_title IS NULL OR trim(generic_job_title, ' ') = ''))"),
)
_FAILED_RULES_ARRAY_SQL = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN {p} THEN '{n}' END" for n, p in WORKFORCE_RULE_PREDICATES
) + "], lambda x: x IS NOT NULL))"

FAILURE_STORE_SQL = f"WITH {_W_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS check_name, record_id FROM w WHERE {p}" for n, p in WORKFORCE_RULE_PREDICATES
)


def _failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.failure_pairs(_workforce(spark, data_dir), P.WORKFORCE_RULES, "record_id")


def failure_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (rule, record) pair where a workforce row fails one of the ten row rules, as stored:
    each run replaces the table."""
    path = f"{workspace(spark, data_dir, 'failure_store')}/failures"
    found = _failures(spark, data_dir)
    replace_table(found, path)
    return read_parquet(spark, path, found.schema)


FAILURE_COUNTS_SQL = f"""
SELECT check_name, count(*) AS failed_rows, TIMESTAMPTZ '2026-07-01 12:00:00+00' AS check_timestamp
FROM ({FAILURE_STORE_SQL}) GROUP BY check_name
"""


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing records per rule from the failure store; rules without failures have no row."""
    return checks.pair_counts(_failures(spark, data_dir), P.RUN_TS)


RECORD_FAILED_RULES_SQL = f"""
WITH {_W_SQL}
SELECT record_id, any_value(rules) AS failed_rules FROM (
  SELECT record_id, {_FAILED_RULES_ARRAY_SQL} AS rules FROM w
) WHERE len(rules) > 0 GROUP BY record_id
"""


def record_failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failing record with the sorted list of rules it breaks."""
    return checks.record_failed_rules(_workforce(spark, data_dir), P.WORKFORCE_RULES, "record_id")


SENIOR_GRADE_LOW_PAY_SQL = """
SELECT record_id, grade, generic_job_title, payscale_min, payscale_max FROM workforce_records
WHERE grade ILIKE '%senior%' AND NOT isnan(payscale_max) AND payscale_max < 40000
ORDER BY payscale_max
"""


def senior_grade_low_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose grade says senior but whose maximum pay is under 40,000, lowest first."""
    rule = P.senior_grade_rule()
    return (
        _workforce(spark, data_dir)
        .filter(rule.where())
        .select("record_id", "grade", "generic_job_title", "payscale_min", "payscale_max")
        .orderBy("payscale_max", "record_id")
    )


INVALID_FTE_BY_DEPARTMENT_SQL = """
SELECT parent_department, count(*) AS invalid_fte_rows FROM workforce_records
WHERE NOT isnan(fte) AND (fte < 0 OR fte > 1.5)
GROUP BY parent_department ORDER BY invalid_fte_rows DESC
"""


def invalid_fte_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with FTE outside 0 to 1.5 per parent department, largest first."""
    rows = _workforce(spark, data_dir).filter(P.FTE_OUT_OF_RANGE.where())
    return rows.groupBy("parent_department").agg(F.count(F.lit(1)).alias("invalid_fte_rows")).orderBy(
        F.col("invalid_fte_rows").desc()
    )


PAY_INVERSIONS_BY_ORGANISATION_SQL = """
SELECT organisation, count(*) AS invalid_pay_rows FROM workforce_records
WHERE NOT isnan(payscale_min) AND NOT isnan(payscale_max) AND payscale_min > payscale_max
GROUP BY organisation ORDER BY invalid_pay_rows DESC
"""


def pay_inversions_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose minimum pay exceeds the maximum, per organisation, largest first."""
    rows = _workforce(spark, data_dir).filter(P.PAY_INVERSION.where())
    return rows.groupBy("organisation").agg(F.count(F.lit(1)).alias("invalid_pay_rows")).orderBy(
        F.col("invalid_pay_rows").desc()
    )


WORKFORCE_COLUMNS = (
    "record_id", "reporting_date", "loaded_at", "parent_department", "organisation", "unit",
    "reporting_senior_post", "grade", "payscale_min", "payscale_max", "generic_job_title", "fte",
    "professional_group", "office_region",
)
_FLOATING = ("payscale_min", "payscale_max", "fte")


def _null_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATING else f"{c} IS NULL"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_sql(c)}) AS null_count FROM workforce_records"
    for c in WORKFORCE_COLUMNS
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every workforce column (NaN counts as NULL)."""
    return profiling.null_counts(_workforce(spark, data_dir))


NULL_PERCENTAGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS null_pct
FROM (SELECT (10000 * k) // n AS q, (10000 * k) % n AS r, n FROM (
  SELECT count(*) FILTER (WHERE {_null_sql(c)}) AS k, count(*) AS n FROM workforce_records))"""
    for c in WORKFORCE_COLUMNS
)


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL percentage of every workforce column, 2 decimals, exact ties to even."""
    return profiling.null_percentages(_workforce(spark, data_dir))


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, (SELECT count(*) FROM workforce_records) AS row_count,"
    f" CAST({len(WORKFORCE_COLUMNS)} AS INTEGER) AS column_count"
    for i, c in enumerate(WORKFORCE_COLUMNS)
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names in schema order."""
    return profiling.table_shape(_workforce(spark, data_dir))


PREVIEW_ROWS_SQL = "SELECT * FROM workforce_records ORDER BY record_id LIMIT 10"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the smallest record ids."""
    return profiling.preview(_workforce(spark, data_dir), 10, ["record_id"])


MANDATORY_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, k AS null_rows, k / n AS null_rate,
  CASE WHEN k / n < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) FILTER (WHERE {_null_sql(c)}) AS k, CAST(count(*) AS DOUBLE) AS n FROM workforce_records)"""
    for c in P.MANDATORY_WORKFORCE_COLUMNS
)


def mandatory_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rate of each mandatory column graded against the strict under-1% limit."""
    return profiling.completeness(_workforce(spark, data_dir), P.MANDATORY_WORKFORCE_COLUMNS, P.MANDATORY_NULL_RATE_BELOW)


def _count_sql(name: str, predicate: str) -> str:
    return f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE {predicate}) AS failed_rows FROM workforce_records"


def _contract_rule(name: str):
    return next(r for r in P.WORKFORCE_CONTRACT_RULES if r.name == name)


MISSING_PAYSCALE_SQL = _count_sql(
    "missing_payscale", "payscale_min IS NULL OR isnan(payscale_min) OR payscale_max IS NULL OR isnan(payscale_max)"
)


def missing_payscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing either pay bound (NULL or NaN)."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("missing_payscale"))


NEGATIVE_PAYSCALE_MIN_SQL = _count_sql("negative_payscale_min", "NOT isnan(payscale_min) AND payscale_min < 0")


def negative_payscale_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative minimum pay."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("negative_payscale_min"))


INVALID_OFFICE_REGION_SQL = _count_sql(
    "invalid_office_region",
    "office_region IS NOT NULL AND office_region NOT IN (" + ", ".join(f"'{r}'" for r in P.UK_REGIONS) + ")",
)


def invalid_office_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose office region is not a known UK region name."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("invalid_office_region"))


NUMERIC_ORGANISATION_SQL = _count_sql("numeric_organisation", "regexp_full_match(organisation, '[0-9]+')")


def numeric_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose organisation name is only ASCII digits."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("numeric_organisation"))


INVALID_GRADE_PATTERN_SQL = _count_sql(
    "invalid_grade_pattern", f"grade IS NOT NULL AND NOT regexp_full_match(grade, '{P.GRADE_PATTERN}')"
)


def invalid_grade_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose grade is not one of the recognised grades."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("invalid_grade_pattern"))


SHORT_JOB_TITLE_SQL = _count_sql("short_job_title", "length(generic_job_title) < 4")


def short_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose job title has three characters or fewer."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("short_job_title"))


OUTSIDE_REPORTING_PERIOD_SQL = _count_sql(
    "outside_reporting_period", "reporting_date < DATE '2024-01-01' OR reporting_date > DATE '2026-06-30'"
)


def outside_reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reporting date lies outside the published reporting period."""
    return checks.count_rule(_workforce(spark, data_dir), _contract_rule("outside_reporting_period"))


INCONSISTENT_GRADE_PAY_SQL = """
SELECT organisation, grade, count(*) AS pay_bands FROM (
  SELECT DISTINCT organisation, grade, payscale_min, payscale_max FROM workforce_records
  WHERE organisation IS NOT NULL AND trim(organisation, ' ') <> '' AND grade IS NOT NULL AND trim(grade, ' ') <> ''
    AND payscale_min IS NOT NULL AND NOT isnan(payscale_min) AND payscale_max IS NOT NULL AND NOT isnan(payscale_max)
) GROUP BY organisation, grade HAVING count(*) > 1
"""


def inconsistent_grade_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation and grade pairs carrying more than one pay band."""
    return consistency.inconsistent_grade_pay(_workforce(spark, data_dir))


INCONSISTENT_PARENT_DEPARTMENT_SQL = """
SELECT organisation, count(DISTINCT parent_department) AS parent_departments FROM workforce_records
WHERE organisation IS NOT NULL AND trim(organisation, ' ') <> ''
  AND parent_department IS NOT NULL AND trim(parent_department, ' ') <> ''
GROUP BY organisation HAVING count(DISTINCT parent_department) > 1
"""


def inconsistent_parent_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations reported under more than one parent department."""
    return consistency.inconsistent_parent_department(_workforce(spark, data_dir))


ZERO_FTE_ORGANISATION_SQL = """
SELECT organisation, count(*) AS "rows" FROM workforce_records
WHERE organisation IS NOT NULL AND trim(organisation, ' ') <> '' AND fte IS NOT NULL AND NOT isnan(fte)
GROUP BY organisation HAVING sum(CAST(fte AS DECIMAL(38, 12))) = 0
"""


def zero_fte_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations whose full-time equivalents add up to exactly zero."""
    return consistency.zero_fte_organisation(_workforce(spark, data_dir))


LATE_RECORD_REPORT_SQL = """
SELECT reporting_date, count(*) AS "rows",
  count(*) FILTER (WHERE epoch_us(loaded_at) >=
    epoch_us(CAST(reporting_date + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP))) AS late_rows
FROM workforce_records WHERE reporting_date IS NOT NULL GROUP BY reporting_date
"""


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting month, rows and rows that landed after the month's loading window
    (one month plus 30 days after the reporting date) closed."""
    df = _workforce(spark, data_dir).filter(F.col("reporting_date").isNotNull())
    closes = F.unix_date(F.date_add(F.add_months(F.col("reporting_date"), 1), 30)).cast("long") * F.lit(MICROS_PER_DAY)
    return df.groupBy("reporting_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.unix_micros(F.col("loaded_at")) >= closes).alias("late_rows"),
    )


PAY_QUANTILE_ACCURACY = 10000


def pay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of maximum pay per grade.

    ``percentile_approx`` keeps a mergeable sketch per grade (rank error about 1/10,000 of
    the group), combined map-side, so a grade holding most rows costs no more than others.
    """
    pay = nan_as_null("payscale_max")
    rows = _workforce(spark, data_dir).filter(pay.isNotNull())
    q = F.percentile_approx(pay, [0.5, 0.9], PAY_QUANTILE_ACCURACY)
    return rows.groupBy("grade").agg(q.alias("_q")).select(
        "grade", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
