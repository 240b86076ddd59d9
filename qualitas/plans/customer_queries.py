"""Named customer reports and checks over a folder of tables.

Each function takes ``(spark, data_dir)``, reads ``customer_accounts`` from that folder and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the
same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import rounded_age_days
from ..operators import checks, clusters, profiling, reports
from ..operators.rules import like_rule
from ..operators.sql_checks import run_sql_checks
from ..sources.tables import CUSTOMERS, read_table
from . import presets as P


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def _inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_rows(_customers(spark, data_dir), P.AS_OF)


# Idle days as of 2026-07-01 12:00 UTC, in DuckDB.
_IDLE_DAYS_SQL = (
    "CAST(round((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(CAST(last_active AS TIMESTAMP)))"
    " / 86400000000.0) AS BIGINT)"
)
INACTIVE_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT record_id, customer_id, name, country, last_active, {_IDLE_DAYS_SQL} AS days_inactive
  FROM customer_accounts
) WHERE days_inactive > 365
ORDER BY days_inactive DESC, record_id
"""


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers idle for more than a year as of 2026-07-01 12:00 UTC, longest idle first."""
    return reports.longest_idle_first(_inactive(spark, data_dir))


INACTIVE_FILTERED_SQL = f"""
SELECT * FROM ({INACTIVE_CUSTOMERS_SQL}) WHERE country IN ('UK', 'Germany') AND days_inactive >= 400
ORDER BY days_inactive DESC, record_id
"""


def inactive_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive customers of the chosen countries idle at least 400 days."""
    return reports.inactive_slice(_inactive(spark, data_dir), P.SLICE_COUNTRIES, P.SLICE_AT_LEAST_DAYS)


TOP_INACTIVE_SQL = f"SELECT * FROM ({INACTIVE_CUSTOMERS_SQL}) ORDER BY days_inactive DESC, record_id LIMIT 10"


def top_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers idle the longest (ties by record id)."""
    return profiling.preview(_inactive(spark, data_dir), 10, [F.col("days_inactive").desc(), F.col("record_id").asc()])


DISTINCT_COUNTRIES_SQL = f"SELECT DISTINCT country FROM ({INACTIVE_CUSTOMERS_SQL})"


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries among inactive customers, the options offered for slicing."""
    return _inactive(spark, data_dir).select("country").distinct()


INACTIVITY_BOUNDS_SQL = f"SELECT min(days_inactive) AS min_days, max(days_inactive) AS max_days FROM ({INACTIVE_CUSTOMERS_SQL})"


def inactivity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest idle days among inactive customers."""
    return _inactive(spark, data_dir).agg(
        F.min("days_inactive").cast("long").alias("min_days"), F.max("days_inactive").cast("long").alias("max_days")
    )


AVG_INACTIVE_BY_COUNTRY_SQL = f"""
SELECT country, avg(days_inactive) AS avg_days_inactive FROM ({INACTIVE_CUSTOMERS_SQL})
WHERE country IS NOT NULL GROUP BY country
"""


def avg_inactive_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rounded idle days of inactive customers per country (no-country rows dropped)."""
    return reports.mean_by(_inactive(spark, data_dir), "country", "days_inactive", "avg_days_inactive")


ACTIVITY_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_customers,
  avg((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(CAST(last_active AS TIMESTAMP))) / 86400000000.0)
    AS avg_days_since_active
FROM customer_accounts GROUP BY country
"""


def activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: customers and their mean unrounded days since last activity."""
    return reports.activity_summary(_customers(spark, data_dir), P.AS_OF)


SIGNUP_COHORTS_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS signup_month, country, count(*) AS total_customers
FROM customer_accounts GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per signup month and country."""
    return reports.cohorts(_customers(spark, data_dir))


COHORTS_FILTERED_SQL = f"SELECT * FROM ({SIGNUP_COHORTS_SQL}) WHERE country IN ('UK', 'Germany') ORDER BY 1, 2"


def cohorts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup cohorts of the chosen countries."""
    return reports.slice_rows(reports.cohort_counts(_customers(spark, data_dir)), "country", P.SLICE_COUNTRIES).orderBy(
        "signup_month", "country"
    )


FIRST_COHORTS_SQL = f"SELECT * FROM ({SIGNUP_COHORTS_SQL}) ORDER BY 1 NULLS LAST, 2 NULLS LAST LIMIT 20"


def first_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty earliest signup cohorts."""
    return profiling.preview(
        reports.cohort_counts(_customers(spark, data_dir)), 20,
        [F.col("signup_month").asc_nulls_last(), F.col("country").asc_nulls_last()],
    )


COHORT_PIVOT_SQL = """
SELECT signup_month,
  count(*) FILTER (WHERE country = 'USA') AS "USA",
  count(*) FILTER (WHERE country = 'UK') AS "UK",
  count(*) FILTER (WHERE country = 'Canada') AS "Canada",
  count(*) FILTER (WHERE country = 'Germany') AS "Germany",
  count(*) FILTER (WHERE country = 'India') AS "India"
FROM (SELECT strftime(signup_date, '%Y-%m') AS signup_month, country FROM customer_accounts
      WHERE signup_date IS NOT NULL AND country IN ('USA', 'UK', 'Canada', 'Germany', 'India'))
GROUP BY signup_month ORDER BY signup_month
"""


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup month by contract country matrix of customer counts."""
    return reports.cohort_matrix(reports.cohort_counts(_customers(spark, data_dir)), P.CONTRACT_COUNTRIES)


RECENCY_RANK_SQL = """
SELECT record_id, customer_id, name, country, last_active,
  CAST(rank() OVER (PARTITION BY country ORDER BY last_active DESC NULLS LAST) AS INTEGER) AS rank_recent
FROM customer_accounts
"""


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked within their country by most recent activity."""
    return reports.recency_rank(_customers(spark, data_dir))


RECENCY_FILTERED_SQL = f"""
SELECT * FROM ({RECENCY_RANK_SQL}) WHERE country IN ('UK', 'Germany') ORDER BY country, rank_recent, record_id
"""


def recency_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency ranks (computed over whole countries) for the chosen countries."""
    ranked = reports.recency_rank(_customers(spark, data_dir))
    return reports.slice_rows(ranked, "country", P.SLICE_COUNTRIES).orderBy("country", "rank_recent", "record_id")


FRESHNESS_BANDS_SQL = """
SELECT record_id, last_active,
  CASE WHEN last_active >= DATE '2024-07-01' THEN 'active'
       WHEN last_active >= DATE '2023-07-01' THEN 'inactive'
       WHEN last_active IS NOT NULL THEN 'stale' END AS band
FROM customer_accounts
"""


def freshness_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer labelled active, inactive or stale by the two- and three-year limits."""
    return reports.freshness(_customers(spark, data_dir), P.AS_OF_DATE)


INVALID_EMAILS_STRICT_SQL = """
SELECT record_id, email FROM customer_accounts WHERE email IS NOT NULL AND NOT (email ILIKE '%_@_%._%')
"""


def invalid_emails_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails lacking a character each side of '@' and of a later dot."""
    rule = like_rule("invalid_email_strict", "email", P.STRICT_EMAIL_PATTERN)
    return _customers(spark, data_dir).filter(rule.where()).select("record_id", "email")


DUPLICATE_EMAIL_SQL = """
SELECT 'duplicate_email' AS check_name, count(*) FILTER (WHERE n > 1) AS failed_rows
FROM (SELECT email, count(*) AS n FROM customer_accounts WHERE email IS NOT NULL GROUP BY email)
"""


def duplicate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct e-mail values found on more than one customer row."""
    return profiling.count_duplicated_keys(_customers(spark, data_dir), ["email"], "duplicate_email")


DUPLICATE_VALUES_SQL = """
SELECT email, count(*) AS freq FROM customer_accounts WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1 ORDER BY freq DESC, email
"""


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated e-mail with its row count, most frequent first."""
    return profiling.duplicates(_customers(spark, data_dir), "email")


TOP_DUPLICATES_SQL = f"SELECT * FROM ({DUPLICATE_VALUES_SQL}) ORDER BY freq DESC, email LIMIT 10"


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most repeated e-mails."""
    return profiling.preview(
        profiling.duplicates(_customers(spark, data_dir), "email", ordered=False), 10, [F.col("freq").desc(), F.col("email").asc()]
    )


DUPLICATE_HISTOGRAM_SQL = f"""
WITH d AS ({DUPLICATE_VALUES_SQL}),
bins AS (SELECT range AS freq FROM range(2, coalesce((SELECT max(freq) FROM d) + 1, 2)))
SELECT bins.freq, count(d.email) AS emails FROM bins LEFT JOIN d ON d.freq = bins.freq
GROUP BY bins.freq ORDER BY bins.freq
"""


def duplicate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated e-mails per repetition frequency, every frequency from 2 to the largest."""
    return profiling.frequency_histogram(spark, profiling.duplicates(_customers(spark, data_dir), "email", ordered=False))


MISSING_VALUES_PCT_SQL = """
SELECT ((20000 * count(*) FILTER (WHERE email IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS email_missing_pct,
       ((20000 * count(*) FILTER (WHERE phone_number IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS phone_missing_pct
FROM customer_accounts
"""


def missing_values_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of customer rows without an e-mail and without a phone number."""
    return profiling.missing_percent(_customers(spark, data_dir), {"email_missing_pct": "email", "phone_missing_pct": "phone_number"})


FUTURE_DATES_SQL = """
SELECT 'future_dates' AS check_name,
  count(*) FILTER (WHERE signup_date > DATE '2026-07-01' OR last_active > DATE '2026-07-01') AS failed_rows
FROM customer_accounts
"""


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with a signup or activity date after the data's generation date."""
    return checks.count_rule(_customers(spark, data_dir), P.CUSTOMER_CONTRACT_RULES[1])


INVALID_COUNTRY_SQL = """
SELECT 'invalid_country' AS check_name,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('USA', 'UK', 'Canada', 'Germany', 'India')) AS failed_rows
FROM customer_accounts
"""


def invalid_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose country is not a contract country (NULL left to completeness)."""
    return checks.count_rule(_customers(spark, data_dir), P.CUSTOMER_CONTRACT_RULES[0])


DUPLICATE_CUSTOMER_ID_SQL = """
SELECT customer_id, count(*) AS "rows" FROM customer_accounts WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
"""


def duplicate_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids found on more than one row."""
    dups = profiling.duplicates(_customers(spark, data_dir), "customer_id", count_name="rows", ordered=False)
    return dups.select("customer_id", "rows")


CUSTOMER_CHECKS_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT country, count(*) AS total_rows,
    count(*) FILTER (WHERE email IS NULL) AS missing_email,
    count(*) FILTER (WHERE phone_number IS NULL) AS missing_phone,
    count(*) FILTER (WHERE email IS NOT NULL AND NOT (email ILIKE '%@%.%')) AS invalid_email_format,
    count(*) FILTER (WHERE last_active < signup_date) AS last_active_before_signup
  FROM customer_accounts GROUP BY country
)
SELECT country, 'missing_email' AS check_name, missing_email AS failed_rows, total_rows FROM c
UNION ALL SELECT country, 'missing_phone', missing_phone, total_rows FROM c
UNION ALL SELECT country, 'invalid_email_format', invalid_email_format, total_rows FROM c
UNION ALL SELECT country, 'last_active_before_signup', last_active_before_signup, total_rows FROM c
"""


def customer_checks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four customer row checks per country in one pass, with row totals."""
    return checks.rule_counts(_customers(spark, data_dir), P.CUSTOMER_ROW_RULES, by=["country"], with_total=True)


APPROX_DISTINCT_RSD = 0.01


def approx_distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct e-mails per country (HyperLogLog++, 1% relative standard error).

    The sketch is merged map-side, so the cost is a few kilobytes per country however many
    rows or repeated addresses a country has.
    """
    return _customers(spark, data_dir).groupBy("country").agg(
        F.approx_count_distinct("email", rsd=APPROX_DISTINCT_RSD).cast("long").alias("distinct_emails")
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows probably describing one customer, linked through a shared id or a shared
    normalised e-mail, transitively."""
    df = _customers(spark, data_dir)
    email = F.lower(F.trim(F.col("email")))
    links = {"id": F.col("customer_id"), "email": F.when(email != "", email)}
    return clusters.connected_rows(spark, df, "record_id", links)


SQL_CHECKS_SQL = """
SELECT 'missing_name' AS check_name, count(*) AS failed_rows FROM customer_accounts WHERE name IS NULL
UNION ALL
SELECT 'future_signup', count(*) FROM customer_accounts WHERE signup_date > DATE '2026-07-01'
UNION ALL
SELECT 'blank_phone', count(*) FROM customer_accounts WHERE phone_number IS NOT NULL AND trim(phone_number, ' ') = ''
"""


def sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-written SQL checks over the customer table, one row each."""
    return run_sql_checks(spark, P.CUSTOMER_SQL_CHECKS, {"customer_accounts": _customers(spark, data_dir)})


CUSTOMER_ACTIVITY_GAP_BY_COHORT_SQL = f"""
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS customers,
  count(*) FILTER (WHERE {_IDLE_DAYS_SQL} > 365) AS inactive_customers,
  (count(*) FILTER (WHERE {_IDLE_DAYS_SQL} > 365)) / count(*) AS inactive_share
FROM customer_accounts GROUP BY 1
"""


def customer_activity_gap_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month (NULL as its own group): customers, those idle for more than a year
    as of 2026-07-01 12:00 UTC (the inactive-customer rule) and their share, to see whether
    newer cohorts go idle sooner. One aggregate over the table."""
    df = _customers(spark, data_dir)
    is_idle = rounded_age_days("last_active", P.AS_OF) > 365
    month = F.date_format("signup_date", "yyyy-MM").alias("signup_month")
    counts = df.groupBy(month).agg(F.count(F.lit(1)).alias("customers"), F.count_if(is_idle).alias("inactive_customers"))
    return counts.withColumn("inactive_share", F.col("inactive_customers").cast("double") / F.col("customers").cast("double"))
