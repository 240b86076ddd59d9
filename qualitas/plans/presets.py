"""Rule sets, lists and parameters of the two monitored datasets.

The workforce extract has ten row rules that feed the failure store and the audit log, plus
contract rules declared by its data contract. The customer table has five checks logged to
both the audit and the history log. Values that must match the published contracts are
written out plainly below.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators.rules import (
    Rule,
    at_least_rule,
    at_most_rule,
    in_period_rule,
    in_set_rule,
    keyword_floor_rule,
    like_rule,
    matches_regex_rule,
    min_length_rule,
    none_missing_rule,
    not_after_rule,
    not_blank_rule,
    not_null_rule,
    ordered_rule,
    predicate_rule,
    rejects_regex_rule,
    required_with_rule,
    within_rule,
)

# Default instants of the monitored period.
RUN_TS = datetime(2026, 7, 1, 12, 0, 0, tzinfo=timezone.utc)
AS_OF = datetime(2026, 7, 1, 12, 0, 0, tzinfo=timezone.utc)
AS_OF_DATE = date(2026, 7, 1)
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2026, 6, 30)

WORKFORCE_DATASET = "workforce"
CUSTOMER_DATASET = "customers"

# Title keywords that mark a senior role, and the pay floor below which such a role is suspect.
SENIOR_TITLE_KEYWORDS = ("director", "head", "chief")
SENIOR_PAY_FLOOR = 40000.0

# The ten workforce row rules, in the order they are stored and logged.
WORKFORCE_RULES: tuple[Rule, ...] = (
    not_blank_rule("missing_parent_department", "parent_department"),
    not_blank_rule("missing_organisation", "organisation"),
    not_blank_rule("missing_grade", "grade"),
    not_blank_rule("missing_job_title", "generic_job_title"),
    not_blank_rule("missing_office_region", "office_region"),
    at_least_rule("invalid_fte_negative", "fte", 0.0),
    at_most_rule("invalid_fte_unrealistic", "fte", 5.0),
    ordered_rule("payscale_min_greater_than_max", "payscale_min", "payscale_max"),
    keyword_floor_rule("senior_role_low_pay", "generic_job_title", SENIOR_TITLE_KEYWORDS, "payscale_max", SENIOR_PAY_FLOOR),
    required_with_rule("professional_group_without_job_title", "generic_job_title", "professional_group"),
)

# Office regions accepted by the workforce contract (exact text).
UK_REGIONS = (
    "London",
    "South East",
    "South West",
    "East of England",
    "West Midlands",
    "East Midlands",
    "Yorkshire and The Humber",
    "North West",
    "North East",
    "Wales",
    "Scotland",
    "Northern Ireland",
)

# Recognised civil-service grades, matched against the whole value.
GRADE_PATTERN = r"AA|AO|EO|HEO|SEO|Grade 6|Grade 7|SCS[1-4]|Senior Officer|Senior Executive Officer"

# Countries of the customer contract (exact text).
CONTRACT_COUNTRIES = ("USA", "UK", "Canada", "Germany", "India")

# Mandatory workforce columns and the contract's strict NULL-rate limit.
MANDATORY_WORKFORCE_COLUMNS = (
    "parent_department",
    "organisation",
    "grade",
    "payscale_min",
    "payscale_max",
    "generic_job_title",
    "fte",
    "professional_group",
    "office_region",
)
MANDATORY_NULL_RATE_BELOW = 0.01

# Contract rules of the workforce extract that are checked row by row.
WORKFORCE_CONTRACT_RULES: tuple[Rule, ...] = (
    none_missing_rule("missing_payscale", ("payscale_min", "payscale_max")),
    at_least_rule("negative_payscale_min", "payscale_min", 0.0),
    in_set_rule("invalid_office_region", "office_region", UK_REGIONS),
    rejects_regex_rule("numeric_organisation", "organisation", "[0-9]+"),
    matches_regex_rule("invalid_grade_pattern", "grade", GRADE_PATTERN),
    min_length_rule("short_job_title", "generic_job_title", 4),
    in_period_rule("outside_reporting_period", "reporting_date", PERIOD_START, PERIOD_END),
)

# FTE range used by the root-cause report (wider than a single post).
FTE_REPORT_LOW, FTE_REPORT_HIGH = 0.0, 1.5
FTE_OUT_OF_RANGE = within_rule("invalid_fte_range", "fte", FTE_REPORT_LOW, FTE_REPORT_HIGH)
PAY_INVERSION = ordered_rule("payscale_min_greater_than_max", "payscale_min", "payscale_max")

# Customer row checks (the fifth customer check, duplicate_email, counts keys, not rows).
CUSTOMER_ROW_RULES: tuple[Rule, ...] = (
    not_null_rule("missing_email", "email"),
    not_null_rule("missing_phone", "phone_number"),
    like_rule("invalid_email_format", "email", "%@%.%"),
    ordered_rule("last_active_before_signup", "signup_date", "last_active", numeric=False),
)
CUSTOMER_CHECK_ORDER = ("missing_email", "missing_phone", "duplicate_email", "invalid_email_format", "last_active_before_signup")

# Strict e-mail shape of the profiling report: something, '@', something, '.', something.
STRICT_EMAIL_PATTERN = "%_@_%._%"

CUSTOMER_CONTRACT_RULES: tuple[Rule, ...] = (
    in_set_rule("invalid_country", "country", CONTRACT_COUNTRIES),
    not_after_rule("future_dates", ("signup_date", "last_active"), AS_OF_DATE),
)

# Example countries for the sliced customer reports, and the idle-days floor of that slice.
SLICE_COUNTRIES = ("UK", "Germany")
SLICE_AT_LEAST_DAYS = 400

# Statements of the user-written SQL checks; `{customer_accounts}` is bound to the table.
# Column names are backquoted so that an unknown column raises instead of reading as text.
CUSTOMER_SQL_CHECKS = (
    "SELECT 'missing_name' AS check_name, count(*) AS failed_rows FROM {customer_accounts} WHERE `name` IS NULL",
    "SELECT 'future_signup' AS check_name, count(*) AS failed_rows FROM {customer_accounts} "
    "WHERE `signup_date` > DATE '2026-07-01'",
    "SELECT 'blank_phone' AS check_name, count(*) AS failed_rows FROM {customer_accounts} "
    "WHERE `phone_number` IS NOT NULL AND trim(`phone_number`) = ''",
)

# Reference line drawn beside failure-rate trends.
TREND_REFERENCE_RATE = 0.05

# Anomaly detection on failure counts: trailing window, minimum history and threshold.
ANOMALY_WINDOW = 10
ANOMALY_MIN_HISTORY = 5
ANOMALY_SIGMAS = 3.0


def rule_by_name(name: str) -> Rule:
    """Look up a workforce row rule by name (the ten audit rules, then contract rules)."""
    for rule in WORKFORCE_RULES + WORKFORCE_CONTRACT_RULES:
        if rule.name == name:
            return rule
    raise KeyError(f"no row rule named {name!r}; group rules cannot flag single rows")


def senior_grade_rule() -> Rule:
    """Rows whose grade mentions 'senior' (any case) with maximum pay under the floor."""
    return predicate_rule(
        "senior_grade_low_pay",
        lambda: col("grade").ilike("%senior%") & (col("payscale_max") < F.lit(SENIOR_PAY_FLOOR)),
        ("grade", "payscale_max"),
    )
