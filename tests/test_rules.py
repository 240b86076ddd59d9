"""Edge cases of row rules, suites and the shared column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from qualitas.functions.columns import parse_utc_timestamp, rounded_age_days, rounded_ratio
from qualitas.operators import checks
from qualitas.operators.rules import keyword_floor_rule, like_rule, not_blank_rule, ordered_rule
from qualitas.plans import presets as P

UTC = dt.timezone.utc
NAN = float("nan")


def _wf_rows(spark, rows):
    schema = (
        "record_id bigint, parent_department string, organisation string, grade string, generic_job_title string, "
        "office_region string, fte double, payscale_min double, payscale_max double, professional_group string"
    )
    return spark.createDataFrame(rows, schema)


def test_blank_trims_spaces_only(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   "), (4, "\t"), (5, " x ")], "id int, v string")
    rule = not_blank_rule("missing_v", "v")
    failed = sorted(r.id for r in df.filter(rule.fails()).collect())
    assert failed == [1, 2, 3]


def test_nan_and_null_never_fail_comparisons(spark):
    # Made-up workforce rows with NaN, NULL, out-of-range and inverted values.
    rows = [
        (1, "D", "O", "AO", "Clerk", "London", NAN, NAN, 10.0, "G"),
        (2, "D", "O", "AO", "Clerk", "London", None, 5.0, None, "G"),
        (3, "D", "O", "AO", "Clerk", "London", 7.5, 9.0, 8.0, "G"),
        (4, "D", "O", "AO", "Clerk", "London", -1.0, 1.0, 2.0, "G"),
        (5, "D", "O", "AO", "Clerk", "London", 5.0, 2.0, 2.0, "G"),
    ]
    counts = {r.check_name: r.failed_rows for r in checks.rule_counts(_wf_rows(spark, rows), P.WORKFORCE_RULES).collect()}
    assert counts["invalid_fte_negative"] == 1
    assert counts["invalid_fte_unrealistic"] == 1
    assert counts["payscale_min_greater_than_max"] == 1
    assert len(counts) == 10 and counts["missing_grade"] == 0


def test_senior_keywords_match_substrings(spark):
    df = spark.createDataFrame(
        [(1, "Overhead Analyst", 30000.0), (2, "CHIEF clerk", 39999.0), (3, "Head", 40000.0), (4, "Clerk", 1.0), (5, None, 1.0), (6, "Director", NAN)],
        "id int, t string, pay double",
    )
    rule = keyword_floor_rule("senior", "t", ("director", "head", "chief"), "pay", 40000.0)
    assert sorted(r.id for r in df.filter(rule.fails()).collect()) == [1, 2]


def test_email_like_pattern(spark):
    df = spark.createDataFrame([(1, "a@b.c"), (2, "@."), (3, "a.b@c"), (4, ""), (5, None), (6, "no-at.x")], "id int, e string")
    loose = like_rule("fmt", "e", "%@%.%")
    strict = like_rule("strict", "e", P.STRICT_EMAIL_PATTERN)
    assert sorted(r.id for r in df.filter(loose.fails()).collect()) == [3, 4, 6]
    assert sorted(r.id for r in df.filter(strict.fails()).collect()) == [2, 3, 4, 6]


def test_ordered_dates_equal_pass(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (3, None, dt.date(2024, 1, 1))],
        "id int, s date, l date",
    )
    rule = ordered_rule("order", "s", "l", numeric=False)
    assert [r.id for r in df.filter(rule.fails()).collect()] == [1]


def test_rounded_ratio_is_exact_on_ties(spark):
    df = spark.createDataFrame([(1, 800), (3, 800), (5, 800), (0, 7), (1, 0), (2, 3)], "n long, d long")
    out = df.select(
        rounded_ratio("n", "d", multiplier=100, scale=2).alias("up"),
        rounded_ratio("n", "d", multiplier=100, scale=2, half_even=True).alias("even"),
    ).collect()
    assert [r.up for r in out] == [0.13, 0.38, 0.63, 0.0, None, 66.67]
    assert [r.even for r in out] == [0.12, 0.38, 0.62, 0.0, None, 66.67]


def test_timestamp_spellings_parse_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2025-03-04T10:11:12.123456+00:00",), ("2025-03-04T10:11:12.123456",), ("2025-03-04 10:11:12",), ("2025-03-04",), ("junk",)],
            "s string",
        )
        micros = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2025, 3, 4, tzinfo=UTC).timestamp()) * 1_000_000
    assert micros == [base + 36672123456, base + 36672123456, base + 36672000000, base, None]


def test_idle_days_round_half_away_from_zero(spark):
    as_of = dt.datetime(2026, 7, 1, 12, 0, tzinfo=UTC)
    df = spark.createDataFrame([(dt.date(2026, 7, 1),), (dt.date(2026, 6, 30),), (dt.date(2026, 7, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(rounded_age_days("d", as_of)).collect()] == [1, 2, -2, None]


def test_failure_store_grouped_equals_suite_counts(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/workforce_records.parquet")
    suite = {r.check_name: r.failed_rows for r in checks.rule_counts(df, P.WORKFORCE_RULES).collect()}
    pairs = checks.failure_pairs(df, P.WORKFORCE_RULES, "record_id")
    grouped = {r.check_name: r["count"] for r in pairs.groupBy("check_name").count().collect()}
    assert grouped == {k: v for k, v in suite.items() if v > 0}


def test_counts_by_group_include_zero_rows(spark):
    df = spark.createDataFrame([("A", None), ("A", "x@y.z"), ("B", "x@y.z")], "country string, email string")
    rule = P.CUSTOMER_ROW_RULES[0]
    got = {(r.country, r.check_name): (r.failed_rows, r.total_rows) for r in checks.rule_counts(df, [rule], by=["country"], with_total=True).collect()}
    assert got == {("A", "missing_email"): (1, 2), ("B", "missing_email"): (0, 1)}
