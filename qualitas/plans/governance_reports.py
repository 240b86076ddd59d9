"""Reports on headcount, pay and failures for those who govern the data.

Each works on partial sums per group: rows are aggregated once, and running totals, subtotals and shares
come from the small aggregated tables. Functions take ``(spark, data_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, nan_as_null, not_blank
from ..operators import checks
from ..session import workspace
from ..sources.csv_io import export_csv
from ..sources.store import read_parquet, replace_table, run_month
from ..sources.tables import CHECK_CATALOG, CUSTOMERS, WORKFORCE, read_table
from . import presets as P
from .jobs import blocking_rules
from .workforce_queries import _FAILED_RULES_ARRAY_SQL, _W_SQL, WORKFORCE_RULE_PREDICATES


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


# ---------------------------------------------------------------------------------------
# Cost report
# ---------------------------------------------------------------------------------------

WORKFORCE_COST_REPORT_JOB_SQL = f"""
WITH {_W_SQL}, r AS (
  SELECT DISTINCT ON (record_id) CAST(date_trunc('month', reporting_date) AS DATE) AS reporting_month, parent_department, organisation, fte_v, min_v, max_v
  FROM w WHERE len(list_intersect({_FAILED_RULES_ARRAY_SQL}, (SELECT list(check_name) FROM check_catalog WHERE dataset_name = 'workforce' AND blocking))) = 0
)
SELECT reporting_month, CASE grouping(parent_department, organisation) WHEN 0 THEN 'organisation' WHEN 1 THEN 'department' ELSE 'total' END AS level,
  parent_department, organisation, count(*) AS records, round(coalesce(sum(fte_v), 0), 6) AS headcount,
  round(coalesce(sum(fte_v * min_v), 0), 2) AS cost_low, round(coalesce(sum(fte_v * max_v), 0), 2) AS cost_high,
  count(*) FILTER (WHERE fte_v IS NULL OR min_v IS NULL OR max_v IS NULL) AS uncosted_records
FROM r GROUP BY GROUPING SETS ((reporting_month, parent_department, organisation), (reporting_month, parent_department), (reporting_month))
"""


def cost_report(spark: SparkSession, records: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Monthly headcount and pay cost per organisation, per department and in total, from the records that pass
    the catalog's blocking rules. Copies of a record count once.

    The report is exported to ``report_csv``; ``left_out`` lists the other records with the rules they fail. Subtotals
    are added up from the organisations' sums, so records are shuffled once to drop copies and grouped once.
    """
    flagged = checks.quarantine_columns(records, blocking_rules(catalog))
    replace_table(flagged.filter(~F.col("accepted")).select("record_id", "failed_rules").dropDuplicates(["record_id"]), f"{out_dir}/left_out")
    fte, low, high = (nan_as_null(c) for c in ("fte", "payscale_min", "payscale_max"))
    month = F.trunc("reporting_date", "month").alias("reporting_month")
    values = ["record_id", month, "parent_department", "organisation", fte.alias("fte"), (fte * low).alias("low"), (fte * high).alias("high")]
    once = flagged.filter("accepted").select(*values).dropDuplicates(["record_id"])
    sums = once.groupBy("reporting_month", "parent_department", "organisation").agg(
        F.count(F.lit(1)).alias("records"), _total("fte").alias("headcount"), _total("low").alias("cost_low"), _total("high").alias("cost_high"),
        F.count_if(F.col("low").isNull() | F.col("high").isNull()).alias("uncosted_records"),
    )
    levels = [["reporting_month", "parent_department", "organisation"], ["reporting_month", "parent_department"], ["reporting_month"]]
    level = F.when(F.grouping("parent_department") == 1, "total").when(F.grouping("organisation") == 1, "department").otherwise("organisation")
    report = sums.groupingSets(levels, *levels[0]).agg(
        level.alias("level"), F.sum("records").alias("records"), F.round(F.sum("headcount"), 6).alias("headcount"),
        F.round(F.sum("cost_low"), 2).alias("cost_low"), F.round(F.sum("cost_high"), 2).alias("cost_high"),
        F.sum("uncosted_records").alias("uncosted_records"),
    )
    report = report.select("reporting_month", "level", "parent_department", "organisation", "records", "headcount", "cost_low", "cost_high", "uncosted_records")
    replace_table(report, f"{out_dir}/report")
    stored = read_parquet(spark, f"{out_dir}/report", report.schema)
    export_csv(stored.orderBy("reporting_month", "parent_department", "organisation", "level"), f"{out_dir}/report_csv")
    return stored


def workforce_cost_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount and pay cost of the workforce, with subtotals."""
    return cost_report(
        spark, read_table(spark, data_dir, WORKFORCE), read_table(spark, data_dir, CHECK_CATALOG), workspace(spark, data_dir, "workforce_cost_report_job")
    )


# ---------------------------------------------------------------------------------------
# Pay band repair
# ---------------------------------------------------------------------------------------

PAY_BAND_REPAIR_JOB_SQL = f"""
WITH {_W_SQL}, r AS (
  SELECT DISTINCT ON (record_id) record_id, payscale_min, payscale_max, min_v, max_v, lower(trim(organisation, ' ')) AS o, lower(trim(grade, ' ')) AS g,
    coalesce(min_v >= 0 AND min_v <= max_v, false) AS sound FROM w
), u AS (
  SELECT o, g, min_v AS usual_min, max_v AS usual_max, count(*) AS usual_records FROM r WHERE sound AND o <> '' AND g <> '' GROUP BY o, g, min_v, max_v
  QUALIFY row_number() OVER (PARTITION BY o, g ORDER BY usual_records DESC, usual_min, usual_max) = 1
)
SELECT record_id, payscale_min, payscale_max, usual_min, usual_max, coalesce(usual_records, 0) AS usual_records
FROM r LEFT JOIN u USING (o, g) WHERE NOT sound
"""


def repair_pay_bands(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Put the usual pay band of the same organisation and grade in place of impossible ones.

    A band is sound when both bounds are there and 0 <= minimum <= maximum. The usual band is the sound one on
    most records, the lower one on ties. The repaired table goes to ``workforce_records`` with copies and all other values
    unchanged, and the replacements, one row per record, to ``replacements``. A broken band without a usual one stays.
    """
    low, high = nan_as_null("payscale_min"), nan_as_null("payscale_max")
    sound = F.coalesce((low >= 0) & (low <= high), F.lit(False))
    place = {"_organisation": F.lower(F.trim("organisation")), "_grade": F.lower(F.trim("grade"))}
    placed = records.withColumns(place)
    bands = placed.filter(sound & not_blank("organisation") & not_blank("grade"))
    bands = bands.select("record_id", *place, "payscale_min", "payscale_max").dropDuplicates(["record_id"])
    bands = bands.groupBy(*place, "payscale_min", "payscale_max").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct((-F.col("_n")).alias("_n"), "payscale_min", "payscale_max")).alias("_usual")
    usual = bands.groupBy(*place).agg(first).select(
        *place, F.col("_usual.payscale_min").alias("usual_min"), F.col("_usual.payscale_max").alias("usual_max"), (-F.col("_usual._n")).alias("usual_records")
    )
    replace_table(usual, f"{out_dir}/usual_bands")
    judged = placed.join(read_parquet(spark, f"{out_dir}/usual_bands", usual.schema), list(place), "left")
    found = judged.filter(~sound).dropDuplicates(["record_id"]).select(
        "record_id", "payscale_min", "payscale_max", "usual_min", "usual_max", F.coalesce("usual_records", F.lit(0)).alias("usual_records")
    )
    replace_table(found, f"{out_dir}/replacements")
    fixed = {c: F.when(sound | F.col("usual_min").isNull(), F.col(c)).otherwise(F.col(u)) for c, u in (("payscale_min", "usual_min"), ("payscale_max", "usual_max"))}
    replace_table(judged.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in records.columns]), f"{out_dir}/workforce_records")
    return read_parquet(spark, f"{out_dir}/replacements", found.schema)


def pay_band_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with an impossible pay band, and the band that replaces it."""
    return repair_pay_bands(spark, read_table(spark, data_dir, WORKFORCE), workspace(spark, data_dir, "pay_band_repair_job"))


# ---------------------------------------------------------------------------------------
# Where failures sit
# ---------------------------------------------------------------------------------------

ATTRIBUTES = ("parent_department", "organisation", "grade", "office_region")

FAILURE_CONCENTRATION_SQL = f"""
WITH {_W_SQL}, f AS (
  {" UNION ALL ".join(
    f"SELECT '{n}' AS check_name, '{a}' AS attribute, {a} AS value, count(*) FILTER (WHERE {p}) AS n FROM w GROUP BY {a}"
    for n, p in WORKFORCE_RULE_PREDICATES for a in ATTRIBUTES)}
), c AS (
  SELECT *, row_number() OVER k AS place, sum(n) OVER (k ROWS UNBOUNDED PRECEDING) AS held, sum(n) OVER (PARTITION BY check_name, attribute) AS total
  FROM f WINDOW k AS (PARTITION BY check_name, attribute ORDER BY n DESC, value NULLS LAST)
)
SELECT check_name, attribute, CAST(any_value(total) AS BIGINT) AS failed_rows, count(*) FILTER (WHERE n > 0) AS failing_values,
  max(value) FILTER (WHERE place = 1 AND n > 0) AS top_value, max(n / total) FILTER (WHERE place = 1 AND n > 0) AS top_share,
  coalesce(min(place) FILTER (WHERE 2 * held >= total AND total > 0), 0) AS half_values
FROM c GROUP BY check_name, attribute
"""


def failure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each workforce rule and attribute, how many values share the failures, and which has most.

    All rules and attributes are counted in one pass. The values that hold half of the failures are found from the
    number of values with each failure count, of which there are few, so values are never put in order.
    """
    records = read_table(spark, data_dir, WORKFORCE)
    names = [rule.name for rule in P.WORKFORCE_RULES]
    failing = F.array(*[rule.fails().alias(rule.name) for rule in P.WORKFORCE_RULES])
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])
    rows = records.select(failing.alias("_failing"), F.inline(values))
    counts = rows.groupBy("attribute", "value").agg(*[F.count_if(F.get("_failing", F.lit(i))).alias(n) for i, n in enumerate(names)])
    by_rule = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n")) for n in names])
    counts = counts.select("attribute", "value", F.inline(by_rule)).filter("n > 0")

    key = ["check_name", "attribute"]
    top = F.min(F.struct((-F.col("n")).alias("n"), F.col("value").isNull().alias("unknown"), "value"))
    sizes = counts.groupBy(*key, "n").agg(F.count(F.lit(1)).alias("_values"), top.alias("_top"))
    down = Window.partitionBy(*key).orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_held", F.sum(F.col("n") * F.col("_values")).over(down)).withColumn("_seen", F.sum("_values").over(down))
    sizes = sizes.withColumn("_all", F.sum(F.col("n") * F.col("_values")).over(Window.partitionBy(*key)))
    spare = F.floor((F.col("_held") - F.ceil(F.col("_all") / 2)) / F.col("n"))  # values of this size that half does not need
    reaches_half = (F.col("_held") * 2 >= F.col("_all")) & ((F.col("_held") - F.col("n") * F.col("_values")) * 2 < F.col("_all"))
    found = sizes.groupBy(*key).agg(
        F.max("_all").alias("failed_rows"), F.sum("_values").alias("failing_values"), F.min("_top").alias("_top"),
        F.min(F.when(reaches_half, F.col("_seen") - spare)).alias("half_values"),
    )
    every = spark.createDataFrame([(n, a) for n in names for a in ATTRIBUTES], "check_name string, attribute string")
    return every.join(found, key, "left").select(
        *key,
        F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"),
        F.coalesce("failing_values", F.lit(0)).alias("failing_values"),
        F.col("_top.value").alias("top_value"),
        (-F.col("_top.n") / F.col("failed_rows")).alias("top_share"),
        F.coalesce("half_values", F.lit(0)).alias("half_values"),
    )


# ---------------------------------------------------------------------------------------
# Figures over time
# ---------------------------------------------------------------------------------------

HEADCOUNT_REVISIONS_BY_MONTH_SQL = """
WITH r AS (
  SELECT DISTINCT ON (record_id) CAST(date_trunc('month', reporting_date) AS DATE) AS reporting_month,
    CAST(date_trunc('month', timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ))) AS DATE) AS known_month, CASE WHEN NOT isnan(fte) THEN fte END AS fte
  FROM workforce_records WHERE reporting_date IS NOT NULL
), m AS (
  SELECT reporting_month, known_month, count(*) AS new_records, coalesce(sum(fte), 0) AS added FROM r GROUP BY ALL
)
SELECT reporting_month, known_month, new_records, round(sum(added) OVER k, 6) AS headcount,
  CASE WHEN row_number() OVER k > 1 THEN round(added, 6) END AS revision
FROM m WINDOW k AS (PARTITION BY reporting_month ORDER BY known_month)
"""


def headcount_revisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporting month's headcount as it was known at the end of every month that brought records for it."""
    records = read_table(spark, data_dir, WORKFORCE).filter(F.col("reporting_date").isNotNull())
    once = records.select("record_id", "reporting_date", "loaded_at", "fte").dropDuplicates(["record_id"])
    added = once.groupBy(F.trunc("reporting_date", "month").alias("reporting_month"), run_month("loaded_at").alias("known_month")).agg(
        F.count(F.lit(1)).alias("new_records"), _total(nan_as_null("fte")).alias("_added")
    )
    known = Window.partitionBy("reporting_month").orderBy("known_month")  # one row per month
    return added.select(
        "reporting_month", "known_month", "new_records", F.round(F.sum("_added").over(known), 6).alias("headcount"),
        F.when(F.row_number().over(known) > 1, F.round("_added", 6)).alias("revision"),
    )


CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH c AS (
  SELECT date_trunc('month', signup_date) AS s, datediff('month', signup_date, last_active) AS active FROM customer_accounts
  WHERE last_active >= signup_date AND last_active <= DATE '2026-07-01'
), m AS (
  SELECT s, unnest(range(datediff('month', s, DATE '2026-06-01') + 1)) AS k FROM (SELECT DISTINCT s FROM c)
)
SELECT strftime(m.s, '%Y-%m') AS signup_month, CAST(k AS INTEGER) AS months_since, count(*) AS customers,
  count(*) FILTER (WHERE active >= k) AS retained, retained / customers AS retention
FROM m JOIN c ON m.s = c.s GROUP BY m.s, k
"""


def retention_by_cohort(customers: DataFrame, as_of: date) -> DataFrame:
    """How many customers of each signup month were active a given number of months later, or after that.

    Customers are counted by the months they stayed; the curve is read from that small table."""
    known = customers.filter((F.col("last_active") >= F.col("signup_date")) & (F.col("last_active") <= F.lit(as_of)))

    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    stayed = known.groupBy(month("signup_date").alias("_signup"), (month("last_active") - month("signup_date")).alias("_stayed")).agg(F.count(F.lit(1)).alias("_n"))
    curve = stayed.groupBy("_signup").agg(F.sum("_n").alias("customers"), F.collect_list(F.struct("_stayed", "_n")).alias("_all"))
    last = F.lit(as_of.year * 12 + as_of.month - 2) - F.col("_signup")
    curve = curve.filter(last >= 0).withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    retained = F.aggregate("_all", F.lit(0).cast("long"), lambda total, x: total + F.when(x["_stayed"] >= F.col("months_since"), x["_n"]).otherwise(0))
    signup = F.date_format(F.make_date(F.floor(F.col("_signup") / 12).cast("int"), F.col("_signup") % 12 + 1, F.lit(1)), "yyyy-MM")
    counted = curve.select(signup.alias("signup_month"), "months_since", "customers", retained.alias("retained"))
    return counted.withColumn("retention", F.col("retained") / F.col("customers"))


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of each signup cohort up to the last full month."""
    return retention_by_cohort(read_table(spark, data_dir, CUSTOMERS), as_date(P.AS_OF_DATE))
