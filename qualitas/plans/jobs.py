"""End-to-end jobs: check a table, store failures, append to logs, grade and export.

Job functions take DataFrames and output folders; the named wrappers at the bottom take
``(spark, data_dir)``, read the tables from that folder and keep the job's stores in the
workspace folder for that input (see ``qualitas.session.workspace``).

Every write is idempotent: a log append replaces the rows of its own run (keyed by dataset
and run time) inside the month partition it falls in, so a retried or repeated run adds no
rows; table replacements go through a staging folder when they read their own target.
Results are read back from what was written, which also cuts the lineage of later steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, as_utc, safe_ratio, timestamp_literal
from ..operators import checks, logs, profiling, reports, sla
from ..operators.master import without_copies
from ..operators.rules import Rule
from ..session import workspace
from ..sources import extracts
from ..sources.csv_io import export_csv, read_csv_text
from ..sources.store import overwrite_partitions, path_exists, read_parquet, replace_from_staging, replace_table, run_month, upsert
from ..sources.tables import (
    AUDIT_LOG,
    CHECK_CATALOG,
    CUSTOMERS,
    EXTRACT_LINES,
    HISTORY_LOG,
    RATE_LIMITS,
    SLA_RULES,
    WORKFORCE,
    read_table,
)
from . import presets as P

RUN_KEY = ["dataset_name", "check_timestamp"]


# ---------------------------------------------------------------------------------------
# Log stores
# ---------------------------------------------------------------------------------------


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("run_month", run_month("check_timestamp"))


def with_earlier_log(own: DataFrame, log: DataFrame | None) -> DataFrame:
    """A job's own runs and the rows of ``log``, a log that others write to. The log is read as it
    is now; a run that both hold counts once, as the job stored it."""
    if log is None:
        return own
    return log.select(*own.columns).join(own.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti").select(*own.columns).unionByName(own)


def _month_value(run_ts: datetime | None) -> list[str] | None:
    """The ``run_month`` partition value of a run time, when known."""
    if run_ts is None:
        return None
    utc = as_utc(run_ts)
    return [f"{utc.year:04d}-{utc.month:02d}-01"]


def append_audit(spark: SparkSession, counts: DataFrame, path: str, dataset: str, run_ts: datetime | None = None) -> None:
    """Append one run's ``check_name, failed_rows, check_timestamp`` rows to the audit store,
    replacing any earlier copy of the same run. ``run_ts``, when given, lets a run in a new
    month be written without merging."""
    rows = counts.select(F.lit(dataset).alias("dataset_name"), "check_name", F.col("failed_rows").cast("long"), "check_timestamp")
    upsert(spark, _with_month(rows), path, "run_month", RUN_KEY, _month_value(run_ts))


AUDIT_STORE_SCHEMA = "dataset_name string, check_name string, failed_rows bigint, check_timestamp timestamp, run_month date"
HISTORY_STORE_SCHEMA = (
    "run_id bigint, dataset_name string, check_name string, failed_rows bigint, total_rows bigint, "
    "pct_failed double, check_timestamp timestamp, run_month date"
)


def read_store(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a log store with its declared schema (so an empty store reads as no rows)."""
    schema = HISTORY_STORE_SCHEMA if "run_id" in columns else AUDIT_STORE_SCHEMA
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------------------------------
# Workforce audit
# ---------------------------------------------------------------------------------------


def workforce_audit(
    spark: SparkSession,
    records: DataFrame,
    policy: DataFrame,
    out_dir: str,
    run_ts: datetime,
    rules: Sequence[Rule] = P.WORKFORCE_RULES,
    audit_log: DataFrame | None = None,
    include_passing: bool = True,
) -> DataFrame:
    """Run the row rules, replace the failure store, log this run's counts, grade the whole
    audit log (``audit_log``, as text, and this job's runs) against the count policy and export
    the graded rows by severity.

    One scan of ``records`` writes the failure store; the run's counts are aggregated from
    the stored pairs (with zero rows for clean rules unless ``include_passing`` is False).
    """
    store = f"{out_dir}/failure_store"
    audit = f"{out_dir}/audit_runs"
    replace_table(checks.failure_pairs(records, rules, "record_id"), store)
    pairs = spark.read.parquet(store)
    if include_passing:
        counts = checks.pair_counts_all(pairs, rules, run_ts)
    else:
        counts = checks.pair_counts(pairs, run_ts)
    append_audit(spark, counts, audit, P.WORKFORCE_DATASET, run_ts)
    earlier = None if audit_log is None else logs.typed_audit(audit_log)
    graded = sla.evaluate_counts(with_earlier_log(read_store(spark, audit, logs.AUDIT_COLUMNS), earlier), policy)
    export_csv(sla.by_severity(graded), f"{out_dir}/sla_evaluation_csv")
    return graded


def monthly_backfill(
    spark: SparkSession,
    records: DataFrame,
    policy: DataFrame,
    out_dir: str,
    rules: Sequence[Rule] = P.WORKFORCE_RULES,
) -> DataFrame:
    """Treat each reporting month as one run of the rules, stamped with the month's first
    day at 00:00 UTC; write the counts to a log partitioned by month (a rerun replaces its
    months) and grade those of the months in ``records`` against the count policy.

    All months are counted in one aggregate grouped by month, zeros included.
    """
    dated = records.filter(F.col("reporting_date").isNotNull())
    month = F.trunc(F.col("reporting_date"), "month").alias("_month")
    counts = checks.rule_counts(dated, rules, by=[month])
    stamped = counts.select(
        F.lit(P.WORKFORCE_DATASET).alias("dataset_name"),
        "check_name",
        F.col("failed_rows").cast("long"),
        F.timestamp_micros(F.unix_date("_month").cast("long") * F.lit(MICROS_PER_DAY)).alias("check_timestamp"),
        F.col("_month").alias("run_month"),
    )
    path = f"{out_dir}/audit_log"
    overwrite_partitions(stamped, path, ["run_month"])
    months = dated.select(month.alias("run_month")).distinct()
    stored = read_store(spark, path, [*logs.AUDIT_COLUMNS, "run_month"]).join(months, "run_month", "left_semi")
    graded = sla.evaluate_counts(stored, policy)
    return graded.select("check_name", "check_timestamp", "failed_rows", "max_failed_rows", "severity", "sla_status")


# ---------------------------------------------------------------------------------------
# Customer checks and profiling
# ---------------------------------------------------------------------------------------


def customer_check_counts(customers: DataFrame) -> DataFrame:
    """The five customer checks with the row total, from one scan and one shuffle.

    Rows are grouped by e-mail (with map-side partial aggregation, so shared addresses
    collapse early); each group carries the row-level counts, and a final one-row aggregate
    adds them up and counts the duplicated addresses.
    """
    row_rules = {r.name: r for r in P.CUSTOMER_ROW_RULES}
    per_email = customers.groupBy("email").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(row_rules["missing_phone"].fails()).alias("_phone"),
        F.count_if(row_rules["invalid_email_format"].fails()).alias("_format"),
        F.count_if(row_rules["last_active_before_signup"].fails()).alias("_order"),
    )
    total = per_email.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("email").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("missing_email"),
        F.coalesce(F.sum("_phone"), F.lit(0)).cast("long").alias("missing_phone"),
        F.count_if(F.col("email").isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_email"),
        F.coalesce(F.sum("_format"), F.lit(0)).cast("long").alias("invalid_email_format"),
        F.coalesce(F.sum("_order"), F.lit(0)).cast("long").alias("last_active_before_signup"),
    )
    structs = [
        F.struct(F.lit(i + 1).cast("long").alias("seq"), F.lit(n).alias("check_name"), F.col(n).alias("failed_rows"))
        for i, n in enumerate(P.CUSTOMER_CHECK_ORDER)
    ]
    return total.select("total_rows", F.inline(F.array(*structs)))


def append_history(
    spark: SparkSession, counts: DataFrame, path: str, run_ts: datetime, dataset: str, log: DataFrame | None = None
) -> DataFrame:
    """Append one run's ``seq, check_name, failed_rows, total_rows`` rows to the history store
    and return them as stored.

    ``run_id`` numbers rows, continuing after the largest id of *earlier* runs (of the store and
    of ``log``) in ``seq`` order, and ``pct_failed`` is measured from the run's own row count. Rerunning the same
    run replaces its rows and keeps its ids.
    """
    this_run = (F.col("dataset_name") == dataset) & (F.col("check_timestamp") == timestamp_literal(run_ts))
    columns = ["run_id", "dataset_name", "check_timestamp"]
    earlier = [] if log is None else [log.select(*columns)]
    if path_exists(spark, path):
        earlier.append(read_store(spark, path, columns))
    base = max((ids.filter(~this_run).agg(F.max("run_id")).first()[0] or 0 for ids in earlier), default=0)
    rows = counts.select(
        (F.lit(int(base)) + F.col("seq")).alias("run_id"),
        F.lit(dataset).alias("dataset_name"),
        "check_name",
        F.col("failed_rows").cast("long"),
        F.col("total_rows").cast("long"),
        safe_ratio("failed_rows", "total_rows").alias("pct_failed"),
        timestamp_literal(run_ts).alias("check_timestamp"),
    )
    upsert(spark, _with_month(rows), path, "run_month", RUN_KEY, _month_value(run_ts))
    return read_store(spark, path, logs.HISTORY_COLUMNS).filter(this_run)


def customer_checks(
    spark: SparkSession,
    customers: DataFrame,
    out_dir: str,
    run_ts: datetime,
    history_log: DataFrame | None = None,
) -> DataFrame:
    """Run the five customer checks once; append them to the job's audit and history runs, export
    the whole history (``history_log`` and these runs) oldest first, and return this run's
    history rows.

    ``run_id`` continues after the largest id of earlier runs, so a retry of the same run
    keeps its ids and adds no rows.
    """
    history = f"{out_dir}/history_runs"
    new_rows = append_history(spark, customer_check_counts(customers), history, run_ts, P.CUSTOMER_DATASET, history_log)
    append_audit(spark, new_rows, f"{out_dir}/audit_runs", P.CUSTOMER_DATASET, run_ts)
    whole = with_earlier_log(read_store(spark, history, logs.HISTORY_COLUMNS), history_log)
    export_csv(logs.chronological(whole), f"{out_dir}/history_csv")
    return new_rows


PROFILE_REPORTS = ("missing_values_pct", "duplicate_values", "inactive_customers", "signup_cohorts", "recency_rank")


def customer_profile(spark: SparkSession, customers: DataFrame, out_dir: str, as_of: datetime) -> DataFrame:
    """Write the five profiling reports as CSV folders and return ``report, row_count``.

    The input is read once and kept in memory (spilling to disk) for all five reports; each
    report's row count is observed while it is written, so counting costs no extra pass.
    """
    cols = ["record_id", "customer_id", "name", "email", "phone_number", "signup_date", "country", "last_active"]
    source = customers.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = {
            "missing_values_pct": profiling.missing_percent(source, {"email_missing_pct": "email", "phone_missing_pct": "phone_number"}),
            "duplicate_values": profiling.duplicates(source, "email"),
            "inactive_customers": reports.inactive(source, as_of),
            "signup_cohorts": reports.cohorts(source),
            "recency_rank": reports.recency_rank(source),
        }
        counts = []
        for name in PROFILE_REPORTS:
            obs = Observation(name)
            export_csv(built[name].observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
            counts.append((name, int(obs.get["rows"])))
    finally:
        source.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ---------------------------------------------------------------------------------------
# Table maintenance
# ---------------------------------------------------------------------------------------


def _store(spark: SparkSession, df: DataFrame, path: str, in_place: bool) -> DataFrame:
    """Replace the table at ``path``; only a table computed from itself is staged first."""
    if in_place:
        replace_from_staging(spark, df, path)
    else:
        replace_table(df, path)
    return read_parquet(spark, path, df.schema)


def dedup_records(spark: SparkSession, records: DataFrame, path: str, in_place: bool = False) -> DataFrame:
    """Replace the stored table with one row per ``record_id`` (copies share all values).
    ``in_place`` says that ``records`` is read from ``path``.

    Only records with copies are shuffled whole. They go through a partial aggregate, so replayed
    batches collapse map-side even when one record is copied many times.
    """
    return _store(spark, without_copies(records, "record_id"), path, in_place)


def dedup_history_table(spark: SparkSession, history: DataFrame, path: str, in_place: bool = False) -> DataFrame:
    """Replace the stored history with the first copy of each check per run. ``in_place`` says that
    ``history`` is read from ``path``."""
    return _store(spark, logs.dedup_history(history).select(*history.columns), path, in_place)


def store_merged_audit(spark: SparkSession, raw_audit: DataFrame, path: str) -> DataFrame:
    """Normalise the text audit log and upsert it, run by run, into a typed table
    partitioned by run month. Merging the same runs again changes nothing.

    The table keeps runs of earlier calls; the runs of this log are returned."""
    merged = _with_month(logs.merge_runs(logs.typed_audit(raw_audit)))
    upsert(spark, merged, path, "run_month", RUN_KEY)
    given = merged.select(*[F.col(c).alias(f"_{c}") for c in RUN_KEY]).distinct()
    same_run = F.col("dataset_name").eqNullSafe(F.col("_dataset_name")) & F.col("check_timestamp").eqNullSafe(F.col("_check_timestamp"))
    return read_store(spark, path, logs.AUDIT_COLUMNS).join(given, same_run, "left_semi")


def load_policy(spark: SparkSession, count_rules: DataFrame, rate_rules: DataFrame, path: str) -> DataFrame:
    """Combine the count and rate policies into one table, refusing duplicate check names
    (checked before anything is written), and replace the stored policy."""
    sla.require_unique(count_rules, "check_name", "the count policy")
    sla.require_unique(rate_rules, "check_name", "the rate policy")
    combined = count_rules.select("check_name", "max_failed_rows", "severity").join(
        rate_rules.select("check_name", "max_rate"), "check_name", "full_outer"
    )
    replace_table(combined, path)
    return spark.read.parquet(path).select("check_name", "max_failed_rows", "severity", "max_rate")


def blocking_rules(catalog: DataFrame, dataset: str = P.WORKFORCE_DATASET) -> list[Rule]:
    """The rules of a dataset that hold a row back. The catalog is a small declaration table; its
    blocking names are read to build the rule expressions."""
    blocking = catalog.filter((F.col("dataset_name") == dataset) & F.col("blocking")).select("check_name").distinct()
    return [P.rule_by_name(name) for name in sorted(row["check_name"] for row in blocking.collect())]


def quarantine(spark: SparkSession, records: DataFrame, catalog: DataFrame, out_dir: str, dataset: str = P.WORKFORCE_DATASET) -> DataFrame:
    """Hold back rows failing any blocking rule of the catalog.

    Accepted rows are written unchanged to ``accepted``; held-back rows with their failed
    rule names to ``quarantine``. Returns ``record_id, accepted, failed_rules`` for every
    input row.

    Each table is written from its own scan of the input with the rules evaluated in the
    scan, rather than caching the flagged table: at scale a second Parquet scan is cheaper
    and safer than holding the whole table on executors (no eviction, no recomputation
    cascade when an executor is lost).
    """
    flagged = checks.quarantine_columns(records, blocking_rules(catalog, dataset))
    replace_table(flagged.filter("accepted").select(*records.columns), f"{out_dir}/accepted")
    replace_table(flagged.filter(~F.col("accepted")).select(*records.columns, "failed_rules"), f"{out_dir}/quarantine")
    accepted = spark.read.parquet(f"{out_dir}/accepted").select(
        "record_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("failed_rules")
    )
    held = spark.read.parquet(f"{out_dir}/quarantine").select("record_id", F.lit(False).alias("accepted"), "failed_rules")
    return accepted.unionByName(held)


def export_round_trip(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Export a report as CSV with a header (replacing the folder) and read it back as text."""
    export_csv(report, path)
    return read_csv_text(spark, path).select(*report.columns)


# ---------------------------------------------------------------------------------------
# Extract ingestion
# ---------------------------------------------------------------------------------------


def ingest_extract(spark: SparkSession, lines: DataFrame, dataset: str, out_dir: str) -> DataFrame:
    """Parse a dataset's delivered files into typed rows and set aside rejected lines.

    Parsed rows go to ``rows`` and rejected lines (with a reason) to ``rejected``. Both are
    partitioned by the delivery month named in the file name. A delivered file replaces all that
    either table holds of it, so a file that is now all good or all bad leaves nothing behind.
    Returns the rows of the files in ``lines``.
    """
    marker = extracts.WORKFORCE_MARKER if dataset == P.WORKFORCE_DATASET else extracts.CUSTOMER_MARKER
    split = extracts.split_lines(lines, marker).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = extracts.workforce_rows(split) if dataset == P.WORKFORCE_DATASET else extracts.customer_rows(split)
        columns = typed.columns
        month = extracts.delivery_month("file_name").alias("delivery_month")
        accepted, rejected = typed.select("*", month), extracts.rejected_lines(split).select("*", month)
        files = lines.filter(F.col("file_name").contains(marker)).select("file_name", month).distinct()
        upsert(spark, accepted, f"{out_dir}/rows", "delivery_month", ["file_name"], replaced=files)
        upsert(spark, rejected, f"{out_dir}/rejected", "delivery_month", ["file_name"], replaced=files)
    finally:
        split.unpersist()
    return read_parquet(spark, f"{out_dir}/rows", accepted.schema).join(files, "file_name", "left_semi").select(*columns)


def drifted_rule_counts(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Row-rule counts per file for the files listed in ``changes``: the workforce rules for
    workforce files, the customer row checks for customer files, zeros included.

    Lines are narrowed to the drifted files before they are parsed."""
    drifted = lines.join(changes.select("file_name").distinct(), "file_name", "left_semi")
    wf_rows = extracts.workforce_rows(extracts.split_lines(drifted, extracts.WORKFORCE_MARKER))
    cu_rows = extracts.customer_rows(extracts.split_lines(drifted, extracts.CUSTOMER_MARKER))
    return checks.rule_counts(wf_rows, P.WORKFORCE_RULES, by=["file_name"], with_total=True).unionByName(
        checks.rule_counts(cu_rows, P.CUSTOMER_ROW_RULES, by=["file_name"], with_total=True)
    )


def validate_extract_headers(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Compare every delivered file's header with its dataset contract and rerun the
    dataset's row rules on the files that drifted.

    Returns ``file_name, column_name, change``; the rule counts of drifted files are written
    to ``drifted_rule_counts`` (one row per file and rule).
    """
    replace_table(extracts.contract_changes(lines), f"{out_dir}/header_changes")
    changes = spark.read.parquet(f"{out_dir}/header_changes")
    replace_table(drifted_rule_counts(lines, changes), f"{out_dir}/drifted_rule_counts")
    return changes.select("file_name", "column_name", "change")


# ---------------------------------------------------------------------------------------
# Named jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def workforce_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten workforce rules, store failures, log the run, grade and export the log."""
    return workforce_audit(
        spark,
        read_table(spark, data_dir, WORKFORCE),
        read_table(spark, data_dir, SLA_RULES),
        workspace(spark, data_dir, "workforce_audit_job"),
        P.RUN_TS,
        audit_log=read_table(spark, data_dir, AUDIT_LOG),
    )


def workforce_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporting month as one run of the ten rules, logged and graded."""
    return monthly_backfill(
        spark,
        read_table(spark, data_dir, WORKFORCE),
        read_table(spark, data_dir, SLA_RULES),
        workspace(spark, data_dir, "workforce_monthly_backfill"),
    )


def customer_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five customer checks once and append them to the audit and history logs."""
    return customer_checks(
        spark,
        read_table(spark, data_dir, CUSTOMERS),
        workspace(spark, data_dir, "customer_check_job"),
        P.RUN_TS,
        history_log=read_table(spark, data_dir, HISTORY_LOG),
    )


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customer profiling reports in one job, with each report's row count."""
    return customer_profile(spark, read_table(spark, data_dir, CUSTOMERS), workspace(spark, data_dir, "customer_profile_job"), P.AS_OF)


def latest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check's newest graded result, exported as CSV."""
    graded = sla.evaluate_counts(logs.typed_audit(read_table(spark, data_dir, AUDIT_LOG)), read_table(spark, data_dir, SLA_RULES))
    path = workspace(spark, data_dir, "latest_findings")
    replace_table(sla.latest(graded), f"{path}/table")
    found = spark.read.parquet(f"{path}/table").select(*sla.EVALUATION_COLUMNS)
    export_csv(found.orderBy("check_name"), f"{path}/csv", single_file=True)
    return found


def audit_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log with parsed timestamps and retried runs merged, stored by run."""
    return store_merged_audit(spark, read_table(spark, data_dir, AUDIT_LOG), f"{workspace(spark, data_dir, 'audit_log_merge')}/audit_log")


def history_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history log without the copies written by retried runs."""
    return dedup_history_table(spark, read_table(spark, data_dir, HISTORY_LOG), f"{workspace(spark, data_dir, 'history_log_dedup')}/history_log")


def workforce_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workforce table without replayed copies, one row per record."""
    return dedup_records(spark, read_table(spark, data_dir, WORKFORCE), f"{workspace(spark, data_dir, 'workforce_dedup')}/workforce_records")


def sla_policy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rate policies combined into one stored policy table."""
    return load_policy(
        spark, read_table(spark, data_dir, SLA_RULES), read_table(spark, data_dir, RATE_LIMITS),
        f"{workspace(spark, data_dir, 'sla_policy_load')}/policy",
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workforce rows split into accepted and held back by the catalog's blocking rules."""
    return quarantine(spark, read_table(spark, data_dir, WORKFORCE), read_table(spark, data_dir, CHECK_CATALOG), workspace(spark, data_dir, "quarantine_split"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inactive-customer report exported as CSV and read back as text."""
    report = reports.inactive(read_table(spark, data_dir, CUSTOMERS), P.AS_OF)
    return export_round_trip(spark, report, f"{workspace(spark, data_dir, 'report_csv_export')}/inactive_customers")


def workforce_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw workforce CSV lines parsed into typed records; unparseable lines set aside."""
    return ingest_extract(spark, read_table(spark, data_dir, EXTRACT_LINES), P.WORKFORCE_DATASET, workspace(spark, data_dir, "workforce_extract_ingest"))


def customer_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer CSV lines parsed into typed rows with strict dates."""
    return ingest_extract(spark, read_table(spark, data_dir, EXTRACT_LINES), P.CUSTOMER_DATASET, workspace(spark, data_dir, "customer_extract_ingest"))


def extract_contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added and missing columns of each delivered file against its dataset contract."""
    return validate_extract_headers(spark, read_table(spark, data_dir, EXTRACT_LINES), workspace(spark, data_dir, "extract_contract_validation"))


def failure_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule counts of every delivered file whose header drifted from its contract:
    ``file_name, check_name, failed_rows, total_rows`` (the workforce rules for workforce
    files, the customer row checks for customer files), zeros included."""
    lines = read_table(spark, data_dir, EXTRACT_LINES)
    return drifted_rule_counts(lines, extracts.contract_changes(lines))


def invalid_calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer date fields in delivered files that are not real calendar dates."""
    lines = read_table(spark, data_dir, EXTRACT_LINES)
    return extracts.invalid_dates(extracts.split_lines(lines, extracts.CUSTOMER_MARKER))


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over the input tables
# ---------------------------------------------------------------------------------------

def _sql_constants():
    from .customer_queries import DUPLICATE_VALUES_SQL, INACTIVE_CUSTOMERS_SQL, RECENCY_RANK_SQL, SIGNUP_COHORTS_SQL
    from .workforce_queries import _FAILED_RULES_ARRAY_SQL, _W_SQL

    check_job = """WITH b AS (SELECT coalesce(max(run_id), 0) AS base FROM history_log),
t AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE email IS NULL) AS missing_email,
  count(*) FILTER (WHERE phone_number IS NULL) AS missing_phone,
  count(*) FILTER (WHERE email IS NOT NULL AND NOT (email ILIKE '%@%.%')) AS invalid_email_format,
  count(*) FILTER (WHERE last_active < signup_date) AS last_active_before_signup FROM customer_accounts),
d AS (SELECT count(*) AS duplicate_email FROM
  (SELECT email FROM customer_accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)),
r AS (SELECT 1 AS seq, 'missing_email' AS check_name, missing_email AS failed_rows FROM t
  UNION ALL SELECT 2, 'missing_phone', missing_phone FROM t
  UNION ALL SELECT 3, 'duplicate_email', duplicate_email FROM d
  UNION ALL SELECT 4, 'invalid_email_format', invalid_email_format FROM t
  UNION ALL SELECT 5, 'last_active_before_signup', last_active_before_signup FROM t)
SELECT base + seq AS run_id, 'customers' AS dataset_name, check_name, failed_rows, total_rows,
  CASE WHEN total_rows = 0 THEN NULL ELSE failed_rows / total_rows END AS pct_failed,
  TIMESTAMPTZ '2026-07-01 12:00:00+00' AS check_timestamp
FROM r, t, b"""

    profile_job = f"""SELECT 'missing_values_pct' AS report, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'duplicate_values', (SELECT count(*) FROM ({DUPLICATE_VALUES_SQL}))
UNION ALL SELECT 'inactive_customers', (SELECT count(*) FROM ({INACTIVE_CUSTOMERS_SQL}))
UNION ALL SELECT 'signup_cohorts', (SELECT count(*) FROM ({SIGNUP_COHORTS_SQL}))
UNION ALL SELECT 'recency_rank', (SELECT count(*) FROM ({RECENCY_RANK_SQL}))"""

    quarantine_sql = f"""WITH {_W_SQL}
SELECT record_id, len(f) = 0 AS accepted, f AS failed_rules FROM (
  SELECT record_id, list_sort(list_distinct(list_intersect({_FAILED_RULES_ARRAY_SQL},
    (SELECT list(check_name) FROM check_catalog WHERE dataset_name = 'workforce' AND blocking)))) AS f
  FROM w)"""

    export_sql = f"""SELECT CAST(record_id AS VARCHAR) AS record_id, CAST(customer_id AS VARCHAR) AS customer_id, name, country,
  CAST(last_active AS VARCHAR) AS last_active, CAST(days_inactive AS VARCHAR) AS days_inactive
FROM ({INACTIVE_CUSTOMERS_SQL})"""
    return check_job, profile_job, quarantine_sql, export_sql


(
    CUSTOMER_CHECK_JOB_SQL,
    CUSTOMER_PROFILE_JOB_SQL,
    QUARANTINE_SPLIT_SQL,
    REPORT_CSV_EXPORT_SQL,
) = _sql_constants()

HISTORY_LOG_DEDUP_SQL = """
SELECT * FROM history_log
QUALIFY row_number() OVER (PARTITION BY dataset_name, check_name, check_timestamp ORDER BY run_id) = 1
"""

WORKFORCE_DEDUP_SQL = "SELECT DISTINCT ON (record_id) * FROM workforce_records"

SLA_POLICY_LOAD_SQL = """
SELECT coalesce(s.check_name, r.check_name) AS check_name, s.max_failed_rows, s.severity, r.max_rate
FROM sla_rules s FULL OUTER JOIN rate_limits r ON s.check_name = r.check_name
"""
