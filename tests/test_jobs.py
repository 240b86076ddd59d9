"""Jobs that write: logs accumulate, retries add nothing, splits are complete, policies
refuse duplicates, exports round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from qualitas.operators.master import without_copies
from qualitas.operators.sql_checks import run_sql_checks
from qualitas.plans import jobs
from qualitas.plans import presets as P
from qualitas.sources.store import upsert

UTC = dt.timezone.utc


def _tables(spark, data_root, name, folder="odd"):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")


def test_customer_checks_append_once_per_run(spark, data_root, scratch_dir):
    customers = _tables(spark, data_root, "customer_accounts")
    history = _tables(spark, data_root, "history_log")
    top = history.agg(F.max("run_id")).first()[0]
    first = [tuple(r) for r in jobs.customer_checks(spark, customers, scratch_dir, P.RUN_TS, history).collect()]
    rows = sorted((r[0], r[2]) for r in first)
    assert [r[0] for r in rows] == list(range(top + 1, top + 6))
    assert [n for _, n in rows] == list(P.CUSTOMER_CHECK_ORDER)
    again = jobs.customer_checks(spark, customers, scratch_dir, P.RUN_TS, history)
    assert sorted(tuple(r) for r in again.collect()) == sorted(first)
    exported = spark.read.option("header", "true").csv(f"{scratch_dir}/history_csv")
    assert exported.count() == history.count() + 5
    assert spark.read.parquet(f"{scratch_dir}/audit_runs").count() == 5
    later = jobs.customer_checks(spark, customers, scratch_dir, dt.datetime(2026, 7, 2, tzinfo=UTC), history)
    assert sorted(r.run_id for r in later.collect()) == list(range(top + 6, top + 11))
    exported = spark.read.option("header", "true").csv(f"{scratch_dir}/history_csv")
    assert exported.count() == history.count() + 10
    # Rows that others add to the log appear in the next export, and their ids are not reused.
    grown = history.unionByName(history.limit(1).withColumn("run_id", F.lit(top + 50).cast("long")))
    last = jobs.customer_checks(spark, customers, scratch_dir, dt.datetime(2026, 7, 3, tzinfo=UTC), grown)
    assert sorted(r.run_id for r in last.collect()) == list(range(top + 51, top + 56))
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/history_csv").count() == history.count() + 16


def test_workforce_audit_is_idempotent(spark, data_root, scratch_dir):
    records = _tables(spark, data_root, "workforce_records")
    policy = _tables(spark, data_root, "sla_rules")
    audit = _tables(spark, data_root, "audit_log")
    first = jobs.workforce_audit(spark, records, policy, scratch_dir, P.RUN_TS, audit_log=audit)
    n = first.count()
    second = jobs.workforce_audit(spark, records, policy, scratch_dir, P.RUN_TS, audit_log=audit)
    assert second.count() == n
    pairs = spark.read.parquet(f"{scratch_dir}/failure_store")
    stored_run = spark.read.parquet(f"{scratch_dir}/audit_runs").filter(F.col("check_timestamp") == F.lit(P.RUN_TS))
    counts = {r.check_name: r.failed_rows for r in stored_run.collect()}
    assert len(counts) == 10
    grouped = {r.check_name: r["count"] for r in pairs.groupBy("check_name").count().collect()}
    assert grouped == {k: v for k, v in counts.items() if v > 0}
    exported = spark.read.option("header", "true").csv(f"{scratch_dir}/sla_evaluation_csv")
    assert exported.count() == n
    row = spark.createDataFrame([("missing_grade", "workforce", 3, "2026-06-30 01:02:03")], "check_name string, dataset_name string, failed_rows long, check_timestamp string")
    grown = jobs.workforce_audit(spark, records, policy, scratch_dir, P.RUN_TS, audit_log=audit.unionByName(row.select(*audit.columns)))
    assert grown.count() == n + policy.filter("check_name = 'missing_grade'").count()


def test_sparse_counts_leave_out_clean_rules(spark, data_root, scratch_dir):
    records = _tables(spark, data_root, "workforce_records").filter(F.col("fte") > 100)
    policy = _tables(spark, data_root, "sla_rules")
    jobs.workforce_audit(spark, records, policy, scratch_dir, P.RUN_TS, include_passing=False)
    logged = jobs.read_store(spark, f"{scratch_dir}/audit_runs", ["check_name", "failed_rows"])
    assert logged.filter(F.col("failed_rows") == 0).count() == 0


def test_backfill_rerun_replaces_months(spark, data_root, scratch_dir):
    records = _tables(spark, data_root, "workforce_records")
    policy = _tables(spark, data_root, "sla_rules")
    first = jobs.monthly_backfill(spark, records, policy, scratch_dir).count()
    assert jobs.monthly_backfill(spark, records, policy, scratch_dir).count() == first
    months = records.filter(F.col("reporting_date").isNotNull()).select(F.trunc("reporting_date", "month")).distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/audit_log").count() == months * 10
    gone = records.filter(F.trunc("reporting_date", "month") != F.lit(dt.date(2025, 3, 1)))
    left = jobs.monthly_backfill(spark, gone, policy, scratch_dir)
    assert 0 < left.count() < first
    assert left.filter(F.col("check_timestamp") == F.lit(dt.datetime(2025, 3, 1, tzinfo=UTC))).count() == 0


def test_quarantine_split_is_complete(spark, data_root, scratch_dir):
    records = _tables(spark, data_root, "workforce_records")
    catalog = _tables(spark, data_root, "check_catalog")
    out = jobs.quarantine(spark, records, catalog, scratch_dir)
    accepted = spark.read.parquet(f"{scratch_dir}/accepted")
    held = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert accepted.count() + held.count() == records.count() == out.count()
    assert accepted.columns == records.columns
    assert held.filter(F.size("failed_rules") == 0).count() == 0
    blocking = {r.check_name for r in catalog.filter("blocking AND dataset_name = 'workforce'").collect()}
    used = {n for r in held.select(F.explode("failed_rules")).distinct().collect() for n in r}
    assert used <= blocking


def test_policy_load_refuses_duplicates_and_writes_nothing(spark, data_root, scratch_dir):
    rules = _tables(spark, data_root, "sla_rules")
    rates = _tables(spark, data_root, "rate_limits")
    target = f"{scratch_dir}/policy"
    with pytest.raises(ValueError):
        jobs.load_policy(spark, rules.unionByName(rules.limit(1)), rates, target)
    assert not os.path.exists(target)
    loaded = jobs.load_policy(spark, rules, rates, target)
    assert loaded.count() == rules.select("check_name").union(rates.select("check_name")).distinct().count()


def test_sql_checks_need_exactly_one_row(spark, data_root):
    customers = _tables(spark, data_root, "customer_accounts")
    ok = run_sql_checks(spark, ["SELECT 'n' AS check_name, count(*) AS failed_rows FROM {t}"], {"t": customers})
    assert ok.count() == 1
    two = run_sql_checks(spark, ["SELECT 'n' AS check_name, 1 AS failed_rows FROM {t} LIMIT 2"], {"t": customers})
    with pytest.raises(Exception):
        two.collect()
    none = run_sql_checks(spark, ["SELECT 'n' AS check_name, 1 AS failed_rows FROM {t} WHERE false"], {"t": customers})
    with pytest.raises(Exception):
        none.collect()
    with pytest.raises(Exception):
        run_sql_checks(spark, ["SELECT 'n' AS check_name, count(*) AS failed_rows FROM {t} WHERE `no_such_column` IS NULL"], {"t": customers})


def test_upsert_replaces_only_its_run(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    schema = "dataset_name string, check_timestamp string, v long, run_month string"
    upsert(spark, spark.createDataFrame([("a", "t1", 1, "m1"), ("a", "t2", 2, "m1"), ("a", "t3", 3, "m2")], schema), path, "run_month", ["dataset_name", "check_timestamp"])
    upsert(spark, spark.createDataFrame([("a", "t2", 20, "m1")], schema), path, "run_month", ["dataset_name", "check_timestamp"])
    upsert(spark, spark.createDataFrame([("a", "t2", 20, "m1")], schema), path, "run_month", ["dataset_name", "check_timestamp"])
    got = sorted((r.check_timestamp, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("t1", 1), ("t2", 20), ("t3", 3)]


def test_dedup_jobs_replace_their_tables(spark, data_root, scratch_dir):
    records = _tables(spark, data_root, "workforce_records")
    kept_records = jobs.dedup_records(spark, records, f"{scratch_dir}/wf").count()
    assert kept_records == records.select("record_id").distinct().count()
    again = jobs.dedup_records(spark, spark.read.parquet(f"{scratch_dir}/wf"), f"{scratch_dir}/wf", in_place=True)
    assert again.count() == kept_records
    history = _tables(spark, data_root, "history_log")
    kept = jobs.dedup_history_table(spark, history, f"{scratch_dir}/hist")
    assert kept.count() == history.select("dataset_name", "check_name", "check_timestamp").distinct().count()


def test_csv_export_round_trips_awkward_text(spark, scratch_dir):
    # Made-up report rows with commas, quotes, edge spaces, tabs, non-ASCII, '' and NULL.
    rows = [(1, 'a, "quoted"', "  lead", dt.date(2024, 1, 2)), (2, "tab\there", "trail  ", None), (3, "", "Zoë –", dt.date(2023, 12, 31)), (4, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, d date")
    back = jobs.export_round_trip(spark, df, f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (str(i), a, b, d.isoformat() if d else None) for i, a, b, d in rows
    )


def test_profile_job_counts_each_report(spark, data_root, scratch_dir):
    customers = _tables(spark, data_root, "customer_accounts")
    got = {r.report: r.row_count for r in jobs.customer_profile(spark, customers, scratch_dir, P.AS_OF).collect()}
    assert got["missing_values_pct"] == 1 and got["recency_rank"] == customers.count()
    for name, n in got.items():
        assert spark.read.option("header", "true").csv(f"{scratch_dir}/{name}").count() == n


def test_schema_changes_against_a_contract(spark, data_root):
    from qualitas.operators.contracts import schema_changes

    df = _tables(spark, data_root, "customer_accounts")
    contract = (
        "record_id bigint, customer_id bigint, name string, email string, phone_number string, "
        "signup_date date, country string, last_active date"
    )
    assert schema_changes(spark, df, contract).count() == 0
    drifted = df.withColumnRenamed("country", "country_code").withColumn("signup_date", F.col("signup_date").cast("string"))
    got = {tuple(r) for r in schema_changes(spark, drifted, contract).collect()}
    assert got == {
        ("country_code", "added", None, "string"),
        ("country", "missing", "string", None),
        ("signup_date", "retyped", "date", "string"),
    }


@pytest.mark.parametrize("cells", [64, 1 << 24])
def test_only_records_with_copies_are_compared(spark, scratch_dir, cells):
    made_up = [(None, "x"), (None, "x"), (-7, "y"), *((n, str(n)) for n in range(500)), *((n, str(n)) for n in range(0, 500, 50) for _ in range(3))]
    spark.createDataFrame(made_up, "record_id long, value string").write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    found = without_copies(rows, "record_id", cells)
    assert found.columns == rows.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))


def test_records_without_copies_stay_where_they_are(spark, scratch_dir):
    spark.range(0, 1000, 1, 1).withColumnRenamed("id", "record_id").write.parquet(f"{scratch_dir}/rows")
    found = jobs.dedup_records(spark, spark.read.parquet(f"{scratch_dir}/rows"), f"{scratch_dir}/found")
    assert [r["record_id"] for r in found.collect()] == list(range(1000))
