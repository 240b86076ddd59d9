"""Streaming rule counts: late rows update their own month, a restart from the checkpoint
neither loses nor double-counts rows, and the final table equals the batch counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from qualitas.operators import checks
from qualitas.plans import presets as P
from qualitas.streaming.rule_counts import read_counts, start_rule_count_stream

UTC = dt.timezone.utc
SCHEMA = (
    "record_id bigint, reporting_date date, loaded_at timestamp, parent_department string, organisation string, "
    "unit string, reporting_senior_post string, grade string, payscale_min double, payscale_max double, "
    "generic_job_title string, fte double, professional_group string, office_region string"
)


def _row(rid, month, loaded, dept="D", fte=1.0):
    return (rid, month, loaded, dept, "Org", None, None, "AO", 1.0, 2.0, "Clerk", fte, "G", "London")


def _batch_counts(df):
    dated = df.filter(F.col("reporting_date").isNotNull())
    counts = checks.rule_counts(dated, P.WORKFORCE_RULES, by=[F.trunc("reporting_date", "month").alias("reporting_month")])
    return sorted(tuple(r) for r in counts.collect())


def test_stream_counts_survive_restart_and_late_rows(spark, scratch_dir):
    # Made-up workforce rows in two arrival batches; the second holds late rows of January.
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    first = [
        _row(1, jan, dt.datetime(2025, 1, 5, tzinfo=UTC)),
        _row(2, jan, dt.datetime(2025, 1, 6, tzinfo=UTC), dept=None),
        _row(3, None, dt.datetime(2025, 1, 7, tzinfo=UTC), dept=None),
    ]
    second = [
        _row(4, feb, dt.datetime(2025, 2, 4, tzinfo=UTC), fte=9.0),
        _row(2, jan, dt.datetime(2025, 6, 1, tzinfo=UTC), dept=None),  # late copy of record 2
        _row(5, jan, dt.datetime(2025, 7, 1, tzinfo=UTC), fte=-1.0),  # late row of January
    ]
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema

    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_rule_count_stream(spark, landing, schema, table, ckpt, P.WORKFORCE_RULES, files_per_batch=1).awaitTermination()
    after_first = {(r.reporting_month, r.check_name): r.failed_rows for r in read_counts(spark, table).collect()}
    assert after_first[(jan, "missing_parent_department")] == 1

    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_rule_count_stream(spark, landing, schema, table, ckpt, P.WORKFORCE_RULES, files_per_batch=1).awaitTermination()
    start_rule_count_stream(spark, landing, schema, table, ckpt, P.WORKFORCE_RULES, files_per_batch=1).awaitTermination()

    got = sorted(tuple(r) for r in read_counts(spark, table).collect())
    every = spark.createDataFrame(first + second, SCHEMA)
    assert got == _batch_counts(every)
    final = dict(((m, c), n) for m, c, n in got)
    assert final[(jan, "missing_parent_department")] == 2
    assert final[(jan, "invalid_fte_negative")] == 1
    assert final[(feb, "invalid_fte_unrealistic")] == 1
