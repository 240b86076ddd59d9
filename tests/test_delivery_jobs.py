"""Deliveries are accounted for line by line, masters and published findings agree with their sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from qualitas.operators import logs
from qualitas.plans import jobs
from qualitas.plans import presets as P
from qualitas.sources.store import replace_table

LINES = "file_name string, line_no long, raw binary"


def _table(spark, data_root, name, folder="odd"):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")


def _lines(spark, files: dict[str, list[str]], first: int = 1):
    return spark.createDataFrame([(f, i, bytearray(t.encode())) for f, lines in files.items() for i, t in enumerate(lines, first)], LINES)


def test_a_failed_replacement_leaves_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    replace_table(spark.range(5), path)
    with pytest.raises(Exception):
        replace_table(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure")))), path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.read.parquet(path).filter("id > 2"), path)
    assert spark.read.parquet(path).count() == 2


def test_results_follow_a_shrinking_input(spark, data_root, scratch_dir):
    log = _table(spark, data_root, "audit_log")
    assert jobs.store_merged_audit(spark, log, f"{scratch_dir}/log").count() > 5
    few = spark.createDataFrame(log.limit(3).collect(), log.schema)
    kept = jobs.store_merged_audit(spark, few, f"{scratch_dir}/log")
    assert kept.count() == logs.merge_runs(logs.typed_audit(few)).count()
    lines = _table(spark, data_root, "extract_lines")
    whole = jobs.ingest_extract(spark, lines, P.CUSTOMER_DATASET, f"{scratch_dir}/rows")
    file = whole.agg(F.min("file_name")).first()[0]
    count = whole.filter(F.col("file_name") == file).count()
    assert jobs.ingest_extract(spark, lines.filter(F.col("file_name") == file), P.CUSTOMER_DATASET, f"{scratch_dir}/rows").count() == count
