"""Repaired pay bands and cost reports keep the laws they state."""

from __future__ import annotations

from pyspark.sql import functions as F

from qualitas.plans import governance_reports as reports


def _records(spark, data_root, name="workforce_records"):
    return spark.read.parquet(f"{data_root}/odd/{name}.parquet")


def test_repaired_pay_bands_are_sound_or_have_no_usual_band(spark, data_root, scratch_dir):
    records = _records(spark, data_root)
    found = reports.repair_pay_bands(spark, records, scratch_dir)
    assert found.count() == found.select("record_id").distinct().count() > found.filter("usual_records = 0").count()
    repaired = spark.read.parquet(f"{scratch_dir}/workforce_records")
    assert repaired.columns == records.columns and repaired.count() == records.count()
    others = [c for c in records.columns if not c.startswith("payscale")]
    assert repaired.select(others).exceptAll(records.select(others)).count() == 0
    again = reports.repair_pay_bands(spark, repaired, scratch_dir)
    assert again.filter("usual_records > 0").count() == 0
    assert {r[0] for r in again.select("record_id").collect()} == {r[0] for r in _left(records, data_root, spark).collect()}


def _left(records, data_root, spark):
    """Broken records whose organisation and grade have no sound band."""
    low, high = (F.when(~F.isnan(c), F.col(c)) for c in ("payscale_min", "payscale_max"))
    rows = records.select("record_id", F.lower(F.trim("organisation")).alias("o"), F.lower(F.trim("grade")).alias("g"), F.coalesce((low >= 0) & (low <= high), F.lit(False)).alias("sound"))
    sound = rows.filter("sound AND o <> '' AND g <> ''").select("o", "g").distinct()
    return rows.filter("NOT sound").join(sound, ["o", "g"], "left_anti").select("record_id").distinct()


def test_levels_of_the_cost_report_add_up(spark, data_root, scratch_dir):
    records = _records(spark, data_root)
    report = reports.cost_report(spark, records, _records(spark, data_root, "check_catalog"), scratch_dir)
    sums = {(str(r[0]), r[1]): r[2] for r in report.groupBy("reporting_month", "level").agg(F.sum("records")).collect()}
    months = {m for m, _ in sums}
    assert all(sums[m, "organisation"] == sums[m, "department"] == sums[m, "total"] for m in months)
    left_out = spark.read.parquet(f"{scratch_dir}/left_out").count()
    assert sum(sums[m, "total"] for m in months) + left_out == records.select("record_id").distinct().count()
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/report_csv").count() == report.count()
