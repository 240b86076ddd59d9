"""Parquet stores with idempotent writes.

Logs and job outputs live in Parquet folders. Spark has no transactions over plain Parquet, so
every write here is shaped to make a retried run harmless:

* ``replace_table`` replaces a whole table. A table that exists is only overwritten once all rows of
  its replacement are written elsewhere, so a query that fails leaves it as it was.
* ``overwrite_partitions`` replaces only the partitions the new rows fall in (dynamic mode).
* ``upsert`` replaces rows that share a key with the new rows, inside the partitions the new
  rows touch, and keeps everything else. The merged partitions are first written to a
  staging folder, so a table is never read while it is being overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import MICROS_PER_DAY


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def staging_path(path: str) -> str:
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{leaf}-{uuid.uuid4().hex}"


def run_month(ts_col: str = "check_timestamp"):
    """First day (UTC) of the month of a timestamp: the partition of log tables."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def _write_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace the whole table, including partitions the new rows do not touch. ``df`` may be
    computed from the table itself.

    Should the last step fail, copying the finished rows into place, the copy stays in the staging
    folder next to the table.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        replace_from_staging(spark, df, path, partition_cols, whole=True)
    else:
        _write_table(df, path, partition_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_from_staging(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str] | None = None, whole: bool = False) -> None:
    """Replace ``path`` with ``df`` even when ``df`` is computed from ``path`` itself. Partitions
    without rows in ``df`` stay unless ``whole`` is set."""
    stage = staging_path(path)
    _write_table(df, stage, partition_cols)
    staged = read_parquet(spark, stage, df.schema)
    if partition_cols and not whole:
        overwrite_partitions(staged, path, partition_cols)
    else:
        _write_table(staged, path, partition_cols)
    _remove_own_folder(spark, stage)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a store; with ``schema`` an existing but empty store reads as no rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Write rows that several tables are built from to a new folder beside ``path``; returns them
    as read from there, and the folder, for ``drop_staged``."""
    stage = staging_path(path)
    _write_table(df, stage)
    return read_parquet(spark, stage, df.schema), stage


def drop_staged(spark: SparkSession, *stages: str) -> None:
    """Delete folders that ``stage_table`` wrote in this run."""
    for stage in stages:
        _remove_own_folder(spark, stage)


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    partition_col: str,
    key_cols: list[str],
    partition_values: list[str] | None = None,
    replaced: DataFrame | None = None,
) -> None:
    """Replace the rows whose ``key_cols`` match ``new_rows`` and add the rest.

    ``replaced`` (partition and key columns) names the keys to replace when some of them may have
    no new rows; their old rows go as well.

    Only the partitions that ``new_rows`` touch are rewritten; rerunning the same upsert
    leaves the table unchanged. When the caller knows the partitions the new rows fall in
    (``partition_values``) and none of them exists yet, the rows are written straight into
    new partitions, with nothing to merge.
    """
    if not path_exists(spark, path):
        _write_table(new_rows, path, [partition_col])
        return
    if partition_values is not None and not any(path_exists(spark, f"{path}/{partition_col}={v}") for v in partition_values):
        overwrite_partitions(new_rows, path, [partition_col])
        return
    existing = read_parquet(spark, path, new_rows.schema)
    replaced = new_rows if replaced is None else replaced
    touched = replaced.select(F.col(partition_col).alias("_touched")).distinct()
    in_touched = F.col(partition_col).eqNullSafe(F.col("_touched"))
    keys = replaced.select(*key_cols).distinct()
    kept = existing.join(touched, in_touched, "left_semi").join(keys, key_cols, "left_anti")
    merged = kept.unionByName(new_rows.select(*existing.columns))
    stage = staging_path(path)
    _write_table(merged, stage, [partition_col])
    staged = read_parquet(spark, stage, new_rows.schema)
    filled = staged.select(F.col(partition_col).alias("_filled")).distinct()
    emptied = existing.select(partition_col).distinct().join(touched, in_touched, "left_semi")
    emptied = emptied.join(filled, F.col(partition_col).eqNullSafe(F.col("_filled")), "left_anti")
    if emptied.isEmpty():
        overwrite_partitions(staged, path, [partition_col])
    else:  # a partition without rows is only removed when the whole table is replaced
        others = existing.join(touched, in_touched, "left_anti")
        replace_from_staging(spark, others.unionByName(staged), path, [partition_col], whole=True)
    _remove_own_folder(spark, stage)
