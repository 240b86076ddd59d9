"""Reading the monitored tables.

Tables are Parquet, one folder or file per table. Reads are lazy: the operators select only
the columns they use, so Catalyst prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORKFORCE = "workforce_records"
CUSTOMERS = "customer_accounts"
AUDIT_LOG = "audit_log"
HISTORY_LOG = "history_log"
SLA_RULES = "sla_rules"
RATE_LIMITS = "rate_limits"
CHECK_CATALOG = "check_catalog"
EXTRACT_LINES = "extract_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
