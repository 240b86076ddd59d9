"""Running rule counts per reporting month with Structured Streaming.

Records arrive as files in a landing folder. A streaming aggregation keeps, per reporting
month, one ``count_if`` per rule in the state store; every micro-batch emits the months it
changed (update mode) and ``foreachBatch`` replaces those months' partitions of the counts
table, so the table is updated in place and always holds the running totals.

There is deliberately no watermark: a record that lands a year late still updates its own
month. The state is one row per month, so it stays small without one. Restarting from the
checkpoint resumes after the last committed batch; re-running a batch rewrites the same
month partitions with the same totals, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.rules import Rule
from ..sources.store import overwrite_partitions

COUNT_COLUMNS = ["reporting_month", "check_name", "failed_rows"]


def monthly_rule_state(stream: DataFrame, rules: Sequence[Rule], date_col: str = "reporting_date") -> DataFrame:
    """Streaming aggregate: one row per month with a failure count per rule."""
    dated = stream.filter(F.col(date_col).isNotNull())
    return dated.groupBy(F.trunc(F.col(date_col), "month").alias("reporting_month")).agg(
        *[F.count_if(r.fails()).alias(f"_r{i}") for i, r in enumerate(rules)]
    )


def _long_counts(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(r.name).alias("check_name"), F.col(f"_r{i}").alias("failed_rows")) for i, r in enumerate(rules)])
    return wide.select("reporting_month", F.inline(pairs))


def start_rule_count_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_path: str,
    rules: Sequence[Rule],
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source_dir``.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch when given. With
    ``available_now`` the query processes what has landed and stops; otherwise it keeps
    running.

    The state holds one row per reporting month whatever the input size (each batch is
    aggregated map-side before its shuffle), so it is spread over a few ``state_partitions``
    rather than the session's shuffle partitions. The number is fixed by the checkpoint at
    the first start.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    state = monthly_rule_state(stream, rules)

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        overwrite_partitions(_long_counts(batch, rules).coalesce(1), table_path, ["reporting_month"])

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts table: ``reporting_month, check_name, failed_rows``."""
    return spark.read.parquet(table_path).select(
        F.col("reporting_month").cast("date"), "check_name", F.col("failed_rows").cast("long")
    )
