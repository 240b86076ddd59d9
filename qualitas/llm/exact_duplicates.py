"""Exact duplicates among documents that keep arriving, found with keyed streaming state.

The stream's state is on disk (RocksDB, saved to the checkpoint folder) and never expires. For
each digest of a normalised text it holds the smallest identifier seen, the file that holds
that document, and the number of documents. A later run with the same state folder goes on
from there. Where a digest was seen before, the whole texts are compared, those of earlier runs as read from
the files that the state names, so two texts that only share a digest stay apart.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import path_exists
from ..sources.tables import read_table
from .staging import Staging, rows_near_keys, rows_without_keys

# State on disk, without space set aside in advance, and with one memory limit for all stores of an executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}
STORE_ROWS = 500_000  # documents of the first run for each store of the state


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def remember(arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Run the streaming DataFrame ``arrivals`` (``digest, doc_id, file``) into the state kept in
    ``state_dir`` and return that state: ``digest, keep_id, keep_file, group_size``."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "file")).alias("first")
    query = (
        arrivals.groupBy("digest")
        .agg(first, F.count(F.lit(1)).alias("seen"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = arrivals.sparkSession.read.format("statestore").load(state_dir)
    first_field, count_field = state.schema["value"].dataType.names
    first, seen = F.col("value").getField(first_field), F.col("value").getField(count_field)
    return state.select(
        F.col("key").getField(state.schema["key"].dataType.names[0]).alias("digest"),
        first["doc_id"].alias("keep_id"),
        first["file"].alias("keep_file"),
        seen.alias("group_size"),
    )


def _shared_digests(texts: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole texts of the digests seen more than once: one row per distinct text, and the
    digests that stand for more than one."""
    hits = rows_near_keys(texts, groups.filter("group_size > 1"), "digest")
    distinct = hits.groupBy("digest", "_text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return distinct, distinct.groupBy("digest").count().filter("count > 1").select("digest")


def _differing_digests(spark: SparkSession, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests under which a text differs from that of the document that stays, which is read from its file."""
    hits = groups.filter("group_size > 1").join(texts.select("digest").distinct(), "digest", "left_semi")
    files = [row["keep_file"] for row in hits.select("keep_file").distinct().collect()]  # a few for each run
    if not files:
        return texts.select("digest").limit(0)
    located = spark.read.schema(texts.schema).parquet(*files).select("digest", "doc_id", F.col("_text").alias("_kept"))
    located = located.join(hits, "digest").filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("digest", "_kept").distinct()
    return texts.join(located, "digest").filter("_text <> _kept").select("digest").distinct()


def find_copies(
    spark: SparkSession,
    docs: DataFrame,
    digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256),
    state_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs`` (``doc_id, text``).

    Texts are equal when they are identical after ``normal_text``; NULL and empty texts are
    equal to each other. The smallest identifier of a group stays; a NULL identifier only if
    the group has no other. Of rows that share both text and identifier, all count as kept or
    none. ``digest`` may be any function of the text: it decides only which texts are compared.

    With ``state_dir`` the state of earlier runs is continued: documents seen then count as
    group members and can be the ones that stay. Their texts are kept there as well. ``batch`` names the
    documents of a run; a run that is repeated under its name counts them once. Without ``state_dir`` the state starts empty.
    """
    stage = Staging(spark, "copies")
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("_text")).withColumn("digest", digest(F.col("_text")))
    if state_dir is None:
        folder = stage.path("arrivals")
        arrived = stage.table("arrivals", texts.select("digest", "doc_id", F.input_file_name().alias("file")))
    else:
        folder = f"{state_dir}/arrivals"
        arrivals = f"{folder}/{batch or uuid.uuid4().hex}"
        if not path_exists(spark, f"{arrivals}/_SUCCESS"):
            texts.write.mode("overwrite").option("compression", "zstd").parquet(arrivals)
        arrived = texts = spark.read.schema(texts.schema).parquet(arrivals)

    streaming = spark.newSession()
    for key, value in STATE_CONF.items():
        streaming.conf.set(key, value)
    stores = max(spark.sparkContext.defaultParallelism, -(-arrived.count() // STORE_ROWS))
    streaming.conf.set("spark.sql.shuffle.partitions", stores)  # a continued state keeps its number
    stream = streaming.readStream.schema(arrived.schema).option("recursiveFileLookup", "true").parquet(folder)
    if state_dir is not None:
        stream = stream.select("digest", "doc_id", F.col("_metadata.file_path").alias("file"))
    groups = stage.table("groups", remember(stream, f"{state_dir}/state" if state_dir else stage.path("state")))

    columns = ["doc_id", "keep_id", "group_size", "digest"]
    found = arrived.join(groups, "digest").select(*columns)
    if state_dir is None:
        distinct, collided = _shared_digests(texts, groups)
        collided = stage.table("collided", collided)
    else:
        # Digests that ever stood for two texts are remembered, since their groups in the state are mixed.
        known = f"{state_dir}/collided"
        new = _differing_digests(spark, texts, groups)
        new.write.mode("append").parquet(known)
        collided = spark.read.schema(new.schema).parquet(known).distinct()
        every = spark.read.schema(texts.schema).option("recursiveFileLookup", "true").parquet(folder)
        distinct, _ = _shared_digests(every.join(collided, "digest", "left_semi"), groups)
    if not collided.isEmpty():
        apart = texts.join(collided, "digest", "left_semi").join(distinct, ["digest", "_text"]).select(*columns)
        found = found.join(collided, "digest", "left_anti").unionByName(apart)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The row with the smallest identifier stays. Rows are told apart by a number of their own, so
    identifiers may be NULL, repeated, or shared by different texts.
    """
    rows = Staging(spark, "rows").numbered("docs", docs)
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    copies = find_copies(spark, rows.select(row.alias("doc_id"), "text")).filter("NOT kept")
    return rows_without_keys(rows, copies.select("doc_id._row"), "_row").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the equal document that stays, the size of the group, and the digest."""
    return find_copies(spark, read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
