"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Each of its documents then has the same expected
number of copies, target / source size. Documents are lined up, the expected copies are added
up along the line, one random offset per source is added, and a document is emitted once for
every whole number that its stretch of the line crosses. Documents stand in order of size, so
each part of the size range is taken at the same rate and the words taken stay close to the
target.

A source may hold most of the rows. Its line is therefore cut into slices of about
``slice_rows`` documents, chosen by a hash of the identifier; the running sum within a slice
is a window over that slice, and a small table holds what lies before each slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging
from .words import word_count


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights for the sources in code point order, NULL last, repeating ``cycle``.

    The window runs over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, rank % len(cycle)))


def capped_targets(sources: DataFrame, max_repeat: float) -> DataFrame:
    """Share the words of all sources by ``weight``, at most ``max_repeat`` times a source's size.

    What a full source cannot take is shared by weight among the others until none is above
    its limit. Sources fill up in order of limit / weight, so the shares follow from running
    sums in that order. Input: ``source, source_size, weight``, one row per source; adds
    ``target``. A source without weight or words gets 0.
    """
    limit = F.col("source_size") * F.lit(float(max_repeat))
    order = Window.orderBy(F.col("_fills").asc(), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        sources.filter(F.col("weight") > 0)
        .withColumn("_limit", limit)
        .withColumn("_fills", F.col("_limit") / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_full", F.col("_level") >= F.col("_fills"))
        .withColumn("_open", F.min(F.when(~F.col("_full"), F.struct("_fills", "_level"))).over(everywhere)["_level"])
        .withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_open") * F.col("weight")))
        .select("source", "target")
        .join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "right")
        .select(F.col("_s").alias("source"), "source_size", "_rows", F.coalesce("target", F.lit(0.0)).alias("target"))
    )


def _offset(source: Column, seed: int) -> Column:
    """The random offset of a source, in [0, 1), fixed by the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce(source, F.lit("\x00"))), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _copies_along_line(rows: DataFrame, offset: Column, slice_rows: int) -> DataFrame:
    """Add ``copies``: whole numbers crossed by each document's stretch of its source's line, which
    starts at ``offset``.

    ``rows`` has ``doc_id, source, size, rate`` with one rate per source, and ``_rows``, the
    source's number of rows, which sets its number of slices.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_rows") / F.lit(slice_rows))))
    per_slice = rows.groupBy("source", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select(
        F.col("source").alias("_s"), F.col("_slice").alias("_k"), F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("source", "_slice").orderBy("size", "doc_id"))
    end = F.floor(F.col("rate") * (F.col("_before") + F.col("_place")) + offset)
    start = F.floor(F.col("rate") * (F.col("_before") + F.col("_place") - 1) + offset)
    return (
        rows.withColumn("_place", place)
        .join(before, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_k")))
        .withColumn("copies", F.least(end - start, F.ceil("rate")).cast("int"))
        .drop("_slice", "_s", "_k", "_before", "_place")
    )


def sample_copies(
    spark: SparkSession,
    docs: DataFrame,
    cycle: Sequence[float] = (5, 2, 1),
    max_repeat: int = 3,
    seed: int = 11,
    slice_rows: int = 50_000,
    long_shares: Sequence[float] = (0.2, 0.02),
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. Returns one row per input
    row: ``doc_id, source, size, source_size, target, copies``. NULL and empty texts have size
    0 and are sampled like the others; a NULL source is a source. Repeated rows count as
    separate documents. No document gets more than ``max_repeat`` copies. The same rows and
    seed give the same mix.

    One document may hold much of its source's target. Documents are therefore sampled by
    length: first those above the largest of ``long_shares`` of the target, each step on a line
    of its own at the rate that makes up for what the steps before took. The longest are few and nothing
    may follow them, so their line starts at one half: as many are taken as come nearest to the rate. None is
    taken more often than comes nearest to the whole target.
    """
    stage = Staging(spark, "mixing")
    sized = stage.table("sizes", docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = stage.table("targets", capped_targets(cycled_weights(sources, cycle), max_repeat)).withColumnRenamed("source", "_s")
    same_source = F.col("source").eqNullSafe(F.col("_s"))
    rows = sized.join(targets, same_source).drop("_s")
    share = F.when(F.col("target") > 0, F.col("size") / F.col("target")).otherwise(F.lit(0.0))
    fits = F.when(F.col("size") > 0, F.round(F.col("target") / F.col("size"))).otherwise(F.lit(max_repeat))

    sampled = None
    bounds = [float("inf"), *sorted(long_shares, reverse=True), -1.0]
    for step, (upper, lower) in enumerate(pairwise(bounds)):
        part = rows.filter((share <= F.lit(upper)) & (share > F.lit(lower)))
        missing, left = F.col("target"), F.col("source_size")
        if sampled is not None:
            so_far = sampled.groupBy(F.col("source").alias("_s")).agg(
                F.sum("size").alias("_seen"), F.sum(F.col("size") * F.col("copies")).alias("_taken")
            )
            part = part.join(so_far, same_source, "left").drop("_s")
            missing, left = missing - F.coalesce("_taken", F.lit(0)), left - F.coalesce("_seen", F.lit(0))
        rate = F.when(left > 0, F.greatest(F.lit(0.0), F.least(missing / left, F.lit(float(max_repeat))))).otherwise(F.lit(0.0))
        offset = _offset(F.col("source"), seed + step) if step else F.lit(0.5)
        part = _copies_along_line(part.withColumn("rate", rate), offset, slice_rows)
        part = part.withColumn("copies", F.least("copies", fits).cast("int")).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )
        if lower >= 0:
            part = stage.table(f"step{step}", part)
        sampled = part if sampled is None else sampled.unionByName(part)
    return sampled


def mix_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as ``sample_copies`` says.

    Identifiers must be unique for this join; rows that share one are each repeated as often
    as the first of them.
    """
    copies = sample_copies(spark, docs, **options).groupBy("doc_id").agg(F.first("copies").alias("copies"))
    given, mixed = docs.alias("given"), copies.alias("mixed")
    repeated = given.join(mixed, F.col("given.doc_id").eqNullSafe(F.col("mixed.doc_id"))).filter("mixed.copies > 0")
    whole = F.struct(*[F.col(f"given.`{c}`") for c in docs.columns])
    return repeated.select(F.explode(F.array_repeat(whole, F.col("mixed.copies"))).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with weights 5, 2, 1 over the sources."""
    sampled = sample_copies(spark, read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
