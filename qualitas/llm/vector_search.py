"""Exact top-k search over vectors with a vector-approximation file.

The file holds each vector twice: as one-byte cells, and exactly. A search reads the cells of
all vectors first. A cell gives a lower and an upper bound on every inner product, and a
vector whose upper bound is below the k-th best lower bound cannot be in the answer. Exact
vectors are read for the others only, best bound first, until the k-th score is at least the
next bound.

Queries are taken in blocks of at most ``block_queries``; one block at a time is broadcast and
compared with all vectors, so what is broadcast has a fixed size however many queries there
are. Many copies of one vector cannot crowd the candidates: only the k + 1 smallest
identifiers of equal vectors can be among a query's k best, so the others are set aside first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

EXACT = 2.0**53  # whole numbers below this size are exact in 64-bit floats


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component, as a 64-bit float since it can be larger than any integer
    type holds; NULL for a vector that is NULL or holds a NULL or non-finite component.
    Of 64-bit inputs, scaled components must still be finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < F.lit(float("inf"))))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < F.lit(EXACT), F.floor(scaled).cast("double")).otherwise(scaled)

    return F.when(finite, F.transform(vector, whole))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector: a power-of-two cell width, its cells in one byte each, and its exact bytes."""
    for batch in batches:
        ids, vectors = batch.column("vec_id"), batch.column("vector").to_pylist()
        width, cells, exact = [], [], []
        for vector in vectors:
            x = np.asarray(vector, np.float64) + 0.0  # no negative zeros, so equal vectors have equal bytes
            w = 2.0 ** max(0, int(np.frexp(np.abs(x).max(initial=0))[1]) - 7)
            width.append(w)
            cells.append(np.floor(x / w).astype(np.int8).tobytes())
            exact.append(x.astype("<f8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(width, pa.float64()), pa.array(cells, pa.binary()), pa.array(exact, pa.binary())],
            names=["vec_id", "width", "cells", "exact"],
        )


def build_file(vectors: DataFrame, keep_copies: int) -> DataFrame:
    """``vec_id, width, cells, exact`` for every vector that can score, leaving out all but the
    ``keep_copies`` smallest identifiers of equal vectors."""
    coded = vectors.filter("vector IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", "vector")
    coded = coded.mapInArrow(_encode, "vec_id long, width double, cells binary, exact binary")
    copy = F.row_number().over(Window.partitionBy("exact").orderBy("vec_id"))
    return coded.withColumn("_copy", copy).filter(F.col("_copy") <= keep_copies).drop("_copy")


def _candidates(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Compares cells with one block of queries of equal length."""
    positive = np.maximum(queries, 0).sum(axis=1)
    negative = np.minimum(queries, 0).sum(axis=1)
    columns = queries.T.astype(np.float64)
    dim = queries.shape[1]
    rounding = np.abs(queries).sum(axis=1) * (dim + 4) * 2.0**-44  # more than all rounding, per cell width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.full((len(query_ids), k), -np.inf)
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                cells = [c.as_py() for c in part.column("cells")]
                same = np.array([len(c) == dim for c in cells], bool)
                if not same.any():
                    continue
                ids = part.column("vec_id").to_numpy()[same]
                width = part.column("width").to_numpy()[same].astype(np.float64)[:, None]
                low = np.frombuffer(b"".join(c for c in cells if len(c) == dim), np.int8).reshape(len(ids), dim)
                base = (low.astype(np.float64) @ columns) * width
                slack = np.where(width * rounding < 2.0**-8, 0.0, width * rounding)  # small sums are exact
                lower, upper = base + (width - 1) * negative - slack, base + (width - 1) * positive + slack
                lower[~np.isfinite(lower)], upper[~np.isfinite(upper)] = -np.inf, np.inf
                own = ids[:, None] == query_ids
                lower[own] = upper[own] = -np.inf
                best = np.concatenate([floor, lower.T], axis=1)
                floor = -np.partition(-best, k - 1, axis=1)[:, :k]
                row, query = np.nonzero((upper >= floor.min(axis=1)) & ~own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[row]), pa.array(lower[row, query]), pa.array(upper[row, query])],
                    names=["query_id", "vec_id", "lower", "upper"],
                )

    return run


def _scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact inner products of whole numbers of any size."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < EXACT / 2:
        return (vectors @ query).astype(np.int64).tolist()
    whole = [int(q) for q in query.tolist()]
    return [sum(int(x) * q for x, q in zip(vector, whole, strict=True)) for vector in vectors.tolist()]


def _read_until_certain(k: int):
    """Scores one query's candidates in order of their bounds and stops once no bound left
    can reach the k-th score."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["upper", "vec_id"], ascending=[False, True], ignore_index=True)
        query = np.frombuffer(rows["query"][0], "<f8")
        scores: list[int] = []
        for start in range(0, len(rows), 64):
            if len(scores) >= k and sorted(scores)[-k] > float(rows["upper"][start]):
                break
            exact = np.frombuffer(b"".join(rows["exact"][start : start + 64]), "<f8").reshape(-1, len(query))
            scores.extend(_scores(exact, query))
        found = rows[["query_id", "vec_id"]].head(len(scores)).assign(score=pd.Series(scores, dtype=object))
        found = found.sort_values(["score", "vec_id"], ascending=[False, True], ignore_index=True).head(k)
        found["score"] = pd.array([s if -(2**63) <= s < 2**63 else None for s in found["score"]], "Int64")
        return found.assign(rank=np.arange(1, len(found) + 1, dtype=np.int32))[["query_id", "rank", "vec_id", "score"]]

    return run


def nearest(
    spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, block_queries: int = 4096
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, the query itself left out.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (see ``whole_numbers``);
    ``is_query`` picks the queries among its rows. Returns ``query_id, rank, vec_id, score``;
    equal scores go to the smaller identifier. A score beyond 64 bits is ranked exactly and given as
    NULL. NULL vectors take no part. Vectors are compared
    with queries of the same length only. A query with fewer than ``k`` others gets them all.
    """
    stage = Staging(spark, "vectors")
    usable = vectors.filter("vector IS NOT NULL AND vec_id IS NOT NULL")
    file = stage.table("file", build_file(vectors, k + 1))
    coded = usable.filter(is_query).select("vec_id", "vector").dropDuplicates(["vec_id"])
    coded = coded.mapInArrow(_encode, "vec_id long, width double, cells binary, exact binary")
    queries = stage.table("queries", coded.select(F.col("vec_id").alias("query_id"), F.col("exact").alias("query")))

    groups = queries.groupBy(F.length("query").alias("size")).count().collect()
    found = None
    for size, count in sorted(tuple(g) for g in groups if g["size"] > 0):
        blocks = -(-count // block_queries)
        for block in range(2 * blocks if blocks > 1 else 1):
            chosen = queries.filter(F.length("query") == size)
            if blocks > 1:
                chosen = chosen.filter(F.pmod(F.xxhash64("query_id"), F.lit(2 * blocks)) == block)
            rows = chosen.orderBy("query_id").collect()
            if not rows:
                continue
            ids = np.array([r["query_id"] for r in rows], np.int64)
            exact = np.frombuffer(b"".join(bytes(r["query"]) for r in rows), "<f8").reshape(len(rows), -1)
            part = file.select("vec_id", "width", "cells").mapInArrow(
                _candidates(ids, exact, k), "query_id long, vec_id long, lower double, upper double"
            )
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    found = stage.table("candidates", found)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("lower").desc()))
    floor = found.withColumn("_place", place).filter(F.col("_place") <= k).groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) == k, F.min("lower")).otherwise(F.lit(float("-inf"))).alias("_floor")
    )
    likely = found.join(floor, "query_id").filter(F.col("upper") >= F.col("_floor")).select("query_id", "vec_id", "upper")
    return (
        likely.join(file.select("vec_id", "exact"), "vec_id")
        .join(queries, "query_id")
        .groupBy("query_id")
        .applyInPandas(_read_until_certain(k), "query_id long, rank int, vec_id long, score long")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth embedding, searched among all of them."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(spark, vectors, F.col("vec_id") % 50 == 0)
