"""k-means over whole-number vectors, with distance bounds that refer to past centroids.

Every vector keeps its last measured distance to each centroid and the round of that measurement.
Centroids of all rounds are kept too: by the triangle inequality a distance changed by at most
the length of the centroid's total move since then. That is never more than the sum of its moves
from round to round, so old measurements rule out more centroids for longer. Where they can't
decide, distances are measured again, exactly.

Since a measurement can be used in any later round, the table of measurements need not be
rewritten in each: a round reads the last one, and writes a new one only after many vectors had
to be measured again. Everything else that a round leaves is a sum per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging
from .vector_search import whole_numbers

LIMB = 1 << 60  # sums leave the tasks in digits of this base, so they may have any size
STALE = 0.25  # share of vectors measured again from which measurements are written anew

_MEASURED = "vec_id long, vector array<double>, cluster int, distances array<double>, rounds array<int>, again boolean"


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances as 64-bit floats; exact as long as they stay below 2^53."""
    with np.errstate(over="ignore", invalid="ignore"):
        return ((x - centre) ** 2).sum(axis=1)


def _exact(vector: np.ndarray, centre: list[int]) -> int:
    return sum((int(a) - b) ** 2 for a, b in zip(vector.tolist(), centre, strict=True))


def _rounding(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """More than the rounding error of ``_squares``; 0 where they are exact."""
    with np.errstate(over="ignore"):
        most = (np.abs(x).max(axis=1, initial=0) + np.abs(centre).max(initial=0)) ** 2 * x.shape[1]
    return np.where(most < 2.0**53, 0.0, most * 2.0**-44)


def _nearest(x: np.ndarray, history: list[list[list[int]]], cluster: np.ndarray, distances: np.ndarray, rounds: np.ndarray):
    """Assign vectors to the last centroids of ``history``; updates the three state arrays and
    returns which vectors had to be measured again."""
    now, count = len(history) - 1, len(history[-1])
    centres = np.array(history, np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        moves = np.sqrt(((centres - centres[now]) ** 2).sum(axis=2))  # of each centroid since each round
        loose = moves[rounds, np.arange(count)] + 2.0**-20 * x.shape[1] * (
            np.abs(x).max(axis=1, initial=0)[:, None] + np.abs(centres).max(initial=0)
        )
        low, high = distances - loose, distances + loose
        own = np.maximum(cluster, 0)[:, None]
        upper = np.take_along_axis(high, own, 1)[:, 0]
        np.put_along_axis(low, own, np.inf, 1)
        again = ~(low.min(axis=1) > upper) | (cluster < 0)
    rows = np.flatnonzero(again)
    if len(rows):
        part = x[rows]
        squares = np.stack([_squares(part, c) for c in centres[now]], axis=1)
        error = np.stack([_rounding(part, c) for c in centres[now]], axis=1)
        best = squares.argmin(axis=1)  # the first of equal ones
        with np.errstate(invalid="ignore"):
            gap = squares - np.take_along_axis(squares, best[:, None], 1)
        margin = error + np.take_along_axis(error, best[:, None], 1)
        unsure = (margin > 0) & ~(gap > margin)
        np.put_along_axis(unsure, best[:, None], False, 1)
        for row in np.flatnonzero(unsure.any(axis=1)):
            best[row] = int(np.argmin(np.array([_exact(part[row], c) for c in history[now]], object)))
        cluster[rows], distances[rows], rounds[rows] = best, np.sqrt(squares), now
    return again


def _assign(history: list[list[list[int]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, count = batch.column("vector"), len(history[-1])
                x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cluster = batch.column("cluster").to_numpy().copy()
                distances = batch.column("distances").flatten().to_numpy().reshape(-1, count).copy()
                rounds = batch.column("rounds").flatten().to_numpy().reshape(-1, count).copy()
                again = _nearest(x, history, cluster, distances, rounds)
                ends = pa.array(np.arange(0, len(x) * count + 1, count, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id"), vectors, pa.array(cluster),
                        pa.ListArray.from_arrays(ends, pa.array(distances.ravel())),
                        pa.ListArray.from_arrays(ends, pa.array(rounds.ravel())), pa.array(again),
                    ],
                    names=["vec_id", "vector", "cluster", "distances", "rounds", "again"],
                )

    return run


def _sums(count: int):
    """Per task and cluster: the sum of each component (``place``), of vectors (-1) and of vectors
    measured again (-2), as signed digits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}

        def add(cluster: int, place: int, value: int) -> None:
            totals[cluster, place] = totals.get((cluster, place), 0) + int(value)

        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cluster, again = batch.column("cluster").to_numpy(), batch.column("again").to_numpy(zero_copy_only=False)
                small = np.abs(x).max(axis=1, initial=0) < 2.0**31
                for c in range(count):
                    mine = cluster == c
                    add(c, -1, mine.sum())
                    add(c, -2, (mine & again).sum())
                    for place, value in enumerate(x[mine & small].astype(np.int64).sum(axis=0).tolist()):
                        add(c, place, value)
                    for vector in x[mine & ~small].tolist():
                        for place, value in enumerate(vector):
                            add(c, place, int(value))
        rows = []
        for (cluster, place), value in totals.items():
            sign, rest, digit = (-1 if value < 0 else 1), abs(value), 0
            while rest:
                rows.append((cluster, place, digit, sign * (rest % LIMB)))
                rest, digit = rest // LIMB, digit + 1
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "place", "digit", "value"])

    return run


def _cluster_sums(assigned: DataFrame, count: int) -> dict[tuple[int, int], int]:
    found = assigned.select("vector", "cluster", "again").mapInArrow(_sums(count), "cluster long, place long, digit long, value long")
    found = found.groupBy("cluster", "place", "digit").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    totals: dict[tuple[int, int], int] = {}
    for cluster, place, digit, value in found.collect():  # a few numbers for each component of each centroid
        totals[cluster, place] = totals.get((cluster, place), 0) + int(value) * LIMB**digit
    return totals


def _distances(centroids: list[list[int]]):
    """The exact squared distance to the own centroid; NULL when it doesn't fit in 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, np.float64)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cluster = batch.column("cluster").to_numpy()
                found = np.zeros(len(x), object)
                for c in np.unique(cluster):
                    mine = np.flatnonzero(cluster == c)
                    sure = _rounding(x[mine], centres[c]) == 0
                    found[mine[sure]] = _squares(x[mine[sure]], centres[c]).astype(np.int64).tolist()
                    for row in mine[~sure]:
                        found[row] = _exact(x[row], centroids[c])
                short = [d if d < 1 << 63 else None for d in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("cluster"), pa.array(short, pa.int64())], names=["vec_id", "cluster", "distance"]
                )

    return run


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Lloyd's algorithm in exact whole numbers.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as 64-bit floats, all of
    one length (see ``whole_numbers``); rows without a vector are left out. The first centroids are the vectors whose
    seeded identifier has the smallest SHA-256. In each round vectors join the nearest centroid (the
    lower number on ties), then centroids become their vectors' mean, rounded down; one without
    vectors stays. With fewer vectors than ``clusters`` each starts a cluster.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``, distances
    squared. One beyond 64 bits is NULL, and so are the sums it is part of.
    """
    stage = Staging(spark, "clusters")
    usable = vectors.filter("vector IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    history = [[[int(v) for v in row["vector"]] for row in first]]
    count = len(first)
    state = usable.select(
        "*", F.lit(-1).alias("cluster"), F.array_repeat(F.lit(0.0), count).alias("distances"), F.array_repeat(F.lit(0), count).alias("rounds")
    )
    stale, written = True, None
    for number in range(rounds):
        assigned = state.mapInArrow(_assign(history), _MEASURED)
        if stale:
            assigned = stage.table(f"measured{number}", assigned)
            if written:
                stage.drop(written)
            state, written = assigned.drop("again"), f"measured{number}"
        sums = _cluster_sums(assigned, count)
        sizes = [sums.get((c, -1), 0) for c in range(count)]
        stale = sum(sums.get((c, -2), 0) for c in range(count)) > STALE * sum(sizes)
        history.append([
            [sums.get((c, place), 0) // sizes[c] for place in range(len(old))] if sizes[c] else old for c, old in enumerate(history[-1])
        ])

    last = history[-1]
    assigned = state.mapInArrow(_assign(history), _MEASURED).select("vec_id", "vector", "cluster")
    found = stage.table("assigned", assigned.mapInArrow(_distances(last), "vec_id long, cluster int, distance long"))
    if written:
        stage.drop(written)
    whole = F.when(F.count("distance") == F.count(F.lit(1)), F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = {c: None if d is None else int(d) for c, d in found.groupBy("cluster").agg(whole).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    rows = [
        (c, *(None if d is None or d >= 1 << 63 else d for d in (inertia.get(c), total)), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
        for c, centre in enumerate(last)
    ]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components in eight clusters."""
    table = read_table(spark, data_dir, "embeddings")
    vector = F.when(F.size("embedding") == 64, whole_numbers(F.col("embedding"), scale=1024))
    return cluster_vectors(spark, table.select("vec_id", vector.alias("vector")))
