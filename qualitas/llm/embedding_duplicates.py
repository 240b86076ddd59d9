"""Near-duplicate vectors, found with inverted lists of product-quantised residuals.

Vectors are brought to length one, where a cosine is a distance. Coarse centroids deal them into
lists. What a centroid leaves of a vector, its residual, is cut into parts of ``PART`` components, and
each part is stored as the number of the nearest entry of that part's codebook. The distance
between a vector and a coded one is then a sum of table entries. Each vector also keeps how far
its code is off, so the sum gives a bound: pairs beyond it can't be similar, and the cosine of all
others is computed exactly.

A vector is compared with every list that may hold a neighbour of it: those whose border is no
further away than ``reach`` times the largest distance of a similar vector. With ``reach`` 1 no pair can be
missed. By default it is 4 / sqrt(components), at most 1: a neighbour in a random direction lies
behind a border further away than that in about 1 of 30,000 cases.

Many similar copies share one code. Where the code is closer to all of them than a third of the largest
distance, they are similar to each other without a comparison. They enter the lists as one
cell with a centre, a radius and a size, so a large group of copies costs as many steps as it has
members, not pairs. Only vectors that are close to a cell's border are compared with its members.

Comparisons run in tiles of bounded size, however long a list is. A tile returns counts and the
smallest identifier that each vector is linked with through the tile, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .staging import Staging

PART = 8  # components per code
SAMPLE = 8192  # vectors that the codebooks are fitted on, fewer if they take over SAMPLE_BYTES
SAMPLE_BYTES = 1 << 26
LIST_ROWS = 2048  # aimed-at length of the largest label's lists, as far as MOST_LISTS allows
MOST_LISTS = 1024
TILE = 4096  # rows of either side of a tile, on average
CELL = 8  # fewer vectors of one code are compared one by one
ROUNDING = 1e-6

_CODED = "_row long, vec_id long, list int, lists array<int>, code binary, error double, unit binary"
_FOUND = "_row long, links long, node long, other long, list int, code binary"


def _centres(points: np.ndarray, count: int, apart: float, rounds: int = 4) -> np.ndarray:
    """At most ``count`` centres of the given points, by Lloyd's algorithm.

    It starts from points drawn with a chance that grows with the squared distance to those drawn
    before, none closer than ``apart``. So a group of close copies gets one centre, not many.
    """
    chance = np.random.default_rng(0)
    centres = [points[0]]
    squares = ((points - points[0]) ** 2).sum(axis=1)
    while len(centres) < count and squares.max() > apart**2:
        total = np.cumsum(np.where(squares > apart**2, squares, 0))
        centres.append(points[np.searchsorted(total, chance.random() * total[-1], side="right")])
        squares = np.minimum(squares, ((points - centres[-1]) ** 2).sum(axis=1))
    centres = np.stack(centres)
    for _ in range(rounds):
        nearest = _nearest(points, centres)[0]
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and half the squared distances but for a constant per point."""
    halves = (centres**2).sum(axis=1) / 2 - points @ centres.T
    return halves.argmin(axis=1), halves


class Codebook:
    """Coarse centroids and one codebook of at most 256 entries for each part of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int, limit: float):
        self.lists = _centres(sample, lists, limit)
        lengths = (self.lists**2).sum(axis=1)
        self.between = np.sqrt(np.maximum(0, lengths[:, None] + lengths - 2 * self.lists @ self.lists.T))
        residuals = sample - self.lists[_nearest(sample, self.lists)[0]]
        apart = 2 / 3 * limit / np.sqrt(sample.shape[1] / PART)
        self.parts = [_centres(residuals[:, at : at + PART], 256, apart) for at in range(0, sample.shape[1], PART)]

    def encode(self, units: np.ndarray, border: float):
        """List, lists within ``border``, code and error of each vector."""
        own, halves = _nearest(units, self.lists)
        # Distance to the plane halfway between the own centroid and each other one.
        away = halves - np.take_along_axis(halves, own[:, None], 1)
        near = away <= border * self.between[own] + ROUNDING
        codes = np.stack(
            [_nearest(units[:, i * PART : (i + 1) * PART] - self.lists[own, i * PART : (i + 1) * PART], part)[0] for i, part in enumerate(self.parts)],
            axis=1,
        ).astype(np.uint8)
        error = np.sqrt(((units - self.decode(own, codes)) ** 2).sum(axis=1))
        return own, near, codes, error

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.lists[lists] + np.concatenate([part[codes[:, i]] for i, part in enumerate(self.parts)], axis=1)

    def distances(self, units: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances between vectors and coded ones of one list, looked up part by part."""
        residuals = units - self.lists[number]
        squares = np.zeros((len(units), len(codes)))
        for i, part in enumerate(self.parts):
            table = ((residuals[:, None, i * PART : (i + 1) * PART] - part) ** 2).sum(axis=2)
            squares += table[:, codes[:, i]]
        return np.sqrt(squares)


def _encode(book: Codebook, width: int, border: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2048) for i in range(0, whole.num_rows, 2048)):
                units = np.stack([_unit(v, width) for v in batch.column("vector").to_pylist()])
                own, near, codes, error = book.encode(units, border)
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_row"), batch.column("vec_id"), pa.array(own, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1], pa.int32())),
                        pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                        pa.array([u.tobytes() for u in units], pa.binary()),
                    ],
                    names=["_row", "vec_id", "list", "lists", "code", "error", "unit"],
                )

    return run


def _unit(vector: list[float], width: int) -> np.ndarray:
    """The vector at length one, with zeros up to ``width``."""
    x = np.zeros(width)
    x[: len(vector)] = vector
    x /= np.abs(x).max()
    return x / np.sqrt((x**2).sum())


def _smallest_linked(rows: np.ndarray, columns: np.ndarray, nodes: np.ndarray, others: np.ndarray):
    """The smallest identifier that each row and column is linked with, directly or not, given the
    linked places and the identifiers of rows and columns."""
    nodes, others, before = nodes.copy(), others.copy(), None
    while before is None or (nodes != before).any():
        before = nodes.copy()
        np.minimum.at(others, columns, nodes[rows])
        np.minimum.at(nodes, rows, others[columns])
    return nodes, others


def _compare(book: Codebook, threshold: float):
    """Compare the vectors of a tile with its entries: vectors, or cells of many (``size`` above 1)."""
    limit = np.sqrt(2 - 2 * threshold)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], t) for n, t in _FOUND_TYPES})
        units = np.frombuffer(b"".join(left["unit"].to_pylist())).reshape(left.num_rows, -1)
        codes = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(right.num_rows, -1)
        sizes, error = right["size"].to_numpy(), right["error"].to_numpy()
        number = right["list"][0].as_py()
        single = np.flatnonzero(sizes == 1)
        exact = np.frombuffer(b"".join(u for u in right["unit"].to_pylist() if u is not None)).reshape(len(single), units.shape[1])
        rows, columns, unsure = [], [], []
        for start in range(0, len(units), 256):
            part = units[start : start + 256]
            away = book.distances(part, number, codes)
            linked = (away + error <= limit - ROUNDING) & (sizes > 1)
            maybe = (away - error <= limit + ROUNDING) & ~linked
            unsure.append(np.argwhere(maybe & (sizes > 1)) + [start, 0])
            some = np.flatnonzero(maybe[:, single].any(axis=0))
            linked[:, single[some]] = maybe[:, single[some]] & (part @ exact[some].T >= threshold)
            row, column = np.nonzero(linked)
            rows.append((row + start).astype(np.int32))
            columns.append(column.astype(np.int32))
        row, column = np.concatenate(rows), np.concatenate(columns)
        links = np.bincount(row, sizes[column], len(units)).astype(np.int64)
        ids, entries = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        least, least_entry = _smallest_linked(row, column, ids, entries)
        near, reached = np.flatnonzero(links), np.flatnonzero(least_entry != entries)
        pairs = np.concatenate(unsure)
        numbers = left["_row"].to_numpy()
        nothing = np.zeros(len(reached), np.int64)
        return pa.table(
            {
                "_row": np.concatenate([numbers[near], nothing, numbers[pairs[:, 0]]]),
                "links": np.concatenate([links[near], nothing, np.zeros(len(pairs), np.int64)]),
                "node": np.concatenate([ids[near], entries[reached], ids[pairs[:, 0]]]),
                "other": np.concatenate([least[near], least_entry[reached], ids[pairs[:, 0]]]),
                "list": pa.array([None] * (len(near) + len(reached)) + [number] * len(pairs), pa.int32()),
                "code": pa.array([None] * (len(near) + len(reached)) + [codes[c].tobytes() for c in pairs[:, 1]], pa.binary()),
            }
        )

    return run


_FOUND_TYPES = [("_row", pa.int64()), ("links", pa.int64()), ("node", pa.int64()), ("other", pa.int64()), ("list", pa.int32()), ("code", pa.binary())]


def _tiles(vectors: DataFrame, entries: DataFrame, keys: list[str], book: Codebook, threshold: float) -> DataFrame:
    """Compare all vectors with all entries of equal ``keys``, both in blocks of about ``TILE`` rows."""
    sides = []
    for side, name in ((vectors, "_blocks"), (entries, "_others")):
        sides.append(side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias(name)))
    blocks = sides[0].join(sides[1], keys)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        placed = rows.join(blocks, keys)
        block = F.pmod(F.xxhash64("vec_id", "_row"), F.col(own)).cast("int")
        return placed.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    tile = [*keys, "_blocks", "_others"]
    left = dealt(vectors, "_blocks", "_others").select(*tile, "_row", "vec_id", "unit")
    columns = [c for c in ("_row", "vec_id", "list", "code", "error", "size", "unit") if c not in tile]
    right = dealt(entries, "_others", "_blocks").select(*tile, *columns)
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_compare(book, threshold), _FOUND)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite components, and not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, reach: float | None = None) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for every row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest identifier reachable by links, its
    own included) and ``kept`` (whether that is its own). NULL, empty and zero vectors, those with
    NULL or non-finite components, and rows without a label or identifier are linked with nothing. Vectors of different length are
    never similar. Repeated rows are rows of their own, with one identifier.
    """
    stage = Staging(spark, "links")
    table = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    table = stage.numbered("vectors", table.withColumn("vector", F.when(takes_part, F.col("vector"))))
    rows = table.filter("vector IS NOT NULL").withColumn("length", F.size("vector"))
    facts = rows.groupBy("label", "length").count().agg(F.max("count").alias("largest"), F.max("length").alias("width")).first()
    if facts["largest"] is None:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    width = -(-facts["width"] // PART) * PART
    size = max(1, min(SAMPLE, SAMPLE_BYTES // (8 * width)))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "_row").limit(size).collect()
    limit = float(np.sqrt(2 - 2 * threshold))
    book = Codebook(np.stack([_unit(r["vector"], width) for r in sample]), min(MOST_LISTS, -(-facts["largest"] // LIST_ROWS)), limit)
    border = limit * (min(1.0, 4 / np.sqrt(width)) if reach is None else reach)

    coded = rows.select("_row", "vec_id", "vector").mapInArrow(_encode(book, width, border), _CODED)
    coded = stage.table("coded", coded.join(rows.select("_row", "label", "length"), "_row"))
    cell = ["label", "length", "list", "code"]
    cells = coded.filter(F.col("error") <= limit / 3).groupBy(*cell)
    cells = cells.agg(F.min("vec_id").alias("vec_id"), F.max("error").alias("error"), F.count(F.lit(1)).alias("size"))
    cells = stage.table("cells", cells.filter(F.col("size") >= CELL))
    in_cell = coded.filter(F.col("error") <= limit / 3).join(cells.select(*cell), cell, "left_semi")
    alone = coded.filter(F.col("error") > limit / 3).unionByName(
        coded.filter(F.col("error") <= limit / 3).join(cells.select(*cell), cell, "left_anti")
    )
    columns = [*cell, "_row", "vec_id", "error", "size", "unit"]
    alone = alone.withColumn("size", F.lit(1).cast("long"))
    grouped = cells.withColumn("_row", F.lit(-1).cast("long")).withColumn("unit", F.lit(None).cast("binary"))
    entries = alone.select(*columns).unionByName(grouped.select(*columns))

    coded = spark.read.schema(coded.schema).parquet(stage.path("coded"))  # both sides of a comparison come from this table
    asking = coded.select("_row", "vec_id", "unit", "label", "length", F.explode("lists").alias("list"))
    found = stage.table("found", _tiles(asking, entries, ["label", "length", "list"], book, threshold))
    unsure = found.filter("code IS NOT NULL").select("_row", "list", "code")
    unsure = unsure.join(coded.select("_row", "vec_id", "unit", "label", "length"), "_row")
    members = in_cell.withColumn("size", F.lit(1).cast("long")).select(*columns)
    near_cells = stage.table("near_cells", _tiles(unsure, members, cell, book, threshold))

    linked = found.filter("code IS NULL").unionByName(near_cells)
    links = linked.filter("links > 0").groupBy("_row").agg(F.sum("links").alias("_links")).filter("_links > 1")
    groups = components(stage, linked.select(F.col("node").alias("a"), F.col("other").alias("b")), "groups")
    groups = groups.select(F.col("node").alias("vec_id"), F.col("component").alias("_component"))
    result = table.select("_row", "vec_id", "vector").join(links, "_row", "left")
    return result.join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce(F.col("_links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", "vec_id").alias("component_id"),
        F.coalesce(F.col("_component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, and which row of each group stays."""
    return link_vectors(spark, read_table(spark, data_dir, "embeddings"))
