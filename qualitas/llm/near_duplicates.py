"""Near duplicates: groups of documents linked by the similarity of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.75. The join is exact and compares few pairs:

1. Documents with the same set count as one. All sets are sorted alike, rare shingles first. Two
   linked sets must share a shingle among the first quarter of each (the prefix), at a place that
   leaves room for the overlap they need.
2. Sets with identical prefixes and size form a group, which is listed once under each shingle of
   its prefix.
3. In each list, every group's leading set is compared with a few hubs only, and every member with
   its leader. That joins large families of copies without comparing all their pairs.
4. Groups whose members are joined already need no comparison. Pairs of the others that share a
   prefix shingle are filtered by size and place, expanded to their members and verified.

Before texts are compared, small bitmaps of the sets rule out nearly all pairs that merely share a
passage. "Rare" is judged by a table of counts of fixed size over all documents; any order gives
the same links, a good one gives short lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .staging import Staging, rows_near_keys, rows_without_keys
from .words import gram_hashes, split_words, word_hashes

SHINGLE = 5
PERCENT = 75
HUBS = 4  # sets of a list that all others in it are compared with first
CELLS, CHUNK = 1 << 21, 1 << 16
STEPS = 1024  # of a doubling, in the scale of counts


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A-Z in lower case. A text with fewer than
    five words has one shingle, the whole sequence; a text without words has none."""
    hashes = word_hashes(split_words(text, lower=True))
    if 0 < len(hashes) < SHINGLE:
        return gram_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(gram_hashes(hashes, SHINGLE))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per cell of shingle hashes, in compressed chunks."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, _cell(shingles(text.as_py())), 1)
    chunks = counts.astype("<u4").reshape(-1, CHUNK)
    rows = [(i, zlib.compress(c.tobytes(), 1)) for i, c in enumerate(chunks) if c.any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["chunk", "counts"]
    )


def _add_chunks(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(c), "<u4").astype(np.int64) for c in rows["counts"])
    steps = np.rint(np.log2(np.maximum(total, 1)) * STEPS)
    return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [steps.astype("<u2").tobytes()]})


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many documents fall into each cell, on a logarithmic scale; an array of fixed size."""
    chunks = texts.select("text").mapInArrow(_count_shingles, "chunk int, counts binary")
    summed = chunks.groupBy("chunk").applyInPandas(_add_chunks, "chunk int, counts binary").collect()
    counts = np.zeros((CELLS // CHUNK, CHUNK), np.uint16)
    for row in summed:
        counts[row["chunk"]] = np.frombuffer(row["counts"], "<u2")
    return counts.reshape(-1)


def _bitmap(hashes: np.ndarray) -> bytes:
    """One bit per shingle, in a bitmap of at least four bits per shingle."""
    bits = np.zeros(max(64, 1 << int(4 * len(hashes) - 1).bit_length()), np.uint8)
    bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def profiles(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """``doc_id, n, digest, prefix, shape, common, bits``: the set's size, a hash of the whole set, its
    prefix in the common order, a hash of prefix and size, how common its shingles are, and its
    bitmap. ``digest`` is NULL for documents without words."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    schema = "doc_id long, n long, digest long, prefix array<long>, shape long, common double, bits binary"

    def describe(text: str | None) -> tuple:
        own = shingles(text)
        n = len(own)
        if not n:
            return 0, None, None, None, None, None
        met = shared.value[_cell(own)]
        prefix = own[np.lexsort((own, met))[: n - -(-n * PERCENT // 100) + 1]]
        digest, shape = (int(np.uint64(xxhash.xxh3_64_intdigest(x.tobytes(), n)).astype(np.int64)) for x in (own, prefix))
        return n, digest, prefix.view(np.int64), shape, float(met.mean()), _bitmap(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.float64(), pa.binary()]
        for batch in batches:
            found = [describe(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
            names = ["doc_id", "n", "digest", "prefix", "shape", "common", "bits"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return texts.mapInArrow(run, schema)


def _needed(n: Column, m: Column) -> Column:
    """The smallest overlap that links sets of sizes n and m."""
    return F.ceil((n + m) * F.lit(PERCENT) / F.lit(100 + PERCENT))


def _similar(n: Column, m: Column) -> Column:
    """Whether sets of sizes n and m can be linked."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT


def _can_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose bitmaps allow a link: every bit that only one set has stands for at
    least one shingle that the other lacks."""
    for batch in batches:
        columns = [batch.column(c) for c in ("n_a", "n_b", "bits_a", "bits_b")]
        keep = []
        for n, m, x, y in zip(columns[0].to_pylist(), columns[1].to_pylist(), columns[2], columns[3], strict=True):
            x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
            while len(x) > len(y):
                x = x[: len(x) // 2] | x[len(x) // 2 :]
            while len(y) > len(x):
                y = y[: len(y) // 2] | y[len(y) // 2 :]
            most = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
            keep.append(100 * most >= PERCENT * (n + m - most))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the linked pairs."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            x, y = shingles(x.as_py()), shingles(y.as_py())
            overlap = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * overlap >= PERCENT * (len(x) + len(y) - overlap))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(stage: Staging, texts: DataFrame, sets: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The pairs ``a, b`` of nodes that are linked: compared by bitmap, then by whole text."""
    for side in "ab":
        columns = [F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")]
        pairs = pairs.join(sets.select(*columns), side)
    pairs = pairs.filter(_similar(F.col("n_a"), F.col("n_b")))
    likely = stage.table(f"{name}_likely", pairs.mapInArrow(_can_link, "a long, b long"))
    nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stage.table(f"{name}_ids", sets.select("node", "doc_id").join(nodes, "node"))
    found = rows_near_keys(texts, wanted, "doc_id").join(wanted, "doc_id").select("node", "text")
    found = stage.table(f"{name}_texts", found.dropDuplicates(["node"]))
    both = likely.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    links = stage.table(f"{name}_links", both.mapInArrow(_compare, "a long, b long"))
    stage.drop(f"{name}_texts", f"{name}_likely", f"{name}_ids")
    return links


def _ordered(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _with_hubs(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each leading set and the hubs among the sets of similar size in its lists.

    The first hub is the set with the most common shingles: in a family of copies, the one with
    the fewest changes of its own. The others are picked by hash, alike in all lists.
    """
    size = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)))
    picked = [F.min_by("lead", F.xxhash64("lead", F.lit(k))) for k in range(1, HUBS)]
    sized = shared.select("shingle", "lead", "common", size.alias("size"))
    hubs = sized.groupBy("shingle", "size").agg(F.array_distinct(F.array(F.max_by("lead", "common"), *picked)).alias("hubs"))
    pairs = sized.join(hubs, ["shingle", "size"]).select("lead", F.explode("hubs").alias("hub"))
    return pairs.filter("lead <> hub").select(*_ordered("lead", "hub"))


def _between_components(stage: Staging, shared: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different components that share a prefix shingle and can be
    linked by size and place."""
    parts = members.select("lead", "component").distinct()
    lists = shared.select("shingle", "lead", "n", "room").join(parts, "lead")
    mixed = lists.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    lists = stage.table("lists", lists.join(mixed, "shingle", "left_semi"))

    # Sets of one component and size are one row here, however many there are.
    tops = lists.groupBy("shingle", "component", "n").agg(F.max("room").alias("room"))
    x, y = tops.alias("x"), tops.alias("y")
    fits = _similar(F.col("x.n"), F.col("y.n")) & (F.least("x.room", "y.room") >= _needed(F.col("x.n"), F.col("y.n")))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & fits)
    pairs = pairs.select(
        F.col("x.shingle").alias("shingle"), _needed(F.col("x.n"), F.col("y.n")).alias("needed"),
        *(F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "xy" for c in ("component", "n")),
    )
    for side in "xy":
        names = {"component": f"component_{side}", "n": f"n_{side}", "lead": f"lead_{side}"}
        own = lists.withColumnsRenamed(names)
        pairs = pairs.join(own, ["shingle", f"component_{side}", f"n_{side}"]).filter("room >= needed").drop("room")
    pairs = pairs.select("lead_x", "component_x", "lead_y", "component_y").distinct()
    for side in "xy":
        own = members.select(F.col("lead").alias(f"lead_{side}"), F.col("component").alias(f"component_{side}"), F.col("node").alias(side))
        pairs = pairs.join(own, [f"lead_{side}", f"component_{side}"])
    return pairs.select(*_ordered("x", "y"))


def find_clusters(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest identifier that links reach from the document, itself
    included. Documents without words are linked with nothing. Rows with equal texts are linked;
    identifiers should be unique, and a NULL identifier never names a group with others in it.
    """
    stage = Staging(spark, "near")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    profile = stage.numbered("profiles", profiles(texts, shingle_counts(texts)))

    # One node per distinct set: the row of the smallest identifier that has it.
    keyed = profile.select("_row", "doc_id", "n", "digest")
    first = keyed.filter("digest IS NOT NULL").groupBy("digest")
    first = first.agg(F.coalesce(F.min_by("_row", "doc_id"), F.min("_row")).alias("node"))
    rows = stage.table("rows", keyed.join(first, "digest", "left").drop("digest"))
    chosen = rows_without_keys(profile.filter("digest IS NOT NULL"), rows.filter("_row <> node"), "_row").withColumnRenamed("_row", "node")
    sets = stage.table("sets", chosen.select("node", "doc_id", "n", "shape", "common", "bits"))

    # Groups of identical prefix and size, named by their leading set.
    groups = sets.groupBy("shape").agg(F.max_by("node", "common").alias("lead"))
    led = stage.table("groups", sets.select("node", "shape", "n", "common").join(groups, "shape").drop("shape"))

    # The lists: one row per group and prefix shingle that several sets have. What all entries carry
    # through the shuffle is kept small; room is what can still follow in the order.
    entries = chosen.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    several = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").select("shingle")
    entries = entries.select("shingle", F.col("node").alias("lead"), (F.col("n") - F.col("place")).alias("room"))
    leads = led.filter("node = lead").select("lead", "n", "common")
    shared = stage.table("shared", entries.join(several, "shingle", "left_semi").join(leads, "lead"))
    stage.drop("profiles")

    near = _with_hubs(shared).unionByName(led.filter("node <> lead").select(*_ordered("node", "lead"))).distinct()
    links = _linked(stage, texts, sets, near, "near")

    joined = components(stage, links, "joined")
    members = led.join(joined, "node", "left").select("node", "lead", F.coalesce("component", "node").alias("component"))
    members = stage.table("members", members)
    rest = _linked(stage, texts, sets, _between_components(stage, shared, members), "rest")

    # The links found last join whole components, so only those few are connected once more.
    for side in "ab":
        rest = rest.join(members.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}")), side)
    found = components(stage, rest.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")), "found")
    wider = found.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    ids = sets.select("node", "doc_id").join(members.select("node", "component"), "node").join(wider, "component", "left")
    ids = stage.table("ids", ids.select("node", "doc_id", F.coalesce("whole", "component").alias("component")))
    names = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = ids.join(names, "component").select("node", "component_id")
    return rows.select("doc_id", "n", "node").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group, the one with the smallest identifier, with all columns of ``docs``.

    Rows are told apart by a number of their own, so identifiers may be NULL or repeated.
    """
    stage = Staging(spark, "rows")
    rows = stage.numbered("docs", docs)
    found = find_clusters(spark, rows.select(F.col("_row").alias("doc_id"), "text"))
    found = stage.table("groups", found.select(F.col("doc_id").alias("_row"), "component_id"))
    several = found.filter("_row <> component_id").select("component_id").distinct()
    members = stage.table("members", found.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")).alias("first"))
    others = stage.table("others", members.join(first.select("first._row"), "_row", "left_anti").select("_row"))
    return rows_without_keys(rows, others, "_row").select(*docs.columns)


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return find_clusters(spark, read_table(spark, data_dir, "documents"))
