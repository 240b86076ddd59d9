"""Removing passages that occur more than once, found with partitioned suffix trees.

A passage counts as repeated when its ``window`` consecutive words also start anywhere else. All
word positions together form one suffix tree over the corpus, far too large for one machine. It
is cut into subtrees by prefixes of variable length: the prefix of a suffix runs up to the
run of ``GRAM`` words with the smallest hash within its window, its anchor. Equal windows have
the same anchor, so they always fall into the same group, and neighbouring suffixes mostly
share theirs, so a group receives stretches of text rather than single suffixes.

1. Anchors are counted. One that occurs once starts no repeat, and most are dropped here.
2. Stretches with a repeated anchor are sent to their group. Where an anchor is so common that
   its group would not fit in memory, the prefix is the whole window instead, and a count of
   equal windows is all that is left to do.
3. Each group builds its subtree level by level (1, 2, 4, ... words), following inner nodes only.
   The leaves below an inner node as deep as the window are repeats.

Words are compared as text, so the result is exact; hashes only decide where text is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging
from .words import gram_hashes, split_words, word_hashes

GRAM = 10
MOST_STARTS = 32  # suffixes in one stretch; their flags fit in one integer
FILTER_BITS = 1 << 26  # size of the broadcast table of repeated anchors
CHUNK_WORDS = 1 << 15  # texts are taken together up to about so many words


def _chunks(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The texts that have a window, some at a time: their rows, where each one's words end, and the
    words of all of them. What follows then costs little for each text, however short texts are."""
    rows, ends, words = [], [], []
    for row, text in enumerate(texts):
        found = split_words(text.as_py())
        if len(found) < window:
            continue
        words += found
        rows.append(row)
        ends.append(len(words))
        if len(words) >= CHUNK_WORDS:
            yield np.array(rows), np.array(ends), words
            rows, ends, words = [], [], []
    if rows:
        yield np.array(rows), np.array(ends), words


def _sliding(choose: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of each ``span`` consecutive values, by doubling."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values, width = choose(values[:-step], values[step:]), width + step
    return values


def _windows(grams: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each word, and whether that window lies within one text."""
    anchors = _sliding(np.minimum, grams, window - GRAM + 1)
    within = np.ones(len(anchors), bool)
    within[np.subtract.outer(ends[:-1], np.arange(1, window))] = False
    return anchors, within


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... below each count, one after the other."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def _stretches(grams: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first suffix and number of suffixes of each stretch of the texts of a chunk."""
    anchors, within = _windows(grams, ends, window)
    suffixes = np.flatnonzero(within)
    anchors = anchors[suffixes]
    change = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(suffixes) > 1)]))
    length = np.diff(np.append(change, len(anchors)))
    parts = -(-length // MOST_STARTS)
    skipped = _places(parts) * MOST_STARTS
    first = np.repeat(change, parts)
    return anchors[first], suffixes[first] + skipped, np.minimum(np.repeat(length, parts) - skipped, MOST_STARTS)


def _anchors(window: int):
    """How often each anchor's words occur as the anchor of a window. A stretch may hold its anchor
    twice, as in a text that repeats one phrase, so places are counted rather than stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, ends, words in _chunks(batch.column("text"), window):
                grams = gram_hashes(word_hashes(words), GRAM)
                anchors, within = _windows(grams, ends, window)
                # An anchor is as small as the greatest of the anchors of the windows that hold it.
                around = np.pad(np.where(within, anchors, np.uint64(0)), window - GRAM)
                found.append(grams[grams == _sliding(np.maximum, around, window - GRAM + 1)])
            anchors, count = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(count)], names=["anchor", "n"])

    return run


def _filter_table(repeated: DataFrame) -> np.ndarray:
    """A bit for the hash cell of each repeated anchor; ``FILTER_BITS`` bits in all. Anchors that
    share a cell by chance only cost some space later."""
    cell = f"shiftrightunsigned(anchor, {64 - (FILTER_BITS.bit_length() - 1)})"
    words = repeated.selectExpr(f"shiftright({cell}, 6) AS word", f"shiftleft(1L, cast({cell} & 63 AS int)) AS bit")
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _emit(window: int, table, common):
    """The stretches that may hold repeats. ``words`` is given once per task for equal ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        shift = np.uint64(64 - (FILTER_BITS.bit_length() - 1))
        for batch in batches:
            for rows, ends, words in _chunks(batch.column("text"), window):
                hashes = word_hashes(words)
                anchors, starts, counts = _stretches(gram_hashes(hashes, GRAM), ends, window)
                cell = anchors >> shift
                may_repeat = (table.value[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
                is_common = np.isin(anchors, common.value) & may_repeat
                if is_common.any():
                    single = np.repeat(starts[is_common], counts[is_common]) + _places(counts[is_common])
                    whole = gram_hashes(hashes, window)[single]
                    no_text = pa.nulls(len(single), pa.binary())
                    yield _found(batch, rows, ends, single, whole, np.zeros_like(single), np.ones_like(single), no_text)
                pick = may_repeat & ~is_common
                anchors, starts, counts = anchors[pick], starts[pick], counts[pick]
                digests, texts = [], []
                for start, end in zip(starts.tolist(), (starts + counts + window - 1).tolist(), strict=True):
                    stretch = b" ".join(words[start:end])
                    digest = xxhash.xxh3_64_intdigest(stretch, seed=1) - (1 << 63)
                    digests.append(digest)
                    texts.append(None if digest in sent else stretch)
                    sent.add(digest)
                yield _found(batch, rows, ends, starts, anchors, digests, counts, pa.array(texts, pa.binary()))
                if len(sent) > 2_000_000:
                    sent.clear()

    return run


def _found(batch, rows, ends, starts, anchors, digests, counts, words) -> pa.RecordBatch:
    """Stretches of a chunk as rows, with ``start`` counted from the beginning of their text."""
    text = np.searchsorted(ends, starts, "right")
    row = pa.array(rows[text])
    columns = {
        "doc_id": batch.column("doc_id").take(row),
        "mark": batch.column("mark").take(row),
        "anchor": pa.array(anchors.view(np.int64)),
        "digest": pa.array(digests, pa.int64()),
        "start": pa.array(starts - np.append(0, ends)[text], pa.int32()),
        "count": pa.array(counts, pa.int32()),
        "words": words,
    }
    return pa.RecordBatch.from_pydict(columns)


def _deep_nodes(tokens: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For suffixes at ``starts`` of a sequence of numbered words: whether another of them has the
    same first ``window`` words.

    ``node`` names, for every position, the inner tree node reached after ``depth`` words; it is 0 at
    leaves, the positions that no longer share theirs. The next level joins two inner nodes.
    """
    node, depth = tokens.astype(np.int64) + 1, 1
    while depth < window:
        step = min(depth, window - depth)
        first, second = node[:-step], node[step:]
        inner = np.flatnonzero((first > 0) & (second > 0))
        found = pd.factorize(first[inner] * (int(node.max()) + 1) + second[inner])[0]
        shared = np.bincount(found)[found] > 1
        node, depth = np.zeros(len(first), np.int64), depth + step
        node[inner[shared]] = found[shared] + 1
    node = node[starts]
    return (node > 0) & (np.bincount(node)[node] > 1)


def _subtrees(window: int, batch_rows: int = 10_000):
    """Builds the subtrees of whole groups, several at a time; rows arrive in order of anchor and digest."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        anchor, digest = table["anchor"].to_numpy(), table["digest"].to_numpy()
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])])
        table = table.filter(pa.array(new)).combine_chunks()  # several tasks may send equal stretches
        words = pc.list_flatten(pc.split_pattern(table["words"].combine_chunks(), " "))
        tokens = words.dictionary_encode().indices.to_numpy()
        counts = table["count"].to_numpy().astype(np.int64)
        length = counts + window - 1  # so the windows of a stretch end with it
        first = np.cumsum(length) - length
        nth = _places(counts)
        repeats = _deep_nodes(tokens, np.repeat(first, counts) + nth, window)
        flags = np.add.reduceat(repeats.astype(np.int64) << nth, np.cumsum(counts) - counts)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["digest"].combine_chunks(), pa.array(flags)], names=["anchor", "digest", "flags"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        rows = 0
        for batch in (b for b in batches if b.num_rows):
            if rows + batch.num_rows >= batch_rows and kept:
                # Everything before the last anchor seen is complete.
                table = pa.Table.from_batches([*kept, batch])
                anchor = table["anchor"].to_numpy()
                complete = int(np.searchsorted(anchor, anchor[-1]))
                if complete:
                    yield solve(table.slice(0, complete))
                kept = table.slice(complete).combine_chunks().to_batches()
                rows = table.num_rows - complete
            else:
                kept.append(batch)
                rows += batch.num_rows
        if rows:
            yield solve(pa.Table.from_batches(kept))

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests = [], [], []
            for text, stretches in zip(batch.column("text"), batch.column("stretches"), strict=True):
                words = kept = split_words(text.as_py())
                if stretches.is_valid:
                    flags, starts = (stretches.values.field(name).to_numpy() for name in ("flags", "start"))
                    stretch, nth = np.nonzero(flags[:, None] >> np.arange(MOST_STARTS) & 1)
                    repeats, size = starts[stretch] + nth, len(words) + 1
                    change = np.bincount(repeats, minlength=size) - np.bincount(repeats + window, minlength=size)
                    gone = np.cumsum(change)[:-1] > 0
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                total.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 35, group_rows: int = 50_000) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the words that no repeated window covers, joined by single spaces. All windows
    are judged on the input, so every copy of a passage goes. Texts shorter than a window and
    NULL texts lose nothing. Repeated rows repeat each other's windows.
    """
    stage = Staging(spark, "passages")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    anchors = texts.select("text").mapInArrow(_anchors(window), "anchor long, n long")
    repeated = stage.table("anchors", anchors.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1"))
    common = repeated.filter(F.col("n") > group_rows).select("anchor").toPandas()["anchor"].to_numpy(np.int64).view(np.uint64)
    context = spark.sparkContext
    emit = _emit(window, context.broadcast(_filter_table(repeated)), context.broadcast(common))
    schema = "doc_id long, mark long, anchor long, digest long, start int, count int, words binary"
    stretches = stage.table("stretches", texts.mapInArrow(emit, schema))

    groups = stretches.filter("words IS NOT NULL").select("anchor", "digest", "count", "words")
    groups = groups.repartition("anchor").sortWithinPartitions("anchor", "digest")
    within = groups.mapInArrow(_subtrees(window), "anchor long, digest long, flags long")
    equal = stretches.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("_n"), F.max("count").alias("_count"))
    equal = equal.filter("_n > 1").select("anchor", "digest", F.expr("shiftleft(1L, _count) - 1").alias("flags"))
    flags = within.filter("flags <> 0").unionByName(equal).groupBy("anchor", "digest").agg(F.bit_or("flags").alias("flags"))

    places = stretches.select("doc_id", "mark", "anchor", "digest", "start").join(flags, ["anchor", "digest"])
    places = places.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "flags")).alias("stretches"))
    places = stage.table("places", places.withColumnRenamed("doc_id", "_id").withColumnRenamed("mark", "_mark"))
    stage.drop("stretches", "anchors")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("mark").eqNullSafe(F.col("_mark"))
    return texts.join(places, same, "left").select("doc_id", "text", "stretches").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left."""
    kept = remove_repeats(spark, read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
