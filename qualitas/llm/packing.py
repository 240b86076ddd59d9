"""Packing documents into as few sequences of fixed length as possible.

Documents are dealt to partitions and packed there by best-fit decreasing. Dual feasible
functions give a number of sequences that no packing of the partition can stay below. A
partition that needs no more is certified as optimal and final. Those with a gap give up the
documents of sequences with free space; these are dealt anew, among each other, and packed
again, until no partition has a gap or the number of sequences no longer falls.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging
from .tokenize import encoder, pieces_without_space, tokenizer_path

PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, gap long, full boolean"


def pieces(docs: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` ids; the last piece may
    be shorter. Returns ``doc_id, piece, start, length, ids_crc32``. NULL texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path, pieces_without_space)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The largest number of sequences that a dual feasible function proves necessary.

    Two families are tried. One rounds lengths above capacity - t up to the capacity and drops
    those below t, for every t up to half the capacity. The other rounds down (k + 1) x /
    capacity to k-ths, unless it is whole, for k up to 20.
    """
    if not len(lengths):
        return 0
    n = np.bincount(lengths, minlength=capacity + 1)
    words = n * np.arange(capacity + 1)
    count, total = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(words)])
    t = np.arange(capacity // 2 + 1)
    large = count[-1] - count[capacity - t + 1]
    middle = total[capacity - t + 1] - total[t]
    best = int((large + -(-middle // capacity)).max())
    x = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * x
        value = np.where(scaled % capacity == 0, scaled * k, scaled // capacity * capacity * (k + 1))
        best = max(best, -(-int((n * value).sum()) // (capacity * k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of each piece, and the free space per sequence.

    The sequences with a given free space stand on a stack; a bit mask of the stacks in use
    finds the tightest fit.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = used >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            s = stacks[space].pop()
            if not stacks[space]:
                used ^= 1 << space
        else:
            space, s = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = s, capacity - space
        free[s] = left = space - length
        if left:
            stacks[left].append(s)
            used |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def _pack_partition(capacity: int, round_no: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        gap = len(free) - lower_bound(lengths, capacity)
        part = table["_part"][0].as_py()
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        out = table.select(names)
        out = out.append_column("sequence_id", pa.array(sequence + (round_no << 56) + (part << 32)))
        out = out.append_column("offset", pa.array(offset)).append_column("gap", pa.array(np.full(len(lengths), gap)))
        yield from out.append_column("full", pa.array(free[sequence] == 0)).combine_chunks().to_batches()

    return run


def pack(spark: SparkSession, items: DataFrame, capacity: int, partition_rows: int = 100_000, max_rounds: int = 4) -> DataFrame:
    """Assign each row of ``items`` (as from ``pieces``) a ``sequence_id`` and an ``offset``.

    Every partition holds about ``partition_rows`` pieces. Certified partitions are within one
    partly filled sequence of the best packing of all rows. Equal rows are separate pieces.
    """
    stage = Staging(spark, "packing")
    open_rows = stage.table("pieces", items)
    done, previous = None, None
    for round_no in range(max_rounds):
        parts = max(1, -(-open_rows.count() // partition_rows))
        salt = F.xxhash64(F.lit(round_no), "doc_id", "piece", "ids_crc32")
        dealt = open_rows.withColumn("_part", F.pmod(salt, F.lit(parts)))
        packed = dealt.repartitionByRange(parts, "_part").mapInArrow(_pack_partition(capacity, round_no), PACKED)
        packed = stage.table(f"round{round_no}", packed)
        gaps = packed.filter("gap > 0 AND NOT full")
        sequences = gaps.select("sequence_id").distinct().count()
        last = sequences == 0 or parts == 1 or round_no == max_rounds - 1 or (previous is not None and sequences >= previous)
        final = packed if last else packed.filter("gap = 0 OR full")
        done = final if done is None else done.unionByName(final)
        if last:
            break
        open_rows, previous = gaps.select(*items.columns), sequences
    return done.drop("gap", "full")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1, capacity: int = 4096
) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack(spark, pieces(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id, capacity), capacity)
