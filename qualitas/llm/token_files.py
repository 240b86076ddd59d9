"""Token ids of documents in compressed files, in order of document.

Ids are coded with one canonical Huffman code, fitted to their counts over all documents. A file
is a Parquet folder with two tables: ``codes`` (``id, length``), from which the code follows,
and ``blocks``. A block holds the ids of whole consecutive documents, about ``block_ids`` of
them, and can be decoded without any other block. Every 64 ids it has a checkpoint with the
bit offset of the next id, so a reader can start there, and decodes all stretches at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .huffman import Codebook, code_lengths
from .staging import Staging
from .tokenize import encoder, pieces_with_space, tokenizer_path

SLICE = 2000  # texts whose ids are held at a time
BLOCKS = (
    "part int, block int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, lanes binary, packed binary"
)


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: the token ids of each text and ``end_id``, as unsigned 16-bit integers
    where the vocabulary allows it, low bytes first, else 32-bit. NULL texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path, pieces_with_space)
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            ids = [_shrink(np.append(x, np.uint32(end_id))) for x in tokenizer.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids binary")


def _shrink(ids: np.ndarray) -> bytes:
    """Ids as byte planes: a byte with the number of planes, then all lowest bytes, and so on.
    Planes compress better than whole integers."""
    planes = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    return bytes([planes]) + ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :planes].T.tobytes()


def _expand(raw: bytes) -> np.ndarray:
    planes = raw[0]
    out = np.zeros(((len(raw) - 1) // planes, 4), np.uint8)
    out[:, :planes] = np.frombuffer(raw, np.uint8, offset=1).reshape(planes, -1).T
    return out.view("<u4").reshape(-1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            ids = [_expand(x.as_py()) for x in batch.column("ids").slice(start, 500)]
            counts = np.bincount(np.concatenate(ids))
            if len(counts) > len(total):
                total = np.concatenate([total, np.zeros(len(counts) - len(total), np.int64)])
            total[: len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def fit_code(spark: SparkSession, tokens: DataFrame, max_bits: int = 16) -> DataFrame:
    """``id, length`` for every id in use. The counts, one row per id of the vocabulary, go to
    the driver. ``max_bits`` grows if there are too many ids for it."""
    counts = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy("id").toPandas()
    ids, n = table["id"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(max_bits, int(len(ids)).bit_length() + 1))
    rows = list(zip(ids.tolist(), lengths.tolist(), strict=True))
    return spark.createDataFrame(rows, "id long, length int")


def _codebook(codes: DataFrame) -> Codebook:
    rows = codes.toPandas()
    return Codebook(rows["id"].to_numpy(np.int64), rows["length"].to_numpy(np.int64))


def write_tokens(stage: Staging, tokens: DataFrame, block_ids: int = 1 << 16) -> str:
    """Write ``doc_id, ids`` as a token file in ascending order of ``doc_id`` (NULL first) and
    return its folder. Rows with equal identifiers stand next to each other."""
    codes = stage.table("file/codes", fit_code(stage.spark, tokens))
    book = _codebook(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, docs, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            packed, lanes = book.pack(np.concatenate(ids))
            row = {"part": part, "block": block, "doc_ids": docs, "doc_tokens": [len(x) for x in ids], "n_tokens": size}
            return pa.RecordBatch.from_pylist([row | {"lanes": lanes, "packed": packed}], schema=schema)

        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64()))]
            + [("doc_tokens", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("lanes", pa.binary()), ("packed", pa.binary())]
        )
        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                docs.append(doc_id)
                ids.append(_expand(raw.as_py()))
                size += len(ids[-1])
                if size >= block_ids:
                    yield close()
                    block, docs, ids, size = block + 1, [], [], 0
        if docs:
            yield close()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stage.table("file/blocks", ordered.mapInArrow(run, BLOCKS))
    return stage.path("file")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from a token file: ``start`` is the number of ids of all
    documents before, ``ids`` little-endian unsigned 32-bit integers."""
    book = _codebook(spark.read.parquet(f"{folder}/codes"))
    blocks = spark.read.parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = book.unpack(row["packed"], row["lanes"], row["n_tokens"])
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                starts = ends - tokens
                parts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(tokens), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    # Offsets of the blocks: running sums over one row per part, then within each part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_part"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("_block"))
    places = places.join(parts, "part").select("part", "block", (F.col("_part") + F.col("_block")).alias("before"))
    return blocks.join(places, ["part", "block"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        crc = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize all documents, write them as a token file, and list what it reads back as:
    each document's place, its number of ids (the closing one included) and their checksum."""
    stage = Staging(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokens = stage.table("ids", tokenize(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id))
    folder = write_tokens(stage, tokens)
    stage.drop("ids")
    return read_tokens(spark, folder).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
