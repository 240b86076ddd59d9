"""Sampling documents that resemble a target text collection.

Every run of one or more words is a feature, counted in a fixed number of buckets chosen by its
CRC-32. A bucket that is more frequent in the target than in the corpus has a positive gain, and
a document weighs the mean gain of its features. Documents are drawn without replacement with
a chance that grows with the exponential of their weight: each weight gets Gumbel noise from the
document's identifier, and the highest sums win.

A document is normalised (one space between words) and scanned once, keeping the running CRC at
the start and at the end of each word. CRCs are linear: the CRC of any run of words follows from
the two running values at its ends, after the first is shifted by the run's length. Runs are
never built or hashed themselves, so longer runs cost no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest bit first
PIECE = 1 << 20  # bytes of a text that are split into words at a time

# A-Z become a-z, other ASCII characters than letters and digits become spaces.
_NORMAL = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def _apply(operator: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its results for each value of each byte."""
    return operator[0][values & 255] ^ operator[1][values >> 8 & 255] ^ operator[2][values >> 16 & 255] ^ operator[3][values >> 24]


def _shift_tables() -> np.ndarray:
    """Maps that append 0 to 63 zero bytes to a CRC, then 0 to 63 times 64 bytes, and so on."""
    same = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    unit = same
    for _ in range(8):
        unit = np.where(unit & 1, unit >> 1 ^ np.uint32(POLYNOMIAL), unit >> 1)
    levels = []
    for _ in range(6):
        level = [same]
        for _ in range(64):
            level.append(_apply(unit, level[-1]))
        unit = level.pop()
        levels.append(np.stack(level))
    return np.stack(levels)


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to the CRC of a text that goes on for ``lengths`` bytes."""
    for level in SHIFTS:
        digit = lengths & 63
        if digit.any():
            crcs = (
                level[digit, 0, crcs & 255] ^ level[digit, 1, crcs >> 8 & 255]
                ^ level[digit, 2, crcs >> 16 & 255] ^ level[digit, 3, crcs >> 24]
            )
        lengths = lengths >> 6
        if not lengths.any():
            break
    return crcs


def _word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part of it at a time."""
    raw = (text or "").encode().translate(_NORMAL)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def feature_crcs(text: str | None, longest: int) -> tuple[int, list[np.ndarray]]:
    """The number of words of a text, and the CRC-32 of every run of 1 to ``longest`` of them."""
    total, found = 0, []
    kept = np.zeros((3, 0), np.int64)  # start CRC, end CRC and length of the last words so far
    running = 0
    for words in _word_lists(text):
        crcs = []
        for word in words:
            running = crc32(b" ", running)
            crcs.append(running)
            running = crc32(word, running)
            crcs.append(running)
        if not words:
            continue
        new = np.array([crcs[::2], crcs[1::2], list(map(len, words))], np.int64)
        seen = np.concatenate([kept, new], axis=1)
        end = np.cumsum(seen[2] + 1)
        start = end - seen[2]
        for size in range(1, longest + 1):
            first = max(0, kept.shape[1] - size + 1)  # runs that end in the earlier part were counted there
            last = np.arange(first + size - 1, seen.shape[1])
            begin = last - size + 1
            found.append(seen[1][last].astype(np.uint32) ^ shifted(seen[0][begin].astype(np.uint32), end[last] - start[begin]))
        total += len(words)
        kept = seen[:, max(0, seen.shape[1] - longest + 1) :]
    return total, found


def _bucket_counts(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for crcs in feature_crcs(text.as_py(), longest)[1]:
                    counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    return run


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_bucket_counts(longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets, object)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the corpus,
    rounded down; one more feature is assumed in every bucket of both."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log(float((int(t) + 1) * (in_corpus + buckets)) / float((int(s) + 1) * (in_target + buckets))))
            for s, t in zip(corpus, target, strict=True)
        ],
        np.int64,
    )


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words, found = feature_crcs(text.as_py(), longest)
                features = sum(map(len, found))
                total = sum(int(gains[crcs % np.uint32(len(gains))].sum()) for crcs in found)
                rows.append((words, features, total // features if features else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times Gumbel noise, rounded down; the same for the same identifier and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, preferring
    those that resemble the ``target`` texts.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id``,
    ``text``); ``rank`` counts the drawn ones from 1 and is NULL for the others. Equal scores go
    to the smaller identifier. A text without words, a NULL one included, weighs 0. A row without
    an identifier has no score and is not drawn. Repeated rows are drawn one by one. With an empty
    target every feature counts alike but for its frequency in the corpus.

    Ranks need no global sort: scores are whole numbers within a fixed range, so the rows per
    score are few numbers, and noise keeps any score from being common. Their running sum
    says which scores are drawn whole; only rows of equal score are put in order.
    """
    stage = Staging(spark, "resample")
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = texts.mapInArrow(_weights(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = stage.table("scores", weighed.withColumn("score", score))

    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    per_score = scored.filter(eligible).groupBy("score").count()
    before = F.sum("count").over(Window.orderBy(F.col("score").desc())) - F.col("count")
    places = per_score.select("score", before.alias("_before"), F.sum("count").over(Window.partitionBy()).alias("_all"))
    wanted = F.floor(F.col("_all") * percent / 100)
    places = stage.table("places", places.withColumn("_wanted", wanted).filter("_before < _wanted").drop("_all"))

    least = places.agg(F.min("score")).first()[0]
    high = eligible & (F.col("score") >= F.lit(least).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score"]
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = scored.filter(high).join(F.broadcast(places), "score").withColumn("rank", place)
    drawn = drawn.select(*columns, F.when(F.col("rank") <= F.col("_wanted"), F.col("rank")).cast("long").alias("rank"))
    others = scored.filter(~F.coalesce(high, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return drawn.unionByName(others)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, those that resemble the benchmark texts preferred."""
    return resample(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
