"""Toxicity of documents from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict the characters of each word from the ``ORDER - 1`` before. Both interpolate
with one shared backoff distribution, built from all documents, so a word that neither class
has seen often gets nearly the same likelihood from both, and a rare insult is recognised by
the stretches it shares with others. A word's evidence is the difference of its two
log-likelihoods. A document is judged by that difference per word, over the whole text and over
its most suspicious words, so neither a long nor a short text is favoured. A logistic function
of these values, fitted on labelled documents, gives the score.

Spark counts the distinct words, and from them the stretches. The evidence of every stretch is a
table that grows with the corpus, and so is the value of every word, the sum over its stretches.
The values of the most common words are broadcast. They cover nearly all of a text; the values of
its other words are joined to it. The joined tables grow with the corpus and take far more memory than
disk, so their joins are sort-merge joins whatever their files' size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging, rows_without_keys

ORDER = 7  # characters in a stretch: a context of six and the one it predicts
BITS = 9  # bits a character takes in a stretch; characters from 510 on share codes
COMMON = 1 << 20  # words whose values are broadcast, at most
SLICE = 2000  # texts whose words are held at a time
SUSPICIOUS = 2.0  # a word's value from which on it speaks for a toxic text
INPUTS = ("mean", "top", "top3", "density")  # what a text is judged by
DISCOUNT = 1.5  # documents taken off every count and given to the shared backoff


def _words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For a batch: the index of each word among the distinct ones, these, and words per text.
    Letter case and signs around a word are ignored."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = pc.utf8_trim(lists.flatten(), characters=".,;:!?|\"'()[]{}*%&$#")
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), pc.list_value_length(lists).to_numpy()


def _stretches(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of the words, each packed into one integer, and the number per word. Words
    start after blanks and end with a mark, so their first and last characters count too."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = "".join(["\x00" * (ORDER - 1) + w + "\x01" for w in words])
    code = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    code = np.where(code < 510, code, 2 + code % 508)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    packed = np.zeros(len(code) - ORDER + 1, np.int64)
    for k in range(ORDER):
        packed = (packed << BITS) | code[k : k + len(packed)]
    first = np.cumsum(lengths + ORDER - 1) - lengths - (ORDER - 1)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return packed[np.repeat(first, lengths) + within], lengths


def _keys(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return pd.util.hash_array(np.array(words, object), categorize=False).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic, ordinary and all documents have each word, in parts to be summed."""
    for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
        index, distinct, counts = _words(batch.column("text"))
        rows = np.repeat(np.arange(len(counts)), counts)
        rows, index = np.divmod(np.unique(rows * max(1, len(distinct)) + index), max(1, len(distinct)))
        label = pc.fill_null(batch.column("label"), -1).to_numpy()[rows]
        found = [np.bincount(index[pick], minlength=len(distinct)) for pick in (label == 1, label == 0, label > -2)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct, pa.string()), *[pa.array(f.astype(np.int64)) for f in found]], names=["word", "toxic", "ordinary", "total"]
        )


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stretch of each word, with the word's number and counts."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        stretches, lengths = _stretches(words)
        columns = [batch.column(c).to_numpy() for c in ("_row", "toxic", "ordinary", "total")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(stretches), *[pa.array(np.repeat(c, lengths)) for c in columns]], names=["stretch", "_row", "toxic", "ordinary", "total"]
        )


def _name_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array(_keys(batch.column("word").to_pylist()))
        yield pa.RecordBatch.from_arrays([keys, batch.column("total"), batch.column("value")], names=["key", "total", "value"])


def word_values(stage: Staging, docs: DataFrame) -> DataFrame:
    """``key, total, value`` of every distinct word: its hash, the documents that have it, and its
    log-likelihood difference.

    ``docs`` has ``text`` and ``label`` (1 toxic, 0 ordinary, NULL unknown).
    """
    counted = docs.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _count_words, "word string, toxic long, ordinary long, total long"
    )
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary", "total")]
    words = stage.numbered("words", counted.groupBy("word").agg(*sums))
    spelled = words.mapInArrow(_spell, "stretch long, _row long, toxic long, ordinary long, total long")
    counts = stage.table("counts", spelled.groupBy("stretch").agg(*sums))
    # The shared backoff: in how many different places a shorter stretch occurs, over all documents.
    shorter = F.col("stretch").bitwiseAND(F.lit((1 << BITS * (ORDER - 1)) - 1))
    stretches = counts.withColumn("context", F.shiftright("stretch", BITS)).withColumn("shorter", shorter)
    places = stretches.groupBy("shorter").agg(F.count(F.lit(1)).alias("_places"))
    among = places.groupBy(F.shiftright("shorter", BITS).alias("_short")).agg(F.sum("_places").alias("_among"))
    backoff = places.withColumn("_short", F.shiftright("shorter", BITS)).join(among.hint("merge"), "_short")
    backoff = backoff.select("shorter", (F.col("_places") / F.col("_among")).alias("backoff"))
    contexts = stretches.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_sum") for c in ("toxic", "ordinary")], *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_held") for c in ("toxic", "ordinary")]
    )

    def likelihood(c: str) -> Column:
        seen = F.greatest(F.col(c) - F.lit(DISCOUNT), F.lit(0.0)) + F.col(f"{c}_held") * F.col("backoff")
        seen = seen / F.col(f"{c}_sum")
        return F.when(F.col(f"{c}_sum") > 0, seen).otherwise(F.col("backoff"))

    scored = stretches.join(backoff.hint("merge"), "shorter").join(contexts.hint("merge"), "context")
    # Every stretch of every word goes through two shuffles here, so their rows are kept small: words
    # are known by number, and evidence has the precision of a float.
    evidence = F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").cast("double")
    evidence = stage.table("evidence", scored.select("stretch", evidence.alias("evidence")))
    stage.drop("counts")
    summed = spelled.select("stretch", "_row").join(evidence.hint("merge"), "stretch").groupBy("_row").agg(F.sum("evidence").alias("value"))
    summed = words.select("_row", "word", "total").join(summed.hint("merge"), "_row").select("word", "total", "value")
    values = stage.table("values", summed.mapInArrow(_name_by_key, "key long, total long, value double"))
    stage.drop("words", "evidence")
    return values


def _common_values(values: DataFrame, most: int) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame | None]:
    """The keys, sorted, and values of the most common words, ``most`` at most, and a table of the others."""
    level = F.floor(F.log2("total") * 8)
    sizes = sorted(map(tuple, values.groupBy(level.alias("level")).count().collect()), reverse=True)
    kept = [a for (a, _), size in zip(sizes, np.cumsum([n for _, n in sizes]), strict=True) if size <= most]
    least = kept[-1] if kept else np.inf
    table = values.filter(level >= F.lit(float(least))).select("key", "value").toArrow()
    order = np.argsort(table["key"].to_numpy())
    others = values.filter(level < F.lit(float(least))).select("key", "value") if len(kept) < len(sizes) else None
    return (table["key"].to_numpy()[order], table["value"].to_numpy()[order]), others


def _summaries(common: Broadcast):
    """Per text: its number of words, the sum, the number above ``SUSPICIOUS`` and the three highest of
    its common words' values, and the keys of its other words with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = common.value
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            index, distinct, counts = _words(batch.column("text"))
            keys = _keys(distinct)
            place = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            is_common = known[place] == keys if len(known) else np.zeros(len(keys), bool)
            value = np.where(is_common, values[place], 0.0) if len(known) else np.zeros(len(keys))
            rows = []
            for end, n in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True):
                words = index[end - n : end]
                pick = is_common[words]
                own = value[words[pick]]
                rare, times = np.unique(keys[words[~pick]], return_counts=True)
                best = np.partition(own, -3)[-3:] if len(own) > 3 else own
                rows.append((n, own.sum(), int((own > SUSPICIOUS).sum()), best, rare, times))
            types = [pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), *columns], names=["digest", "n", "sum", "above", "best", "rare", "times"])

    return run


def _digest(text: Column) -> Column:
    return F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def text_evidence(stage: Staging, texts: DataFrame, values: DataFrame, common: int) -> DataFrame:
    """``digest`` and the columns ``INPUTS`` for every distinct text: the likelihood difference per
    word over the whole text, of its most suspicious word and of the three most suspicious, and the
    share of suspicious words. Only these few numbers and the rarer words are shuffled, not the texts.
    """
    known, others = _common_values(values, common)
    schema = "digest string, n long, sum double, above long, best array<double>, rare array<long>, times array<long>"
    read = texts.select(_digest(F.col("text")).alias("digest"), "text")
    read = read.mapInArrow(_summaries(texts.sparkSession.sparkContext.broadcast(known)), schema)
    found = stage.table("summaries", read.dropDuplicates(["digest"]))
    if others is not None:
        rare = found.select("digest", F.explode(F.arrays_zip("rare", "times")).alias("word"))
        rare = rare.select("digest", F.col("word.rare").alias("key"), F.col("word.times").alias("times")).join(others.hint("merge"), "key")
        rare = rare.groupBy("digest").agg(
            F.sum(F.col("value") * F.col("times")).alias("_sum"),
            F.sum(F.when(F.col("value") > SUSPICIOUS, F.col("times")).otherwise(0)).alias("_above"),
            F.flatten(F.collect_list(F.expr("array_repeat(value, cast(least(times, 3) AS int))"))).alias("_best"),
        )
        found = found.join(rare, "digest", "left").select(
            "digest", "n", (F.col("sum") + F.coalesce("_sum", F.lit(0.0))).alias("sum"),
            (F.col("above") + F.coalesce("_above", F.lit(0))).alias("above"),
            F.concat("best", F.coalesce("_best", F.array().cast("array<double>"))).alias("best"),
        )
    best = F.slice(F.sort_array("best", asc=False), 1, 3)
    found = found.select("digest", "n", "sum", "above", best.alias("best"))
    inputs = {
        "mean": F.col("sum") / F.col("n") * 10,
        "top": F.get("best", F.lit(0)),
        "top3": F.aggregate("best", F.lit(0.0), lambda total, x: total + x) / F.size("best"),
        "density": F.sqrt(F.col("above") / F.col("n")) * 10,
    }
    return stage.table("texts", found.select("digest", *[F.when(F.col("n") > 0, inputs[c]).otherwise(0.0).alias(c) for c in INPUTS]))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton steps for a logistic regression with a small penalty on large weights."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def _text_scores(docs: DataFrame, labels: DataFrame, sample_rows: int, fit_rows: int, common: int) -> DataFrame:
    """``digest, score`` of every distinct text; see ``toxicity_scores``."""
    stage = Staging(docs.sparkSession, "toxicity")
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    sample = stage.table("sample", known.orderBy(order).limit(sample_rows))
    to_fit = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    values = word_values(stage, texts.join(F.broadcast(sample.filter(~to_fit)), "doc_id", "left"))
    found = text_evidence(stage, texts, values, common)
    stage.drop("values", "summaries")

    chosen = texts.join(F.broadcast(sample.filter(to_fit).orderBy(order).limit(fit_rows)), "doc_id")
    rows = chosen.select("label", _digest(F.col("text")).alias("digest")).join(found, "digest").select("label", *INPUTS)
    rows = rows.toPandas().to_numpy(np.float64)
    if len(set(rows[:, 0])) < 2:
        return found.select("digest", F.lit(0.0).alias("score"))
    first, *weights = _fit_logistic(np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]).tolist()
    sums = sum((F.col(c) * F.lit(w) for c, w in zip(INPUTS, weights, strict=True)), F.lit(first))
    return found.select("digest", (1 / (1 + F.exp(-sums))).alias("score"))


def _with_digest(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the digest of each text, in a column whose name is still free."""
    name = "_digest"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, _digest(F.col("text"))), name


def toxicity_scores(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = 100_000, fit_rows: int = 10_000, common: int = COMMON
) -> DataFrame:
    """The rows of ``docs`` with ``score``, a number from 0 to 1 that is higher for toxic texts. It
    replaces a column of that name.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``. At most ``sample_rows``
    labelled documents are used, picked by a hash of the identifier: the class models learn from
    three quarters of them, the logistic function from up to ``fit_rows`` of the others, which
    the models have not seen. The shared backoff counts cover every document. NULL and empty texts
    get the score of a text without evidence. Without labels of both classes every score is 0.
    ``common`` limits only how many word values are broadcast; the scores don't depend on it.
    """
    scores = _text_scores(docs, labels, sample_rows, fit_rows, common)
    rows, digest = _with_digest(docs.drop("score"))
    return rows.join(scores.withColumnRenamed("digest", digest), digest).drop(digest)


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    scores = _text_scores(docs, labels, sample_rows=100_000, fit_rows=10_000, common=COMMON)
    rows, digest = _with_digest(docs)
    toxic = scores.filter(F.col("score") >= limit).select(F.col("digest").alias(digest))
    return rows_without_keys(rows, toxic, digest).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; labels of every fourth document (by a checksum of its identifier) are
    held out, so the scores of those show how well the models generalise."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity_scores(spark, docs.select("doc_id", "text"), known).select("doc_id", held_out.alias("held_out"), "score")
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
