"""Sampling towards a target collection, against a direct computation. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from qualitas.llm import importance_sampling
from qualitas.llm.importance_sampling import feature_crcs, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest=2):
    raw = (text or "").encode()
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), raw))
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aB9é語 \n-_.\x00\U0001f600", max_size=200), st.integers(1, 4), st.sampled_from([1, 7, 1 << 20]))
def test_crcs_from_prefixes_equal_those_of_the_built_runs(text, longest, piece):
    usual = importance_sampling.PIECE
    importance_sampling.PIECE = piece
    try:
        words, found = feature_crcs(text, longest)
    finally:
        importance_sampling.PIECE = usual
    expected_words, expected = _features(text, longest)
    assert words == expected_words
    assert sorted(int(c) for crcs in found for c in crcs) == sorted(map(crc32, expected))


def test_crcs_of_very_long_words():
    text = "a" * 5000 + " " + "b" * 300_000 + " c"
    assert sorted(int(c) for crcs in feature_crcs(text, 3)[1] for c in crcs) == sorted(map(crc32, _features(text, 3)[1]))


def _expected(docs, target, percent, buckets=10_000):
    def counts(texts):
        total = np.zeros(buckets, int)
        for text in texts:
            for feature in _features(text)[1]:
                total[crc32(feature) % buckets] += 1
        return total.tolist()

    s, t = counts(text for _, text in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    rows, drawable = {}, []
    for doc_id, text in docs:
        words, features = _features(text)
        weight = sum(gain[crc32(f) % buckets] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(features), weight, score, None]
        if words >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[: percent * len(drawable) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_draw_equals_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    vocabulary = [f"Word{i}" for i in range(60)] + ["É", "x-y", "10%"]
    docs = [(i, " ".join(rng.choice(vocabulary[i % 3 * 10 :], int(rng.integers(0, 60))))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "!?"), (403, "same " * 5000), (404, docs[0][1])]
    target = [" ".join(vocabulary[30:]), None, "same again"]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, _before string")
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 0, 100):
        found = {r[0]: tuple(r[1:]) for r in resample(spark, table, texts, percent).collect()}
        assert found == _expected(docs, target, percent)


def test_empty_tables_repeated_rows_and_missing_identifiers(spark):
    schema = "doc_id long, text string"
    words = "one two three " * 10
    docs = spark.createDataFrame([(1, words), (1, words), (None, words), (2, "few words")], schema)
    nothing = docs.limit(0)
    rows = resample(spark, docs, nothing, percent=100).collect()
    assert sorted((str(r.doc_id), r["rank"]) for r in rows if r["rank"]) == [("1", 1), ("1", 2)]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]
    assert resample(spark, nothing, docs).count() == 0
