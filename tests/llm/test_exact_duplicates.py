"""Exact duplicates over several runs against a direct grouping. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualitas.llm.exact_duplicates import find_copies

DIGESTS = {"sha2": lambda text: F.sha2(text, 256), "colliding": lambda text: F.length(text).cast("string")}


def _expected(seen, docs):
    groups: dict[str, list] = {}
    for doc_id, text in seen:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((d, min(g), len(g), d == min(g)) for d, t in docs for g in [groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")]])


def _rows(found):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect())


@pytest.mark.parametrize("name", DIGESTS)
def test_later_runs_continue_the_state(spark, scratch_dir, name):
    rng = np.random.default_rng(6)
    texts = ["a", "b", "a  b", "a b", "a\tb", "c d", None, "", " ", "é", "long " * 50]
    seen, ids = [], rng.permutation(100).tolist()
    for run in range(3):
        docs = [(ids.pop(), texts[int(rng.integers(0, len(texts)))]) for _ in range(12)]
        seen += docs
        table = spark.createDataFrame(docs, "doc_id long, text string")
        for _ in range(2 if run == 1 else 1):  # the second run is repeated
            found = find_copies(spark, table, DIGESTS[name], state_dir=scratch_dir, batch=f"run{run}")
            assert _rows(found) == _expected(seen, docs)
        assert _rows(find_copies(spark, table, DIGESTS[name])) == _expected(docs, docs)


def test_copies_of_the_odd_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    docs = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    assert _rows(find_copies(spark, table)) == _expected(docs, docs)
