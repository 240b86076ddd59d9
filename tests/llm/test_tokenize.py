"""Token ids equal the tokenizers library's for any text, and token files give back what was written.
Texts are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualitas.llm import packing, token_files, tokenize

KINDS = {"byte_bpe_50k.json": tokenize.pieces_with_space, "word_bpe_49k.json": tokenize.pieces_without_space}
PARTS = st.one_of(
    st.sampled_from([" ", "  ", "\n", "\t", " ", " ", ".", ",", "!!", "###", "$", "'s", "'", '"', "<|endoftext|>", "<|startoftext|>", "|", "9", "12",
                     "word", "Größe", "ÉCOLE", "İ", "ß", "é", "語", "\U0001f600", "‍", "don't", "a-b", "x@y.z", "ª", "ÿ", "\x1f", "\x85"]),
    st.text(max_size=4),
)
LIBRARY = {name: Tokenizer.from_file(tokenize.tokenizer_path(name)) for name in KINDS}
OURS = {name: tokenize.PieceEncoder(tokenize.tokenizer_path(name), split, most_pieces=200) for name, split in KINDS.items()}


def _expected(name, text):
    return LIBRARY[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", KINDS)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=6))
def test_ids_equal_those_of_the_library(name, texts):
    found = OURS[name].encode(pa.array([*texts, None], pa.string()))
    assert [x.tolist() for x in found] == [_expected(name, t) for t in [*texts, None]]


@pytest.mark.parametrize("name", KINDS)
def test_ids_of_whole_documents(name, data_root, monkeypatch):
    import pyarrow.parquet as pq

    monkeypatch.setattr(tokenize, "SLICE_BYTES", 20_000)
    texts = pq.read_table(f"{data_root}/odd/documents.parquet", columns=["text"])["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
    encoder = tokenize.PieceEncoder(tokenize.tokenizer_path(name), KINDS[name], most_pieces=2_000)
    for text, ids in zip(texts.to_pylist(), encoder.encode(texts), strict=True):
        assert ids.tolist() == _expected(name, text)


def test_token_files_give_back_all_ids_in_order(spark):
    texts = ["one two", None, "", "word " * 3000, "語 é\n", "one two"]
    docs = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(texts)] + [(None, "no name", "x")], "doc_id long, text string, ids string")
    tokens = token_files.tokenize(docs, tokenize.tokenizer_path("byte_bpe_50k.json"), 2)
    stage = token_files.Staging(spark, "test")
    rows = token_files.read_tokens(spark, token_files.write_tokens(stage, tokens, block_ids=1000)).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    start = 0
    for row, (doc_id, text) in zip(rows, [(None, "no name"), *((9 - i, texts[i]) for i in reversed(range(6)))], strict=True):
        ids = [*_expected("byte_bpe_50k.json", text), 2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_pieces_for_packing_hold_all_ids(spark):
    docs = spark.createDataFrame([(1, "word " * 25), (2, None)], "doc_id long, text string")
    ids = [*_expected("word_bpe_49k.json", "word " * 25), 1]
    rows = packing.pieces(docs, tokenize.tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=10).orderBy("doc_id", "piece").collect()
    want = [(1, k, s, len(ids[s : s + 10]), zlib.crc32(np.array(ids[s : s + 10], "<u4").tobytes())) for k, s in enumerate(range(0, 26, 10))]
    assert list(map(tuple, rows)) == [*want, (2, 0, 0, 1, zlib.crc32(np.array([1], "<u4").tobytes()))]
