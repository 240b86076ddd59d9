"""Preparing a corpus: from raw documents to packed training sequences.

Toxic documents go first, then exact copies, then near copies; what is left is mixed to the
sources' target weights and packed. Each stage reads all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitas.llm.exact_duplicates import drop_copies
from qualitas.llm.mixing import mix_documents
from qualitas.llm.near_duplicates import drop_near_duplicates
from qualitas.llm.packing import pack, pieces
from qualitas.llm.staging import Staging
from qualitas.llm.tokenize import tokenizer_path
from qualitas.llm.toxicity import drop_toxic
from qualitas.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models accept."""
    return drop_toxic(spark, docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of equal documents."""
    return drop_copies(spark, docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of similar documents."""
    return drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' weights ask for."""
    return mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of at most 4,096 tokens."""
    return pack(spark, pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096), capacity=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    stage = Staging(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.table(f"stage{number}", step(spark, docs, data_dir))
    return docs
