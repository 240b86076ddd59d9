"""Telling which rows may have one of many keys, from a bitmap of fixed size.

A bitmap of hash cells is small enough to send to every task whatever the number of keys. Rows of
unmarked cells certainly have none of the keys, so they need no shuffle; the few others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(key: str, cells: int) -> tuple[Column, Column]:
    """The 64-bit word of a key's cell and the bit in it. NULL keys have a cell too."""
    cell = F.pmod(F.xxhash64(key), F.lit(cells))
    return F.shiftright(cell, 6), (cell % 64).cast("int")


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str, cells: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those in the hash cell of one of ``keys``, and all others."""
    word, bit = _place(key, cells)
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marked = keys.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks"))
    placed = rows.withColumn("_word", word).join(F.broadcast(marked), "_word", "left")
    near = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return placed.filter(near).select(*rows.columns), placed.filter(~near).select(*rows.columns)
