"""Keeping one row per key: any of equal copies, or the current one of different sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hash_cells import split_by_keys


def newest_by_key(candidates: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """The candidate with the greatest ``precedence`` columns for each ``key``, taken whole.

    Columns are compared in the given order, NULL lowest. Rows without a key are left out. It is one
    partial aggregate: each task keeps one candidate per key before the shuffle, so a key repeated
    very often costs no more than others.
    """
    others = [c for c in candidates.columns if c != key and c not in precedence]
    newest = F.max_by(F.struct(*precedence, *others), F.struct(*precedence)).alias("_newest")
    kept = candidates.filter(F.col(key).isNotNull()).groupBy(key).agg(newest)
    return kept.select(*[F.col(c) if c == key else F.col(f"_newest.{c}").alias(c) for c in candidates.columns])


def without_copies(rows: DataFrame, key: str, cells: int = 1 << 24) -> DataFrame:
    """One row per ``key``, a NULL key included, when rows of equal key are copies of each other.

    Few keys repeat, so only their rows are sorted and shuffled whole. The repeated keys are found from
    the key column alone and marked in a bitmap of ``cells`` hash cells, whose size does not depend on
    their number. Rows of unmarked cells have no copy and stay where they are. ``rows`` is read
    again for each step, so it should come from a stored table.
    """
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    several, alone = split_by_keys(rows, repeated, key, cells)
    return alone.unionByName(several.dropDuplicates([key]))
