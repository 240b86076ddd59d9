"""Connected components of a graph given as edges, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Staging


def _hook(pairs: DataFrame) -> DataFrame:
    """Connect every node's neighbours to the smallest of them and the node itself."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return pairs.join(least, "a")


def _pairs(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Rows ``a, b`` for each of the pairs of columns ``ends``, from one pass over ``rows``."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends])))


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node is linked to the smallest of its component and to no other."""
    ends = edges.select(F.inline(F.array(*[F.struct(F.col(c).alias("node"), F.lit(up).alias("up")) for c, up in (("a", 1), ("b", 0))])))
    roles = ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("least"))
    return not roles.agg(F.bool_or((F.col("links") > 1) | ((F.col("links") > 0) & (F.col("least") == 0)))).first()[0]


def components(stage: Staging, edges: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node on an edge (``a, b``); a component is named by its
    smallest node.

    Each round links the larger neighbours of a node to its smallest one, then the smaller
    neighbours. Long chains halve in every round, and a hub's neighbours are never paired with
    each other. It ends as soon as each node is linked to the smallest of its component only.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges = stage.table(f"{name}0", edges)
    round_no = 0
    while not _is_flat(edges):
        round_no += 1
        large = _pairs(_hook(_pairs(edges, ("a", "b"), ("b", "a"))).filter("b > a"), ("b", "least")).distinct()
        small = _pairs(_hook(large), ("b", "least"), ("a", "least"))
        edges = stage.table(f"{name}{round_no}", small.filter("a <> b").distinct())
        stage.drop(f"{name}{round_no - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
