"""Linking rows that probably describe one entity: connected components over shared keys.

Rows are linked when they share a key value (for example a customer id or a normalised
e-mail). Instead of emitting all pairs inside a key group, each row is joined to its key
values, giving a bipartite graph whose size is linear in the rows. Components are found by
min-label propagation over that graph with pointer jumping (a row adopts the label of its
label), repeated until every key's rows share one label. Each round is a few aggregations
and joins; its result is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _members(df: DataFrame, id_col: str, links: dict[str, Column]) -> DataFrame:
    parts = []
    for tag, key in links.items():
        parts.append(
            df.select(F.col(id_col).alias("node"), F.concat(F.lit(tag + ":"), key.cast("string")).alias("key"))
            .filter(key.isNotNull())
        )
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    return members.distinct()


def _keys_with_mixed_labels(edges: DataFrame, labels: DataFrame) -> int:
    """0 when all rows of every key carry the same label (1 otherwise; stops at the first)."""
    spread = edges.join(labels, "node").groupBy("key").agg((F.min("label") != F.max("label")).alias("_mixed"))
    return spread.filter("_mixed").limit(1).count()


def connected_rows(spark: SparkSession, df: DataFrame, id_col: str, links: dict[str, Column]) -> DataFrame:
    """``id_col, cluster_id, cluster_size`` for every row in a cluster of two or more rows.

    ``links`` maps a short tag to a key expression; NULL keys link nothing. ``cluster_id`` is
    the smallest ``id_col`` of the cluster.
    """
    ensure_checkpoint_dir(spark)
    members = _members(df, id_col, links)
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("key")
    edges = members.join(shared, "key", "left_semi").checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)

    # Labels are final once every key's rows share one label: then no row can lower its label
    # further, and the shared label of a cluster is its smallest id. Rows start labelled with
    # themselves, which is never final for a shared key, so the first round runs unchecked.
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("_kmin"))
        lowered = edges.join(key_min, "key").groupBy("node").agg(F.min("_kmin").alias("label"))
        # The row that gave the old label hears of the new one too, so chains halve each round.
        given = lowered.join(labels.withColumnRenamed("label", "_old"), "node").select(F.col("_old").alias("node"), "label")
        node_min = lowered.unionByName(given).groupBy("node").agg(F.min("label").alias("label"))
        parent = node_min.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        labels = (
            node_min.join(parent, F.col("label") == F.col("_p"), "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        if _keys_with_mixed_labels(edges, labels) == 0:
            break

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(id_col), F.col("label").alias("cluster_id"), F.col("cluster_size")
    )
