"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: a lost executor costs a re-read instead of a recomputation,
and later steps read only the columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.hash_cells import split_by_keys
from ..session import checkpoint_root


class Staging:
    """A fresh folder for the intermediate tables of one run of one operator.

    Tables that the returned DataFrame still reads must stay; the others can be dropped as
    soon as they have been used.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/qualitas-llm/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from the written table."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def numbered(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as a written table with ``_row``, a number of its own for each row."""
        return self.table(name, df.withColumn("_row", F.monotonically_increasing_id()))

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for name in names:
            if name in self._made:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)


def rows_near_keys(rows: DataFrame, keys: DataFrame, key: str, cells: int = 1 << 22) -> DataFrame:
    """The rows whose ``key`` falls into the same hash cell as one of ``keys``.

    This goes before a join of wide rows with few keys: most rows without a partner are dropped
    before they are shuffled, and none with one is lost. The cells are broadcast as a bitmap, so
    the driver holds little whatever the number of keys.
    """
    return split_by_keys(rows, keys, key, cells)[0]


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str, cells: int = 1 << 22) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``, with their columns as they are.

    Only rows in the hash cell of a key are joined, and so shuffled; see ``rows_near_keys``. Rows
    without a key stay.
    """
    near, far = split_by_keys(rows, keys, key, cells)
    return far.unionByName(near.join(keys.select(key), key, "left_anti").select(*rows.columns))
