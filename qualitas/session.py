"""Session settings and the shared folder where jobs keep their tables.

Jobs write their stores (failure store, audit and history logs, exports, quarantine tables)
under a workspace folder. On a cluster that folder must be shared storage; the library takes
it from ``qualitas.workspace`` when set, else from ``spark.checkpoint.dir``, else from the
session's table warehouse, so checkpoints and stores live where the cluster keeps shared data
and nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

WORKSPACE_CONF = "qualitas.workspace"

# Version of the layout of job stores (log partitioning, columns, stream state).
STORE_LAYOUT = 2

# Settings the jobs are written for: adaptive execution (runtime broadcast of small sides,
# skew splitting, partition coalescing) and UTC as the session zone for any text rendering.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def sized_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``cores`` cores.

    The initial shuffle width gives every partition about ``partition_bytes`` of input (at
    least two per core, without an upper limit); adaptive execution then coalesces small
    partitions to the advisory size and splits skewed ones, so a shuffle partition fits in
    an executor's memory at any scale without a per-job setting.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 128 * 1024 * 1024)),
    }


def build_session(
    app_name: str = "qualitas",
    master: str | None = None,
    conf: dict | None = None,
    input_bytes: int | None = None,
    cores: int | None = None,
) -> SparkSession:
    """A session with the recommended settings; with ``input_bytes`` and ``cores`` the
    shuffle is also sized for the data (see ``sized_conf``)."""
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None and cores is not None:
        settings.update(sized_conf(input_bytes, cores))
    settings.update(conf or {})
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for job stores: ``qualitas.workspace`` when set, else the cluster's
    ``spark.checkpoint.dir``, else a folder inside the session's table warehouse.

    The warehouse is a folder of one machine unless it was configured, so on a cluster it is
    only accepted when it names a file system.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get(WORKSPACE_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if root is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not conf.get("spark.master", "local").startswith("local") and urlsplit(warehouse).scheme in ("", "file"):
            raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to shared storage; {warehouse} is local to one machine")
        root = f"{warehouse.rstrip('/')}/qualitas-workspace"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the cluster's ``spark.checkpoint.dir`` when set,
    otherwise a ``checkpoints`` folder inside the configured workspace."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or f"{checkpoint_root(spark).rstrip('/')}/checkpoints"
        sc.setCheckpointDir(root)


def workspace(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for the stores of job ``name`` run over the tables in ``data_dir``.

    Each input folder gets its own subfolder, so jobs over different inputs never share
    stores, while reruns over the same input find (and idempotently update) their own. The
    store layout version is part of the path, so a new layout never reads an old store or
    resumes an old stream checkpoint.
    """
    root = checkpoint_root(spark)
    key = hashlib.sha1(str(data_dir).rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/qualitas/v{STORE_LAYOUT}/{key}/{name}"
