"""Spark session settings the jobs rely on.

``get_session`` returns the active session or builds a local one with
adaptive execution (runtime join re-planning, partition coalescing and
skew-join splitting) switched on. On a cluster, the platform's own settings
win; nothing here overrides a value that is already set.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillstar") -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.master(master).appName(app).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir() or d
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; only a local session without one gets a fresh temporary folder."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        d = tempfile.mkdtemp(prefix="tillstar-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir() or d


def work_folder(spark: SparkSession, name: str) -> str:
    """A named folder under the checkpoint root, for tables a job writes."""
    root = ensure_checkpoint_dir(spark)
    return root.rstrip("/") + "/" + name
