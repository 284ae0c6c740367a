"""Run folders and publication pointers.

Jobs that write tables never overwrite or delete earlier output. Each run
writes into a fresh folder ``<root>/<kind>/run-<time>-<id>``; a run becomes
the current one when it writes a pointer under ``<root>/<kind>/_pointers``.
A pointer is a one-row JSON table, written with Spark's commit protocol, so it
appears whole or not at all. Readers follow the newest committed pointer; a
failed or stopped run leaves no pointer, or a pointer that publishes nothing,
so none of its tables becomes visible.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_run(root: str, kind: str) -> tuple[str, str]:
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return run_id, f"{root.rstrip('/')}/{kind}/run-{run_id}"


def write_pointer(spark: SparkSession, root: str, kind: str, run_id: str, published: bool, tables: dict[str, str]) -> str:
    path = f"{root.rstrip('/')}/{kind}/_pointers/{run_id}"
    payload = json.dumps({"run_id": run_id, "published": published, "tables": tables})
    spark.createDataFrame([(run_id, published, payload)], "run_id string, published boolean, payload string").coalesce(1).write.json(path)
    return path


def current_tables(spark: SparkSession, root: str, kind: str) -> dict[str, str]:
    """Tables of the newest committed run of ``kind``; empty when it published nothing or there was no run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{kind}/_pointers")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return {}
    pointers = spark.read.json(f"{path.toString()}/*")
    newest = pointers.orderBy(pointers["run_id"].desc()).limit(1).collect()
    if not newest or not newest[0]["published"]:
        return {}
    return json.loads(newest[0]["payload"])["tables"]


def published(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the new version of the table ``name``, which ``current_tables`` then finds, and read it back."""
    spark = df.sparkSession
    run_id, path = new_run(root, name)
    df.write.parquet(path)
    write_pointer(spark, root, name, run_id, True, {name: path})
    return spark.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` and return its row count, observed during the write (no second pass)."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get["rows"])


def run_together(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from driver threads, so their jobs share the cluster.

    ``tasks`` maps a name to a no-argument callable; returns name -> result.
    The first failure is raised after all tasks have finished.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
