"""Streaming jobs over a table that arrives in several files, with a restart in between."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.sources.runs import current_tables


def _split(spark, small_dir, table, parts, folder):
    """Write ``table`` as ``parts`` files with overlapping rows (re-delivered copies)."""
    df = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    stage = tempfile.mkdtemp(prefix="tillstar-test-")
    for i in range(parts):
        chunk = df.where(F.col("_part") == i)
        if i > 0:  # every later file repeats a few rows of the first one
            chunk = chunk.unionByName(df.where(F.col("_part") == 0).limit(5))
        chunk.drop("_part").coalesce(1).write.parquet(f"{stage}/{i}")
    files = []
    for i in range(parts):
        part = [f for f in os.listdir(f"{stage}/{i}") if f.endswith(".parquet")][0]
        files.append(os.path.join(stage, str(i), part))
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    return files


def _deliver(files, folder, table):
    for f in files:
        shutil.copy(f, os.path.join(folder, f"{table}.parquet", os.path.basename(os.path.dirname(f)) + ".parquet"))


def test_session_stream_across_files_and_a_restart(spark, small_dir):
    extract = tempfile.mkdtemp(prefix="tillstar-test-")
    files = _split(spark, small_dir, "web_session", 4, extract)
    state = tempfile.mkdtemp(prefix="tillstar-test-")
    _deliver(files[:2], extract, "web_session")
    jobs.session_kpis_stream(spark, extract, state).collect()
    _deliver(files[2:], extract, "web_session")
    got = sorted(tuple(r) for r in jobs.session_kpis_stream(spark, extract, state).collect())
    ws = spark.read.parquet(os.path.join(small_dir, "web_session.parquet")).dropDuplicates(["session_id"])
    want = sorted(
        tuple(r)
        for r in ws.groupBy(F.format_string("%04d-%02d", F.year("started_at"), F.month("started_at")).alias("month"))
        .agg(F.count("*"), F.count("customer_id"), F.count_distinct("customer_id"))
        .collect()
    )
    assert got == want


def test_order_stream_across_files_and_a_restart(spark, small_dir):
    extract = tempfile.mkdtemp(prefix="tillstar-test-")
    files = _split(spark, small_dir, "sales_order", 3, extract)
    state = tempfile.mkdtemp(prefix="tillstar-test-")
    _deliver(files[:1], extract, "sales_order")
    jobs.order_sales_stream(spark, extract, state).collect()
    _deliver(files[1:], extract, "sales_order")
    got = sorted(tuple(r) for r in jobs.order_sales_stream(spark, extract, state).collect())
    written = spark.read.parquet(current_tables(spark, state, "daily_sales")["daily_sales"])
    assert sorted(map(tuple, written.collect())) == got
    assert all(row[-1] is not None for row in got)
    want = sorted(tuple(r) for r in jobs.order_sales_stream(spark, small_dir, tempfile.mkdtemp(prefix="tillstar-test-")).collect())
    assert got == want
