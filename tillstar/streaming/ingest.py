"""Streaming maintenance of session and order KPIs.

Both jobs read a source table as a file stream with its declared schema and
write through Spark's file sink with a checkpoint, which gives exactly-once
output across restarts: a stopped job resumes from its last committed batch
and neither loses nor repeats rows.

- Sessions: the stream is de-duplicated on ``session_id`` by Spark's
  streaming de-duplication (state keyed by session id, spread over the
  cluster and kept in the checkpoint), so repeated deliveries count once, in
  any batch. Late rows are never dropped: there is no watermark, and each
  session counts in the month of its own ``started_at``.
- Orders: every delivered version of an order is appended. The current state
  of an order is the version with the most advanced status (ties: later order
  date, then larger total); taking that maximum is order-independent and
  idempotent, so merging the versions at read time is an upsert on
  ``order_id`` that gives the same table however the rows were batched or
  re-delivered.

After each run the current orders and the monthly and daily results are written as new tables and published by a pointer, so
readers see the last complete ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.columns import year_month
from tillstar.plans.rules import status_rank
from tillstar.sources.schemas import column_names, source_schema

ORDER_COLUMNS = tuple(column_names("sales_order"))


def read_stream(spark: SparkSession, source_folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The table's files as a stream; files added later arrive as new batches.

    A table is either one file ``<table>.parquet`` in the folder or a folder of
    that name holding part files (as Spark writes it, and where new extracts
    land as new files). ``files_per_batch`` limits how many files a batch takes; by default it takes all there are.
    """
    path = f"{source_folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(source_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_to_end(df: DataFrame, path: str, checkpoint: str) -> None:
    """Process everything available now, then stop; restarts continue from ``checkpoint``."""
    q = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingest_sessions(spark: SparkSession, source_folder: str, table: str, checkpoint: str) -> None:
    stream = read_stream(spark, source_folder, "web_session").dropDuplicates(["session_id"])
    rows = stream.select("session_id", "customer_id", year_month(F.col("started_at")).alias("month"))
    run_to_end(rows, table, checkpoint)


def monthly_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("customer_id").alias("logged_sessions"),
        F.count_distinct("customer_id").alias("active_users"),
    )


def ingest_orders(spark: SparkSession, source_folder: str, table: str, checkpoint: str) -> None:
    run_to_end(read_stream(spark, source_folder, "sales_order"), table, checkpoint)


def latest_orders(versions: DataFrame) -> DataFrame:
    """One row per order: its most advanced version (an idempotent, order-free merge)."""
    best = F.max(
        F.struct(
            status_rank(F.col("status")).alias("_rank"),
            F.col("order_date").alias("_date"),
            F.col("total_amount").alias("_total"),
            *[F.col(c).alias(c) for c in ORDER_COLUMNS],
        )
    ).alias("_best")
    return versions.groupBy("order_id").agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in ORDER_COLUMNS])


def daily_sales(current: DataFrame) -> DataFrame:
    sale = F.col("status").isin("PAID", "FULFILLED")
    return current.groupBy(F.to_date("order_date").alias("day"), "channel_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(sale).alias("sale_orders"),
        F.coalesce(F.sum(F.when(sale, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias("sales_amount"),
    )
