"""Split the raw extract into rows that a warehouse can be built from and quarantined rows with their reason."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import DEFAULT_CONFIG, WarehouseConfig
from tillstar.plans.rules import status_rank
from tillstar.sources.catalog import SourceTables
from tillstar.sources.runs import new_run, run_together, write_pointer
from tillstar.sources.schemas import SOURCE_TABLES, column_names

KEPT = "kept"
#: Times that become dates of the star, so the calendar must have their day.
DATED = {
    "sales_order": ["order_date"],
    "payment": ["paid_at"],
    "shipment": ["shipped_at", "delivered_at"],
    "web_session": ["started_at"],
    "nps_response": ["responded_at"],
}


def _first_choice(table: str) -> list[Column] | None:
    """The order in which the rows of one order are preferred, for tables of which the star takes one row per order."""
    every = F.struct(*column_names(table))
    if table == "sales_order":
        return [status_rank(F.col("status")).desc(), F.desc("order_date"), F.desc("total_amount"), every.desc()]
    if table == "payment":
        return [F.coalesce(F.col("status").isin("PAID", "REFUNDED"), F.lit(False)).desc(), F.asc("payment_id"), every.asc()]
    return None


def with_outcome(rows: DataFrame, table: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row of a source table with ``outcome``: kept, or the first reason that holds.

    Reasons are ``repeated`` (equal to another row in all columns; one of them stays), ``outside_calendar``, ``odd_status`` (of a customer) and
    ``superseded`` (a later version of the order, or the payment that counts, is among the rows left). Values never change.
    """
    columns = column_names(table)
    copies = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select(*columns, F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"))
    outcome = F.when(F.col("_copy") > 1, "repeated")
    for column in DATED.get(table, []):
        outcome = outcome.when(~F.to_date(column).between(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end)), "outside_calendar")
    if table == "shopper":
        outcome = outcome.when(~F.coalesce(F.col("status").isin("A", "I"), F.lit(False)), "odd_status")
    marked = copies.withColumn("outcome", outcome.otherwise(KEPT))
    if best := _first_choice(table):
        place = F.row_number().over(Window.partitionBy("order_id", F.col("outcome") == KEPT).orderBy(*best))
        marked = marked.withColumn("_place", place).withColumn("outcome", F.when((F.col("outcome") == KEPT) & (F.col("_place") > 1), "superseded").otherwise(F.col("outcome")))
    return marked.select(*columns, "outcome")


def split_extract(src: SourceTables, folder: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write ``clean`` and ``quarantine`` below ``folder``; returns (table_name, outcome, rows).

    ``clean`` is a source folder for all other jobs. The tables in ``quarantine`` also have the reason as ``outcome``.
    """

    def split(table: str) -> list[tuple[str, str, int]]:
        marked = with_outcome(src[table], table, cfg).persist(StorageLevel.DISK_ONLY)
        marked.where(F.col("outcome") == KEPT).drop("outcome").write.parquet(f"{folder}/clean/{table}.parquet")
        marked.where(F.col("outcome") != KEPT).write.parquet(f"{folder}/quarantine/{table}.parquet")
        counts = marked.groupBy("outcome").count().collect()  # a handful of outcomes
        marked.unpersist()
        return [(table, r["outcome"], r["count"]) for r in counts]

    found = run_together({table: lambda table=table: split(table) for table in SOURCE_TABLES})
    return src.spark.createDataFrame([row for rows in found.values() for row in rows], "table_name string, outcome string, rows long")


def clean_sources(src: SourceTables, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split the extract in a new run below ``root``; ``current_tables(spark, root, "clean_sources")`` names both parts once they are complete."""
    run_id, folder = new_run(root, "clean_sources")
    counts = split_extract(src, folder, cfg)
    write_pointer(src.spark, root, "clean_sources", run_id, True, {"clean": f"{folder}/clean", "quarantine": f"{folder}/quarantine"})
    return counts
