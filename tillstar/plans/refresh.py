"""Fact tables stored by month, kept up to date delivery by delivery.

A delivery holds new rows of any source tables. What it touches are units: orders with all their lines, payments and shipments, single sessions, single
survey answers. The facts of these units are built anew from all rows they ever had, and only the months in which they lie are
rewritten, so late rows of an old month cost that month and no other. Rows whose customer, address, store or product gets another key, for
instance because the customer was unknown so far, count as touched too. So the facts always equal those built from all rows at once.

The newest pointer names the files of every month. It is written last: a run that stops midway leaves the state before it readable, and its files unused.
Apply one delivery at a time.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.config import DEFAULT_CONFIG, WarehouseConfig
from tillstar.functions.columns import key_year_month, year_month
from tillstar.plans.facts import province_of_address
from tillstar.plans.star import FACTS, Star
from tillstar.sources.catalog import SourceTables
from tillstar.sources.runs import current_tables, new_run, run_together, write_pointer
from tillstar.sources.schemas import primary_key, source_schema

KIND = "monthly_facts"
#: Stands for the month of rows whose order has not been delivered yet.
NO_MONTH = "none"
REFERENCE = ("province", "product_category", "product", "store", "shopper", "address")
#: Dimensions that facts look keys up in, with their id and key.
LOOKED_UP = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_store": ("store_id", "store_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_province": ("province_id", "province_key"),
}


@dataclass(frozen=True)
class Unit:
    """Rows that are only delivered and built together: those with one ``id``. ``head`` is the source table that dates them."""

    id: str
    head: str
    date: str
    tables: tuple[str, ...]
    facts: tuple[str, ...]
    #: Source table and column by which its facts look up a key.
    lookups: tuple[tuple[str, str], ...]


UNITS = (
    Unit(
        "order_id",
        "sales_order",
        "order_date",
        ("sales_order", "sales_order_item", "payment", "shipment"),
        ("fact_sales_order", "fact_sales_order_item", "fact_payment", "fact_shipment"),
        (("sales_order", "customer_id"), ("sales_order", "store_id"), ("sales_order", "shipping_address_id"), ("sales_order_item", "product_id")),
    ),
    Unit("session_id", "web_session", "started_at", ("web_session",), ("fact_web_session",), (("web_session", "customer_id"),)),
    Unit("nps_id", "nps_response", "responded_at", ("nps_response",), ("fact_nps_response",), (("nps_response", "customer_id"),)),
)


def _date_column(fact: str) -> str:
    return "date_key" if fact in ("fact_web_session", "fact_nps_response") else "order_date_key"


def _read(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    """Rows of some folders of months, whichever run wrote them."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths) if paths else _no_rows(spark, schema)


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table that Spark knows to be empty when it plans, so that joins with it shuffle nothing."""
    return spark.createDataFrame([], schema).limit(0)


def content_mark(delivery: dict[str, DataFrame]) -> str:
    """A fingerprint of the delivered rows, whatever their order and files."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("sum")).select(F.lit(name).alias("name"), "n", "sum")
        for name, df in delivery.items()
    ]
    return hashlib.sha256(repr(sorted(map(tuple, reduce(DataFrame.unionByName, parts).collect()))).encode()).hexdigest() if parts else ""


def monthly_fact(spark: SparkSession, root: str, name: str, months: list[str] | None = None) -> DataFrame:
    """A stored fact table, or only its rows of some months ('yyyy-MM'), of which alone files are read then."""
    state = current_tables(spark, root, KIND)
    stored = state["facts"][name]
    return _read(spark, StructType.fromJson(state["schemas"][name]), [m["path"] for month, m in stored.items() if months is None or month in months])


def stored_months(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, month, rows, refreshed) of all stored facts; ``refreshed`` months have rows built for the last delivery."""
    facts = current_tables(spark, root, KIND).get("facts", {})
    rows = [(name, month, m["rows"], m["refreshed"]) for name, months in facts.items() for month, m in sorted(months.items())]
    return spark.createDataFrame(rows, "table_name string, month string, rows bigint, refreshed boolean")


class _Delivery:
    """One run: what was stored before, what is delivered, and the folder that takes what changes."""

    def __init__(self, spark: SparkSession, delivery: dict[str, DataFrame], state: dict, folder: str, cfg: WarehouseConfig):
        self.spark, self.delivery, self.folder, self.cfg = spark, delivery, folder, cfg
        self.staged = state.get("staged", {})
        self.facts = state.get("facts", {})
        self.schemas = state.get("schemas", {})
        self.old_reference, self.old_keys = state.get("reference", {}), state.get("keys", {})
        self.reference = self._merged_reference()
        self.keys = self._dimension_keys()

    def delivered(self, table: str) -> DataFrame:
        return self.delivery[table] if table in self.delivery else _no_rows(self.spark, source_schema(table))

    def earlier(self, table: str, months: set[str] | None = None) -> DataFrame:
        paths = [p for month, ps in self.staged.get(table, {}).items() if months is None or month in months for p in ps]
        return _read(self.spark, source_schema(table), paths)

    def _merged_reference(self) -> dict[str, str]:
        """Folders of the reference tables, in which delivered rows replace those with their key."""

        def merge(table: str) -> str:
            path, rows = f"{self.folder}/reference/{table}", self.delivered(table)
            if table in self.old_reference:
                rows = self.spark.read.parquet(self.old_reference[table]).join(rows, primary_key(table), "left_anti").unionByName(rows)
            rows.write.parquet(path)
            return path

        changed = [t for t in REFERENCE if t in self.delivery or t not in self.old_reference]
        return self.old_reference | run_together({t: lambda t=t: merge(t) for t in changed})

    def _dimension_keys(self) -> dict[str, str]:
        if self.reference == self.old_reference:
            return self.old_keys
        star = Star(self.sources({t: self.spark.createDataFrame([], source_schema(t)) for t in ("sales_order",)}), self.cfg)
        write = lambda dim: star[dim].select(*LOOKED_UP[dim]).write.parquet(f"{self.folder}/keys/{dim}")
        run_together({dim: lambda dim=dim: write(dim) for dim in LOOKED_UP})
        return {dim: f"{self.folder}/keys/{dim}" for dim in LOOKED_UP}

    def sources(self, tables: dict[str, DataFrame], reference: dict[str, str] | None = None) -> SourceTables:
        stored = {t: self.spark.read.parquet(path) for t, path in (reference or self.reference).items()}
        return SourceTables(self.spark, "", tables=stored | tables)

    def _looked_up(self, column: str, reference: dict[str, str], keys: dict[str, str]) -> DataFrame:
        """(id, key): what facts find for each value of a source column."""
        if column == "shipping_address_id":
            found = province_of_address(self.spark.read.parquet(reference["address"]), self.spark.read.parquet(keys["dim_province"]))
        else:
            found = self.spark.read.parquet(keys[next(d for d, (id, _) in LOOKED_UP.items() if id == column)])
        return found.toDF("id", "key").where("id is not null")

    def touched_ids(self, unit: Unit) -> DataFrame:
        """The units with delivered rows, and those stored before whose looked-up keys are new."""
        ids = [self.delivered(t).select(unit.id) for t in unit.tables]
        if self.facts and self.reference != self.old_reference:
            for table, column in unit.lookups:
                new = self._looked_up(column, self.reference, self.keys).exceptAll(self._looked_up(column, self.old_reference, self.old_keys))
                ids.append(self.earlier(table).join(new, F.col(column) == F.col("id"), "left_semi").select(unit.id))
        path = f"{self.folder}/touched/{unit.id}"
        reduce(DataFrame.unionByName, ids).distinct().write.parquet(path)
        return self.spark.read.parquet(path)

    def refresh(self, unit: Unit) -> tuple[dict, dict, dict]:
        """Stage the delivered rows and rewrite the touched months; returns the changed parts of the state: staged, facts and schemas."""
        ids, month = self.touched_ids(unit), F.coalesce(year_month(F.col(unit.date)), F.lit(NO_MONTH))
        months_of = lambda df: {r[0] for r in df.select(month).distinct().collect()}  # as many as the calendar has
        before = months_of(self.earlier(unit.head).join(ids, unit.id, "left_semi"))
        # Rows of an order lie in a month of one of its versions, or have no month if they came before it.
        rows = {t: self.earlier(t, before | {NO_MONTH}).join(ids, unit.id, "left_semi").unionByName(self.delivered(t)) for t in unit.tables}
        months = before | months_of(self.delivered(unit.head))
        known = {dim: self.spark.read.parquet(path) for dim, path in self.keys.items()}
        if len(unit.facts) > 1:  # the others are built from the first, which is stored for them
            known[unit.facts[0]] = Star(self.sources(rows), self.cfg, f"{self.folder}/built", tables=known)[unit.facts[0]]
        star = Star(self.sources(rows), self.cfg, tables=known)
        written = run_together({name: lambda name=name: self.rewrite(name, star[name], months, ids, unit.id) for name in unit.facts})
        home = rows[unit.head].groupBy(unit.id).agg(F.min(month).alias("month"))
        staged = run_together({t: lambda t=t: self.stage(t, self.delivered(t).withColumn("month", month) if t == unit.head else self.delivered(t).join(home, unit.id, "left")) for t in unit.tables})
        return staged, written, {name: json.loads(star[name].schema.json()) for name in unit.facts}

    def rewrite(self, name: str, built: DataFrame, months: set[str], ids: DataFrame, id: str) -> dict:
        """Write the touched months of a fact: new rows, and those of units that the delivery doesn't touch."""
        old = self.facts.get(name, {})
        kept = _read(self.spark, built.schema, [m["path"] for month, m in old.items() if month in months]).join(ids, id, "left_anti")
        both = built.withColumn("fresh", F.lit(True)).unionByName(kept.withColumn("fresh", F.lit(False))).withColumn("month", key_year_month(F.col(_date_column(name))))
        path = f"{self.folder}/facts/{name}"
        both.hint("rebalance", "month", "fresh").write.partitionBy("month", "fresh").parquet(path)
        found = self.spark.read.schema(both.schema).parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.max("fresh").alias("fresh")).collect()
        rewritten = {r["month"]: {"path": f"{path}/month={r['month']}", "rows": r["rows"], "refreshed": r["fresh"]} for r in found}
        return {month: m | {"refreshed": False} for month, m in old.items() if month not in months} | rewritten

    def stage(self, table: str, rows: DataFrame) -> dict[str, list[str]]:
        """Keep delivered source rows by month, for later deliveries that touch the same units."""
        path = f"{self.folder}/staged/{table}"
        rows = rows.select(*source_schema(table).fieldNames(), F.coalesce("month", F.lit(NO_MONTH)).alias("month"))
        rows.write.partitionBy("month").parquet(path)
        found = self.spark.read.schema(rows.schema).parquet(path).select("month").distinct().collect()
        staged = {month: list(paths) for month, paths in self.staged.get(table, {}).items()}
        for r in found:
            staged.setdefault(r["month"], []).append(f"{path}/month={r['month']}")
        return staged


def apply_delivery(spark: SparkSession, delivery: dict[str, DataFrame], root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> bool:
    """Add a delivery, a dict of source tables with their declared columns, to the monthly facts below ``root``; tables may be missing.

    Returns False, and changes nothing, if the same rows were applied before. The first delivery builds the facts.
    """
    state = current_tables(spark, root, KIND)
    mark, applied = content_mark(delivery), state.get("deliveries", [])
    if mark in applied:
        return False
    run_id, folder = new_run(root, KIND)
    run = _Delivery(spark, delivery, state, folder, cfg)
    new = {"deliveries": [*applied, mark], "reference": run.reference, "keys": run.keys, "staged": dict(run.staged), "facts": dict(run.facts), "schemas": dict(run.schemas)}
    for staged, facts, schemas in run_together({u.head: lambda u=u: run.refresh(u) for u in UNITS}).values():
        new["staged"] |= staged
        new["facts"] |= facts
        new["schemas"] |= schemas
    write_pointer(spark, root, KIND, run_id, True, new)
    return True
