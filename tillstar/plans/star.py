"""The star schema as a set of lazily built DataFrames.

``Star`` turns a ``SourceTables`` extract into the ten dimensions and six
facts. Each table is built once per ``Star`` and cached as a lazy DataFrame,
so a mart's plan reaches down to the source scans and Catalyst prunes columns
and pushes filters all the way. ``materialize`` writes the tables in
dependency order and swaps in the written copies, which cuts lineage for the
full rebuild (later tables then read Parquet, not the whole plan again).
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT_CONFIG, WarehouseConfig
from tillstar.operators.keys import hot_keys
from tillstar.operators.sizing import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, measured_rows
from tillstar.plans import dimensions as dims
from tillstar.plans import facts
from tillstar.sources.catalog import SourceTables
from tillstar.sources.runs import run_together, write_counted

DIMENSIONS = (
    "dim_date",
    "dim_product",
    "dim_channel",
    "dim_province",
    "dim_store",
    "dim_customer",
    "dim_order_status",
    "dim_payment_method",
    "dim_traffic_source",
    "dim_device",
)
FACTS = (
    "fact_sales_order",
    "fact_sales_order_item",
    "fact_payment",
    "fact_shipment",
    "fact_web_session",
    "fact_nps_response",
)
CATALOGUE = ("province", "product_category", "product", "store")
# Tables each fact is built from.
DEPENDS = {
    "fact_sales_order": ("dim_customer", "dim_store", "dim_province"),
    "fact_sales_order_item": ("fact_sales_order", "dim_product"),
    "fact_payment": ("fact_sales_order",),
    "fact_shipment": ("fact_sales_order",),
    "fact_web_session": ("dim_customer",),
    "fact_nps_response": ("dim_customer",),
}
# Build order: each level only reads tables of earlier levels.
BUILD_LEVELS = (
    DIMENSIONS,
    ("fact_sales_order", "fact_web_session", "fact_nps_response"),
    ("fact_sales_order_item", "fact_payment", "fact_shipment"),
)


class Star:
    def __init__(
        self,
        sources: SourceTables,
        cfg: WarehouseConfig = DEFAULT_CONFIG,
        store: str | None = None,
        hot_share: int = 1000,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``store``: folder where each table is written on first use and read back after. ``tables``: those that exist already.

        Without it, tables stay lazy plans over the sources. A customer or address is
        handled as a hot key in a fact's lookup when it holds more than 1/``hot_share`` of that fact's rows.
        """
        self.src = sources
        self.spark: SparkSession = sources.spark
        self.cfg = cfg
        self.store = store
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._catalogue_small: bool | None = None
        self._locks = {n: threading.Lock() for n in DIMENSIONS + FACTS}
        self.hot_share = hot_share
        self._hot: dict[tuple, list] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: WarehouseConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> "Star":
        return cls(SourceTables(spark, folder, fmt), cfg)

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a catalogue-derived side, if the catalogue's measured size allows it.

        The size comes from the files' metadata when the sources are files
        (no Spark job), else from a row count in one job. Above the limits the
        join is left to Catalyst, which shuffles.
        """
        if self._catalogue_small is None:
            sizes = [self.src.stored_bytes(n) for n in CATALOGUE]
            if all(s is not None for s in sizes):
                self._catalogue_small = sum(sizes) <= BROADCAST_BYTE_LIMIT
            else:
                rows = measured_rows({n: self.src[n] for n in CATALOGUE})
                self._catalogue_small = max(rows.values()) <= BROADCAST_ROW_LIMIT
        return F.broadcast(df) if self._catalogue_small else df

    def hot(self, table: str, column: str = "customer_id") -> list:
        """Values of a key column that hold an outsized share of a source table's rows (a bounded list)."""
        if (table, column) not in self._hot:
            self._hot[table, column] = list(hot_keys(self.src[table], column, self.hot_share))
        return self._hot[table, column]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if self.store:
            # Stored tables this one is built from are written together first.
            missing = [d for d in DEPENDS.get(name, ()) if d not in self._tables]
            if len(missing) > 1:
                run_together({d: (lambda d=d: self[d]) for d in missing})
        with self._locks[name]:
            if name in self._tables:
                return self._tables[name]
            built = getattr(self, "_build_" + name)()
            if self.store:
                # Written once, then every later plan starts from the stored
                # copy: lineage is cut and the build is not repeated.
                # A failed write leaves its folder behind, so each attempt has its own.
                path = os.path.join(self.store, f"{name}-{uuid.uuid4().hex}")
                built.write.parquet(path)
                built = self.spark.read.parquet(path)
            self._tables[name] = built
            return built

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_")) and name in DIMENSIONS + FACTS:
            return self[name]
        raise AttributeError(name)

    # Dimensions
    def _build_dim_date(self):
        return dims.dim_date(self.spark, self.cfg)

    def _build_dim_product(self):
        return dims.dim_product(self.src.product, self.src.product_category, self.small)

    def _build_dim_channel(self):
        return dims.dim_channel(self.spark)

    def _build_dim_province(self):
        return dims.dim_province(self.src.province, self.cfg)

    def _build_dim_store(self):
        return dims.dim_store(self.src.store, self.src.address, self.src.province, self.small)

    def _build_dim_customer(self):
        s = self.src
        return dims.dim_customer(s.shopper, s.sales_order, s.address, s.store, s.province, self.small)

    def _build_dim_order_status(self):
        return dims.dim_order_status(self.spark)

    def _build_dim_payment_method(self):
        return dims.dim_payment_method(self.spark)

    def _build_dim_traffic_source(self):
        return dims.dim_traffic_source(self.spark)

    def _build_dim_device(self):
        return dims.dim_device(self.spark)

    # Facts
    def _build_fact_sales_order(self):
        s = self.src
        return facts.fact_sales_order(
            s.sales_order,
            s.sales_order_item,
            s.payment,
            s.address,
            self["dim_customer"],
            self["dim_store"],
            self["dim_province"],
            self.small,
            self.hot("sales_order"),
            self.hot("sales_order", "shipping_address_id"),
        )

    def _build_fact_sales_order_item(self):
        return facts.fact_sales_order_item(
            self.src.sales_order_item, self["fact_sales_order"], self["dim_product"], self.small
        )

    def _build_fact_payment(self):
        return facts.fact_payment(self.src.payment, self.src.sales_order, self["fact_sales_order"])

    def _build_fact_shipment(self):
        return facts.fact_shipment(self.src.shipment, self.src.sales_order, self["fact_sales_order"])

    def _build_fact_web_session(self):
        return facts.fact_web_session(self.src.web_session, self["dim_customer"], self.hot("web_session"))

    def _build_fact_nps_response(self):
        return facts.fact_nps_response(self.src.nps_response, self["dim_customer"], self.hot("nps_response"))

    # Materialization
    def materialize(self, folder: str, names=DIMENSIONS + FACTS) -> tuple[dict[str, str], dict[str, int]]:
        """Write tables in dependency order and read them back from ``folder``.

        Tables of one dependency level are written together (concurrent
        jobs); each level reads the written copies of the levels before it.
        Returns the paths and the row counts, observed while writing.
        """
        paths, counts = {}, {}
        for level in BUILD_LEVELS:
            todo = [n for n in level if n in names]
            plans = {n: self[n] for n in todo}
            written = run_together({n: (lambda n=n: write_counted(plans[n], os.path.join(folder, n))) for n in todo})
            for n in todo:
                paths[n] = os.path.join(folder, n)
                counts[n] = written[n]
                self._tables[n] = self.spark.read.parquet(paths[n])
        return paths, counts
