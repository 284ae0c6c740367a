"""Dimension builders.

Literal dimensions (channel, order status, payment method, traffic source,
device) and the calendar are small by construction. Product, province and
store come from the fixed-size catalogue. The customer dimension grows with
the data and is built with shuffles only: its home province is a per-customer
aggregate, and its keys come from the parallel ``dense_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import (
    ANONYMOUS_NAME,
    CHANNELS,
    DAY_NAMES,
    DEVICES,
    MONTH_NAMES,
    ONLINE_STORE_LABEL,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    TRAFFIC_SOURCES,
    UNKNOWN_PROVINCE,
    UNKNOWN_STATUS,
    WarehouseConfig,
)
from tillstar.functions.columns import date_key, year_month
from tillstar.operators.keys import dense_key, literal_lookup


def dim_date(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """One row per calendar day of the reporting span, with its parts."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    iso_dow = F.weekday(d) + 1
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("month_name"),
        year_month(d).alias("year_month"),
        F.trunc(d, "month").alias("month_start"),
        F.dayofmonth(d).alias("day"),
        iso_dow.cast("int").alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), iso_dow).alias("day_name"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def dim_channel(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(CHANNELS), "channel_key int, channel_id int, code string, name string")


def dim_order_status(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(ORDER_STATUSES), "order_status_key int, status_code string, description string, is_sale boolean"
    )


def dim_payment_method(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PAYMENT_METHODS), "payment_method_key int, method_code string, description string")


def dim_traffic_source(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(TRAFFIC_SOURCES), "traffic_source_key int, source_code string, description string, is_paid boolean"
    )


def dim_device(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEVICES), "device_key int, device_code string, description string")


def no_hint(df: DataFrame) -> DataFrame:
    return df


def dim_product(product: DataFrame, category: DataFrame, small=no_hint) -> DataFrame:
    """Products with their category and its parent (family), numbered by id."""
    cat = category.select(
        F.col("category_id").alias("_cat_id"), F.col("name").alias("category"), F.col("parent_id").alias("_parent_id")
    )
    fam = category.select(F.col("category_id").alias("_fam_id"), F.col("name").alias("family"))
    joined = (
        product.join(small(cat), product["category_id"] == cat["_cat_id"], "left")
        .join(small(fam), F.col("_parent_id") == F.col("_fam_id"), "left")
    )
    keyed = dense_key(joined, "product_id", "product_key", bounded=True)
    return keyed.select(
        "product_key", "product_id", "sku", "name", "category", "family", F.col("list_price").cast("decimal(12,2)")
    )


def dim_province(province: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    keyed = dense_key(province, "province_id", "province_key", bounded=True)
    known = keyed.select(
        "province_key",
        "province_id",
        "name",
        "code",
        literal_lookup(F.col("code"), cfg.iso_codes).cast("string").alias("iso_code"),
        F.lit(cfg.country_name).alias("country_name"),
    )
    unknown = province.sparkSession.createDataFrame(
        [(-1, -1, UNKNOWN_PROVINCE, None, None, cfg.country_name)],
        "province_key int, province_id bigint, name string, code string, iso_code string, country_name string",
    )
    return known.unionByName(unknown)


def dim_store(store: DataFrame, address: DataFrame, province: DataFrame, small=no_hint) -> DataFrame:
    """Stores with a known address and province; row -1 stands for the online shop."""
    addr = address.select(F.col("address_id").alias("_addr_id"), "city", F.col("province_id").alias("_prov_id"))
    prov = province.select(F.col("province_id").alias("_p_id"), F.col("name").alias("province_name"))
    # The store list is catalogue-sized; the address table is the streamed side.
    kept = (
        small(store)
        .join(addr, store["address_id"] == addr["_addr_id"])
        .join(small(prov), F.col("_prov_id") == F.col("_p_id"))
    )
    keyed = dense_key(kept, "store_id", "store_key", bounded=True)
    known = keyed.select("store_key", "store_id", "name", "city", "province_name", F.lit(True).alias("is_physical"))
    online = store.sparkSession.createDataFrame(
        [(-1, None, ONLINE_STORE_LABEL, None, None, False)],
        "store_key int, store_id bigint, name string, city string, province_name string, is_physical boolean",
    )
    return known.unionByName(online)


def home_province(sales_order: DataFrame, address: DataFrame, store: DataFrame, small=no_hint) -> DataFrame:
    """``(customer_id, province_id)``: the province a customer ships to most.

    Orders of any status count, store addresses excluded; ties go to the latest
    order, then the lowest province id. One aggregation per (customer,
    province) with map-side combining, then a max over a struct per customer:
    no window, so a customer with many orders is not one large sort.
    """
    store_addr = store.select(F.col("address_id").alias("shipping_address_id")).distinct()
    orders = sales_order.select("customer_id", "shipping_address_id", "order_date").join(
        small(store_addr), "shipping_address_id", "left_anti"
    )
    addr = address.select(F.col("address_id").alias("shipping_address_id"), "province_id")
    counted = (
        orders.join(addr, "shipping_address_id")
        .groupBy("customer_id", "province_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("_last"))
    )
    best = counted.groupBy("customer_id").agg(
        F.max(F.struct(F.col("_n"), F.col("_last"), (-F.col("province_id")).alias("_neg_prov"))).alias("_best")
    )
    return best.select("customer_id", (-F.col("_best._neg_prov")).alias("province_id"))


def dim_customer(
    shopper: DataFrame,
    sales_order: DataFrame,
    address: DataFrame,
    store: DataFrame,
    province: DataFrame,
    small=no_hint,
) -> DataFrame:
    """Customers with cohort and home province, numbered before anything is joined to them."""
    home = home_province(sales_order, address, store, small)
    prov = province.select(F.col("province_id").alias("_hp_id"), F.col("name").alias("province_name"))
    base = shopper.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        literal_lookup(F.col("status"), (("A", "Active"), ("I", "Inactive"))).cast("string").alias("status"),
        F.to_date("created_at").alias("created_date"),
        year_month(F.col("created_at")).alias("cohort_month"),
    )
    with_home = (
        dense_key(base, "customer_id", "customer_key").join(home, "customer_id", "left")
        .join(small(prov), F.col("province_id") == F.col("_hp_id"), "left")
        .drop("province_id", "_hp_id")
    )
    known = with_home.select("customer_key", "customer_id", "full_name", "status", "created_date", "cohort_month", "province_name")
    anonymous = shopper.sparkSession.createDataFrame(
        [(-1, None, ANONYMOUS_NAME, UNKNOWN_STATUS, None, None, None)],
        "customer_key int, customer_id bigint, full_name string, status string, created_date date, "
        "cohort_month string, province_name string",
    )
    return known.unionByName(anonymous)
