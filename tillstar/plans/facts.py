"""Fact builders.

Plan shape of the order fact: line items are reduced to order grain first
(map-side partial aggregation), then orders, item aggregates and payments are
joined on ``order_id`` so they share one hash partitioning. Customer and
shipping-address lookups follow as shuffle joins (both grow with the data);
catalogue lookups are broadcast behind a size check, and literal dimensions
are plain expressions with no join at all.

Row multiplicities follow the star's definition: repeated source rows are not
de-duplicated, so a re-sent order or a second payment gives extra fact rows,
which the reconciliations then expose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.config import DEVICES, ORDER_STATUSES, PAYMENT_METHODS, TRAFFIC_SOURCES
from tillstar.functions.columns import date_key, is_blank, minute_number, second_number
from tillstar.operators.keys import literal_lookup, lookup_key
from tillstar.plans.dimensions import no_hint

STATUS_KEYS = tuple((code, key) for key, code, _, _ in ORDER_STATUSES)
SALE_CODES = tuple(code for _, code, _, sale in ORDER_STATUSES if sale)
METHOD_KEYS = tuple((code, key) for key, code, _ in PAYMENT_METHODS)
SOURCE_KEYS = tuple((code, key) for key, code, _, _ in TRAFFIC_SOURCES if key != -1)
DEVICE_KEYS = tuple((code, key) for key, code, _ in DEVICES if key != -1)
CHANNEL_IDS = (1, 2)


def province_of_address(address: DataFrame, dim_province: DataFrame, small=no_hint) -> DataFrame:
    """``(address_id, province_key)`` for every address; unknown provinces give -1."""
    prov = dim_province.where(F.col("province_key") != -1).select(
        F.col("province_id").alias("_pid"), F.col("province_key")
    )
    return address.select("address_id", "province_id").join(
        small(prov), F.col("province_id") == F.col("_pid"), "left"
    ).select("address_id", F.coalesce("province_key", F.lit(-1)).cast("int").alias("province_key"))


def fact_sales_order(
    sales_order: DataFrame,
    sales_order_item: DataFrame,
    payment: DataFrame,
    address: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    dim_province: DataFrame,
    small=no_hint,
    hot_customers: list | None = None,
    hot_addresses: list | None = None,
) -> DataFrame:
    status_key = literal_lookup(F.col("status"), STATUS_KEYS)
    orders = sales_order.where(status_key.isNotNull() & F.col("channel_id").isin(*CHANNEL_IDS)).select(
        "order_id",
        "customer_id",
        "channel_id",
        "store_id",
        "order_date",
        "shipping_address_id",
        "status",
        "subtotal",
        "tax_amount",
        "shipping_fee",
        "total_amount",
    )
    items = sales_order_item.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("discount_amount").cast("decimal(22,2)").alias("discount_amount"),
    )
    method_key = literal_lookup(F.col("method"), METHOD_KEYS)
    pays = payment.where(method_key.isNotNull()).select("order_id", method_key.cast("int").alias("payment_method_key"))
    base = orders.join(items, "order_id").join(pays, "order_id")

    customers = dim_customer.where(F.col("customer_key") != -1)
    with_customer = lookup_key(
        base, customers, "customer_id", "customer_id", "customer_key", spread_by=["order_id"], hot=hot_customers
    )
    stores = dim_store.where(F.col("store_key") != -1).select("store_id", "store_key")
    with_store = lookup_key(with_customer, small(stores), "store_id", "store_id", "store_key", spread_by=["order_id"])
    addr_prov = province_of_address(address, dim_province, small)
    with_prov = lookup_key(
        with_store, addr_prov, "shipping_address_id", "address_id", "province_key", spread_by=["order_id"], hot=hot_addresses
    )

    is_sale = F.col("status").isin(*SALE_CODES)
    total = F.col("total_amount")
    net = (F.col("total_amount") - F.col("tax_amount")).cast("decimal(13,2)")
    zero = F.lit(0).cast("decimal(12,2)")
    return with_prov.select(
        "order_id",
        date_key(F.col("order_date")).alias("order_date_key"),
        "customer_key",
        F.col("channel_id").cast("int").alias("channel_key"),
        "store_key",
        "province_key",
        literal_lookup(F.col("status"), STATUS_KEYS).cast("int").alias("order_status_key"),
        "payment_method_key",
        is_sale.alias("is_sale"),
        "item_lines",
        "units",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "shipping_fee",
        "total_amount",
        F.when(is_sale, total).otherwise(zero).cast("decimal(12,2)").alias("sales_amount"),
        F.when(is_sale, 1).otherwise(0).cast("int").alias("sale_count"),
        F.when(is_sale, net).otherwise(zero).cast("decimal(13,2)").alias("sales_net_amount"),
        F.when(is_sale, total).cast("decimal(12,2)").alias("ticket_amount"),
        F.when(is_sale, net).cast("decimal(13,2)").alias("ticket_net_amount"),
    )


def fact_sales_order_item(sales_order_item: DataFrame, fact_order: DataFrame, dim_product: DataFrame, small=no_hint) -> DataFrame:
    keys = fact_order.select(
        "order_id", "order_date_key", "customer_key", "channel_key", "store_key", "province_key", "order_status_key", "is_sale"
    )
    prod = dim_product.select("product_id", "product_key")
    lines = sales_order_item.join(keys, "order_id").join(small(prod), "product_id")
    return lines.select(
        "order_item_id",
        "order_id",
        "order_date_key",
        "product_key",
        "customer_key",
        "channel_key",
        "store_key",
        "province_key",
        "order_status_key",
        "is_sale",
        "quantity",
        "unit_price",
        "discount_amount",
        "line_total",
        F.when(F.col("is_sale"), F.col("line_total")).otherwise(F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias(
            "sales_line_total"
        ),
    )


def fact_payment(payment: DataFrame, sales_order: DataFrame, fact_order: DataFrame) -> DataFrame:
    orders = sales_order.select("order_id", "order_date")
    keys = fact_order.select("order_id", "order_date_key", "channel_key", "payment_method_key")
    rows = payment.join(orders, "order_id").join(keys, "order_id")
    paid = F.col("paid_at")
    return rows.select(
        "payment_id",
        "order_id",
        "order_date_key",
        date_key(paid).alias("paid_date_key"),
        "channel_key",
        "payment_method_key",
        F.col("status").alias("payment_status"),
        "amount",
        (minute_number(paid) - minute_number(F.col("order_date"))).alias("minutes_to_pay"),
    )


def _tenth(minutes, per: int):
    """``minutes / per`` rounded half away from zero to one decimal."""
    return F.round(minutes.cast("decimal(20,0)") / F.lit(per), 1).cast("decimal(10,1)")


def fact_shipment(shipment: DataFrame, sales_order: DataFrame, fact_order: DataFrame) -> DataFrame:
    orders = sales_order.select("order_id", "order_date")
    keys = fact_order.select("order_id", "order_date_key", "channel_key", "store_key", "province_key")
    rows = shipment.join(orders, "order_id").join(keys, "order_id")
    o, s, d = minute_number(F.col("order_date")), minute_number(F.col("shipped_at")), minute_number(F.col("delivered_at"))
    return rows.select(
        "shipment_id",
        "order_id",
        "order_date_key",
        date_key(F.col("shipped_at")).alias("shipped_date_key"),
        date_key(F.col("delivered_at")).alias("delivered_date_key"),
        "channel_key",
        "store_key",
        "province_key",
        "carrier",
        F.col("status").alias("shipment_status"),
        _tenth(s - o, 60).alias("hours_to_ship"),
        _tenth(d - s, 1440).alias("days_to_deliver"),
        _tenth(d - o, 1440).alias("days_order_to_door"),
    )


def fact_web_session(web_session: DataFrame, dim_customer: DataFrame, hot_customers: list | None = None) -> DataFrame:
    customers = dim_customer.where(F.col("customer_key") != -1)
    keyed = lookup_key(
        web_session,
        customers,
        "customer_id",
        "customer_id",
        "customer_key",
        spread_by=["session_id", "started_at"],
        hot=hot_customers,
    )
    logged = F.col("customer_id").isNotNull()
    return keyed.select(
        "session_id",
        date_key(F.col("started_at")).alias("date_key"),
        "customer_key",
        F.coalesce(literal_lookup(F.col("source"), SOURCE_KEYS), F.lit(-1)).cast("int").alias("traffic_source_key"),
        F.coalesce(literal_lookup(F.col("device"), DEVICE_KEYS), F.lit(-1)).cast("int").alias("device_key"),
        logged.alias("is_logged_in"),
        (second_number(F.col("ended_at")) - second_number(F.col("started_at"))).alias("duration_seconds"),
        F.when(logged & (F.col("customer_key") != -1), F.col("customer_key")).cast("int").alias("active_customer_key"),
    )


def fact_nps_response(nps_response: DataFrame, dim_customer: DataFrame, hot_customers: list | None = None) -> DataFrame:
    customers = dim_customer.where(F.col("customer_key") != -1)
    rows = nps_response.where(F.col("channel_id").isin(*CHANNEL_IDS))
    keyed = lookup_key(rows, customers, "customer_id", "customer_id", "customer_key", spread_by=["nps_id"], hot=hot_customers)
    score = F.col("score")
    return keyed.select(
        "nps_id",
        date_key(F.col("responded_at")).alias("date_key"),
        "customer_key",
        F.col("channel_id").cast("int").alias("channel_key"),
        score.cast("smallint").alias("score"),
        F.when(score >= 9, "Promoter").when(score >= 7, "Passive").otherwise("Detractor").alias("nps_group"),
        F.when(score >= 9, 1).otherwise(0).alias("is_promoter"),
        F.when((score >= 7) & (score <= 8), 1).otherwise(0).alias("is_passive"),
        F.when(score <= 6, 1).otherwise(0).alias("is_detractor"),
        (~is_blank(F.col("comment"))).alias("has_comment"),
        "comment",
        F.when(score >= 9, 100).when(score <= 6, -100).otherwise(0).alias("nps_points"),
    )
