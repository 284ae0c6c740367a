"""Reconciliations of the star with its sources and of the marts with the star.

All checks reduce each side to a small aggregate first (one row, or one row
per channel) and compare aggregates; one-row results are folded together with
a final aggregate over stacked rows rather than cross joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.config import ALL
from tillstar.plans import marts
from tillstar.plans.kpis import fold_one_row
from tillstar.plans.star import DIMENSIONS, FACTS, Star

FACT_SOURCES = (
    ("fact_sales_order", "sales_order"),
    ("fact_sales_order_item", "sales_order_item"),
    ("fact_payment", "payment"),
    ("fact_shipment", "shipment"),
    ("fact_web_session", "web_session"),
    ("fact_nps_response", "nps_response"),
)


def recon_row_counts(star: Star) -> DataFrame:
    parts = []
    for fact, source in FACT_SOURCES:
        w = star[fact].agg(F.count(F.lit(1)).alias("warehouse_rows")).withColumn("table_name", F.lit(fact))
        s = star.src[source].agg(F.count(F.lit(1)).alias("source_rows")).withColumn("table_name", F.lit(fact))
        parts.append(w.unionByName(s, allowMissingColumns=True))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return stacked.groupBy("table_name").agg(
        F.max("warehouse_rows").cast("bigint").alias("warehouse_rows"), F.max("source_rows").cast("bigint").alias("source_rows")
    )


def recon_sales_total(star: Star) -> DataFrame:
    w = star.fact_sales_order.agg(F.sum("sales_amount").alias("warehouse_sales"))
    s = star.src.sales_order.where(F.col("status").isin(*star.cfg.sale_statuses)).agg(F.sum("total_amount").alias("source_sales"))
    row = fold_one_row(w, s)
    zero = F.lit(0).cast("decimal(22,2)")
    return row.select(
        F.coalesce(F.col("warehouse_sales").cast("decimal(22,2)"), zero).alias("warehouse_sales"),
        F.coalesce(F.col("source_sales").cast("decimal(22,2)"), zero).alias("source_sales"),
    )


def recon_unknown_members(star: Star) -> DataFrame:
    o = star.fact_sales_order.agg(
        F.count_if(F.col("province_key") == -1).alias("order_unknown_province"),
        F.count_if(F.col("customer_key") == -1).alias("order_unknown_customer"),
    )
    s = star.fact_web_session.agg(F.count_if(F.col("customer_key") == -1).alias("session_unknown_customer"))
    n = star.fact_nps_response.agg(F.count_if(F.col("customer_key") == -1).alias("nps_unknown_customer"))
    return fold_one_row(o, s, n).select(*[F.col(c).cast("bigint").alias(c) for c in (
        "order_unknown_province", "order_unknown_customer", "session_unknown_customer", "nps_unknown_customer")])


def recon_lines_subtotal(star: Star) -> DataFrame:
    lines = star.fact_sales_order_item.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    f = star.fact_sales_order.select("order_id", "subtotal").join(lines, "order_id", "left")
    return f.agg(
        F.count_if(F.col("_lines").isNull() | (F.col("_lines") != F.col("subtotal"))).cast("bigint").alias("mismatched_orders")
    )


def recon_measures(star: Star) -> DataFrame:
    sale = F.col("is_sale")
    so = star.fact_sales_order.groupBy(marts.channel_code(F.col("channel_key")).alias("channel")).agg(
        F.sum("sale_count").alias("_sale_count"),
        F.count_if(sale).alias("_sale_rows"),
        F.sum("ticket_amount").alias("_t_sum"),
        F.count("ticket_amount").alias("_t_n"),
        F.sum("sales_amount").alias("_sales"),
        F.sum("sales_net_amount").alias("_net"),
        F.sum(F.when(sale, F.col("tax_amount"))).alias("_tax"),
    )
    nps = star.fact_nps_response.groupBy(marts.channel_code(F.col("channel_key")).alias("channel")).agg(
        F.count(F.lit(1)).alias("_responses"),
        F.sum("nps_points").alias("_points"),
        F.sum("is_promoter").alias("_prom"),
        F.sum("is_detractor").alias("_det"),
    )
    j = so.join(nps, "channel", "left")
    has_sales = F.col("_sale_rows") > 0
    mean_ticket = F.try_divide(F.col("_t_sum").cast("decimal(22,2)"), F.col("_t_n").cast("decimal(20,0)"))
    formula_ticket = F.try_divide(F.col("_sales").cast("decimal(22,2)"), F.col("_sale_count").cast("decimal(20,0)"))
    mean_nps = F.try_divide(F.col("_points").cast("decimal(20,0)"), F.col("_responses").cast("decimal(20,0)"))
    formula_nps = F.try_divide(((F.col("_prom") - F.col("_det")) * 100).cast("decimal(22,0)"), F.col("_responses").cast("decimal(20,0)"))
    return j.select(
        "channel",
        F.when(has_sales, F.col("_sale_count") == F.col("_sale_rows")).alias("orders_ok"),
        F.when(has_sales, F.abs(mean_ticket - formula_ticket) < F.lit("0.01").cast("decimal(3,2)")).alias("ticket_ok"),
        F.when(has_sales, F.col("_net") == (F.col("_sales") - F.coalesce(F.col("_tax"), F.lit(0)))).alias("net_ok"),
        F.when(F.col("_responses") > 0, F.abs(mean_nps - formula_nps) < F.lit("0.0001").cast("decimal(5,4)")).alias("nps_ok"),
    )


def _cell(df: DataFrame, period_type: str = "total", **dims) -> DataFrame:
    cond = F.col("period_type") == period_type
    for k, v in dims.items():
        cond = cond & (F.col(k) == v)
    return df.where(cond)


def recon_sales_marts(
    star: Star, sales_kpi: DataFrame | None = None, order_status: DataFrame | None = None, sales_product: DataFrame | None = None
) -> DataFrame:
    cfg = star.cfg
    k = sales_kpi if sales_kpi is not None else marts.mart_sales_kpi(star)
    s = order_status if order_status is not None else marts.mart_order_status(star)
    p = sales_product if sales_product is not None else marts.mart_sales_product(star)
    total = _cell(k, channel=ALL, province=ALL).select(F.col("sales_amount").alias("_t_sales"), F.col("sale_orders").alias("_t_orders"))
    months = _cell(k, "month", channel=ALL, province=ALL).agg(F.sum("sales_amount").alias("_m_sales"))
    status = _cell(s, channel=ALL, province=ALL).agg(F.sum("orders").alias("_s_orders"))
    products = _cell(p, channel=ALL, province=ALL).agg(F.sum("sales_line_amount").alias("_p_sales"))
    fo = star.fact_sales_order.where(marts.in_calendar(F.col("order_date_key"), cfg)).agg(
        F.sum("sales_amount").alias("_f_sales"), F.sum("sale_count").alias("_f_orders"), F.count(F.lit(1)).alias("_f_rows")
    )
    fi = star.fact_sales_order_item.where(marts.in_calendar(F.col("order_date_key"), cfg)).agg(
        F.sum("sales_line_total").alias("_f_lines")
    )
    r = fold_one_row(total, months, status, products, fo, fi)
    return r.select(
        F.coalesce(F.col("_t_sales") == F.col("_f_sales"), F.lit(False)).alias("sales_ok"),
        F.coalesce(F.col("_t_orders") == F.col("_f_orders"), F.lit(False)).alias("orders_ok"),
        F.coalesce(F.col("_m_sales") == F.col("_t_sales"), F.lit(False)).alias("months_ok"),
        F.coalesce(F.col("_s_orders") == F.col("_f_rows"), F.lit(False)).alias("status_ok"),
        F.coalesce(F.col("_p_sales") == F.col("_f_lines"), F.lit(False)).alias("products_ok"),
    )


def recon_other_marts(
    star: Star,
    customer_kpi: DataFrame | None = None,
    nps_kpi: DataFrame | None = None,
    nps_group: DataFrame | None = None,
    delivery_kpi: DataFrame | None = None,
    payment_kpi: DataFrame | None = None,
) -> DataFrame:
    cfg = star.cfg
    ck = customer_kpi if customer_kpi is not None else marts.mart_customer_kpi(star)
    nk = nps_kpi if nps_kpi is not None else marts.mart_nps_kpi(star)
    ng = nps_group if nps_group is not None else marts.mart_nps_group(star, nk)
    dk = delivery_kpi if delivery_kpi is not None else marts.mart_delivery_kpi(star)
    pk = payment_kpi if payment_kpi is not None else marts.mart_payment_kpi(star)
    users = _cell(ck).select(F.col("active_users").alias("_m_users"), F.col("sessions").alias("_m_sessions"))
    ws = star.fact_web_session.where(marts.in_calendar(F.col("date_key"), cfg)).agg(
        F.count_distinct("active_customer_key").alias("_f_users"), F.count(F.lit(1)).alias("_f_sessions")
    )
    nps_total = _cell(nk, channel=ALL).select(F.col("responses").alias("_m_responses"))
    nf = star.fact_nps_response.where(marts.in_calendar(F.col("date_key"), cfg)).agg(F.count(F.lit(1)).alias("_f_responses"))
    groups = (
        ng.groupBy("period_type", "period", "channel").agg(F.sum("responses").alias("_g"))
        .join(nk.select("period_type", "period", "channel", "responses"), ["period_type", "period", "channel"], "full")
        .agg(F.count_if(~F.coalesce(F.col("_g") == F.col("responses"), F.lit(False))).alias("_group_mismatch"))
    )
    deliveries = _cell(dk, channel=ALL, province=ALL).select(F.col("delivered_shipments").alias("_m_delivered"))
    df_ = marts.delivered_shipments(star).agg(F.count(F.lit(1)).alias("_f_delivered"))
    payments = _cell(pk, channel=ALL, payment_method=ALL).select(F.col("payments").alias("_m_payments"))
    pf = star.fact_payment.where(marts.in_calendar(F.col("order_date_key"), cfg)).agg(F.count(F.lit(1)).alias("_f_payments"))
    r = fold_one_row(users, ws, nps_total, nf, groups, deliveries, df_, payments, pf)

    def eq(a: str, b: str):
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    return r.select(
        eq("_m_users", "_f_users").alias("users_ok"),
        eq("_m_sessions", "_f_sessions").alias("sessions_ok"),
        eq("_m_responses", "_f_responses").alias("nps_ok"),
        (F.col("_group_mismatch") == 0).alias("nps_groups_ok"),
        eq("_m_delivered", "_f_delivered").alias("deliveries_ok"),
        eq("_m_payments", "_f_payments").alias("payments_ok"),
    )


# Load constraints of the star: primary keys, foreign keys and NOT NULL.

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_channel": "channel_key",
    "dim_province": "province_key",
    "dim_store": "store_key",
    "dim_customer": "customer_key",
    "dim_order_status": "order_status_key",
    "dim_payment_method": "payment_method_key",
    "dim_traffic_source": "traffic_source_key",
    "dim_device": "device_key",
    "fact_sales_order": "order_id",
    "fact_sales_order_item": "order_item_id",
    "fact_payment": "payment_id",
    "fact_shipment": "shipment_id",
    "fact_web_session": "session_id",
    "fact_nps_response": "nps_id",
}
KEY_DIMENSION = {
    "order_date_key": "dim_date",
    "paid_date_key": "dim_date",
    "shipped_date_key": "dim_date",
    "delivered_date_key": "dim_date",
    "date_key": "dim_date",
    "customer_key": "dim_customer",
    "active_customer_key": "dim_customer",
    "product_key": "dim_product",
    "channel_key": "dim_channel",
    "province_key": "dim_province",
    "store_key": "dim_store",
    "order_status_key": "dim_order_status",
    "payment_method_key": "dim_payment_method",
    "traffic_source_key": "dim_traffic_source",
    "device_key": "dim_device",
}
NULLABLE_KEYS = {"paid_date_key", "shipped_date_key", "delivered_date_key", "active_customer_key"}
NULLABLE_COLUMNS = {
    "ticket_amount",
    "ticket_net_amount",
    "minutes_to_pay",
    "hours_to_ship",
    "days_to_deliver",
    "days_order_to_door",
    "duration_seconds",
    "carrier",
    "comment",
}
CONSTRAINT_SCHEMA = "kind string, table_name string, column_name string, violations bigint"


def star_constraints(star: Star) -> DataFrame:
    """One row per violated constraint: ``kind, table_name, column_name, violations``.

    Each table is checked with one aggregate pass (NULL counts) plus one
    grouped pass for its primary key and one anti join per foreign key, on its distinct values.
    """
    parts = []
    for table in DIMENSIONS + FACTS:
        df = star[table]
        pk = PRIMARY_KEYS[table]
        dup = (
            df.groupBy(pk)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.sum(F.when(F.col(pk).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("violations"))
        )
        parts.append(dup.select(F.lit("primary_key").alias("kind"), F.lit(table).alias("table_name"), F.lit(pk).alias("column_name"), "violations"))
        if table in FACTS:
            for col in df.columns:
                if col in KEY_DIMENSION and col != pk:
                    dim = KEY_DIMENSION[col]
                    keys = star[dim].select(F.col(PRIMARY_KEYS[dim]).alias("_k")).distinct()
                    if dim != "dim_customer":
                        keys = F.broadcast(keys) if dim in ("dim_date", "dim_channel", "dim_order_status", "dim_payment_method", "dim_traffic_source", "dim_device") else star.small(keys)
                    # Counted by value first: one key, such as that of anonymous customers, can hold most rows.
                    vals = df.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
                    if col in NULLABLE_KEYS:
                        vals = vals.where(F.col("_k").isNotNull())
                    bad = vals.join(keys, vals["_k"].eqNullSafe(keys["_k"]), "left_anti")
                    parts.append(
                        bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
                            F.lit("foreign_key").alias("kind"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations"
                        )
                    )
            not_null = [c for c in df.columns if c not in NULLABLE_COLUMNS and c not in NULLABLE_KEYS and c != pk]
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
            parts.append(
                counts.select(
                    F.inline(
                        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in not_null])
                    )
                ).select(F.lit("not_null").alias("kind"), F.lit(table).alias("table_name"), "column_name", "violations")
            )
    cust = star.dim_customer.agg(
        F.count_if(F.col("full_name").isNull()).alias("full_name"), F.count_if(F.col("status").isNull()).alias("status")
    )
    parts.append(
        cust.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in ("full_name", "status")]))
        ).select(F.lit("not_null").alias("kind"), F.lit("dim_customer").alias("table_name"), "column_name", "violations")
    )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.where(F.col("violations") > 0).select("kind", "table_name", "column_name", F.col("violations").cast("bigint"))
