"""Headline KPIs and exploration reports over the star.

Every report aggregates its fact first and derives percentages and means from
the aggregated sums, so shares are windows over a handful of groups rather than
over fact rows. One-row reports that combine several facts stack the partial
one-row aggregates and fold them with a final aggregate instead of cross
joining them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import ORDER_STATUSES
from tillstar.functions.columns import MONEY_SUM, TENTHS_SUM, double_ratio, key_in_years_months, key_year_month, ratio
from tillstar.operators.keys import literal_lookup
from tillstar.operators.percentile import p90_floor_tenth, p90_from_histogram
from tillstar.plans import marts
from tillstar.plans.marts import (
    DEVICE_CODES,
    METHOD_CODES,
    SOURCE_CODES,
    channel_code,
    in_calendar,
    mart_sales_kpi,
    with_province_name,
)
from tillstar.plans.star import Star

MILLION = 1000000
STATUS_CODES = tuple((key, code) for key, code, _, _ in ORDER_STATUSES)


def fold_one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a join."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def pct(num: Column, den: Column, digits: int = 1) -> Column:
    """``100 * num / den`` for counts, rounded half away from zero."""
    return ratio(num.cast("decimal(20,0)") * 100, den, digits, "decimal(23,0)")


def kpi_cards(star: Star) -> DataFrame:
    so = star.fact_sales_order.agg(
        F.sum("sales_amount").alias("_gross"),
        F.sum("sales_net_amount").alias("_net"),
        F.sum("sale_count").alias("_orders"),
        F.sum("ticket_amount").alias("_t"),
        F.count("ticket_amount").alias("_tn"),
        F.sum("ticket_net_amount").alias("_tnet"),
        F.count("ticket_net_amount").alias("_tnetn"),
    )
    users = star.fact_web_session.agg(F.count_distinct("active_customer_key").alias("_users"))
    nps = star.fact_nps_response.agg(F.sum("nps_points").alias("_points"), F.count(F.lit(1)).alias("_responses"))
    row = fold_one_row(so, users, nps)
    return row.select(
        ratio(F.col("_gross"), F.lit(MILLION), 1, MONEY_SUM).alias("gross_sales_m"),
        ratio(F.col("_net"), F.lit(MILLION), 1, "decimal(23,2)").alias("net_sales_m"),
        F.col("_orders").cast("bigint").alias("sale_orders"),
        ratio(F.col("_t"), F.col("_tn") * 1000, 1, MONEY_SUM).alias("ticket_k"),
        ratio(F.col("_tnet"), F.col("_tnetn") * 1000, 1, "decimal(23,2)").alias("ticket_net_k"),
        ratio(F.col("_users"), F.lit(1000), 2).alias("active_users_k"),
        ratio(F.col("_points"), F.col("_responses"), 1).alias("nps"),
    )


def sales_breakdown(star: Star) -> DataFrame:
    s = star.fact_sales_order.where(F.col("is_sale")).agg(
        *[F.sum(c).alias(c) for c in ("subtotal", "tax_amount", "shipping_fee", "sales_net_amount", "sales_amount")]
    )

    def m(c: str) -> Column:
        return ratio(F.col(c), F.lit(MILLION), 1, "decimal(23,2)")

    return s.select(
        m("subtotal").alias("subtotal_m"),
        m("tax_amount").alias("tax_m"),
        m("shipping_fee").alias("shipping_m"),
        m("sales_net_amount").alias("net_sales_m"),
        m("sales_amount").alias("gross_sales_m"),
    )


def monthly_sales_by_channel(star: Star) -> DataFrame:
    f = star.fact_sales_order.where(in_calendar(F.col("order_date_key"), star.cfg))
    g = f.groupBy(
        key_year_month(F.col("order_date_key")).alias("year_month"), channel_code(F.col("channel_key")).alias("channel")
    ).agg(F.sum("sales_amount").alias("_sales"), F.count_if("is_sale").alias("sale_orders"))
    return g.select(
        "year_month",
        "channel",
        ratio(F.col("_sales"), F.lit(MILLION), 2, MONEY_SUM).alias("sales_m"),
        F.col("sale_orders").cast("bigint"),
        ratio(F.col("_sales"), F.col("sale_orders"), 0, MONEY_SUM).alias("ticket"),
    )


def monthly_active_users(star: Star) -> DataFrame:
    f = star.fact_web_session.where(in_calendar(F.col("date_key"), star.cfg))
    g = f.groupBy(key_year_month(F.col("date_key")).alias("year_month")).agg(
        F.count_distinct(F.when(F.col("is_logged_in"), F.col("customer_key"))).alias("active_users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_logged_in").alias("_logged"),
    )
    return g.select("year_month", "active_users", "sessions", pct(F.col("_logged"), F.col("sessions")).alias("logged_pct"))


def active_user_definitions(star: Star) -> DataFrame:
    g = star.fact_web_session.agg(
        F.count_distinct("active_customer_key").alias("identified_customers"),
        F.count_if(F.col("active_customer_key").isNull()).alias("anonymous_sessions"),
    )
    return g.select(
        "identified_customers", "anonymous_sessions", (F.col("identified_customers") + F.col("anonymous_sessions")).alias("combined")
    )


def _nps_from_flags() -> Column:
    return ratio((F.col("_prom") - F.col("_det")) * 100, F.col("responses"), 1, "decimal(22,0)")


def monthly_nps_by_channel(star: Star) -> DataFrame:
    f = star.fact_nps_response.where(in_calendar(F.col("date_key"), star.cfg))
    g = f.groupBy(
        key_year_month(F.col("date_key")).alias("year_month"), channel_code(F.col("channel_key")).alias("channel")
    ).agg(F.count(F.lit(1)).alias("responses"), F.sum("is_promoter").alias("_prom"), F.sum("is_detractor").alias("_det"))
    return g.select("year_month", "channel", "responses", _nps_from_flags().alias("nps"))


def sales_by_province(star: Star) -> DataFrame:
    g = star.fact_sales_order.groupBy("province_key").agg(F.sum("sales_amount").alias("_sales"))
    named = with_province_name(g, star)
    # One row per province: the window spans a catalogue-sized frame.
    total = F.sum("_sales").over(Window.partitionBy())
    return named.select(
        "province",
        ratio(F.col("_sales"), F.lit(MILLION), 2, MONEY_SUM).alias("sales_m"),
        ratio(F.col("_sales") * 100, total, 1, "decimal(25,2)", "decimal(32,2)").alias("share_pct"),
    )


def monthly_product_ranking(star: Star) -> DataFrame:
    lines = star.fact_sales_order_item.where(F.col("is_sale") & in_calendar(F.col("order_date_key"), star.cfg))
    products = star.small(star.dim_product.select("product_key", F.col("name").alias("product")))
    by_key = lines.groupBy(key_year_month(F.col("order_date_key")).alias("year_month"), "product_key").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("_sales")
    )
    g = by_key.join(products, "product_key").groupBy("year_month", "product").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("_sales").cast("decimal(22,2)").alias("_sales")
    )
    month = Window.partitionBy("year_month")
    return g.select(
        "year_month",
        F.rank().over(month.orderBy(F.col("_sales").desc())).cast("int").alias("rank"),
        "product",
        "units",
        ratio(F.col("_sales"), F.lit(MILLION), 2, MONEY_SUM).alias("sales_m"),
        ratio(F.col("_sales") * 100, F.sum("_sales").over(month), 1, "decimal(25,2)", "decimal(32,2)").alias("share_pct"),
    )


def order_status_losses(star: Star) -> DataFrame:
    g = star.fact_sales_order.groupBy("order_status_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_amount")
    )
    return g.select(
        literal_lookup(F.col("order_status_key"), STATUS_CODES).cast("string").alias("status_code"),
        "orders",
        ratio(F.col("_amount"), F.lit(MILLION), 2, MONEY_SUM).alias("amount_m"),
        pct(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("orders_pct"),
    )


def payment_failure_rate(star: Star) -> DataFrame:
    g = star.fact_payment.groupBy("payment_method_key").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("payment_status") == "FAILED").alias("_failed")
    )
    return g.select(
        literal_lookup(F.col("payment_method_key"), METHOD_CODES).cast("string").alias("payment_method"),
        "payments",
        pct(F.col("_failed"), F.col("payments")).alias("failed_pct"),
    )


def delivery_by_province(star: Star) -> DataFrame:
    d = star.fact_shipment.where(F.col("shipment_status") == "DELIVERED")
    g = d.groupBy("province_key").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("days_order_to_door").alias("_sum"),
        F.count("days_order_to_door").alias("_n"),
    )
    hist = (
        d.where(F.col("days_order_to_door").isNotNull())
        .groupBy("province_key", (F.col("days_order_to_door") * 10).cast("bigint").alias("tenths"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    p90 = p90_from_histogram(hist, ["province_key"], "tenths", "n")
    out = with_province_name(g.join(p90, "province_key", "left"), star)
    return out.select(
        "province",
        "delivered",
        ratio(F.col("_sum"), F.col("_n"), 1, TENTHS_SUM).alias("avg_days"),
        F.when(F.col("p90_lo").isNotNull(), p90_floor_tenth()).alias("p90_days"),
    )


def traffic_by_source(star: Star) -> DataFrame:
    g = star.fact_web_session.groupBy("traffic_source_key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("is_logged_in").alias("_logged"),
        F.sum("duration_seconds").alias("_secs"),
        F.count("duration_seconds").alias("_n"),
    )
    return g.select(
        literal_lookup(F.col("traffic_source_key"), SOURCE_CODES).cast("string").alias("source"),
        "sessions",
        pct(F.col("_logged"), F.col("sessions")).alias("logged_pct"),
        ratio(F.col("_secs"), F.col("_n") * 60, 1).alias("avg_minutes"),
    )


def product_mix_by_channel(star: Star) -> DataFrame:
    lines = star.fact_sales_order_item.where(F.col("is_sale"))
    products = star.small(star.dim_product.select("product_key", F.col("name").alias("product")))
    by_key = lines.groupBy("channel_key", "product_key").agg(
        F.sum("quantity").alias("units"), F.sum("sales_line_total").alias("_sales")
    )
    g = by_key.join(products, "product_key").groupBy(channel_code(F.col("channel_key")).alias("channel"), "product").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("_sales").cast("decimal(22,2)").alias("_sales")
    )
    total = F.sum("_sales").over(Window.partitionBy("channel"))
    return g.select(
        "channel", "product", "units", ratio(F.col("_sales") * 100, total, 1, "decimal(25,2)", "decimal(32,2)").alias("share_pct")
    )


def nps_distribution(star: Star) -> DataFrame:
    g = star.fact_nps_response.groupBy(channel_code(F.col("channel_key")).alias("channel"), "nps_group").agg(
        F.count(F.lit(1)).alias("responses")
    )
    return g.select(
        "channel", "nps_group", "responses", pct(F.col("responses"), F.sum("responses").over(Window.partitionBy("channel"))).alias("pct")
    )


def nps_vs_delivery(star: Star) -> DataFrame:
    cfg = star.cfg
    n = star.fact_nps_response.where((F.col("channel_key") == 1) & in_calendar(F.col("date_key"), cfg))
    nps = n.groupBy(key_year_month(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("responses"), F.sum("is_promoter").alias("_prom"), F.sum("is_detractor").alias("_det")
    )
    d = star.fact_shipment.where((F.col("shipment_status") == "DELIVERED") & in_calendar(F.col("delivered_date_key"), cfg))
    deliveries = d.groupBy(key_year_month(F.col("delivered_date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.sum("days_to_deliver").alias("_sum"), F.count("days_to_deliver").alias("_n")
    )
    return nps.join(deliveries, "month", "left").select(
        "month",
        "responses",
        _nps_from_flags().alias("nps_online"),
        "delivered",
        ratio(F.col("_sum"), F.col("_n"), 1, TENTHS_SUM).alias("avg_days_to_deliver"),
    )


def _months_1_to_n(key: Column, cfg) -> Column:
    """Months 1..last growth month of every calendar year, as key ranges."""
    years = range(cfg.calendar_start.year, cfg.calendar_end.year + 1)
    return key_in_years_months(key, years, 1, cfg.growth_last_month)


def growth_drivers(star: Star) -> DataFrame:
    cfg = star.cfg
    f = star.fact_sales_order.where(
        F.col("is_sale") & in_calendar(F.col("order_date_key"), cfg) & _months_1_to_n(F.col("order_date_key"), cfg)
    )
    g = f.groupBy(F.floor(F.col("order_date_key") / 10000).cast("int").alias("year")).agg(
        F.sum("sales_amount").alias("_sales"),
        F.count(F.lit(1)).alias("sale_orders"),
        F.count_distinct(F.when(F.col("customer_key") != -1, F.col("customer_key"))).alias("buyers"),
    )
    return g.select(
        "year",
        ratio(F.col("_sales"), F.lit(MILLION), 1, MONEY_SUM).alias("sales_m"),
        "sale_orders",
        "buyers",
        ratio(F.col("_sales"), F.col("sale_orders") * 1000, 2, MONEY_SUM).alias("ticket_k"),
    )


def sessions_by_device(star: Star) -> DataFrame:
    g = star.fact_web_session.groupBy("device_key").agg(F.count(F.lit(1)).alias("sessions"))
    return g.select(
        literal_lookup(F.col("device_key"), DEVICE_CODES).cast("string").alias("device"),
        "sessions",
        pct(F.col("sessions"), F.sum("sessions").over(Window.partitionBy())).alias("pct"),
    )


def nps_by_home_province(star: Star) -> DataFrame:
    # Reduce responses to one row per customer before joining the (large)
    # customer dimension; the anonymous member is one row, not a hot key.
    per_customer = (
        star.fact_nps_response.where(F.col("channel_key") == 1)
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("nps_points").alias("_points"))
    )
    customers = star.dim_customer.select("customer_key", F.col("province_name").alias("province"))
    g = per_customer.join(customers, "customer_key").groupBy("province").agg(
        F.sum("_n").alias("responses"), F.sum("_points").alias("_points")
    )
    return g.select("province", F.col("responses").cast("bigint"), ratio(F.col("_points"), F.col("responses"), 1).alias("nps"))


def orders_per_customer(star: Star) -> DataFrame:
    cfg = star.cfg
    f = star.fact_sales_order.where(
        F.col("is_sale")
        & (F.col("customer_key") != -1)
        & in_calendar(F.col("order_date_key"), cfg)
        & _months_1_to_n(F.col("order_date_key"), cfg)
    )
    g = f.groupBy(F.floor(F.col("order_date_key") / 10000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("sale_orders"), F.count_distinct("customer_key").alias("buyers")
    )
    return g.select("year", "sale_orders", "buyers", double_ratio(F.col("sale_orders"), F.col("buyers")).alias("orders_per_buyer"))


def store_fulfilment_split(star: Star) -> DataFrame:
    src = star.src
    stores = star.small(src.store.select("store_id", F.col("address_id").alias("_store_addr")))
    rows = src.sales_order.where(F.col("channel_id") == 2).join(stores, "store_id")
    carry = F.col("shipping_address_id") == F.col("_store_addr")
    g = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), F.count_if(carry).alias("carry_out"))
    return g.select(
        "store_id",
        "orders",
        "carry_out",
        (F.col("orders") - F.col("carry_out")).alias("delivered_home"),
        double_ratio(F.col("carry_out"), F.col("orders")).alias("carry_out_share"),
    )


def headline_by_channel(star: Star, sales_kpi: DataFrame | None = None) -> DataFrame:
    k = sales_kpi if sales_kpi is not None else mart_sales_kpi(star)
    return k.where((F.col("period_type") == "total") & (F.col("province") == "all")).select(
        "channel", "sales_amount", "sales_net_amount", "sale_orders", "ticket_amount", "ticket_net_amount", "ticket_no_shipping"
    )


def cohort_orders(star: Star) -> DataFrame:
    """Sales of each signup cohort by months since signup.

    Per cohort month (the month a customer signed up) and number of months
    between signup and order: the cohort's size, the customers who bought,
    their sale orders and sales, and the share of the cohort that bought.
    Orders are first reduced to (customer, month), so a customer with many
    orders (the walk-in account) is one row per month before the join with
    the customer dimension.
    """
    f = star.fact_sales_order.where(
        F.col("is_sale") & (F.col("customer_key") != -1) & in_calendar(F.col("order_date_key"), star.cfg)
    )
    per_customer = f.groupBy("customer_key", key_year_month(F.col("order_date_key")).alias("_order_month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("sales_amount").alias("_sales")
    )
    customers = star.dim_customer.where((F.col("customer_key") != -1) & F.col("cohort_month").isNotNull())
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))

    def month_number(ym: str):
        return F.substring(F.col(ym), 1, 4).cast("int") * 12 + F.substring(F.col(ym), 6, 2).cast("int")

    joined = per_customer.join(customers.select("customer_key", "cohort_month"), "customer_key")
    g = joined.groupBy(
        "cohort_month", (month_number("_order_month") - month_number("cohort_month")).alias("months_since_signup")
    ).agg(
        F.count_distinct("customer_key").alias("buyers"),
        F.sum("_orders").cast("bigint").alias("sale_orders"),
        F.sum("_sales").cast("decimal(22,2)").alias("sales_amount"),
    )
    out = g.join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        F.col("months_since_signup").cast("int"),
        F.col("cohort_customers").cast("bigint"),
        F.col("buyers").cast("bigint"),
        "sale_orders",
        "sales_amount",
        ratio(F.col("buyers"), F.col("cohort_customers"), 4).alias("buyer_share"),
    )


def carrier_delivery_monthly(star: Star) -> DataFrame:
    """Delivery performance of each carrier by delivery month.

    Per delivery month and carrier: delivered shipments, mean and 90th
    percentile of ship-to-door days (the percentile exact from a histogram
    of tenths, rounded down to a tenth) and the share delivered more than
    the late threshold after the order. Shows which carrier drives slow months.
    """
    d = marts.delivered_shipments(star)
    g = d.groupBy(F.col("year_month").alias("month"), "carrier").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("days_to_deliver").alias("_sum"),
        F.count("days_to_deliver").alias("_n"),
        F.count_if(F.col("days_order_to_door") > F.lit(star.cfg.late_days)).alias("_late"),
    )
    hist = (
        d.where(F.col("days_to_deliver").isNotNull())
        .groupBy(F.col("year_month").alias("month"), "carrier", (F.col("days_to_deliver") * 10).cast("bigint").alias("tenths"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    p90 = p90_from_histogram(hist, ["month", "carrier"], "tenths", "n")
    out = g.join(p90, ["month", "carrier"], "left")
    return out.select(
        "month",
        "carrier",
        "delivered",
        ratio(F.col("_sum"), F.col("_n"), 1, TENTHS_SUM).alias("avg_days_to_deliver"),
        F.when(F.col("p90_lo").isNotNull(), p90_floor_tenth()).alias("p90_days_to_deliver"),
        ratio(F.col("_late"), F.col("delivered"), 4).alias("late_share"),
    )
