"""KPI marts: one row per period and filter combination, totals included.

Every mart follows the same plan: filter the fact to the calendar, reduce it
to month grain with additive partial measures (a shuffle whose output size is
bounded by months x dimension members), fan the small result out to its three
periods, roll the filter dimensions up with grouping sets, and only then
derive ratios. Non-additive measures are reduced to an additive form first:
distinct users to (month, customer) pairs, the 90th percentile to a histogram
of tenths. Ranks and shares run as windows over the aggregated cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import ALL, CHANNELS, DEVICES, MONTH_ABBREVIATIONS, ORDER_STATUSES, PAYMENT_METHODS, TRAFFIC_SOURCES, WarehouseConfig
from tillstar.functions.columns import MONEY_SUM, TENTHS_SUM, exact_div, key_in_years_months, key_year_month, ratio, rounded
from tillstar.operators.keys import literal_lookup
from tillstar.operators.percentile import p90_floor_tenth, p90_from_histogram
from tillstar.operators.periods import period_rows, rollup_all, with_periods
from tillstar.plans.star import Star

PERIOD = ["period_type", "period"]
CHANNEL_CODES = tuple((key, code) for key, _, code, _ in CHANNELS)
SOURCE_CODES = tuple((key, code) for key, code, _, _ in TRAFFIC_SOURCES)
DEVICE_CODES = tuple((key, code) for key, code, _ in DEVICES)
METHOD_CODES = tuple((key, code) for key, code, _ in PAYMENT_METHODS)


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def in_calendar(key: Column, cfg: WarehouseConfig) -> Column:
    """The date key lies in the reporting calendar (a contiguous day range)."""
    return key.between(_key(cfg.calendar_start), _key(cfg.calendar_end))


def channel_code(key: Column) -> Column:
    return literal_lookup(key, CHANNEL_CODES).cast("string")


def province_names(star: Star) -> DataFrame:
    return star.small(star.dim_province.select("province_key", F.col("name").alias("province")))


def with_province_name(df: DataFrame, star: Star) -> DataFrame:
    """Replace ``province_key`` by the dimension's province name ('Unknown' for -1)."""
    return df.join(province_names(star), "province_key", "left").drop("province_key")


def _sum(c: str, type_: str | None = None) -> Column:
    s = F.sum(c)
    return (s.cast(type_) if type_ else s).alias(c)


def date_periods(star: Star) -> DataFrame:
    return star.dim_date.select("date_key", F.inline(period_rows(F.col("year_month"))))


def order_periods(star: Star) -> DataFrame:
    f = star.fact_sales_order
    rows = f.select(
        F.inline(period_rows(key_year_month(F.col("order_date_key")))),
        channel_code(F.col("channel_key")).alias("channel"),
        "province_key",
        "order_id",
        "order_status_key",
        "is_sale",
        "total_amount",
        "sales_amount",
        "sale_count",
    )
    named = with_province_name(rows, star)
    return named.select(*PERIOD, "channel", "province", "order_id", "order_status_key", "is_sale", "total_amount", "sales_amount", "sale_count")


# Sales


def _sales_monthly(star: Star, extra_keys: list[str] = ()) -> DataFrame:
    f = star.fact_sales_order.where(in_calendar(F.col("order_date_key"), star.cfg))
    sale = F.col("is_sale")
    monthly = f.groupBy(
        key_year_month(F.col("order_date_key")).alias("year_month"), "channel_key", "province_key", *extra_keys
    ).agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.sum("sale_count").alias("sale_orders"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("sales_net_amount").alias("sales_net_amount"),
        F.sum(F.when(sale, F.col("tax_amount"))).alias("sales_tax_amount"),
        F.sum(F.when(sale, F.col("shipping_fee"))).alias("sales_shipping_amount"),
        F.sum(F.when(~sale, F.col("total_amount"))).alias("non_sale_amount"),
        F.sum("total_amount").alias("total_amount"),
    )
    return with_province_name(monthly.withColumn("channel", channel_code(F.col("channel_key"))).drop("channel_key"), star)


def mart_sales_kpi(star: Star) -> DataFrame:
    monthly = _sales_monthly(star)
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD,
        ["channel", "province"],
        [
            F.sum("orders_total").alias("orders_total"),
            F.sum("sale_orders").alias("sale_orders"),
            _sum("sales_amount", "decimal(22,2)"),
            _sum("sales_net_amount", "decimal(23,2)"),
            _sum("sales_tax_amount", "decimal(22,2)"),
            _sum("sales_shipping_amount", "decimal(22,2)"),
            _sum("non_sale_amount", "decimal(22,2)"),
        ],
    )
    sales, orders = F.col("sales_amount"), F.col("sale_orders")
    return rolled.select(
        *PERIOD,
        "channel",
        "province",
        F.col("orders_total").cast("bigint"),
        orders.cast("bigint").alias("sale_orders"),
        (F.col("orders_total") - orders).cast("bigint").alias("non_sale_orders"),
        ratio(orders, F.col("orders_total"), 4).alias("sale_order_share"),
        "sales_amount",
        "sales_net_amount",
        "sales_tax_amount",
        "sales_shipping_amount",
        "non_sale_amount",
        ratio(sales, orders, 2, MONEY_SUM).alias("ticket_amount"),
        ratio(F.col("sales_net_amount"), orders, 2, "decimal(23,2)").alias("ticket_net_amount"),
        ratio(sales - F.coalesce(F.col("sales_shipping_amount"), F.lit(0)), orders, 2, "decimal(23,2)").alias("ticket_no_shipping"),
    )


def mart_order_status(star: Star) -> DataFrame:
    monthly = _sales_monthly(star, ["order_status_key"])
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD + ["order_status_key"],
        ["channel", "province"],
        [F.sum("orders_total").alias("orders"), _sum("total_amount", "decimal(22,2)")],
    )
    status = star.spark.createDataFrame(
        list(ORDER_STATUSES), "order_status_key int, status_code string, status_description string, is_sale boolean"
    )
    return rolled.join(F.broadcast(status), "order_status_key").select(
        *PERIOD, "channel", "province", "status_code", "status_description", "is_sale", F.col("orders").cast("bigint"), "total_amount"
    )


def mart_sales_product(star: Star) -> DataFrame:
    lines = star.fact_sales_order_item.where(F.col("is_sale") & in_calendar(F.col("order_date_key"), star.cfg))
    products = star.small(star.dim_product.select("product_key", F.col("name").alias("product")))
    monthly = (
        lines.groupBy(key_year_month(F.col("order_date_key")).alias("year_month"), "channel_key", "province_key", "product_key")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("sales_line_amount"))
        .join(products, "product_key")
        .drop("product_key")
        .withColumn("channel", channel_code(F.col("channel_key")))
        .drop("channel_key")
    )
    monthly = with_province_name(monthly, star)
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD + ["product"],
        ["channel", "province"],
        [F.sum("units").cast("bigint").alias("units"), _sum("sales_line_amount", "decimal(22,2)")],
    )
    cell = Window.partitionBy(*PERIOD, "channel", "province")
    return rolled.select(
        *PERIOD,
        "channel",
        "province",
        "product",
        "units",
        "sales_line_amount",
        F.rank().over(cell.orderBy(F.col("sales_line_amount").desc())).cast("int").alias("rank_in_period"),
        ratio(F.col("sales_line_amount"), F.sum("sales_line_amount").over(cell), 4, MONEY_SUM, "decimal(38,2)").alias(
            "share_of_period"
        ),
    )


def mart_product_leaders(star: Star, sales_product: DataFrame | None = None) -> DataFrame:
    sp = sales_product if sales_product is not None else mart_sales_product(star)
    months = sp.where((F.col("period_type") == "month") & (F.col("channel") == ALL) & (F.col("province") == ALL))
    by_month = Window.partitionBy("period")
    ranked = months.select(
        "product",
        (F.col("sales_line_amount") == F.max("sales_line_amount").over(by_month)).alias("_top_sales"),
        (F.col("units") == F.max("units").over(by_month)).alias("_top_units"),
    )
    return ranked.groupBy("product").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if("_top_sales").alias("months_top_sales"),
        F.count_if("_top_units").alias("months_top_units"),
    )


# Sessions


def _sessions_in_calendar(star: Star) -> DataFrame:
    f = star.fact_web_session.where(in_calendar(F.col("date_key"), star.cfg))
    return f.withColumn("year_month", key_year_month(F.col("date_key")))


def _period_users(sessions: DataFrame) -> DataFrame:
    """Distinct active customers per period, from (month, customer) pairs."""
    pairs = sessions.where(F.col("active_customer_key").isNotNull()).select("year_month", "active_customer_key").distinct()
    return with_periods(pairs).groupBy(*PERIOD).agg(F.count_distinct("active_customer_key").alias("active_users"))


def mart_customer_kpi(star: Star) -> DataFrame:
    s = _sessions_in_calendar(star)
    counts = s.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_logged_in").alias("logged_sessions")
    )
    per_period = with_periods(counts).groupBy(*PERIOD).agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("logged_sessions").cast("bigint").alias("logged_sessions")
    )
    users = _period_users(s)
    return per_period.join(users, PERIOD, "left").select(
        *PERIOD,
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        "sessions",
        "logged_sessions",
        ratio(F.col("logged_sessions"), F.col("sessions"), 4).alias("logged_share"),
    )


def mart_session_mix(star: Star) -> DataFrame:
    s = _sessions_in_calendar(star)
    counts = s.groupBy("year_month", "traffic_source_key", "device_key").agg(F.count(F.lit(1)).alias("n"))
    labelled = with_periods(counts).select(
        *PERIOD,
        F.inline(
            F.array(
                F.struct(F.lit("source").alias("breakdown"), literal_lookup(F.col("traffic_source_key"), SOURCE_CODES).cast("string").alias("label")),
                F.struct(F.lit("device").alias("breakdown"), literal_lookup(F.col("device_key"), DEVICE_CODES).cast("string").alias("label")),
            )
        ),
        "n",
    )
    grouped = labelled.groupBy(*PERIOD, "breakdown", "label").agg(F.sum("n").cast("bigint").alias("sessions"))
    w = Window.partitionBy(*PERIOD, "breakdown")
    return grouped.select(
        *PERIOD, "breakdown", "label", "sessions", ratio(F.col("sessions"), F.sum("sessions").over(w), 4).alias("share")
    )


# Survey


def mart_nps_kpi(star: Star) -> DataFrame:
    f = star.fact_nps_response.where(in_calendar(F.col("date_key"), star.cfg))
    monthly = f.groupBy(key_year_month(F.col("date_key")).alias("year_month"), channel_code(F.col("channel_key")).alias("channel")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("is_promoter").alias("promoters"),
        F.sum("is_passive").alias("passives"),
        F.sum("is_detractor").alias("detractors"),
        F.sum("nps_points").alias("points"),
    )
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD,
        ["channel"],
        [F.sum(c).cast("bigint").alias(c) for c in ("responses", "promoters", "passives", "detractors", "points")],
    )
    r = F.col("responses")
    return rolled.select(
        *PERIOD,
        "channel",
        "responses",
        "promoters",
        "passives",
        "detractors",
        ratio(F.col("promoters"), r, 4).alias("promoter_share"),
        ratio(F.col("detractors"), r, 4).alias("detractor_share"),
        ratio(F.col("points"), r, 1).alias("nps"),
    )


def mart_nps_group(star: Star, nps_kpi: DataFrame | None = None) -> DataFrame:
    k = nps_kpi if nps_kpi is not None else mart_nps_kpi(star)
    groups = k.select(
        *PERIOD,
        "channel",
        "responses",
        F.inline(
            F.array(
                F.struct(F.lit("Promoter").alias("nps_group"), F.lit(1).alias("sort_order"), F.col("promoters").alias("n")),
                F.struct(F.lit("Passive").alias("nps_group"), F.lit(2).alias("sort_order"), F.col("passives").alias("n")),
                F.struct(F.lit("Detractor").alias("nps_group"), F.lit(3).alias("sort_order"), F.col("detractors").alias("n")),
            )
        ),
    )
    return groups.select(
        *PERIOD,
        "channel",
        "nps_group",
        F.col("sort_order").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("responses"),
        ratio(F.coalesce(F.col("n"), F.lit(0)), F.col("responses"), 4).alias("share"),
    )


# Delivery


def delivered_shipments(star: Star) -> DataFrame:
    f = star.fact_shipment
    return f.where((F.col("shipment_status") == "DELIVERED") & in_calendar(F.col("delivered_date_key"), star.cfg)).withColumn(
        "year_month", key_year_month(F.col("delivered_date_key"))
    )


def mart_delivery_kpi(star: Star) -> DataFrame:
    d = delivered_shipments(star).withColumn("channel", channel_code(F.col("channel_key")))
    durations = ("hours_to_ship", "days_to_deliver", "days_order_to_door")
    monthly = d.groupBy("year_month", "channel", "province_key").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("days_order_to_door") > F.lit(star.cfg.late_days)).alias("late"),
        *[F.sum(c).alias(f"{c}_sum") for c in durations],
        *[F.count(c).alias(f"{c}_n") for c in durations],
    )
    monthly = with_province_name(monthly, star)
    cells = ["channel", "province"]
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD,
        cells,
        [F.sum(c).alias(c) for c in monthly.columns if c not in ("year_month", "channel", "province")],
    )
    # Histogram of order-to-door tenths per month and cell, rolled up the same way.
    hist_monthly = (
        d.where(F.col("days_order_to_door").isNotNull())
        .groupBy("year_month", "channel", "province_key", (F.col("days_order_to_door") * 10).cast("bigint").alias("tenths"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hist = rollup_all(with_periods(with_province_name(hist_monthly, star)), PERIOD + ["tenths"], cells, [F.sum("n").alias("n")])
    p90 = p90_from_histogram(hist, PERIOD + cells, "tenths", "n")
    out = rolled.join(p90, PERIOD + cells, "left")

    def avg(c: str) -> Column:
        return ratio(F.col(f"{c}_sum"), F.col(f"{c}_n"), 1, TENTHS_SUM)

    return out.select(
        *PERIOD,
        *cells,
        F.col("delivered").cast("bigint").alias("delivered_shipments"),
        avg("hours_to_ship").alias("avg_hours_to_ship"),
        avg("days_to_deliver").alias("avg_days_to_deliver"),
        avg("days_order_to_door").alias("avg_days_order_to_door"),
        F.when(F.col("p90_lo").isNotNull(), p90_floor_tenth()).alias("p90_days_order_to_door"),
        ratio(F.col("late"), F.col("delivered"), 4).alias("late_share"),
    )


# Payments


def mart_payment_kpi(star: Star) -> DataFrame:
    f = star.fact_payment.where(in_calendar(F.col("order_date_key"), star.cfg))
    monthly = f.groupBy(
        key_year_month(F.col("order_date_key")).alias("year_month"),
        channel_code(F.col("channel_key")).alias("channel"),
        literal_lookup(F.col("payment_method_key"), METHOD_CODES).cast("string").alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == "PAID").alias("paid"),
        F.count_if(F.col("payment_status") == "FAILED").alias("failed"),
    )
    rolled = rollup_all(
        with_periods(monthly),
        PERIOD,
        ["channel", "payment_method"],
        [F.sum(c).cast("bigint").alias(c) for c in ("payments", "paid", "failed")],
    )
    return rolled.select(
        *PERIOD, "channel", "payment_method", "payments", "paid", "failed", ratio(F.col("failed"), F.col("payments"), 4).alias("failed_share")
    )


# Growth


GROWTH_KPIS = (
    (1, "gross_sales", "money"),
    (2, "net_sales", "money"),
    (3, "online_sales", "money"),
    (4, "store_sales", "money"),
    (5, "sale_orders", "count"),
    (6, "buyers", "count"),
    (7, "ticket", "money"),
    (8, "active_users", "count"),
    (9, "nps", "score"),
)
GROWTH_VALUE = "decimal(30,8)"


def mart_growth(star: Star) -> DataFrame:
    cfg = star.cfg
    years = (cfg.growth_base_year, cfg.growth_current_year)

    def window(f: DataFrame, key: str) -> DataFrame:
        y = F.floor(F.col(key) / 10000).cast("int")
        return f.where(key_in_years_months(F.col(key), years, 1, cfg.growth_last_month)).withColumn("year", y)

    so = window(star.fact_sales_order, "order_date_key")
    sale = F.col("is_sale")
    sales = so.groupBy("year").agg(
        F.sum("sales_amount").alias("gross_sales"),
        F.sum("sales_net_amount").alias("net_sales"),
        F.sum(F.when(sale & (F.col("channel_key") == 1), F.col("sales_amount"))).alias("online_sales"),
        F.sum(F.when(sale & (F.col("channel_key") == 2), F.col("sales_amount"))).alias("store_sales"),
        F.sum("sale_count").alias("sale_orders"),
        F.count_distinct(F.when(sale & (F.col("customer_key") != -1), F.col("customer_key"))).alias("buyers"),
    )
    users = window(star.fact_web_session, "date_key").groupBy("year").agg(
        F.count_distinct("active_customer_key").alias("active_users")
    )
    nps = window(star.fact_nps_response, "date_key").groupBy("year").agg(
        F.sum("nps_points").alias("_points"), F.count(F.lit(1)).alias("_responses")
    )
    per_year = sales.join(users, "year").join(nps, "year").select(
        "year",
        *[F.col(c).cast(GROWTH_VALUE).alias(c) for c in ("gross_sales", "net_sales", "online_sales", "store_sales")],
        F.col("sale_orders").cast(GROWTH_VALUE).alias("sale_orders"),
        F.col("buyers").cast(GROWTH_VALUE).alias("buyers"),
        exact_div(F.col("gross_sales"), F.col("sale_orders"), MONEY_SUM).cast(GROWTH_VALUE).alias("ticket"),
        F.col("active_users").cast(GROWTH_VALUE).alias("active_users"),
        exact_div(F.col("_points"), F.col("_responses")).cast(GROWTH_VALUE).alias("nps"),
    )
    # Both years side by side: a conditional aggregate over at most two rows.
    names = [k for _, k, _ in GROWTH_KPIS]
    both = per_year.agg(
        F.count(F.lit(1)).alias("_years"),
        *[F.max(F.when(F.col("year") == years[0], F.col(k))).alias(f"{k}_base") for k in names],
        *[F.max(F.when(F.col("year") == years[1], F.col(k))).alias(f"{k}_current") for k in names],
    ).where(F.col("_years") == 2)
    rows = both.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(order).alias("sort_order"),
                        F.lit(k).alias("kpi"),
                        F.lit(unit).alias("unit"),
                        F.col(f"{k}_base").alias("base"),
                        F.col(f"{k}_current").alias("current"),
                    )
                    for order, k, unit in GROWTH_KPIS
                ]
            )
        )
    )
    points = F.col("kpi") == "nps"
    diff = F.col("current") - F.col("base")
    change = F.when(points, diff).otherwise(
        F.when(F.col("base") != 0, F.try_divide(diff * 100, F.col("base")))
    )
    return rows.select(
        F.col("sort_order").cast("int"),
        "kpi",
        "unit",
        rounded(F.col("base"), 2).alias("value_base"),
        rounded(F.col("current"), 2).alias("value_current"),
        F.when(F.col("base").isNotNull(), rounded(change, 1)).alias("change"),
        F.when(points, F.lit("points")).otherwise(F.lit("%")).alias("change_unit"),
    )


# Filter lists


def order_months(star: Star) -> DataFrame:
    f = star.fact_sales_order.where(in_calendar(F.col("order_date_key"), star.cfg))
    return f.select(key_year_month(F.col("order_date_key")).alias("period")).distinct()


def mart_dim_period(star: Star) -> DataFrame:
    months = order_months(star)
    abbr = F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS])
    month_no = F.substring(F.col("period"), 6, 2).cast("int")
    month_rows = months.select(
        "period",
        F.lit("month").alias("period_type"),
        F.concat(F.element_at(abbr, month_no), F.lit(" "), F.substring("period", 1, 4)).alias("period_label"),
        F.to_date(F.concat(F.col("period"), F.lit("-01"))).alias("period_start"),
    )
    year_rows = (
        months.groupBy(F.substring("period", 1, 4).alias("period"))
        .agg(F.min("period").alias("_first"), F.max("period").alias("_last"), F.count(F.lit(1)).alias("_n"))
        .select(
            "period",
            F.lit("year").alias("period_type"),
            F.when(F.col("_n") >= 12, F.col("period"))
            .otherwise(
                F.concat(
                    F.col("period"),
                    F.lit(" ("),
                    F.element_at(abbr, F.substring("_first", 6, 2).cast("int")),
                    F.lit("–"),
                    F.element_at(abbr, F.substring("_last", 6, 2).cast("int")),
                    F.lit(")"),
                )
            )
            .alias("period_label"),
            F.to_date(F.concat(F.col("_first"), F.lit("-01"))).alias("period_start"),
        )
    )
    total = star.spark.createDataFrame(
        [(ALL, "total", "Whole period", None)], "period string, period_type string, period_label string, period_start date"
    )
    rows = total.unionByName(year_rows).unionByName(month_rows)
    # At most 1 + years + months rows, bounded by the calendar.
    order = Window.orderBy(F.when(F.col("period_type") == "total", 0).when(F.col("period_type") == "year", 1).otherwise(2), "period")
    return rows.select("period", "period_type", "period_label", "period_start", F.row_number().over(order).cast("int").alias("sort_order"))


def mart_dim_channel(star: Star) -> DataFrame:
    rows = [(ALL, "All channels", 1)] + [(code, label, i + 2) for i, (_, _, code, label) in enumerate(CHANNELS)]
    return star.spark.createDataFrame(rows, "channel string, channel_label string, sort_order int")


def mart_dim_province(star: Star, sales_kpi: DataFrame | None = None) -> DataFrame:
    k = sales_kpi if sales_kpi is not None else mart_sales_kpi(star)
    values = k.select("province").distinct()
    # Bounded by the province catalogue plus 'all' and 'Unknown'.
    order = Window.orderBy(F.when(F.col("province") == ALL, 0).otherwise(1), "province")
    return values.select("province", F.row_number().over(order).cast("int").alias("sort_order"))


MARTS = {
    "mart_sales_kpi": mart_sales_kpi,
    "mart_order_status": mart_order_status,
    "mart_sales_product": mart_sales_product,
    "mart_product_leaders": mart_product_leaders,
    "mart_customer_kpi": mart_customer_kpi,
    "mart_session_mix": mart_session_mix,
    "mart_nps_kpi": mart_nps_kpi,
    "mart_nps_group": mart_nps_group,
    "mart_delivery_kpi": mart_delivery_kpi,
    "mart_payment_kpi": mart_payment_kpi,
    "mart_growth": mart_growth,
    "mart_dim_period": mart_dim_period,
    "mart_dim_channel": mart_dim_channel,
    "mart_dim_province": mart_dim_province,
}
