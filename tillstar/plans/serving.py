"""Dashboard-facing reports built from the marts.

The dashboard never re-aggregates: every value here is looked up from a mart
row (or a small, fixed set of them). Lookups are joins on the marts' keys;
the marts are small (periods x filter members), so these plans stay cheap
whatever the size of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import ALL
from tillstar.functions.columns import exact_div, key_in_months, key_year_month, normalize_text
from tillstar.operators.percentile import p90_from_histogram, p90_interpolated
from tillstar.operators.periods import with_periods
from tillstar.plans import marts
from tillstar.plans.star import Star


def kpi_slice(star: Star) -> DataFrame:
    return card_values(marts.mart_sales_kpi(star), marts.mart_customer_kpi(star), marts.mart_nps_kpi(star))


def card_values(sales: DataFrame, customers: DataFrame, nps: DataFrame) -> DataFrame:
    """The cards' values for every filter combination, looked up in the sales, customer and NPS marts."""
    c = customers.select("period_type", "period", "active_users")
    n = nps.select("period_type", "period", "channel", "nps")
    j = sales.join(c, ["period_type", "period"], "left").join(n, ["period_type", "period", "channel"], "left")
    return j.select(
        "period_type",
        "period",
        "channel",
        "province",
        F.col("sales_amount").alias("gross_sales"),
        F.col("sales_net_amount").alias("net_sales"),
        "sale_orders",
        F.col("ticket_amount").alias("ticket"),
        F.col("ticket_net_amount").alias("ticket_net"),
        "active_users",
        "nps",
    )


def monthly_series(star: Star, province: str = ALL, selected_period: str = ALL, sales_kpi: DataFrame | None = None, dim_period: DataFrame | None = None) -> DataFrame:
    k = sales_kpi if sales_kpi is not None else marts.mart_sales_kpi(star)
    periods = dim_period if dim_period is not None else marts.mart_dim_period(star)
    months = periods.where(F.col("period_type") == "month").select(F.col("period").alias("month"), "sort_order")
    cells = k.where((F.col("period_type") == "month") & (F.col("province") == province))
    # At most three channel rows per month: a conditional aggregate pivots them.
    pivot = cells.groupBy(F.col("period").alias("month")).agg(
        F.max(F.when(F.col("channel") == "ONLINE", F.col("sales_amount"))).alias("online_sales"),
        F.max(F.when(F.col("channel") == "OFFLINE", F.col("sales_amount"))).alias("offline_sales"),
        F.max(F.when(F.col("channel") == ALL, F.col("sales_amount"))).alias("total_sales"),
    )
    sel = F.lit(selected_period)
    in_sel = (sel == F.lit(ALL)) | (sel == F.col("month")) | (sel == F.substring("month", 1, 4))
    return (
        months.join(pivot, "month", "left")
        .orderBy("sort_order")
        .select("month", "online_sales", "offline_sales", "total_sales", in_sel.alias("in_selection"))
    )


def growth_trend(star: Star, growth: DataFrame | None = None) -> DataFrame:
    g = growth if growth is not None else marts.mart_growth(star)
    c = F.col("change")
    trend = F.when(c.isNull(), F.lit(None).cast("string")).when(F.abs(c) <= 1, "flat").when(c > 1, "up").otherwise("down")
    return g.select("kpi", "change", trend.alias("trend"))


def top_detractor_comments(star: Star, channel_key: int = 1, months: tuple = ("2024-07", "2024-08"), k: int = 10) -> DataFrame:
    f = star.fact_nps_response.where(
        (F.col("channel_key") == channel_key)
        & key_in_months(F.col("date_key"), months)
        & (F.col("is_detractor") == 1)
        & F.col("has_comment")
    )
    counts = f.groupBy(normalize_text(F.col("comment")).alias("comment")).agg(F.count(F.lit(1)).alias("responses"))
    # How many comments have each count gives every count's rank, so comments with equal counts never meet in one task.
    higher = Window.orderBy(F.col("responses").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("responses").agg(F.count(F.lit(1)).alias("_n")).select("responses", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    ranked = counts.join(ranks.where(F.col("rank") <= k), "responses").select("comment", "responses", "rank")
    return ranked.where(F.col("rank") <= k)


def findings_facts(star: Star) -> DataFrame:
    """Metric values behind the dashboard's written findings, as ``finding, metric, value, text`` rows; ``text`` names the product of a leader and is NULL elsewhere.

    - delay_and_nps: online NPS and mean transit days in the slow-delivery
      months (July and August 2024) against the other months.
    - growth: change of sales (all, online, stores), orders, ticket and buyers, current year on base year.
    - nps_gap: whole-span NPS online and in stores.
    - failed_payments: whole-span failed share overall and by method, and the cancelled orders with their amount.
    - audience: logged-in and mobile share of sessions, active users over all and in the first and last month.
    - leaders: the products that led most months in sales and in units, with those months.
    """
    cfg = star.cfg
    slow = ("2024-07", "2024-08")
    nps = star.fact_nps_response.where((F.col("channel_key") == 1) & marts.in_calendar(F.col("date_key"), cfg))
    ym = key_year_month(F.col("date_key"))
    nps_parts = nps.agg(
        exact_div(F.sum(F.when(ym.isin(*slow), F.col("nps_points"))), F.count_if(ym.isin(*slow))).cast("double").alias("nps_slow_months"),
        exact_div(F.sum(F.when(~ym.isin(*slow), F.col("nps_points"))), F.count_if(~ym.isin(*slow))).cast("double").alias("nps_other_months"),
    )
    d = marts.delivered_shipments(star)
    dym = F.col("year_month")
    transit = d.agg(
        F.avg(F.when(dym.isin(*slow), F.col("days_to_deliver"))).cast("double").alias("transit_days_slow_months"),
        F.avg(F.when(~dym.isin(*slow), F.col("days_to_deliver"))).cast("double").alias("transit_days_other_months"),
    )
    growth = marts.mart_growth(star).where(F.col("kpi").isin("gross_sales", "online_sales", "store_sales", "sale_orders", "ticket", "buyers")).select(
        F.concat(F.col("kpi"), F.lit("_change_pct")).alias("metric"), F.col("change").alias("value")
    )
    nk = marts.mart_nps_kpi(star).where(F.col("period_type") == "total").select(
        F.concat(F.lit("nps_"), F.lower("channel")).alias("metric"), F.col("nps").alias("value")
    )
    pk = marts.mart_payment_kpi(star).where((F.col("period_type") == "total") & (F.col("channel") == ALL))
    pay = pk.select(F.concat(F.lit("failed_share_"), F.lower("payment_method")).alias("metric"), F.col("failed_share").alias("value"))
    cancelled = marts.mart_order_status(star).where(
        (F.col("period_type") == "total") & (F.col("channel") == ALL) & (F.col("province") == ALL) & (F.col("status_code") == "CANCELLED")
    ).select(F.col("orders").alias("cancelled_orders"), F.col("total_amount").alias("cancelled_amount"))
    total, month = F.col("period_type") == "total", F.when(F.col("period_type") == "month", F.col("period"))
    users = marts.mart_customer_kpi(star).agg(
        F.max(F.when(total, F.col("logged_share"))).alias("logged_share"),
        F.max(F.when(total, F.col("active_users"))).alias("active_users"),
        F.min_by("active_users", month).alias("active_users_first_month"),
        F.max_by("active_users", month).alias("active_users_last_month"),
    )
    mobile = marts.mart_session_mix(star).where(total & (F.col("breakdown") == "device") & (F.col("label") == "mobile")).select(F.col("share").alias("mobile_share"))
    # The catalogue bounds the leaders' rows; of equal ones the first by name counts.
    led = marts.mart_product_leaders(star)
    best = lambda months: F.min(F.struct((-F.col(months)).alias("months"), F.col("product").alias("product")))
    leaders = led.agg(best("months_top_sales").alias("sales"), best("months_top_units").alias("units")).select(
        F.inline(F.array(*[F.struct(F.lit(f"top_product_months_led{end}").alias("metric"), (-F.col(c)["months"]).cast("double").alias("value"), F.col(c)["product"].alias("text")) for c, end in (("sales", ""), ("units", "_in_units"))]))
    )

    def unpivot(df: DataFrame, finding: str) -> DataFrame:
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in df.columns]))
        ).select(F.lit(finding).alias("finding"), "metric", "value")

    def tag(df: DataFrame, finding: str) -> DataFrame:
        return df.select(F.lit(finding).alias("finding"), "metric", F.col("value").cast("double").alias("value"))

    return (
        unpivot(nps_parts, "delay_and_nps")
        .unionByName(unpivot(transit, "delay_and_nps"))
        .unionByName(tag(growth, "growth"))
        .unionByName(tag(nk, "nps_gap"))
        .unionByName(tag(pay, "failed_payments"))
        .unionByName(unpivot(cancelled, "failed_payments"))
        .unionByName(unpivot(users, "audience"))
        .unionByName(unpivot(mobile, "audience"))
        .unionByName(leaders.select(F.lit("leaders").alias("finding"), "metric", "value", "text"), allowMissingColumns=True)
    )


def approx_active_users(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Active users per period from mergeable HLL sketches.

    One sketch per month is built from the sessions; year and total estimates
    merge the monthly sketches, so the sessions are read once and no period
    needs its own distinct count. ``lg_config_k=14`` gives about 0.8 %
    relative standard error.
    """
    s = marts._sessions_in_calendar(star)
    monthly = s.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_agg(F.col("active_customer_key").cast("bigint"), lg_config_k).alias("_sketch"),
    )
    per = with_periods(monthly).groupBy("period_type", "period").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.hll_union_agg("_sketch").alias("_sketch")
    )
    return per.select("period_type", "period", "sessions", F.hll_sketch_estimate("_sketch").cast("bigint").alias("active_users_approx"))


def approx_delivery_p90(star: Star) -> DataFrame:
    """90th percentile of order-to-door days per delivery month and province.

    Computed from a histogram of the values in tenths, which stays bounded by
    the value range however many shipments there are; the interpolated value
    is exact, which the approximation allows.
    """
    d = marts.delivered_shipments(star).where(F.col("days_order_to_door").isNotNull())
    hist = d.groupBy(
        F.col("year_month").alias("month"), "province_key", (F.col("days_order_to_door") * 10).cast("bigint").alias("tenths")
    ).agg(F.count(F.lit(1)).alias("n"))
    p90 = p90_from_histogram(hist, ["month", "province_key"], "tenths", "n")
    counts = hist.groupBy("month", "province_key").agg(F.sum("n").cast("bigint").alias("delivered"))
    out = marts.with_province_name(counts.join(p90, ["month", "province_key"]), star)
    return out.select("month", "province", "delivered", p90_interpolated().alias("p90_approx"))
