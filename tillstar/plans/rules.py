"""Business rules of the retailer, as table operators.

Repricing, lifecycle status as of a date, the retail calendar, dispatch
promises and survey scheduling. Calendar logic is written as date expressions
(weekday, fixed holidays, a bounded look-ahead for the next business day), so
these operators need neither a calendar join nor a window over the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import WarehouseConfig
from tillstar.operators.keys import hot_keys, join_hot
from tillstar.plans.quality import first_by_id
from tillstar.sources.catalog import SourceTables


def is_holiday(d: Column, cfg: WarehouseConfig) -> Column:
    return reduce(lambda a, b: a | b, [(F.month(d) == m) & (F.dayofmonth(d) == day) for m, day in cfg.holidays])


def is_business_day(d: Column, cfg: WarehouseConfig) -> Column:
    """Monday to Friday and not a holiday."""
    return (F.weekday(d) < 5) & ~is_holiday(d, cfg)


def is_free_shipping_day(d: Column, cfg: WarehouseConfig) -> Column:
    return reduce(lambda a, b: a | b, [d.between(F.lit(lo), F.lit(hi)) for lo, hi in cfg.free_shipping_ranges])


def longest_closure(cfg: WarehouseConfig) -> int:
    """Longest run of non-business days; 28 years hold every combination of dates, weekdays and leap days."""
    day, run, longest = dt.date(2000, 1, 1), 0, 0
    while day.year < 2029:
        closed = day.weekday() >= 5 or (day.month, day.day) in {tuple(h) for h in cfg.holidays}
        run = run + 1 if closed else 0
        longest = max(longest, run)
        day += dt.timedelta(days=1)
    return longest


def next_business_day(d: Column, cfg: WarehouseConfig) -> Column:
    """First business day strictly after ``d``."""
    days = [F.date_add(d, i) for i in range(1, longest_closure(cfg) + 2)]
    return F.coalesce(*(F.when(is_business_day(x, cfg), x) for x in days))


def retail_calendar(spark, cfg: WarehouseConfig) -> DataFrame:
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    dom = F.dayofmonth(d)
    flagged = days.select(
        "date",
        is_holiday(d, cfg).alias("is_holiday"),
        is_business_day(d, cfg).alias("is_business_day"),
        ((F.weekday(d) < 6) & ~is_holiday(d, cfg)).alias("is_store_day"),
        ((F.weekday(d) == 1) & (dom.between(8, 14) | dom.between(22, 28))).alias("is_newsletter_day"),
        is_free_shipping_day(d, cfg).alias("is_free_shipping_day"),
    )
    # The calendar is bounded by configuration, so one ordered window is fine.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("business_day_index", F.sum(F.col("is_business_day").cast("int")).over(running).cast("int"))


def dispatch_dates(payment: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    paid = payment.where(F.col("paid_at").isNotNull())
    day = F.to_date("paid_at")
    same_day = is_business_day(day, cfg) & (F.hour("paid_at") < 13)
    out = paid.select("payment_id", "order_id", F.when(same_day, day).otherwise(next_business_day(day, cfg)).alias("dispatch_date"))
    due = F.col("dispatch_date")
    for i in range(cfg.dispatch_business_days):
        out = out.withColumn(f"_d{i}", next_business_day(due, cfg))
        due = F.col(f"_d{i}")
    return out.select("payment_id", "order_id", "dispatch_date", due.alias("due_date"))


def _at_ten(d: Column) -> Column:
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(10), F.lit(0), F.lit(0))


def wall_clock(value: dt.datetime) -> Column:
    """A literal time without a time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def survey_schedule(src: SourceTables, cfg: WarehouseConfig) -> DataFrame:
    done = (
        src.sales_order.where(F.col("status").isin("FULFILLED", "REFUNDED"))
        .groupBy("order_id")
        .agg(F.min("order_date").alias("_ordered"))
    )
    first_ship = first_by_id(src.shipment, "order_id", "shipment_id", ["delivered_at"]).withColumn("_shipped", F.lit(True))
    j = done.join(first_ship, "order_id", "left")
    survey = F.when(F.col("_shipped").isNotNull(), _at_ten(F.date_add(F.to_date("delivered_at"), 7))).otherwise(
        _at_ten(F.date_add(F.to_date("_ordered"), 1))
    )
    return j.select("order_id", survey.alias("survey_at")).where(F.col("survey_at").isNotNull() & (F.col("survey_at") <= wall_clock(cfg.cutoff)))


def price_orders(src: SourceTables, cfg: WarehouseConfig, small=None) -> DataFrame:
    small = small or (lambda d: d)
    prices = small(src.product.select("product_id", "list_price"))
    lines = (
        src.sales_order_item.join(prices, "product_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("list_price") - F.col("discount_amount")).alias("_subtotal"))
    )
    orders = src.sales_order.groupBy("order_id").agg(
        F.max("channel_id").alias("channel_id"),
        F.max("store_id").alias("store_id"),
        F.max("shipping_address_id").alias("shipping_address_id"),
        F.min("order_date").alias("order_date"),
    )
    stores = small(src.store.select(F.col("store_id").alias("_sid"), F.col("address_id").alias("_store_addr")))
    addr = src.address.select(F.col("address_id").alias("shipping_address_id"), "province_id")
    placed = orders.join(lines, "order_id", "left").join(stores, F.col("store_id") == F.col("_sid"), "left")
    j = join_hot(placed, addr, "shipping_address_id", hot_keys(src.sales_order, "shipping_address_id"), "left")
    subtotal = F.coalesce(F.col("_subtotal"), F.lit(0)).cast("decimal(22,2)")
    tax = F.round(subtotal * F.lit(cfg.tax_rate).cast("decimal(4,2)"), 2).cast("decimal(22,2)")
    tariff = reduce(lambda e, pf: e.when(F.col("province_id") == pf[0], F.lit(pf[1])), cfg.tariffs[1:], F.when(F.col("province_id") == cfg.tariffs[0][0], F.lit(cfg.tariffs[0][1])))
    carry_out = (F.col("channel_id") == 2) & F.coalesce(F.col("shipping_address_id") == F.col("_store_addr"), F.lit(False))
    free_day = (F.col("channel_id") == 1) & is_free_shipping_day(F.to_date("order_date"), cfg)
    waived = carry_out | free_day | (subtotal >= F.lit(cfg.free_shipping_threshold))
    fee = F.when(waived, F.lit(0)).otherwise(F.coalesce(tariff, F.lit(0))).cast("decimal(12,2)")
    priced = j.select("order_id", subtotal.alias("subtotal"), tax.alias("tax_amount"), fee.alias("shipping_fee"))
    return priced.withColumn(
        "total_amount", (F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee")).cast("decimal(22,2)")
    )


STATUS_RANK = (("REFUNDED", 4), ("FULFILLED", 3), ("CANCELLED", 3), ("PAID", 2), ("CREATED", 1))


def status_rank(status: Column) -> Column:
    expr = None
    for code, rank in STATUS_RANK:
        cond = status == F.lit(code)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0))


#: What an event of each type times.
EVENT_TIMES = {"PAYMENT_FAILED": "failed_at", "CANCELLED": "cancelled_at", "REFUNDED": "refunded_at"}


def order_moments(src: SourceTables, cfg: WarehouseConfig, events: DataFrame | None = None) -> DataFrame:
    """One row per order: its last known statuses, and when it was placed, paid, shipped, delivered, cancelled and refunded.

    ``events`` (order_id, event_type, occurred_at) says when payments failed and orders were cancelled or refunded. Times after the
    extract's cut-off count as missing.
    """
    ranked = src.sales_order.select("order_id", "order_date", "status").withColumn("_rank", status_rank(F.col("status")))
    order = ranked.groupBy("order_id").agg(F.min("order_date").alias("placed_at"), F.max(F.struct("_rank", "order_date", "status")).alias("_o"))
    # The last payment that didn't fail decides; a failed one only if there is no other.
    pay = src.payment.withColumn("_good", F.col("status") != "FAILED").groupBy("order_id").agg(F.max(F.struct("_good", "payment_id", "status", "paid_at")).alias("_p"))
    ship = first_by_id(src.shipment, "order_id", "shipment_id", ["status", "shipped_at", "delivered_at"]).withColumnRenamed("status", "ship_final")
    if events is None:
        events = src.spark.createDataFrame([], "order_id long, event_type string, occurred_at timestamp_ntz")
    known = lambda c: F.when(F.col(c) <= wall_clock(cfg.cutoff), F.col(c))
    times = [F.min(F.when(F.col("event_type") == kind, known("occurred_at"))).alias(c) for kind, c in EVENT_TIMES.items()]
    joined = order.join(pay, "order_id", "left").join(ship, "order_id", "left").join(events.groupBy("order_id").agg(*times), "order_id", "left")
    return joined.select(
        "order_id", "placed_at", F.col("_o.status").alias("final"), F.col("_p.status").alias("pay_final"), "ship_final",
        known("_p.paid_at").alias("paid_at"), known("shipped_at").alias("shipped_at"), known("delivered_at").alias("delivered_at"), *EVENT_TIMES.values(),
    )


def statuses_at(t: Column, cfg: WarehouseConfig) -> list[Column]:
    """order_status, payment_status and shipment_status of ``order_moments`` at ``t``, a time from ``placed_at`` on.

    Failures and cancellations without a known time count from the order's own, refunds from the extract's cut-off. An order not yet paid is
    CREATED with a PENDING payment and no shipment. A paid order that ships is FULFILLED on delivery; one that never ships was carried out,
    so it is FULFILLED when paid. At the cut-off the stored statuses come back, where rows are consistent.
    """
    by = lambda c: F.coalesce(F.col(c) <= t, F.lit(False))
    refund_time = F.coalesce("refunded_at", "cancelled_at", wall_clock(cfg.cutoff))
    refunded = (F.col("final") == "REFUNDED") & (refund_time <= t)
    failed = (F.col("pay_final") == "FAILED") & (F.coalesce("failed_at", "placed_at") <= t)
    cancelled = (F.col("final") == "CANCELLED") & (F.coalesce("cancelled_at", "failed_at", "placed_at") <= t)
    paid = by("paid_at")
    carried_out = F.col("final").isin("FULFILLED", "REFUNDED") & F.col("ship_final").isNull()
    order = F.when(refunded, "REFUNDED").when(cancelled, "CANCELLED").when(paid & (by("delivered_at") | carried_out), "FULFILLED").when(paid, "PAID").otherwise("CREATED")
    payment = F.when(failed, "FAILED").when((F.col("pay_final") == "REFUNDED") & (refund_time <= t), "REFUNDED").when(paid, "PAID").otherwise("PENDING")
    sent = F.when((F.col("ship_final") == "CANCELLED") & cancelled, "CANCELLED").when(by("delivered_at"), "DELIVERED").when(by("shipped_at"), "SHIPPED").otherwise("READY")
    shipment = F.when(F.col("ship_final").isNotNull() & paid, sent)
    return [order.alias("order_status"), payment.alias("payment_status"), shipment.alias("shipment_status")]


def status_as_of(src: SourceTables, as_of: dt.datetime, cfg: WarehouseConfig, events: DataFrame | None = None) -> DataFrame:
    """Order, payment and shipment status of each order as they stood at ``as_of``. Orders placed later are absent."""
    t = wall_clock(as_of)
    return order_moments(src, cfg, events).where(F.col("placed_at") <= t).select("order_id", t.alias("as_of"), *statuses_at(t, cfg))
