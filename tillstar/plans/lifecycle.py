"""What happened to orders over time: their statuses, late parcels, failed payments, and the months in which sales and refunds count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import WarehouseConfig
from tillstar.functions.columns import OUTER_WHITE, second_number, year_month
from tillstar.plans.quality import first_by_id
from tillstar.plans.rules import EVENT_TIMES, order_moments, statuses_at, wall_clock
from tillstar.sources.catalog import SourceTables
from tillstar.streaming.ingest import latest_orders

WEEK = dt.timedelta(days=7)
STATUSES = ("order_status", "payment_status", "shipment_status")


def order_status_history(src: SourceTables, cfg: WarehouseConfig) -> DataFrame:
    """Every combination of statuses that an order has held, from ``valid_from`` until before ``valid_to`` (NULL: to the end of the extract).

    Statuses can only change at a moment known for the order, so those few are tried. All steps after the joins work within an order and need no further shuffle.
    """
    end = wall_clock(cfg.cutoff)
    moments = order_moments(src, cfg, src.optional("order_event")).where(F.col("placed_at") <= end)
    times = F.array_compact(F.array("placed_at", "paid_at", "shipped_at", "delivered_at", *EVENT_TIMES.values(), end))
    tried = moments.withColumn("valid_from", F.explode(F.array_distinct(F.transform(times, lambda t: F.greatest(t, "placed_at")))))
    held = tried.select("order_id", "valid_from", *statuses_at(F.col("valid_from"), cfg)).withColumn("state", F.struct(*STATUSES))
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    changed = held.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("order_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *STATUSES)


def statuses_from_history(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The statuses of all orders at ``as_of``, read from a stored history."""
    t = wall_clock(as_of)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select("order_id", *STATUSES)


def delay_notices(src: SourceTables, cfg: WarehouseConfig) -> DataFrame:
    """Customers to write to because their order was still on its way a week after they placed it, and how many days later it arrived."""
    end = wall_clock(cfg.cutoff)
    notice = order_moments(src, cfg, src.optional("order_event")).withColumn("notice_at", F.col("placed_at") + F.lit(WEEK)).where(F.col("notice_at") <= end)
    late = notice.select("order_id", "notice_at", *statuses_at(F.col("notice_at"), cfg)).where("order_status = 'PAID'")
    arrived = first_by_id(src.shipment, "order_id", "shipment_id", ["delivered_at"])
    emails = src.shopper.groupBy("customer_id").agg(F.min(F.regexp_replace("email", OUTER_WHITE, "")).alias("email"))
    found = late.join(latest_orders(src.sales_order).select("order_id", "customer_id"), "order_id").join(arrived, "order_id", "left")
    days = F.date_diff(F.to_date("delivered_at"), F.to_date("notice_at"))
    return found.join(emails, "customer_id", "left").select("order_id", "notice_at", "customer_id", "email", days.alias("days_late"))


def failed_payment_recovery(src: SourceTables) -> DataFrame:
    """What became of online orders with a failed payment: paid at another try, ordered again within a week, or lost.

    Each order is held against the same customer's orders of its own week and the next, so a customer with very many orders is spread over weeks.
    """
    paid = F.col("status").isin("PAID", "REFUNDED")
    payments = src.payment.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "FAILED", F.struct("payment_id", "method"))).alias("failed"), F.coalesce(F.bool_or(paid), F.lit(False)).alias("retried")
    ).where("failed is not null")
    orders = latest_orders(src.sales_order).where("channel_id = 1").withColumn("at", second_number(F.col("order_date")))
    failed = orders.join(payments, "order_id", "left").select(
        "order_id", "customer_id", "at", "total_amount", F.col("failed.method").alias("payment_method"), F.col("failed").isNotNull().alias("failed"), "retried",
        F.col("status").isin("PAID", "FULFILLED").alias("stands"),
    )
    seconds = int(WEEK.total_seconds())
    week = F.floor(F.col("at") / seconds)
    placed = failed.withColumn("week", F.explode(F.array(week, week - 1))).withColumn("own", F.col("week") == week)
    later = Window.partitionBy("customer_id", "week").orderBy("at", "order_id").rowsBetween(1, Window.unboundedFollowing)
    soon = lambda c: F.coalesce((c <= F.col("at") + seconds) & F.col("customer_id").isNotNull(), F.lit(False))
    judged = placed.withColumns({"again": soon(F.min("at").over(later)), "bought": soon(F.min(F.when(F.col("stands"), F.col("at"))).over(later))})
    outcome = F.when(F.col("retried"), "retried").when(F.col("bought"), "reordered").when(F.col("again"), "repeated").otherwise("lost")
    # Orders without a time have no week, but may have been paid at another try.
    undated = failed.where("at is null").withColumns({"again": F.lit(False), "bought": F.lit(False)})
    rows = judged.where("own").select(*undated.columns).union(undated).where("failed")
    return rows.groupBy("payment_method", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))


def sales_ledger(src: SourceTables, cfg: WarehouseConfig) -> DataFrame:
    """Sales by the month of their payment and reversals by the month of the refund or cancellation, with the tax due, per channel.

    A month's figures stay as they are when its orders are refunded later. A reversal without a known time counts at the extract's cut-off.
    """
    undone = F.col("event_type").isin("CANCELLED", "REFUNDED")
    sold = src.payment.groupBy("order_id").agg(F.min("paid_at").alias("sold_at")).where("sold_at is not null")
    orders = latest_orders(src.sales_order).join(sold, "order_id")
    events = src.optional("order_event")
    if events is None:
        orders = orders.withColumns({"undone": F.lit(None).cast("boolean"), "undone_at": F.lit(None).cast("timestamp_ntz")})
    else:
        orders = orders.join(events.where(undone).groupBy("order_id").agg(F.lit(True).alias("undone"), F.min("occurred_at").alias("undone_at")), "order_id", "left")
    end = wall_clock(cfg.cutoff)
    reversed_at = F.when(F.col("status").isin("CANCELLED", "REFUNDED") | F.col("undone"), F.greatest(F.coalesce("undone_at", end), "sold_at"))
    posting = lambda at, back: F.struct(year_month(at).alias("month"), F.lit(back).alias("back"))
    postings = F.array_compact(F.array(posting(F.col("sold_at"), False), F.when(reversed_at.isNotNull(), posting(reversed_at, True))))
    posted = orders.select("channel_id", "total_amount", "tax_amount", F.explode(postings).alias("p")).select("*", "p.*")
    total = lambda value, back: F.coalesce(F.sum(F.when(F.col("back") == back, F.col(value))), F.lit(0)).cast("decimal(22,2)")
    return posted.groupBy("month", "channel_id").agg(
        F.count_if(~F.col("back")).alias("sale_orders"),
        total("total_amount", False).alias("sales_amount"),
        F.count_if("back").alias("reversed_orders"),
        total("total_amount", True).alias("reversed_amount"),
        (total("tax_amount", False) - total("tax_amount", True)).cast("decimal(22,2)").alias("tax_due"),
    )
