"""Who buys, what they buy together and how they rate it, straight from the source tables.

All reports count an order once, in its most advanced version, and call it a sale if it is paid or fulfilled. Rows are
reduced to counts before they are compared, so that the shared till account, which holds a large part of all store orders, needs no more
work than any other customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import DEFAULT_CONFIG, TRAFFIC_SOURCES, WarehouseConfig
from tillstar.functions.columns import OUTER_WHITE, double_ratio, minute_number, ratio
from tillstar.plans.quality import first_by_id
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.catalog import SourceTables
from tillstar.streaming.ingest import latest_orders

RANGES = 200
LATE_DAYS = 7


def sales(src: SourceTables) -> DataFrame:
    return latest_orders(src.sales_order).where(F.col("status").isin("PAID", "FULFILLED"))


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """(column, below): for each distinct value how many rows of ``df`` have a smaller one.

    Values are counted in ranges of about equal size, each on top of the rows in lower ranges, so no task sorts them all. The
    ranges' limits are estimates; the counts are exact wherever the limits lie.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    limits = df.agg(F.percentile_approx(column, [i / RANGES for i in range(1, RANGES)], 10_000).alias("_limits"))
    placed = counts.withColumn("_limits", limits.scalar()).withColumn("_range", F.size(F.filter("_limits", lambda x: x <= F.col(column)))).drop("_limits")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    lower = placed.groupBy("_range").agg(F.sum("_n").alias("_total"))
    lower = lower.select("_range", F.coalesce(F.sum("_total").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_lower"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_range").orderBy(column))), F.lit(0))
    return placed.withColumn("_inside", inside).join(F.broadcast(lower), "_range").select(column, (F.col("_inside") + F.col("_lower")).alias("below"))


def customer_scores(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recency, frequency and sales of every known buyer, each scored 1 to 5 by the share of buyers that do worse.

    Equal values share a score, and a better value never scores lower.
    """
    per = sales(src).groupBy("customer_id").agg(
        F.datediff(F.lit(cfg.cutoff.date()), F.to_date(F.max("order_date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("sale_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("sales_amount"),
    )
    buyers = per.join(src.shopper.select("customer_id"), "customer_id", "left_semi").withColumn("_recent", -F.col("recency_days"))
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint()  # one row per buyer, read once for each score instead of merging the orders again
    out = buyers.withColumn("_buyers", buyers.agg(F.count(F.lit(1))).scalar())
    for column, score in (("_recent", "recency_score"), ("sale_orders", "frequency_score"), ("sales_amount", "sales_score")):
        out = out.join(rows_below(buyers, column), column).withColumn(score, (1 + F.floor(5 * F.col("below") / F.col("_buyers"))).cast("int")).drop("below")
    return out.select("customer_id", "recency_days", "sale_orders", "sales_amount", "recency_score", "frequency_score", "sales_score")


def merge_customers(src: SourceTables) -> DataFrame:
    """One row per person: the accounts that share an e-mail address, case and outer blanks aside, with their purchases.

    Accounts without an address stay alone. ``person_id`` is the smallest account id.
    """
    email = F.lower(F.regexp_replace("email", OUTER_WHITE, ""))
    alone = F.when(F.coalesce(email, F.lit("")) == "", F.col("customer_id"))
    bought = sales(src).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_amount"))
    accounts = src.shopper.select("customer_id", "created_at", email.alias("_email"), alone.alias("_alone")).join(bought, "customer_id", "left")
    return accounts.groupBy("_email", "_alone").agg(
        F.min("customer_id").alias("person_id"),
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.min("created_at").alias("first_created_at"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("sale_orders"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(22,2)").alias("sales_amount"),
    ).drop("_email", "_alone")


def product_affinity(src: SourceTables) -> DataFrame:
    """Pairs of products bought in one order, with support, confidence both ways and lift.

    Equal baskets are counted first, and pairs are formed once for each different basket, which holds no product twice.
    """
    known = src.sales_order_item.join(src.product.select("product_id"), "product_id", "left_semi")
    sold = known.join(sales(src).select("order_id"), "order_id", "left_semi")
    per_order = sold.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    baskets = per_order.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    one = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    later = lambda a, i: F.transform(F.slice("basket", i + 2, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("basket", later))).alias("pair"), "n").groupBy("pair.product_a", "pair.product_b")
    side = lambda x: one.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"_{x}"))
    together = pairs.agg(F.sum("n").alias("baskets_together")).join(side("a"), "product_a").join(side("b"), "product_b")
    n, of_a, of_b, total = (F.col(c) for c in ("baskets_together", "_a", "_b", "_all"))
    return together.withColumn("_all", baskets.agg(F.sum("n")).scalar()).select(
        "product_a",
        "product_b",
        "baskets_together",
        double_ratio(n, total).alias("support"),
        double_ratio(n, of_a).alias("confidence_a_to_b"),
        double_ratio(n, of_b).alias("confidence_b_to_a"),
        (double_ratio(n, total) / (double_ratio(of_a, total) * double_ratio(of_b, total))).alias("lift"),
    )


def nps_by_purchase(src: SourceTables) -> DataFrame:
    """Survey responses and NPS per channel by how the rated purchase was delivered: late, on time or carried out.

    A response rates the customer's purchase in that channel whose survey was due last before it. Anonymous responses and those without such a purchase are ``unlinked``.
    """
    finished = latest_orders(src.sales_order).where(F.col("status").isin("FULFILLED", "REFUNDED"))
    shipped = first_by_id(src.shipment.withColumn("_shipped", F.lit(True)), "order_id", "shipment_id", ["_shipped", "delivered_at"])
    days = F.round((minute_number(F.col("delivered_at")) - minute_number(F.col("order_date"))).cast("decimal(20,0)") / 1440, 1)
    carried = F.col("_shipped").isNull()
    due = F.when(carried, F.date_add(F.to_date("order_date"), 1)).otherwise(F.date_add(F.to_date("delivered_at"), 7))
    delivery = F.when(carried, "carried_out").when(days > LATE_DAYS, "late").otherwise("on_time")
    key = ["customer_id", "channel_id", "day"]
    purchases = finished.join(shipped, "order_id", "left").select("customer_id", "channel_id", due.alias("day"), "order_id", delivery.alias("delivery")).where("day is not null")
    purchases = purchases.groupBy(*key).agg(F.max_by("delivery", "order_id").alias("delivery"))
    points = F.when(F.col("score") >= 9, 100).when(F.col("score") <= 6, -100).otherwise(0)
    answers = src.nps_response.groupBy("customer_id", "channel_id", F.to_date("responded_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(points).alias("points"))
    # One row per customer, channel and day at most on either side, so the days of any customer are few.
    both = purchases.unionByName(answers.where("customer_id is not null"), allowMissingColumns=True)
    upto = Window.partitionBy("customer_id", "channel_id").orderBy("day", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    linked = both.withColumn("delivery", F.last("delivery", ignorenulls=True).over(upto)).where("n is not null")
    rated = linked.unionByName(answers.where("customer_id is null"), allowMissingColumns=True)
    return rated.groupBy("channel_id", F.coalesce("delivery", F.lit("unlinked")).alias("delivery")).agg(
        F.sum("n").alias("responses"), ratio(F.sum("points"), F.sum("n"), 1).alias("nps")
    )


def session_conversion(src: SourceTables) -> DataFrame:
    """Sessions, orders and sales per traffic source, each online order counted for the session it was placed in.

    That is the customer's session open at the order's time that started last. Orders outside any session are listed under ``none``. Sessions meet orders
    by customer and day; only the few that are still open, or last for more than a day, meet all orders of their customer.
    """
    known = [code for _, code, *_ in TRAFFIC_SOURCES]
    source = F.when(F.col("source").isin(known), F.col("source")).otherwise("unknown")
    sessions = src.web_session.distinct().select("session_id", "customer_id", "started_at", "ended_at", source.alias("source"))
    sold = F.col("status").isin("PAID", "FULFILLED")
    orders = latest_orders(src.sales_order).where("channel_id = 1").select(
        "order_id", "customer_id", "order_date", F.coalesce(sold, F.lit(False)).alias("_sale"), F.when(sold, F.col("total_amount")).alias("_amount")
    )
    first, last = F.to_date("started_at"), F.to_date("ended_at")
    short = F.coalesce(F.datediff(last, first) <= 1, F.lit(False))
    by_day = sessions.where(short & (F.col("started_at") <= F.col("ended_at"))).withColumn("_day", F.explode(F.array_distinct(F.array(first, last))))
    inside = "started_at <= order_date and (ended_at is null or order_date <= ended_at)"
    near = orders.withColumn("_day", F.to_date("order_date")).join(by_day, ["customer_id", "_day"]).where(inside)
    far = orders.join(sessions.where(~short), "customer_id").where(inside)
    columns = ["order_id", F.struct("started_at", "session_id", "source").alias("_session")]
    placed = near.select(*columns).union(far.select(*columns)).groupBy("order_id").agg(F.max("_session").alias("_session"))
    linked = orders.join(placed, "order_id", "left").groupBy("_session.session_id", "_session.source").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_sale").alias("sale_orders"), F.sum("_amount").alias("sales_amount")
    )
    per_source = linked.groupBy(F.coalesce("source", F.lit("none")).alias("source")).agg(
        F.count_if((F.col("sale_orders") > 0) & F.col("session_id").isNotNull()).alias("converted_sessions"),
        *(F.sum(c).alias(c) for c in ("orders", "sale_orders", "sales_amount")),
    )
    both = sessions.groupBy("source").agg(F.count(F.lit(1)).alias("sessions")).join(per_source, "source", "full")
    number = lambda c: F.coalesce(c, F.lit(0))
    return both.select(
        "source",
        number("sessions").alias("sessions"),
        number("converted_sessions").alias("converted_sessions"),
        F.when(F.col("sessions") > 0, ratio(number("converted_sessions"), F.col("sessions"), 4)).alias("conversion"),
        number("orders").alias("orders"),
        number("sale_orders").alias("sale_orders"),
        number("sales_amount").cast("decimal(22,2)").alias("sales_amount"),
    )
