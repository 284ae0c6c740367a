"""Source data-quality rules.

Every rule returns ``(rule, offending_key)`` rows: one per offending source row
(or per offending value where the rule is about values). Rules that only look
at one row of one table are evaluated together in a single pass over that
table: each row yields the array of rules it breaks, and the array is exploded.
Rules across tables are anti or semi joins on keys, or a join to a per-key
aggregate (first payment, earliest eligible survey date, latest order), so no
rule emits pairs of rows. Rule names and key formats are part of the report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import DEFAULT_CONFIG, WarehouseConfig
from tillstar.functions.columns import is_set, key_text
from tillstar.operators.keys import hot_keys, join_hot
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.catalog import SourceTables
from tillstar.sources.schemas import SOURCE_TABLES, primary_key

RULE_SCHEMA = "rule string, offending_key string"

FOREIGN_KEYS = (
    ("address", "province_id", "province"),
    ("store", "address_id", "address"),
    ("product", "category_id", "product_category"),
    ("product_category", "parent_id", "product_category"),
    ("sales_order", "customer_id", "shopper"),
    ("sales_order", "store_id", "store"),
    ("sales_order", "billing_address_id", "address"),
    ("sales_order", "shipping_address_id", "address"),
    ("sales_order", "channel_id", "channel"),
    ("sales_order_item", "order_id", "sales_order"),
    ("sales_order_item", "product_id", "product"),
    ("payment", "order_id", "sales_order"),
    ("shipment", "order_id", "sales_order"),
    ("web_session", "customer_id", "shopper"),
    ("nps_response", "customer_id", "shopper"),
    ("nps_response", "channel_id", "channel"),
)
CHANNEL_IDS = (1, 2)

DOMAINS = (
    ("shopper", "status", ("A", "I")),
    ("product", "status", ("A", "I")),
    ("sales_order", "status", ("CREATED", "PAID", "FULFILLED", "CANCELLED", "REFUNDED")),
    ("sales_order", "currency_code", ("ARS",)),
    ("address", "country_code", ("AR",)),
    ("payment", "method", ("CASH", "CARD", "TRANSFER", "GATEWAY")),
    ("payment", "status", ("PENDING", "PAID", "FAILED", "REFUNDED")),
    ("shipment", "status", ("READY", "SHIPPED", "DELIVERED", "CANCELLED")),
)
UNIQUE_COLUMNS = (("shopper", "email"), ("product", "sku"), ("province", "code"))

# Valid (order, payment, shipment) status triples; None means no shipment.
VALID_TRIPLES = (
    ("CREATED", "PENDING", None),
    ("CANCELLED", "FAILED", None),
    ("CANCELLED", "REFUNDED", "CANCELLED"),
    ("PAID", "PAID", "READY"),
    ("PAID", "PAID", "SHIPPED"),
    ("FULFILLED", "PAID", "DELIVERED"),
    ("FULFILLED", "PAID", None),
    ("REFUNDED", "REFUNDED", "DELIVERED"),
    ("REFUNDED", "REFUNDED", None),
)
ONLINE_METHODS = ("CARD", "GATEWAY")
STORE_METHODS = ("CASH", "CARD", "TRANSFER")

TIMESTAMP_COLUMNS = (
    ("shopper", "created_at"),
    ("address", "created_at"),
    ("sales_order", "order_date"),
    ("payment", "paid_at"),
    ("shipment", "shipped_at"),
    ("shipment", "delivered_at"),
    ("web_session", "started_at"),
    ("web_session", "ended_at"),
    ("nps_response", "responded_at"),
)


def rule_rows(df: DataFrame, key: Column, rules: dict[str, Column]) -> DataFrame:
    """One pass: each row yields the names of the rules it breaks, exploded.

    A rule whose condition is NULL does not fire.
    """
    fired = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    any_fired = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in rules.values()])
    return df.where(any_fired).select(F.explode(fired).alias("rule"), key_text(key).alias("offending_key"))


def union_all(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], RULE_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def row_rules(cfg: WarehouseConfig) -> list[tuple[str, str, str, Column]]:
    """``(check, table, rule, condition)`` for every rule that reads one row of one table.

    Keeping them in one list lets the full validation evaluate all of a
    table's row rules in a single pass, whichever check owns them.
    """
    cutoff, start = _ts(cfg.cutoff), _ts(cfg.period_start)
    d = F.col("order_date")
    holiday = reduce(lambda a, b: a | b, [(F.month(d) == m) & (F.dayofmonth(d) == day) for m, day in cfg.holidays])
    off_hours = (F.weekday(d) == 6) | (F.hour(d) < cfg.store_open_hour) | (F.hour(d) > cfg.store_close_hour) | holiday
    paid = F.col("paid_at").isNotNull()
    ref = is_set(F.col("transaction_ref"))
    cent = F.lit("0.01").cast("decimal(3,2)")
    out = [("dq_domain", t, f"domain:{t}.{col}", ~F.coalesce(F.col(col).isin(*allowed), F.lit(False))) for t, col, allowed in DOMAINS]
    out += [
        ("dq_value_checks", "nps_response", "score_range", (F.col("score") < 0) | (F.col("score") > 10)),
        ("dq_value_checks", "sales_order_item", "positive_quantity", F.col("quantity") <= 0),
        ("dq_value_checks", "shopper", "ascii_email", F.col("email").rlike("[^\\x00-\\x7F]")),
        (
            "dq_line_amounts",
            "sales_order_item",
            "line_total",
            F.abs(F.col("quantity") * F.col("unit_price") - F.col("discount_amount") - F.col("line_total")) > cent,
        ),
        ("dq_channel_rules", "sales_order", "store_channel", (F.col("channel_id") == 1) != F.col("store_id").isNull()),
        (
            "dq_payment_rules",
            "payment",
            "payment_fields",
            (paid != F.col("status").isin("PAID", "REFUNDED")) | (ref & ~paid) | (paid & (F.col("method") != "CASH") & ~ref),
        ),
    ]
    out += [("dq_time_rules", t, f"after_cutoff:{t}.{col}", F.col(col) > cutoff) for t, col in TIMESTAMP_COLUMNS]
    out += [
        ("dq_time_rules", "sales_order", "order_in_period", ~F.col("order_date").between(start, cutoff)),
        ("dq_time_rules", "web_session", "session_order", F.col("ended_at") < F.col("started_at")),
        ("dq_store_hours", "sales_order", "store_hours", (F.col("channel_id") == 2) & off_hours),
    ]
    return out


def row_rule_violations(src: SourceTables, cfg: WarehouseConfig, checks: set | None = None) -> DataFrame:
    """Row rules of the given checks (all when None), one pass per table."""
    by_table: dict[str, dict[str, Column]] = {}
    for check, table, rule, cond in row_rules(cfg):
        if checks is None or check in checks:
            by_table.setdefault(table, {})[rule] = cond
    return union_all([rule_rows(src[t], F.col(primary_key(t)), rules) for t, rules in by_table.items()], src.spark)


def _own_rows(name: str, src: SourceTables, cfg: WarehouseConfig, row_level: bool) -> list[DataFrame]:
    return [row_rule_violations(src, cfg, {name})] if row_level else []


def _small(src: SourceTables, small):
    return small if small is not None else (lambda d: d)


def _store_addresses(src: SourceTables) -> DataFrame:
    return src.store.select(F.col("address_id").alias("_store_addr")).distinct()


def dq_primary_key(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    parts = []
    for t in SOURCE_TABLES:
        pk = primary_key(t)
        g = src[t].groupBy(pk).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) | F.col(pk).isNull())
        parts.append(g.select(F.lit(f"pk:{t}.{pk}").alias("rule"), F.coalesce(key_text(F.col(pk)), F.lit("NULL")).alias("offending_key")))
    return union_all(parts, src.spark)


def dq_foreign_key(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent, one output row per child row.

    Child values are first reduced to ``(value, rows)`` with map-side
    combining, so a value carried by a huge share of the rows (the monitoring
    account's sessions) crosses the shuffle once; only orphan values are
    expanded back to one row per child row.
    """
    small = _small(src, small)
    spark = src.spark
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        values = (
            src[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
        )
        if parent == "channel":
            orphans = values.where(~F.col("_v").isin(*CHANNEL_IDS))
        else:
            keys = src[parent].select(F.col(primary_key(parent)).alias("_v")).distinct()
            if parent in ("province", "product_category", "product", "store"):
                keys = small(keys)
            orphans = values.join(keys, "_v", "left_anti")
        rows = expand_counts(orphans, "_v", "_rows")
        parts.append(rows.select(F.lit(f"fk:{child}.{col}").alias("rule"), key_text(F.col("_v")).alias("offending_key")))
    return union_all(parts, spark)


EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, value: str, count: str) -> DataFrame:
    """One row per unit of ``count`` for each ``value``, generated in parallel.

    A value with a huge count is first cut into chunks of at most
    ``EXPAND_CHUNK`` rows; the chunk rows are spread round-robin over the
    partitions and only then expanded, so no single task produces all the
    rows of one value.
    """
    n = F.col(count).cast("long")
    chunks = df.select(
        value, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK).cast("long"))).alias("_c")
    )
    sizes = chunks.select(value, F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("_n") - F.col("_c") * EXPAND_CHUNK).alias("_size"))
    spread = sizes.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return spread.select(value, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_i")).drop("_i")


def dq_domain(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    return union_all(_own_rows("dq_domain", src, cfg, row_level), src.spark)


def dq_unique(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    parts = []
    for t, col in UNIQUE_COLUMNS:
        g = src[t].groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(g.select(F.lit(f"unique:{t}.{col}").alias("rule"), F.coalesce(F.col(col), F.lit("NULL")).alias("offending_key")))
    return union_all(parts, src.spark)


def dq_value_checks(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    return union_all(_own_rows("dq_value_checks", src, cfg, row_level), src.spark)


def dq_line_amounts(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    small = _small(src, small)
    items = src.sales_order_item
    prices = small(src.product.select("product_id", "list_price"))
    list_price = rule_rows(items.join(prices, "product_id"), F.col("order_item_id"), {"list_price": F.col("unit_price") != F.col("list_price")})
    pairs = (
        items.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit("one_line_per_product").alias("rule"), F.concat_ws("/", key_text(F.col("order_id")), key_text(F.col("product_id"))).alias("offending_key"))
    )
    no_items = (
        src.sales_order.select("order_id")
        .join(items.select("order_id").distinct(), "order_id", "left_anti")
        .select(F.lit("order_has_items").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))
    )
    return union_all(_own_rows("dq_line_amounts", src, cfg, row_level) + [list_price, pairs, no_items], src.spark)


def dq_order_amounts(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    lines = src.sales_order_item.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    orders = src.sales_order.join(lines, "order_id", "left")
    cent = F.lit("0.01").cast("decimal(3,2)")
    tax = F.round(F.col("subtotal") * F.lit(cfg.tax_rate).cast("decimal(4,2)"), 2)
    return rule_rows(
        orders,
        F.col("order_id"),
        {
            "subtotal": F.abs(F.coalesce(F.col("_lines"), F.lit(0)) - F.col("subtotal")) > cent,
            "tax": F.abs(tax - F.col("tax_amount")) > cent,
            "order_total": F.abs(F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee") - F.col("total_amount")) > cent,
        },
    )


def _carry_out_orders(src: SourceTables, small) -> DataFrame:
    """Orders of a known store shipped to that store's own address."""
    stores = small(src.store.select("store_id", F.col("address_id").alias("_store_addr")))
    return src.sales_order.join(stores, "store_id").withColumn("_carry_out", F.col("shipping_address_id") == F.col("_store_addr"))


def dq_channel_rules(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    small = _small(src, small)
    so = src.sales_order
    shipped = src.shipment.select(F.col("order_id").alias("_shipped_order")).distinct()
    carry = _carry_out_orders(src, small).where("_carry_out")
    carry = carry.join(shipped, carry["order_id"] == shipped["_shipped_order"], "left")
    carry_out = rule_rows(
        carry, F.col("order_id"), {"carry_out": (F.col("shipping_fee") != 0) | F.col("_shipped_order").isNotNull()}
    )
    online = (
        so.where(F.col("channel_id") == 1)
        .join(small(_store_addresses(src)), F.col("shipping_address_id") == F.col("_store_addr"), "left_semi")
        .select(F.lit("online_not_to_store").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))
    )
    order_channels = so.select("order_id", "channel_id")
    method = src.payment.join(order_channels, "order_id")
    ch = F.col("channel_id")
    bad_method = (
        F.when(ch == 1, ~F.col("method").isin(*ONLINE_METHODS))
        .when(ch == 2, ~F.col("method").isin(*STORE_METHODS))
        .otherwise(F.lit(True))
    )
    method_rule = rule_rows(method, F.col("payment_id"), {"method_by_channel": F.coalesce(bad_method, F.lit(True))})
    return union_all(_own_rows("dq_channel_rules", src, cfg, row_level) + [carry_out, online, method_rule], src.spark)


def dq_shipping_fee(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    small = _small(src, small)
    stores = small(src.store.select(F.col("store_id").alias("_sid"), F.col("address_id").alias("_store_addr")))
    so = src.sales_order.join(stores, F.col("store_id") == F.col("_sid"), "left")
    not_carry = so.where(~F.coalesce(F.col("shipping_address_id") == F.col("_store_addr"), F.lit(False)))
    addr = src.address.select(F.col("address_id").alias("shipping_address_id"), "province_id")
    rows = not_carry.join(addr, "shipping_address_id")
    tariff = None
    for pid, fee in cfg.tariffs:
        cond = F.col("province_id") == pid
        tariff = F.when(cond, F.lit(fee)) if tariff is None else tariff.when(cond, F.lit(fee))
    fee = F.col("shipping_fee")
    wrong_fee = (fee != 0) & (F.coalesce(fee != tariff, F.lit(True)))
    over_threshold = (F.col("subtotal") >= F.lit(cfg.free_shipping_threshold)) & (fee != 0)
    return rule_rows(rows, F.col("order_id"), {"shipping_fee": wrong_fee | over_threshold})


def dq_order_payment_shipment(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    pay_counts = src.payment.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    orders = src.sales_order.select("order_id").distinct()
    one_payment = (
        orders.join(pay_counts, "order_id", "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) != 1)
        .select(F.lit("one_payment").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))
    )
    ship = (
        src.shipment.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit("max_one_shipment").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))
    )
    so = src.sales_order.select(F.col("order_id").alias("_oid"), "total_amount")
    p = src.payment
    amount = (
        p.join(so, (p["order_id"] == so["_oid"]) & (p["amount"] != so["total_amount"]), "left_semi")
        .select(F.lit("payment_amount").alias("rule"), key_text(F.col("payment_id")).alias("offending_key"))
    )
    return union_all([one_payment, ship, amount], src.spark)


def first_by_id(df: DataFrame, group: str, id_col: str, cols: list[str]) -> DataFrame:
    """The columns of the row with the lowest ``id_col`` per ``group`` (an aggregate, no window)."""
    best = F.min(F.struct(F.col(id_col), *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(group).agg(best).select(group, *[F.col(f"_first.{c}").alias(c) for c in cols])


def dq_state_combination(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    first_pay = first_by_id(src.payment, "order_id", "payment_id", ["status"]).withColumnRenamed("status", "_pay_status")
    first_ship = first_by_id(src.shipment, "order_id", "shipment_id", ["status"]).withColumnRenamed("status", "_ship_status")
    rows = src.sales_order.join(first_pay, "order_id").join(first_ship, "order_id", "left")
    o, p, s = F.col("status"), F.col("_pay_status"), F.col("_ship_status")
    valid = reduce(
        lambda a, b: a | b,
        [
            (o == a_) & (p == b_) & (s.isNull() if c_ is None else (s == c_))
            for a_, b_, c_ in VALID_TRIPLES
        ],
    )
    triples = rule_rows(rows, F.col("order_id"), {"state_combination": ~F.coalesce(valid, F.lit(False))})
    shipped = src.shipment.select("order_id").distinct()
    ships = (
        src.sales_order.where((F.col("channel_id") == 1) & F.col("status").isin("PAID", "FULFILLED", "REFUNDED"))
        .join(shipped, "order_id", "left_anti")
        .select(F.lit("paid_online_ships").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))
    )
    return union_all([triples, ships], src.spark)


def dq_payment_rules(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    p = src.payment
    so = src.sales_order.select(F.col("order_id").alias("_oid"), "order_date", "channel_id")
    on_order = p["order_id"] == so["_oid"]
    after = (
        p.join(so, on_order & (p["paid_at"] < so["order_date"]), "left_semi")
        .select(F.lit("paid_after_order").alias("rule"), key_text(F.col("payment_id")).alias("offending_key"))
    )
    late = so["order_date"] + F.make_dt_interval(secs=F.lit(cfg.store_payment_seconds))
    at_once = (
        p.join(so, on_order & (so["channel_id"] == 2) & (p["paid_at"] > late), "left_semi")
        .select(F.lit("store_paid_at_once").alias("rule"), key_text(F.col("payment_id")).alias("offending_key"))
    )
    return union_all(_own_rows("dq_payment_rules", src, cfg, row_level) + [after, at_once], src.spark)


def dq_shipment_rules(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    first_paid = first_by_id(src.payment, "order_id", "payment_id", ["paid_at"]).withColumnRenamed("paid_at", "_paid_at")
    s = src.shipment.join(first_paid, "order_id", "left")
    shipped, delivered = F.col("shipped_at").isNotNull(), F.col("delivered_at").isNotNull()
    st = F.col("status")
    pattern_ok = (
        F.when(st.isin("READY", "CANCELLED"), ~shipped & ~delivered)
        .when(st == "SHIPPED", shipped & ~delivered)
        .when(st == "DELIVERED", shipped & delivered)
        .otherwise(F.lit(False))
    )
    bad = (
        ~F.coalesce(pattern_ok, F.lit(False))
        | (is_set(F.col("tracking_number")) != shipped)
        | F.coalesce(F.col("shipped_at") < F.col("_paid_at"), F.lit(False))
        | F.coalesce(F.col("delivered_at") <= F.col("shipped_at"), F.lit(False))
    )
    return rule_rows(s, F.col("shipment_id"), {"shipment_fields": bad})


def dq_time_rules(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    parts = _own_rows("dq_time_rules", src, cfg, row_level)
    so = src.sales_order
    signup = src.shopper.select(F.col("customer_id"), F.col("created_at").alias("_signup"))
    signed_orders = join_hot(so, signup, "customer_id", hot_keys(so, "customer_id"))
    parts.append(rule_rows(signed_orders, F.col("order_id"), {"order_after_signup": F.col("order_date") < F.col("_signup")}))
    addr = src.address.select(F.col("address_id").alias("_aid"), F.col("created_at").alias("_addr_created"))
    roles = so.select(
        "order_id",
        "order_date",
        F.explode(F.array(F.col("billing_address_id"), F.col("shipping_address_id"))).alias("_aid"),
    ).where(F.col("_aid").isNotNull())
    dated_roles = join_hot(roles, addr, "_aid", hot_keys(roles, "_aid"))
    parts.append(rule_rows(dated_roles, F.col("order_id"), {"address_before_order": F.col("_addr_created") > F.col("order_date")}))
    signed_sessions = join_hot(src.web_session, signup, "customer_id", hot_keys(src.web_session, "customer_id"))
    parts.append(rule_rows(signed_sessions, F.col("session_id"), {"session_after_signup": F.col("started_at") < F.col("_signup")}))
    return union_all(parts, src.spark)


def dq_store_hours(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    return union_all(_own_rows("dq_store_hours", src, cfg, row_level), src.spark)


def dq_address_single_owner(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    small = _small(src, small)
    uses = src.sales_order.select(
        "customer_id", F.explode(F.array(F.col("billing_address_id"), F.col("shipping_address_id"))).alias("_aid")
    ).where(F.col("_aid").isNotNull())
    uses = uses.join(small(_store_addresses(src)), F.col("_aid") == F.col("_store_addr"), "left_anti")
    # Distinct (address, customer) pairs first: the count per address is then a plain count.
    owners = uses.select("_aid", "customer_id").distinct().groupBy("_aid").agg(F.count("customer_id").alias("_owners"))
    return owners.where(F.col("_owners") > 1).select(F.lit("address_single_owner").alias("rule"), key_text(F.col("_aid")).alias("offending_key"))


HOT_SHARE = 1000  # a customer is hot above 1/1000 of the candidate sessions: at most 1000 hot keys
PART_SESSIONS = 500_000  # sessions of a hot customer that one task handles
ROW_KEY = ("order_id", "_cid", "order_date")


def dq_order_in_session(
    src: SourceTables,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
    small=None,
    row_level: bool = True,
    hot_share: int = HOT_SHARE,
    part_sessions: int = PART_SESSIONS,
) -> DataFrame:
    """Online orders not inside any session of their customer.

    The join keeps the customer equality (a hash join with a range filter,
    never a nested loop). Sessions of customers who never bought online (the
    browsing-only accounts) are dropped first, without gathering those of one account in one task. Customers with an outsized
    share of sessions are handled apart: their sessions are salted over
    buckets of about ``part_sessions`` rows and their orders replicated to every bucket, so no
    single task holds all of one customer's sessions; an order is covered if
    any bucket covers it.
    """
    online = src.sales_order.where(F.col("channel_id") == 1).select("order_id", "customer_id", "order_date")
    buyers = online.select(F.col("customer_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    known = src.web_session.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_cid"), "session_id", "started_at", "ended_at")
    sessions = join_hot(known, buyers, "_cid", hot_keys(known, "_cid", hot_share))
    hot_ids = hot_keys(sessions, "_cid", hot_share)
    ways = 1 + max(hot_ids.values(), default=0) // part_sessions

    def covered(orders: DataFrame, sess: DataFrame, keys: list[str]) -> DataFrame:
        cond = reduce(lambda a, b: a & b, [orders[k] == sess[k] for k in keys])
        cond = cond & (sess["started_at"] <= orders["order_date"]) & (sess["ended_at"].isNull() | (orders["order_date"] <= sess["ended_at"]))
        return orders.join(sess, cond, "left_semi").select(*ROW_KEY)

    plain_orders = online.withColumnRenamed("customer_id", "_cid")
    plain_sessions = sessions.select("_cid", "started_at", "ended_at")
    if hot_ids:
        is_hot = F.col("_cid").isin(*hot_ids)
        hot_orders = plain_orders.where(is_hot).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
        hot_sessions = sessions.where(is_hot).select(
            "_cid", "started_at", "ended_at", F.pmod(F.xxhash64("session_id"), F.lit(ways)).cast("int").alias("_salt")
        )
        cover = covered(hot_orders, hot_sessions, ["_cid", "_salt"]).unionByName(
            covered(plain_orders.where(~is_hot | F.col("_cid").isNull()), plain_sessions.where(~is_hot), ["_cid"])
        )
    else:
        cover = covered(plain_orders, plain_sessions, ["_cid"])
    rows = online.withColumnRenamed("customer_id", "_cid")
    c = cover.distinct()
    match = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(c[k]) for k in ROW_KEY])
    missing = rows.join(c, match, "left_anti")
    return missing.select(F.lit("order_in_session").alias("rule"), key_text(F.col("order_id")).alias("offending_key"))


def dq_nps_after_purchase(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    first_ship = first_by_id(src.shipment, "order_id", "shipment_id", ["delivered_at"]).withColumn("_has_ship", F.lit(True))
    done = src.sales_order.where(F.col("status").isin("FULFILLED", "REFUNDED")).join(first_ship, "order_id", "left")
    eligible = F.when(
        F.col("_has_ship").isNotNull(), F.date_add(F.to_date("delivered_at"), 7)
    ).otherwise(F.date_add(F.to_date("order_date"), 1))
    # The earliest eligible date per customer and channel decides every answer.
    earliest = (
        done.select("customer_id", "channel_id", eligible.alias("_eligible"))
        .where(F.col("_eligible").isNotNull())
        .groupBy("customer_id", "channel_id")
        .agg(F.min("_eligible").alias("_earliest"))
    )
    answers = src.nps_response.where(F.col("customer_id").isNotNull())
    by_channel = earliest.where("channel_id is not null").groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("channel_id", "_earliest"))).alias("_by_channel"))
    joined = join_hot(answers, by_channel, "customer_id", hot_keys(answers, "customer_id"), "left")
    joined = joined.withColumn("_earliest", F.try_element_at("_by_channel", "channel_id"))
    fails = F.col("_earliest").isNull() | (F.col("_earliest") > F.to_date("responded_at"))
    return rule_rows(joined, F.col("nps_id"), {"nps_after_purchase": fails})


def dq_inactive_customers(src: SourceTables, cfg: WarehouseConfig = DEFAULT_CONFIG, small=None, row_level: bool = True) -> DataFrame:
    latest = src.sales_order.groupBy("customer_id").agg(F.max("order_date").alias("_latest"))
    limit = _ts(cfg.cutoff - dt.timedelta(days=cfg.inactivity_days))
    rows = src.shopper.where(F.col("status") == "I").join(latest, "customer_id")
    return rule_rows(rows, F.col("customer_id"), {"inactive_customers": F.col("_latest") > limit})


def rule_catalogue() -> list[tuple[str, str]]:
    """Every rule name with the check that owns it, in report order."""
    out = [(f"pk:{t}.{primary_key(t)}", "dq_primary_key") for t in SOURCE_TABLES]
    out += [(f"fk:{c}.{col}", "dq_foreign_key") for c, col, _ in FOREIGN_KEYS]
    out += [(f"domain:{t}.{col}", "dq_domain") for t, col, _ in DOMAINS]
    out += [(f"unique:{t}.{col}", "dq_unique") for t, col in UNIQUE_COLUMNS]
    out += [(r, "dq_value_checks") for r in ("score_range", "positive_quantity", "ascii_email")]
    out += [(r, "dq_line_amounts") for r in ("line_total", "list_price", "one_line_per_product", "order_has_items")]
    out += [(r, "dq_order_amounts") for r in ("subtotal", "tax", "order_total")]
    out += [(r, "dq_channel_rules") for r in ("store_channel", "carry_out", "online_not_to_store", "method_by_channel")]
    out += [("shipping_fee", "dq_shipping_fee")]
    out += [(r, "dq_order_payment_shipment") for r in ("one_payment", "max_one_shipment", "payment_amount")]
    out += [(r, "dq_state_combination") for r in ("state_combination", "paid_online_ships")]
    out += [(r, "dq_payment_rules") for r in ("payment_fields", "paid_after_order", "store_paid_at_once")]
    out += [("shipment_fields", "dq_shipment_rules")]
    out += [(f"after_cutoff:{t}.{c}", "dq_time_rules") for t, c in TIMESTAMP_COLUMNS]
    out += [(r, "dq_time_rules") for r in ("order_in_period", "order_after_signup", "address_before_order", "session_after_signup", "session_order")]
    out += [("store_hours", "dq_store_hours"), ("address_single_owner", "dq_address_single_owner")]
    out += [("order_in_session", "dq_order_in_session"), ("nps_after_purchase", "dq_nps_after_purchase")]
    out += [("inactive_customers", "dq_inactive_customers")]
    return out


def run_check(name: str, src: SourceTables, cfg: WarehouseConfig, small=None) -> DataFrame:
    return globals()[name](src, cfg, small)


def all_violations(src: SourceTables, cfg: WarehouseConfig, small=None) -> DataFrame:
    """Every rule: all row rules in one pass per table, then each check's cross-table rules."""
    checks = sorted({owner for _, owner in rule_catalogue()})
    cross = [globals()[c](src, cfg, small, row_level=False) for c in checks]
    return union_all([row_rule_violations(src, cfg)] + cross, src.spark)


SAMPLE_SIZE = 5


def validation_report(violations: DataFrame, spark) -> DataFrame:
    """``rule, passed, violations, samples`` for every rule, passing ones included.

    The five smallest keys per rule come from a ``row_number() <= 5`` filter,
    which Spark evaluates with a per-partition group limit before the shuffle,
    so no rule's offenders are gathered in one task.
    """
    rules = spark.createDataFrame([(r, i) for i, (r, _) in enumerate(rule_catalogue())], "rule string, _order int")
    # Counts and samples both read the violations: checkpoint them once to the
    # session's (shared) checkpoint folder so the rules are not evaluated twice.
    ensure_checkpoint_dir(spark)
    violations = violations.checkpoint(eager=True)
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    first = Window.partitionBy("rule").orderBy("offending_key")
    samples = (
        violations.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= SAMPLE_SIZE)
        .groupBy("rule")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "offending_key"))).alias("_s"))
        .select("rule", F.transform("_s", lambda s: s["offending_key"]).alias("samples"))
    )
    out = F.broadcast(rules).join(counts, "rule", "left").join(samples, "rule", "left")
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return out.select(
        "rule",
        (v == 0).alias("passed"),
        v.alias("violations"),
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
    )
