"""Quality rules on hand-built sources: clean rows pass, each planted fault is reported.

All rows here are made up for the test.
"""

import datetime as dt

from tillstar.config import DEFAULT_CONFIG
from tillstar.plans import quality
from tillstar.sources.catalog import SourceTables

T = dt.datetime


def rows_of(df):
    return sorted((r.rule, r.offending_key) for r in df.collect())


def order(oid, cid, channel, store, when, ship_addr, status="FULFILLED", subtotal="100.00", tax="21.00", fee="0.00", total="121.00"):
    return (oid, cid, channel, store, when, ship_addr, ship_addr, status, "ARS", subtotal, tax, fee, total)


ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, channel_id bigint, store_id bigint, order_date timestamp_ntz, "
    "billing_address_id bigint, shipping_address_id bigint, status string, currency_code string, "
    "subtotal string, tax_amount string, shipping_fee string, total_amount string"
)


def sources(spark, **frames):
    return SourceTables.from_frames(spark, frames)


def test_order_in_session_bounds_are_inclusive(spark):
    so = spark.createDataFrame(
        [
            order(1, 7, 1, None, T(2024, 5, 1, 12, 0, 0), 1001),  # on the session start
            order(2, 7, 1, None, T(2024, 5, 1, 13, 0, 0), 1001),  # on the session end
            order(3, 7, 1, None, T(2024, 5, 2, 9, 0, 0), 1001),  # outside every session
            order(4, 8, 1, None, T(2024, 6, 1, 9, 0, 0), 1001),  # inside an open session
            order(5, 9, 2, 1, T(2024, 6, 1, 11, 0, 0), 1),  # store order: not checked
        ],
        ORDER_SCHEMA,
    )
    ws = spark.createDataFrame(
        [
            (1, 7, T(2024, 5, 1, 12, 0, 0), T(2024, 5, 1, 13, 0, 0), "ads", "mobile"),
            (2, 8, T(2024, 5, 30, 9, 0, 0), None, "direct", "desktop"),
            (3, None, T(2024, 5, 2, 8, 0, 0), T(2024, 5, 2, 10, 0, 0), "direct", "desktop"),
        ],
        "session_id bigint, customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, source string, device string",
    )
    out = quality.dq_order_in_session(sources(spark, sales_order=so, web_session=ws))
    assert rows_of(out) == [("order_in_session", "3")]


def test_store_hours(spark):
    so = spark.createDataFrame(
        [
            order(1, 2, 2, 1, T(2024, 6, 3, 10, 0, 0), 1),  # Monday 10:00, fine
            order(2, 2, 2, 1, T(2024, 6, 2, 12, 0, 0), 1),  # Sunday
            order(3, 2, 2, 1, T(2024, 6, 4, 20, 59, 59), 1),  # 20:59, fine
            order(4, 2, 2, 1, T(2024, 6, 4, 21, 0, 0), 1),  # after closing
            order(5, 2, 2, 1, T(2024, 5, 1, 12, 0, 0), 1),  # holiday
            order(6, 9, 1, None, T(2024, 6, 2, 3, 0, 0), 1001),  # online: not checked
        ],
        ORDER_SCHEMA,
    )
    out = quality.dq_store_hours(sources(spark, sales_order=so), DEFAULT_CONFIG)
    assert rows_of(out) == [("store_hours", "2"), ("store_hours", "4"), ("store_hours", "5")]


def test_order_amounts_and_tax_rounding(spark):
    so = spark.createDataFrame(
        [
            order(1, 5, 1, None, T(2024, 6, 3), 1001, subtotal="100.00", tax="21.00", fee="1200.00", total="1321.00"),
            order(2, 5, 1, None, T(2024, 6, 3), 1001, subtotal="100.05", tax="21.01", fee="0.00", total="121.06"),  # 21.0105 -> 21.01
            order(3, 5, 1, None, T(2024, 6, 3), 1001, subtotal="100.00", tax="25.00", fee="0.00", total="125.00"),  # wrong tax
            order(4, 5, 1, None, T(2024, 6, 3), 1001, subtotal="50.00", tax="10.50", fee="0.00", total="60.51"),  # total off by a cent
        ],
        ORDER_SCHEMA,
    )
    items = spark.createDataFrame(
        [(10, 1, 1, 1, "100.00", "0.00", "100.00"), (20, 2, 1, 1, "100.05", "0.00", "100.05"), (30, 3, 1, 1, "100.00", "0.00", "100.00"),
         (40, 4, 1, 1, "50.00", "0.00", "50.00")],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price string, discount_amount string, line_total string",
    )
    out = quality.dq_order_amounts(sources(spark, sales_order=so, sales_order_item=items), DEFAULT_CONFIG)
    assert rows_of(out) == [("tax", "3")]


def test_nps_after_purchase_uses_first_shipment_and_day_after(spark):
    so = spark.createDataFrame(
        [
            order(1, 5, 1, None, T(2024, 6, 1, 9), 1001),  # shipped, delivered 06-03 -> eligible 06-10
            order(2, 6, 2, 1, T(2024, 6, 1, 9), 1),  # not shipped -> eligible 06-02
            order(3, 7, 1, None, T(2024, 6, 1, 9), 1001, status="CANCELLED"),
        ],
        ORDER_SCHEMA,
    )
    ship = spark.createDataFrame(
        [(1, 1, "X", "T1", "DELIVERED", T(2024, 6, 2, 9), T(2024, 6, 3, 9))],
        "shipment_id bigint, order_id bigint, carrier string, tracking_number string, status string, shipped_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    nps = spark.createDataFrame(
        [
            (1, 5, 1, 9, None, T(2024, 6, 10, 10)),  # on the eligible date
            (2, 5, 1, 9, None, T(2024, 6, 9, 10)),  # a day early
            (3, 6, 2, 3, None, T(2024, 6, 2, 10)),  # store sale, day after
            (4, 6, 1, 3, None, T(2024, 6, 5, 10)),  # wrong channel
            (5, 7, 1, 10, None, T(2024, 7, 1, 10)),  # only a cancelled order
            (6, None, 1, 10, None, T(2024, 7, 1, 10)),  # anonymous: not checked
        ],
        "nps_id bigint, customer_id bigint, channel_id bigint, score smallint, comment string, responded_at timestamp_ntz",
    )
    out = quality.dq_nps_after_purchase(sources(spark, sales_order=so, shipment=ship, nps_response=nps))
    assert rows_of(out) == [("nps_after_purchase", "2"), ("nps_after_purchase", "4"), ("nps_after_purchase", "5")]


def test_report_lists_every_rule_with_bounded_samples(spark, small_dir):
    st = SourceTables(spark, small_dir)
    report = quality.validation_report(quality.all_violations(st, DEFAULT_CONFIG), spark).collect()
    names = [r.rule for r in report]
    assert len(names) == len(set(names)) == len(quality.rule_catalogue())
    for r in report:
        assert r.passed == (r.violations == 0)
        assert len(r.samples) == min(5, r.violations)
        assert r.samples == sorted(r.samples)


def test_order_in_session_hot_customer_path_matches_plain_path(spark, small_dir):
    st = SourceTables(spark, small_dir)
    plain = rows_of(quality.dq_order_in_session(st))
    # Every customer with more than 1/50 of the sessions is salted over several buckets.
    salted = rows_of(quality.dq_order_in_session(st, hot_share=50, part_sessions=20))
    assert plain == salted


def test_first_shipment_decides_even_when_undelivered(spark):
    so = spark.createDataFrame([order(1, 5, 1, None, T(2024, 6, 1, 9), 1001)], ORDER_SCHEMA)
    ship = spark.createDataFrame(
        [
            (1, 1, "X", "T1", "SHIPPED", T(2024, 6, 2, 9), None),  # lowest id: not delivered
            (2, 1, "X", "T2", "DELIVERED", T(2024, 6, 2, 9), T(2024, 6, 3, 9)),
        ],
        "shipment_id bigint, order_id bigint, carrier string, tracking_number string, status string, shipped_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    nps = spark.createDataFrame(
        [(1, 5, 1, 9, None, T(2024, 6, 20, 10))],
        "nps_id bigint, customer_id bigint, channel_id bigint, score smallint, comment string, responded_at timestamp_ntz",
    )
    out = quality.dq_nps_after_purchase(sources(spark, sales_order=so, shipment=ship, nps_response=nps))
    assert rows_of(out) == [("nps_after_purchase", "1")]


def test_expand_counts_restores_rows_in_chunks(spark):
    from pyspark.sql import functions as F

    quality_chunk = quality.EXPAND_CHUNK
    quality.EXPAND_CHUNK = 7  # small chunks so that one value spans several
    try:
        df = spark.createDataFrame([(1, 20), (2, 7), (3, 1)], "v int, n long")
        out = quality.expand_counts(df, "v", "n").groupBy("v").agg(F.count("*").alias("c"))
        assert {r.v: r.c for r in out.collect()} == {1: 20, 2: 7, 3: 1}
    finally:
        quality.EXPAND_CHUNK = quality_chunk
