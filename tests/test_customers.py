"""Buyers, baskets and rated purchases on a few rows made up for the test, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from tillstar.plans import customers

ORDERS = [  # order, customer, channel, day, status, total
    (1, 10, 1, "2025-09-01", "FULFILLED", 100), (2, 10, 1, "2025-09-20", "PAID", 50), (2, 10, 1, "2025-09-20", "FULFILLED", 50),
    (3, 11, 2, "2025-09-10", "PAID", 70), (4, 12, 2, "2025-09-10", "CANCELLED", 900), (5, 13, 2, "2025-09-29", "FULFILLED", 70), (6, 99, 1, "2025-09-30", "PAID", 5),
]


@pytest.fixture(scope="module")
def src(spark):
    orders = spark.createDataFrame(ORDERS, "order_id long, customer_id long, channel_id long, day string, status string, total int").selectExpr(
        "order_id", "customer_id", "channel_id", "cast(null as long) store_id", "to_timestamp_ntz(day || ' 12:00:00') order_date", "cast(null as long) billing_address_id",
        "1L shipping_address_id", "status", "'ARS' currency_code", "cast(total as decimal(12,2)) subtotal", "cast(0 as decimal(12,2)) tax_amount",
        "cast(0 as decimal(12,2)) shipping_fee", "cast(total as decimal(12,2)) total_amount",
    )
    day = lambda n: dt.datetime(2025, 1, n)
    shoppers = [(10, " Ana@x.org ", day(3)), (11, "ana@X.org", day(2)), (12, "", day(1)), (13, "  ", day(4)), (14, "aná@x.org", day(5))]
    items = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 999), (3, 1), (3, 3), (4, 1), (4, 2), (5, 3), (6, 999)]
    answers = [(10, 1, 9, "2025-09-12"), (10, 1, 3, "2025-09-11"), (10, 1, 6, "2025-10-08"), (13, 2, 10, "2025-09-30"), (13, 2, 8, "2025-09-29"), (None, 2, 7, "2025-09-30")]
    return SimpleNamespace(
        sales_order=orders,
        shopper=spark.createDataFrame(shoppers, "customer_id long, email string, created_at timestamp_ntz"),
        product=spark.createDataFrame([(1,), (2,), (3,)], "product_id long"),
        sales_order_item=spark.createDataFrame(items, "order_id long, product_id long"),
        shipment=spark.createDataFrame(
            [(1, 1, dt.datetime(2025, 9, 5)), (2, 1, dt.datetime(2025, 9, 25)), (3, 2, dt.datetime(2025, 9, 30))], "shipment_id long, order_id long, delivered_at timestamp_ntz"
        ),
        nps_response=spark.createDataFrame(answers, "customer_id long, channel_id long, score int, day string").selectExpr("customer_id", "channel_id", "score", "to_timestamp_ntz(day || ' 10:00:00') responded_at"),
    )


def test_scores(src):
    got = {r.customer_id: tuple(r)[1:] for r in customers.customer_scores(src).collect()}
    assert got == {10: (10, 2, D("150.00"), 2, 4, 4), 11: (20, 1, D("70.00"), 1, 1, 1), 13: (1, 1, D("70.00"), 4, 1, 1)}


def test_rows_below_equals_a_plain_count(spark):
    values = [i * i % 997 for i in range(3000)] + [5] * 500
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert dict(map(tuple, customers.rows_below(df, "v").collect())) == {v: sum(x < v for x in values) for v in set(values)}


def test_persons(src):
    got = {r.person_id: tuple(r)[1:] for r in customers.merge_customers(src).collect()}
    assert got[10] == (2, [10, 11], dt.datetime(2025, 1, 2), 3, D("220.00"))
    assert set(got) == {10, 12, 13, 14} and got[12][3:] == (0, D("0.00")) and got[13][0] == 1


def test_products_bought_together(src):
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in customers.product_affinity(src).collect()}
    assert set(got) == {(1, 2), (1, 3)}  # baskets: 1+2, 1+2, 1+3, 3
    assert got[1, 2] == pytest.approx((2, 0.5, 2 / 3, 1.0, 0.5 / (0.75 * 0.5)))


def test_ratings_by_delivery(src):
    got = {(r.channel_id, r.delivery): (r.responses, r.nps) for r in customers.nps_by_purchase(src).collect()}
    assert got == {(1, "on_time"): (1, 100.0), (1, "unlinked"): (1, -100.0), (1, "late"): (1, -100.0), (2, "carried_out"): (1, 100.0), (2, "unlinked"): (2, 0.0)}


def test_empty_tables(src):
    empty = SimpleNamespace(**{k: v.limit(0) for k, v in vars(src).items()})
    for report in (customers.customer_scores, customers.merge_customers, customers.product_affinity, customers.nps_by_purchase):
        assert report(empty).count() == 0
