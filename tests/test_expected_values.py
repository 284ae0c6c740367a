"""Values worked out by hand on the small extract of the edge cases; every row is made up for the test."""

import datetime as dt
from decimal import Decimal as D

from tests.test_edge_cases import star
from tillstar.plans import kpis, marts, rules

T = dt.datetime


def test_order_fact(star):
    rows = {r.order_id: r for r in star.fact_sales_order.collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert [rows[i].is_sale for i in range(1, 6)] == [True, False, True, False, False]
    assert rows[1].order_date_key == 20240301 and rows[1].sales_amount == D("121.00") and rows[1].sales_net_amount == D("100.00")
    assert rows[2].sales_amount == 0 and rows[2].ticket_amount is None and rows[2].units == 1


def test_line_payment_and_session_facts(star):
    lines = star.fact_sales_order_item.collect()
    assert len(lines) == 5 and {r.order_id for r in lines} == {1, 2, 3, 4, 5}
    assert star.fact_payment.count() == 5 and star.fact_web_session.count() == 3


def test_headline(star):
    total = marts.mart_sales_kpi(star).where("period_type = 'total' and channel = 'all' and province = 'all'").first()
    assert total.sale_orders == 2 and total.sales_amount == D("242.00") and total.ticket_amount == 121
    cards = kpis.kpi_cards(star).collect()
    assert len(cards) == 1 and cards[0].sale_orders == 2


def test_statuses_follow_events(spark, star):
    events = spark.createDataFrame(
        [(1, 2, "PAYMENT_FAILED", T(2024, 3, 5, 12)), (1, 2, "PAYMENT_FAILED", T(2024, 3, 5, 12)), (2, 4, "REFUNDED", T(2024, 6, 1))],
        "event_id long, order_id long, event_type string, occurred_at timestamp_ntz",
    )
    at = lambda t: {r.order_id: tuple(r[2:]) for r in rules.status_as_of(star.src, t, star.cfg, events).collect()}
    end = at(star.cfg.cutoff)
    assert end == {
        1: ("FULFILLED", "PAID", "DELIVERED"), 2: ("CANCELLED", "FAILED", None), 3: ("PAID", "PAID", None),
        4: ("REFUNDED", "REFUNDED", "DELIVERED"), 5: ("CREATED", "PENDING", None),
    }
    assert at(T(2024, 3, 5, 11)) == {1: ("PAID", "PAID", "SHIPPED"), 2: ("CREATED", "PENDING", None)}
    assert at(T(2024, 5, 20))[4] == ("FULFILLED", "PAID", "DELIVERED")
