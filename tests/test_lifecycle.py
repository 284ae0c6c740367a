"""Order statuses over time, against the statuses worked out for single moments."""

import datetime as dt

import pytest

from tests.compare import same_rows
from tests.conftest import data_dir
from tillstar import jobs
from tillstar.config import DEFAULT_CONFIG
from tillstar.plans import rules
from tillstar.plans.lifecycle import STATUSES, statuses_from_history
from tillstar.sources.catalog import SourceTables, write_csv_sources

T = dt.datetime


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_answers_any_moment(spark, scale, tmp_path):
    folder = data_dir(scale)
    history = jobs.order_status_history(spark, folder, str(tmp_path))
    for moment in (T(2024, 1, 1), T(2024, 7, 15, 12), T(2025, 6, 30, 23, 59, 59), DEFAULT_CONFIG.cutoff):
        expected = jobs.status_as_of(spark, folder, moment).select("order_id", *STATUSES)
        ok, message = same_rows(statuses_from_history(history, moment).collect(), expected.collect())
        assert ok, message


def test_spans_of_an_order_join_and_differ(spark, tmp_path):
    spans = {}
    for row in sorted(jobs.order_status_history(spark, data_dir("sf0.001"), str(tmp_path)).collect(), key=lambda r: (r.order_id, r.valid_from)):
        spans.setdefault(row.order_id, []).append(row)
    assert any(len(rows) > 2 for rows in spans.values())
    for rows in spans.values():
        assert rows[-1].valid_to is None
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from and a[3:] != b[3:]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_notices_go_to_orders_still_on_their_way(spark, scale):
    folder = data_dir(scale)
    src = SourceTables(spark, folder)
    notices = {r.order_id: r for r in jobs.delay_notices(spark, folder).collect()}
    assert notices
    for moment in sorted({r.notice_at for r in notices.values()})[:3]:
        statuses = {r.order_id: r.order_status for r in rules.status_as_of(src, moment, DEFAULT_CONFIG, src.order_event).collect()}
        placed = {r.order_id for r in src.sales_order.groupBy("order_id").agg({"order_date": "min"}).toDF("order_id", "at").collect() if r["at"] == moment - dt.timedelta(days=7)}
        assert {i for i in placed if statuses[i] == "PAID"} == {i for i, r in notices.items() if r.notice_at == moment}


def test_statuses_of_a_csv_extract(spark, tmp_path):
    src = SourceTables(spark, data_dir("sf0.001"))
    write_csv_sources({name: src[name] for name in ("sales_order", "payment", "shipment", "order_event")}, str(tmp_path))
    expected = jobs.status_as_of(spark, src.folder).collect()
    ok, message = same_rows(jobs.status_as_of(spark, str(tmp_path)).collect(), expected)
    assert ok, message
