"""Facts stored by month against facts built from all rows at once, and publishing that holds back faulty builds."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstar import jobs
from tillstar.plans import pipeline, refresh
from tillstar.plans.star import FACTS, Star
from tillstar.sources.catalog import SourceTables
from tillstar.sources.schemas import SOURCE_TABLES


def facts_equal(spark, root, star) -> bool:
    return all(refresh.monthly_fact(spark, root, f).exceptAll(star[f]).isEmpty() and star[f].exceptAll(refresh.monthly_fact(spark, root, f)).isEmpty() for f in FACTS)


def test_late_customers_and_payments(spark, tmp_path):
    """Customers, a store's payments and one month's sessions come late, so keys shift and stored facts change."""
    src, root = SourceTables(spark, data_dir("odd")), str(tmp_path)
    late = {
        "shopper": F.col("customer_id") % 50 == 3,
        "payment": F.col("order_id") % 40 == 1,
        "web_session": F.date_format("started_at", "yyyy-MM") == "2025-03",
    }
    first = {t: src[t].where(~F.coalesce(late[t], F.lit(False))) if t in late else src[t] for t in SOURCE_TABLES}
    assert refresh.apply_delivery(spark, first, root)
    assert refresh.apply_delivery(spark, {t: src[t].where(c) for t, c in late.items()}, root)
    assert facts_equal(spark, root, jobs.star(spark, data_dir("odd")))


def test_only_touched_months_are_rewritten(spark, small_dir, tmp_path, monkeypatch):
    src, root = SourceTables(spark, small_dir), str(tmp_path)
    june = src.sales_order.where(F.date_format("order_date", "yyyy-MM") == "2025-06").select("order_id")
    orders = ("sales_order", "sales_order_item", "payment", "shipment")
    # Orders of which another version lies in another month belong to both months.
    second = {t: src[t].join(june, "order_id", "left_semi") for t in orders}
    refresh.apply_delivery(spark, {t: src[t].join(june, "order_id", "left_anti") if t in orders else src[t] for t in SOURCE_TABLES}, root)
    files = lambda: {(f, m): x["path"] for f, ms in refresh.current_tables(spark, root, refresh.KIND)["facts"].items() for m, x in ms.items()}
    before = files()

    def stopped(*args):
        raise InterruptedError("made up for the test: the run ends before its pointer")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_pointer", stopped)
        with pytest.raises(InterruptedError):
            refresh.apply_delivery(spark, second, root)
    assert files() == before and refresh.monthly_fact(spark, root, "fact_payment").count() > 0
    assert refresh.apply_delivery(spark, second, root)
    after = files()
    months = {r.month for r in second["sales_order"].select(F.date_format("order_date", "yyyy-MM").alias("month")).distinct().collect()}
    assert {m for (f, m), path in after.items() if before.get((f, m)) != path} == months
    assert not refresh.apply_delivery(spark, second, root) and files() == after
    assert {r.month for r in refresh.stored_months(spark, root).where("refreshed").collect()} == months
    assert facts_equal(spark, root, jobs.star(spark, small_dir))


def test_empty_and_partial_deliveries(spark, small_dir, tmp_path):
    src, root = SourceTables(spark, small_dir), str(tmp_path)
    assert refresh.apply_delivery(spark, {"payment": src.payment}, root)  # payments before their orders and customers
    assert refresh.stored_months(spark, root).isEmpty()
    assert refresh.apply_delivery(spark, {t: src[t] for t in SOURCE_TABLES if t != "payment"}, root)
    assert refresh.apply_delivery(spark, {"payment": src.payment.limit(0)}, root)
    assert facts_equal(spark, root, jobs.star(spark, small_dir))


def test_faulty_build_is_not_published(spark, small_dir, tmp_path):
    src, root = SourceTables(spark, small_dir), str(tmp_path)
    cards = sorted(jobs.published_dashboard(spark, small_dir, root).collect())
    clean = pipeline.current_tables(spark, root, "dashboard")["clean"]
    assert cards == sorted(pipeline.serving.kpi_slice(Star(SourceTables(spark, clean))).collect())
    twin = src.shopper.where("customer_id = 2").withColumn("last_name", F.lit("Twin"))  # made up: two customers with one id
    faulty = SourceTables(spark, small_dir, tables={"shopper": src.shopper.union(twin)})
    with pytest.raises(pipeline.LoadConstraintError, match="primary_key fact_sales_order.order_id"):
        pipeline.publish_dashboard(faulty, root)
    assert sorted(pipeline.published_cards(spark, root).collect()) == cards


def test_facts_are_written_once(spark, small_dir, tmp_path):
    """Only the fact that others are built from is stored apart from its months."""
    refresh.apply_delivery(spark, {t: SourceTables(spark, small_dir)[t] for t in SOURCE_TABLES}, str(tmp_path))
    assert [p.name.rsplit("-", 5)[0] for p in tmp_path.glob(f"{refresh.KIND}/run-*/built/*")] == ["fact_sales_order"]
