"""Edge cases on a small extract built here; every row is made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tillstar.config import DEFAULT_CONFIG
from tillstar.plans import marts
from tillstar.plans.star import Star
from tillstar.sources.catalog import SourceTables

T = dt.datetime
D = Decimal


@pytest.fixture(scope="module")
def star(spark):
    frames = {
        "province": spark.createDataFrame([(1, "Norte", "TAL"), (2, "Sur", "LLV"), (3, "Este", "ZZZ")], "province_id long, name string, code string"),
        "product_category": spark.createDataFrame([(1, "Bottles", None), (2, "Classic", 1), (3, "Orphan", 99)], "category_id long, name string, parent_id long"),
        "product": spark.createDataFrame(
            [(1, "S1", "Flask", 2, D("100.00"), "A", T(2023, 1, 1)), (2, "S2", "Mug", 3, D("50.00"), "A", T(2023, 1, 1))],
            "product_id long, sku string, name string, category_id long, list_price decimal(12,2), status string, created_at timestamp_ntz",
        ),
        "store": spark.createDataFrame([(1, "Shop One", 1)], "store_id long, name string, address_id long"),
        "shopper": spark.createDataFrame(
            [
                (10, "a@x", "Ana", "Paz", None, "A", T(2023, 5, 1)),
                (11, "b@x", "Beto", "Luz", None, "I", T(2023, 6, 1)),
                (12, "c@x", "Cora", None, None, "X", T(2024, 2, 29, 10)),
                (13, "d@x", "Dani", "Sol", None, "A", T(2023, 7, 1)),
            ],
            "customer_id long, email string, first_name string, last_name string, phone string, status string, created_at timestamp_ntz",
        ),
        "address": spark.createDataFrame(
            [
                (1, "Store st", None, "Town", 1, "1000", "AR", T(2020, 1, 1)),
                (1001, "A st", None, "Town", 1, "1000", "AR", T(2023, 1, 1)),
                (1002, "B st", None, "Town", 2, "2000", "AR", T(2023, 1, 1)),
                (1003, "C st", None, "Town", 3, "3000", "AR", T(2023, 1, 1)),
            ],
            "address_id long, line1 string, line2 string, city string, province_id long, postal_code string, country_code string, created_at timestamp_ntz",
        ),
        "sales_order": spark.createDataFrame(
            [
                # Customer 10: one order to province 1 and one to province 2 (a tie); the later one wins.
                (1, 10, 1, None, T(2024, 3, 1, 10, 0, 50), 1001, 1001, "FULFILLED", "ARS", D("100.00"), D("21.00"), D("0.00"), D("121.00")),
                (2, 10, 1, None, T(2024, 3, 5, 10, 0, 0), 1002, 1002, "CANCELLED", "ARS", D("50.00"), D("10.50"), D("0.00"), D("60.50")),
                # Customer 11 only buys in the store (carry-out): no home province.
                (3, 11, 2, 1, T(2024, 4, 1, 11, 0, 0), None, 1, "PAID", "ARS", D("100.00"), D("21.00"), D("0.00"), D("121.00")),
                # Customer 13: equal counts and dates in provinces 3 and 2 -> the lower id (2).
                (4, 13, 1, None, T(2024, 5, 1, 9, 0, 0), 1003, 1003, "REFUNDED", "ARS", D("50.00"), D("10.50"), D("0.00"), D("60.50")),
                (5, 13, 1, None, T(2024, 5, 1, 9, 0, 0), 1002, 1002, "CREATED", "ARS", D("50.00"), D("10.50"), D("0.00"), D("60.50")),
            ],
            "order_id long, customer_id long, channel_id long, store_id long, order_date timestamp_ntz, billing_address_id long, "
            "shipping_address_id long, status string, currency_code string, subtotal decimal(12,2), tax_amount decimal(12,2), "
            "shipping_fee decimal(12,2), total_amount decimal(12,2)",
        ),
        "sales_order_item": spark.createDataFrame(
            [(1, 1, 1, 1, D("100.00"), D("0.00"), D("100.00")), (2, 2, 2, 1, D("50.00"), D("0.00"), D("50.00")),
             (3, 3, 1, 1, D("100.00"), D("0.00"), D("100.00")), (4, 4, 2, 1, D("50.00"), D("0.00"), D("50.00")),
             (5, 5, 2, 1, D("50.00"), D("0.00"), D("50.00"))],
            "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), line_total decimal(12,2)",
        ),
        "payment": spark.createDataFrame(
            [
                (1, 1, "CARD", "PAID", D("121.00"), T(2024, 3, 1, 10, 1, 10), "TX"),
                (2, 2, "CARD", "FAILED", D("60.50"), None, None),
                (3, 3, "CASH", "PAID", D("121.00"), T(2024, 4, 1, 11, 2, 0), None),
                (4, 4, "CARD", "REFUNDED", D("60.50"), T(2024, 5, 1, 9, 5, 0), "TY"),
                (5, 5, "CARD", "PENDING", D("60.50"), None, None),
            ],
            "payment_id long, order_id long, method string, status string, amount decimal(12,2), paid_at timestamp_ntz, transaction_ref string",
        ),
        "shipment": spark.createDataFrame(
            [
                # 10137 minutes order-to-door = 7.039 days -> 7.0; 10166 minutes = 7.0597 -> 7.1 (late).
                (1, 1, "Fast", "T1", "DELIVERED", T(2024, 3, 2, 10, 0, 0), T(2024, 3, 8, 10, 57, 50)),
                (2, 4, "Fast", "T2", "DELIVERED", T(2024, 5, 2, 9, 0, 0), T(2024, 5, 8, 10, 26, 0)),
            ],
            "shipment_id long, order_id long, carrier string, tracking_number string, status string, shipped_at timestamp_ntz, delivered_at timestamp_ntz",
        ),
        "web_session": spark.createDataFrame(
            [
                (1, 10, T(2024, 3, 1, 9, 59, 0), T(2024, 3, 1, 10, 5, 0), "ads", "mobile"),
                (2, None, T(2024, 3, 1, 9, 0, 0), None, "ADS", "tablet"),
                (3, 999, T(2024, 3, 2, 9, 0, 0), T(2024, 3, 2, 8, 0, 0), "Organic ", "tv"),
            ],
            "session_id long, customer_id long, started_at timestamp_ntz, ended_at timestamp_ntz, source string, device string",
        ),
        "nps_response": spark.createDataFrame(
            [
                (1, 10, 1, 10, None, T(2024, 3, 15, 10)),
                (2, 10, 1, 0, "", T(2024, 3, 16, 10)),
                (3, None, 1, 7, "   \t", T(2024, 3, 17, 10)),
                (4, 13, 1, 8, " ", T(2024, 5, 20, 10)),
                (5, 13, 1, 6, " slow ", T(2024, 5, 21, 10)),
                (6, 13, 3, 9, "x", T(2024, 5, 22, 10)),
            ],
            "nps_id long, customer_id long, channel_id long, score short, comment string, responded_at timestamp_ntz",
        ),
    }
    return Star(SourceTables.from_frames(spark, frames), DEFAULT_CONFIG)


def test_home_province_ties_and_store_only_customers(star):
    c = {r.customer_id: r for r in star.dim_customer.collect()}
    assert c[10].province_name == "Sur"  # tie on count, later order wins
    assert c[11].province_name is None  # only carry-out store orders
    assert c[13].province_name == "Sur"  # tie on count and date, lower id wins
    assert c[12].full_name is None and c[12].status is None and c[12].cohort_month == "2024-02"
    assert c[None].customer_key == -1 and c[None].full_name == "Anonymous"
    assert [r.customer_key for r in sorted(c.values(), key=lambda r: r.customer_key) if r.customer_key > 0] == [1, 2, 3, 4]


def test_product_hierarchy_and_province_codes(star):
    p = {r.product_id: r for r in star.dim_product.collect()}
    assert (p[1].category, p[1].family) == ("Classic", "Bottles")
    assert (p[2].category, p[2].family) == ("Orphan", None)
    iso = {r.province_id: r.iso_code for r in star.dim_province.collect()}
    assert iso == {1: "XA-T", 2: "XA-L", 3: None, -1: None}


def test_minutes_rounding_and_lateness(star):
    pay = {r.payment_id: r.minutes_to_pay for r in star.fact_payment.collect()}
    assert pay[1] == 1  # 10:00:50 -> 10:01:10 crosses one minute boundary
    assert pay[2] is None
    ship = {r.shipment_id: r for r in star.fact_shipment.collect()}
    assert ship[1].days_order_to_door == D("7.0") and ship[2].days_order_to_door == D("7.1")
    late = marts.mart_delivery_kpi(star).where("period_type='total' and channel='all' and province='all'").first()
    assert late.late_share == 0.5 and late.p90_days_order_to_door == D("7.0")


def test_sessions_unknown_codes_and_customers(star):
    s = {r.session_id: r for r in star.fact_web_session.collect()}
    assert (s[2].traffic_source_key, s[2].device_key, s[2].customer_key, s[2].active_customer_key) == (-1, 3, -1, None)
    assert (s[3].traffic_source_key, s[3].device_key, s[3].customer_key, s[3].active_customer_key) == (-1, -1, -1, None)
    assert s[3].duration_seconds == -3600 and s[2].duration_seconds is None


def test_comments_and_channels_in_nps(star):
    n = {r.nps_id: r for r in star.fact_nps_response.collect()}
    assert 6 not in n  # channel 3 is not a channel
    assert [n[i].has_comment for i in (1, 2, 3, 4, 5)] == [False, False, False, False, True]
    assert [n[i].nps_group for i in (1, 2, 4, 5)] == ["Promoter", "Detractor", "Passive", "Detractor"]


def test_cells_without_sales_have_null_tickets(star):
    k = marts.mart_sales_kpi(star)
    cell = k.where("period_type='month' and period='2024-05' and channel='all' and province='all'").first()
    # May holds a refunded and a created order: no sales at all.
    assert cell.sale_orders == 0 and cell.ticket_amount is None and cell.sales_tax_amount is None
    assert cell.non_sale_amount == D("121.00")


def test_growth_is_empty_without_the_current_year(star):
    assert marts.mart_growth(star).count() == 0


def test_rebuild_publishes_only_a_clean_star(spark, star, small_dir):
    import tempfile

    from tillstar import jobs
    from tillstar.plans.pipeline import published_tables
    from tillstar.sources.schemas import SOURCE_TABLES

    # The made-up extract, with the one customer that breaks NOT NULL and domain rules repaired.
    clean = tempfile.mkdtemp(prefix="tillstar-test-")
    for t in SOURCE_TABLES:
        df = star.src[t]
        if t == "shopper":
            from pyspark.sql import functions as F

            df = df.withColumn("last_name", F.coalesce("last_name", F.lit("Rey"))).withColumn(
                "status", F.when(F.col("status") == "X", "A").otherwise(F.col("status"))
            )
        df.write.parquet(f"{clean}/{t}.parquet")
    out = tempfile.mkdtemp(prefix="tillstar-test-")
    ok = jobs.warehouse_rebuild(spark, clean, out).collect()
    assert len(ok) == 30 and all(r.published for r in ok)
    assert set(published_tables(spark, out)) == {r.table_name for r in ok}
    # A later build of dirty data publishes nothing, and the earlier build is no longer current.
    bad = jobs.warehouse_rebuild(spark, small_dir, out).collect()
    assert not any(r.published for r in bad)
    assert published_tables(spark, out) == {}


def test_hot_customer_path_gives_the_same_facts(spark, small_dir):
    from tillstar.plans.star import Star as S

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    plain = S(SourceTables(spark, small_dir), DEFAULT_CONFIG, hot_share=1)  # no key holds more than all rows
    hot = S(SourceTables(spark, small_dir), DEFAULT_CONFIG, hot_share=50)
    assert hot.hot("web_session") and hot.hot("sales_order") and hot.hot("sales_order", "shipping_address_id")
    assert not plain.hot("web_session")
    for name in ("fact_sales_order", "fact_web_session", "fact_nps_response"):
        assert rows(hot[name]) == rows(plain[name]), name


def test_partial_year_label_and_period_order(star):
    rows = marts.mart_dim_period(star).orderBy("sort_order").collect()
    assert [(r.period, r.period_type, r.sort_order) for r in rows] == [
        ("all", "total", 1),
        ("2024", "year", 2),
        ("2024-03", "month", 3),
        ("2024-04", "month", 4),
        ("2024-05", "month", 5),
    ]
    assert rows[1].period_label == "2024 (Mar–May)" and str(rows[1].period_start) == "2024-03-01"
    assert rows[0].period_start is None


def test_monthly_series_with_a_province_and_a_selected_month(star):
    from tillstar.plans import serving

    rows = serving.monthly_series(star, province="Norte", selected_period="2024-04").collect()
    assert [r.month for r in rows] == ["2024-03", "2024-04", "2024-05"]
    assert [r.in_selection for r in rows] == [False, True, False]
    by_month = {r.month: r for r in rows}
    # The March online order ships to Norte; April's store sale is carried out at the store in Norte.
    assert by_month["2024-03"].online_sales == D("121.00") and by_month["2024-03"].offline_sales is None
    assert by_month["2024-04"].offline_sales == D("121.00") and by_month["2024-04"].online_sales is None
    assert by_month["2024-05"].total_sales is None  # May's orders ship to Este and Sur
    year = serving.monthly_series(star, province="all", selected_period="2024").collect()
    assert all(r.in_selection for r in year)


def test_repricing_thresholds_and_waivers(spark):
    from tillstar.plans import rules

    so_schema = (
        "order_id long, customer_id long, channel_id long, store_id long, order_date timestamp_ntz, billing_address_id long, "
        "shipping_address_id long, status string, currency_code string, subtotal decimal(12,2), tax_amount decimal(12,2), "
        "shipping_fee decimal(12,2), total_amount decimal(12,2)"
    )
    z = D("0.00")
    frames = {
        "product": spark.createDataFrame(
            [(1, "A", "Big", 1, D("45000.00"), "A", T(2023, 1, 1)), (2, "B", "Almost", 1, D("44999.99"), "A", T(2023, 1, 1))],
            "product_id long, sku string, name string, category_id long, list_price decimal(12,2), status string, created_at timestamp_ntz",
        ),
        "store": spark.createDataFrame([(1, "Shop", 1)], "store_id long, name string, address_id long"),
        "address": spark.createDataFrame(
            [(1, "s", None, "c", 1, "1", "AR", T(2020, 1, 1)), (1001, "a", None, "c", 2, "2", "AR", T(2020, 1, 1)),
             (1002, "b", None, "c", 99, "9", "AR", T(2020, 1, 1))],
            "address_id long, line1 string, line2 string, city string, province_id long, postal_code string, country_code string, created_at timestamp_ntz",
        ),
        "sales_order": spark.createDataFrame(
            [
                (1, 5, 1, None, T(2024, 6, 3, 12), None, 1001, "PAID", "ARS", z, z, z, z),  # exactly at the threshold
                (2, 5, 1, None, T(2024, 6, 3, 12), None, 1001, "PAID", "ARS", z, z, z, z),  # a cent below
                (3, 5, 1, None, T(2024, 5, 14, 12), None, 1001, "PAID", "ARS", z, z, z, z),  # online free-shipping day
                (4, 5, 2, 1, T(2024, 6, 3, 12), None, 1, "PAID", "ARS", z, z, z, z),  # carry-out at the store
                (5, 5, 1, None, T(2024, 6, 3, 12), None, 1002, "PAID", "ARS", z, z, z, z),  # unlisted province
            ],
            so_schema,
        ),
        "sales_order_item": spark.createDataFrame(
            [(1, 1, 1, 1, z, z, z), (2, 2, 2, 1, z, z, z), (3, 3, 2, 1, z, z, z), (4, 4, 2, 1, z, z, z), (5, 5, 2, 1, z, z, z)],
            "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), line_total decimal(12,2)",
        ),
    }
    src = SourceTables.from_frames(spark, frames)
    out = {r.order_id: r for r in rules.price_orders(src, DEFAULT_CONFIG).collect()}
    assert out[1].shipping_fee == D("0.00") and out[1].tax_amount == D("9450.00")
    assert out[2].shipping_fee == D("1500.00") and out[2].tax_amount == D("9450.00")  # 9449.9979 rounds up
    assert out[3].shipping_fee == D("0.00") and out[4].shipping_fee == D("0.00") and out[5].shipping_fee == D("0.00")
    assert out[2].total_amount == D("44999.99") + D("9450.00") + D("1500.00")


def test_dispatch_dates_skip_weekends_and_holidays(spark):
    from tillstar.plans import rules

    pays = spark.createDataFrame(
        [
            (1, 1, "CARD", "PAID", D("1.00"), T(2024, 6, 7, 12, 59, 59), "X"),  # Friday before 13:00: same day
            (2, 2, "CARD", "PAID", D("1.00"), T(2024, 6, 7, 13, 0, 0), "X"),  # Friday at 13:00: Monday
            (3, 3, "CARD", "PAID", D("1.00"), T(2024, 12, 24, 15, 0, 0), "X"),  # Tuesday afternoon; 25th is a holiday
            (4, 4, "CARD", "PAID", D("1.00"), T(2024, 6, 8, 9, 0, 0), "X"),  # Saturday
            (5, 5, "CARD", "PENDING", D("1.00"), None, None),  # not paid: no row
        ],
        "payment_id long, order_id long, method string, status string, amount decimal(12,2), paid_at timestamp_ntz, transaction_ref string",
    )
    out = {r.payment_id: (str(r.dispatch_date), str(r.due_date)) for r in rules.dispatch_dates(pays, DEFAULT_CONFIG).collect()}
    assert out == {
        1: ("2024-06-07", "2024-06-12"),
        2: ("2024-06-10", "2024-06-13"),
        3: ("2024-12-26", "2024-12-31"),
        4: ("2024-06-10", "2024-06-13"),
    }
