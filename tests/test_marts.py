"""Mart invariants and reconciliations on the smallest extract."""

from pyspark.sql import functions as F

from tillstar import jobs


def test_reconciliations_hold(spark, small_dir):
    assert all(jobs.recon_sales_marts(spark, small_dir).first())
    assert all(jobs.recon_other_marts(spark, small_dir).first())
    for r in jobs.recon_measures(spark, small_dir).collect():
        assert r.orders_ok and r.ticket_ok and r.net_ok


def test_sales_kpi_totals_and_shares(spark, small_dir):
    k = jobs.mart_sales_kpi(spark, small_dir)
    total = k.where("period_type='total' and channel='all' and province='all'").first()
    by_channel = k.where("period_type='total' and channel!='all' and province='all'").agg(F.sum("sales_amount")).first()[0]
    assert total.sales_amount == by_channel
    assert total.non_sale_orders == total.orders_total - total.sale_orders


def test_nps_groups_sum_and_three_rows(spark, small_dir):
    g = jobs.mart_nps_group(spark, small_dir)
    counts = g.groupBy("period_type", "period", "channel").count().select("count").distinct().collect()
    assert [r[0] for r in counts] == [3]


def test_customer_kpi_users_are_recounted(spark, small_dir):
    c = {(r.period_type, r.period): r.active_users for r in jobs.mart_customer_kpi(spark, small_dir).collect()}
    months = sum(v for (t, _), v in c.items() if t == "month")
    assert c[("total", "all")] <= months


def test_approximations_are_close(spark, small_dir):
    exact = {(r.period_type, r.period): r.active_users for r in jobs.mart_customer_kpi(spark, small_dir).collect()}
    for r in jobs.approx_active_users(spark, small_dir).collect():
        e = exact[(r.period_type, r.period)]
        assert abs(r.active_users_approx - e) <= 0.05 * e


def test_approximate_p90_against_numpy(spark, small_dir):
    import numpy as np

    from tillstar.plans import marts

    st = jobs.star(spark, small_dir)
    d = marts.delivered_shipments(st).where(F.col("days_order_to_door").isNotNull())
    names = {r.province_key: r.name for r in st.dim_province.collect()}
    groups = {}
    for r in d.select("year_month", "province_key", "days_order_to_door").collect():
        groups.setdefault((r.year_month, names[r.province_key]), []).append(float(r.days_order_to_door))
    got = {(r.month, r.province): r for r in jobs.approx_delivery_p90(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        exact = float(np.percentile(values, 90))
        assert got[key].delivered == len(values)
        assert abs(got[key].p90_approx - exact) <= 0.05 * abs(exact) + 1e-9, key


def test_findings_read_the_marts(spark, small_dir):
    f = {(r.finding, r.metric): r.value for r in jobs.findings_facts(spark, small_dir).collect()}
    nps = {r.channel: r.nps for r in jobs.mart_nps_kpi(spark, small_dir).where("period_type='total'").collect()}
    assert f[("nps_gap", "nps_online")] == nps["ONLINE"] and f[("nps_gap", "nps_offline")] == nps["OFFLINE"]
    growth = {r.kpi: r.change for r in jobs.mart_growth(spark, small_dir).collect()}
    if growth:
        assert f[("growth", "gross_sales_change_pct")] == growth["gross_sales"]
    total = jobs.mart_customer_kpi(spark, small_dir).where("period_type='total'").first()
    assert f[("audience", "active_users")] == float(total.active_users)
    pays = jobs.mart_payment_kpi(spark, small_dir).where("period_type='total' and channel='all'").collect()
    for r in pays:
        assert f[("failed_payments", f"failed_share_{r.payment_method.lower()}")] == r.failed_share


def test_findings_come_from_the_marts(spark, small_dir):
    found = {r.metric: r for r in jobs.findings_facts(spark, small_dir).collect()}
    leaders = jobs.mart_product_leaders(spark, small_dir).collect()
    for metric, column in (("top_product_months_led", "months_top_sales"), ("top_product_months_led_in_units", "months_top_units")):
        best = min(leaders, key=lambda r: (-r[column], r["product"]))
        assert (found[metric].value, found[metric].text) == (best[column], best["product"])
    total = "period_type = 'total'"
    lost = jobs.mart_order_status(spark, small_dir).where(f"{total} and channel = 'all' and province = 'all' and status_code = 'CANCELLED'").first()
    assert (found["cancelled_orders"].value, found["cancelled_amount"].value) == (lost.orders, float(lost.total_amount))
    months = jobs.mart_customer_kpi(spark, small_dir).where("period_type = 'month'").orderBy("period").collect()
    assert (found["active_users_first_month"].value, found["active_users_last_month"].value) == (months[0].active_users, months[-1].active_users)
    mobile = jobs.mart_session_mix(spark, small_dir).where(f"{total} and label = 'mobile'").first()
    assert found["mobile_share"].value == mobile.share
    growth = {r.kpi: r.change for r in jobs.mart_growth(spark, small_dir).collect()}
    assert all(found[f"{k}_change_pct"].value == growth[k] for k in ("gross_sales", "online_sales", "store_sales", "sale_orders", "ticket", "buyers"))
