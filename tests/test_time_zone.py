"""Results do not depend on the session time zone."""

from tillstar.plans import marts
from tillstar.plans.star import Star


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_facts_and_marts_ignore_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            st = Star.from_folder(spark, small_dir)
            results.append(
                (
                    _rows(st.fact_payment),
                    _rows(st.fact_shipment),
                    _rows(st.fact_web_session),
                    _rows(st.dim_customer),
                    _rows(marts.mart_customer_kpi(st)),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
