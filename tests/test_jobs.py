"""Writing jobs: rebuild, export round trip, staging and the stream restart."""

import csv
import glob
import os
import tempfile

from tillstar import jobs


def test_rebuild_reports_every_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tillstar-test-")
    rows = jobs.warehouse_rebuild(spark, small_dir, out).collect()
    assert len(rows) == 30
    assert len({r.published for r in rows}) == 1
    assert {r.table_name for r in rows} >= {"fact_sales_order", "mart_sales_kpi", "dim_date"}


def test_csv_round_trip_of_a_mart(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tillstar-test-")
    result = {r.table_name: r for r in jobs.csv_export(spark, small_dir, out).collect()}
    assert result["mart_growth"].folder == "marts" and result["fact_payment"].folder == "model"
    files = glob.glob(os.path.join(out, "export", "run-*", "marts", "mart_growth", "*.csv"))
    with open(files[0], encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["sort_order", "kpi", "unit", "value_base", "value_current", "change", "change_unit"]
    assert not any("E" in v for row in lines[1:] for v in row[3:6])
    assert len(lines) - 1 == result["mart_growth"].rows == jobs.mart_growth(spark, small_dir).count()


def test_stage_sources_counts(spark, small_dir):
    rows = jobs.stage_sources(spark, small_dir, tempfile.mkdtemp(prefix="tillstar-test-")).collect()
    assert len(rows) == 12 and all(r.rows_read == r.rows_staged for r in rows)


def test_session_stream_matches_batch_and_survives_rerun(spark, small_dir):
    state = tempfile.mkdtemp(prefix="tillstar-test-")
    first = {tuple(r) for r in jobs.session_kpis_stream(spark, small_dir, state).collect()}
    again = {tuple(r) for r in jobs.session_kpis_stream(spark, small_dir, state).collect()}
    ws = spark.read.parquet(os.path.join(small_dir, "web_session.parquet")).dropDuplicates(["session_id"])
    from pyspark.sql import functions as F

    batch = {
        tuple(r)
        for r in ws.groupBy(F.date_format("started_at", "yyyy-MM").alias("month"))
        .agg(F.count("*"), F.count("customer_id"), F.count_distinct("customer_id"))
        .collect()
    }
    assert first == again == batch


def test_latest_order_state_is_idempotent(spark, small_dir):
    from tillstar.streaming.ingest import latest_orders

    so = spark.read.parquet(os.path.join(small_dir, "sales_order.parquet"))
    once = {tuple(r) for r in latest_orders(so).collect()}
    twice = {tuple(r) for r in latest_orders(so.unionByName(so)).collect()}
    assert once == twice
    assert len(once) == so.select("order_id").distinct().count()


def test_validation_writes_report_then_fails(spark, small_dir):
    import pytest

    from tillstar.plans import pipeline
    from tillstar.plans.quality import rule_catalogue

    st = jobs.star(spark, small_dir)
    out = tempfile.mkdtemp(prefix="tillstar-test-")
    with pytest.raises(pipeline.SourceValidationError):
        pipeline.validate_sources(st.src, st.cfg, st.small, out)
    reports = glob.glob(os.path.join(out, "validation", "run-*", "report"))
    assert len(reports) == 1
    assert spark.read.parquet(reports[0]).count() == len(rule_catalogue())


def test_command_line_runs_a_report(spark, small_dir, capsys):
    from tillstar.__main__ import main

    assert main(["sales_breakdown", small_dir]) == 0
    assert "gross_sales_m" in capsys.readouterr().out
    assert main(["validate_sources", small_dir, "--out", tempfile.mkdtemp(prefix="tillstar-test-")]) == 1
