"""Forecasts against the simplest rule, and against a change of what they must not know."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstar import jobs
from tillstar.plans.forecast import sales_forecast


def test_beats_the_sales_of_four_weeks_before(spark):
    folder = data_dir("sf0.1")
    rows = jobs.sales_forecast(spark, folder).collect()
    assert len(rows) == 112 and all(r.forecast >= 0 for r in rows)
    sold = spark.read.parquet(f"{folder}/sales_order.parquet").where("status in ('PAID', 'FULFILLED')").dropDuplicates(["order_id"])
    past = {(r[0], r[1]): float(r[2]) for r in sold.groupBy("channel_id", F.to_date("order_date")).agg(F.sum("total_amount")).collect()}
    tested = [r for r in rows if r.period == "test"]
    error = sum(abs(r.forecast - float(r.actual)) for r in tested)
    assert error <= sum(abs(past.get((r.channel_id, r.day - dt.timedelta(days=28)), 0) - float(r.actual)) for r in tested)


def test_ignores_the_sales_of_the_tested_days(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/sales_order.parquet")
    raised = orders.withColumn("total_amount", F.when(F.col("order_date") >= "2025-09-03", F.col("total_amount") * 3).otherwise(F.col("total_amount")).cast("decimal(12,2)"))
    run = lambda o: {(r.channel_id, r.day): r.forecast for r in sales_forecast(SimpleNamespace(spark=spark, sales_order=o)).where("period = 'test'").collect()}
    assert run(orders) == run(raised)
