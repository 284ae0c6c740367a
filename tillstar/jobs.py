"""Every report and table of the warehouse as a function of ``(spark, source_folder)``.

Each function reads the source extract in ``source_folder`` (one Parquet file
or folder per table) and returns a DataFrame; nothing is collected to the
driver. Reports share one star per process and source folder (see ``star``):
each dimension and fact is built and stored the first time a report needs it,
and every later report plans from the stored copy. Writing jobs
(``warehouse_rebuild``, ``csv_export``, ``stage_sources``) and the source
checks work from the sources directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.config import DEFAULT_CONFIG
from tillstar.plans import cleaning, customers, forecast, kpis, lifecycle, marts, pipeline, quality, reconcile, refresh, rules, serving
from tillstar.plans.star import Star
from tillstar.session import work_folder
from tillstar.sources.catalog import SourceTables
from tillstar.sources.runs import new_run, published
from tillstar.streaming import ingest


# Stars built in this process, by source folder and the state of its files.
_STARS: dict[tuple, Star] = {}


def _source_state(spark: SparkSession, source_folder: str) -> tuple:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(path, True)  # part files of tables stored as folders too
    found = []
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(found))


def source_format(state: tuple) -> str:
    """``csv`` if the extract's files, or the folders they lie in, end in .csv; else ``parquet``."""
    return "csv" if any(".csv/" in name or name.endswith(".csv") for name, *_ in state) and not any(".parquet" in name for name, *_ in state) else "parquet"


def _sources(spark: SparkSession, source_folder: str) -> SourceTables:
    """The extract in a folder, as Parquet or header CSV."""
    return SourceTables(spark, source_folder, source_format(_source_state(spark, source_folder)))


def star(spark: SparkSession, source_folder: str) -> Star:
    """The star over ``source_folder``, built once per process.

    Each dimension and fact is written on first use to a folder of this
    process under the session's checkpoint folder and read back, so later
    reports start from the stored table instead of rebuilding it. A change to
    the source files (size or modification time) gives a new star.
    """
    key = (spark.sparkContext.applicationId, source_folder, _source_state(spark, source_folder))
    if key not in _STARS:
        store = new_run(work_folder(spark, "tillstar"), "star")[1]
        _STARS[key] = Star(SourceTables(spark, source_folder, source_format(key[2])), DEFAULT_CONFIG, store=store)
    return _STARS[key]


def _table(name: str):
    def job(spark: SparkSession, source_folder: str) -> DataFrame:
        return star(spark, source_folder)[name]

    job.__name__ = name
    job.__doc__ = f"The star's ``{name}`` table built from the sources in ``source_folder``."
    return job


def _report(fn):
    def job(spark: SparkSession, source_folder: str) -> DataFrame:
        return fn(star(spark, source_folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# Dimensions
dim_date = _table("dim_date")
dim_product = _table("dim_product")
dim_channel = _table("dim_channel")
dim_province = _table("dim_province")
dim_store = _table("dim_store")
dim_customer = _table("dim_customer")
dim_order_status = _table("dim_order_status")
dim_payment_method = _table("dim_payment_method")
dim_traffic_source = _table("dim_traffic_source")
dim_device = _table("dim_device")

# Facts
fact_sales_order = _table("fact_sales_order")
fact_sales_order_item = _table("fact_sales_order_item")
fact_payment = _table("fact_payment")
fact_shipment = _table("fact_shipment")
fact_web_session = _table("fact_web_session")
fact_nps_response = _table("fact_nps_response")

# Marts and their building blocks
date_periods = _report(marts.date_periods)
order_periods = _report(marts.order_periods)
mart_sales_kpi = _report(marts.mart_sales_kpi)
mart_order_status = _report(marts.mart_order_status)
mart_sales_product = _report(marts.mart_sales_product)
mart_product_leaders = _report(marts.mart_product_leaders)
mart_customer_kpi = _report(marts.mart_customer_kpi)
mart_session_mix = _report(marts.mart_session_mix)
mart_nps_kpi = _report(marts.mart_nps_kpi)
mart_nps_group = _report(marts.mart_nps_group)
mart_delivery_kpi = _report(marts.mart_delivery_kpi)
mart_payment_kpi = _report(marts.mart_payment_kpi)
mart_growth = _report(marts.mart_growth)
mart_dim_period = _report(marts.mart_dim_period)
mart_dim_channel = _report(marts.mart_dim_channel)
mart_dim_province = _report(marts.mart_dim_province)

# KPI and exploration reports
kpi_cards = _report(kpis.kpi_cards)
sales_breakdown = _report(kpis.sales_breakdown)
monthly_sales_by_channel = _report(kpis.monthly_sales_by_channel)
monthly_active_users = _report(kpis.monthly_active_users)
active_user_definitions = _report(kpis.active_user_definitions)
monthly_nps_by_channel = _report(kpis.monthly_nps_by_channel)
sales_by_province = _report(kpis.sales_by_province)
monthly_product_ranking = _report(kpis.monthly_product_ranking)
order_status_losses = _report(kpis.order_status_losses)
payment_failure_rate = _report(kpis.payment_failure_rate)
delivery_by_province = _report(kpis.delivery_by_province)
traffic_by_source = _report(kpis.traffic_by_source)
product_mix_by_channel = _report(kpis.product_mix_by_channel)
nps_distribution = _report(kpis.nps_distribution)
nps_vs_delivery = _report(kpis.nps_vs_delivery)
growth_drivers = _report(kpis.growth_drivers)
sessions_by_device = _report(kpis.sessions_by_device)
nps_by_home_province = _report(kpis.nps_by_home_province)
orders_per_customer = _report(kpis.orders_per_customer)
store_fulfilment_split = _report(kpis.store_fulfilment_split)
headline_by_channel = _report(kpis.headline_by_channel)
cohort_orders = _report(kpis.cohort_orders)
carrier_delivery_monthly = _report(kpis.carrier_delivery_monthly)


# Source data quality
def _check(name: str):
    def job(spark: SparkSession, source_folder: str) -> DataFrame:
        st = star(spark, source_folder)
        return quality.run_check(name, st.src, st.cfg, st.small)

    job.__name__ = name
    job.__doc__ = getattr(quality, name).__doc__
    return job


dq_primary_key = _check("dq_primary_key")
dq_foreign_key = _check("dq_foreign_key")
dq_domain = _check("dq_domain")
dq_unique = _check("dq_unique")
dq_value_checks = _check("dq_value_checks")
dq_line_amounts = _check("dq_line_amounts")
dq_order_amounts = _check("dq_order_amounts")
dq_channel_rules = _check("dq_channel_rules")
dq_shipping_fee = _check("dq_shipping_fee")
dq_order_payment_shipment = _check("dq_order_payment_shipment")
dq_state_combination = _check("dq_state_combination")
dq_payment_rules = _check("dq_payment_rules")
dq_shipment_rules = _check("dq_shipment_rules")
dq_time_rules = _check("dq_time_rules")
dq_store_hours = _check("dq_store_hours")
dq_address_single_owner = _check("dq_address_single_owner")
dq_order_in_session = _check("dq_order_in_session")
dq_nps_after_purchase = _check("dq_nps_after_purchase")
dq_inactive_customers = _check("dq_inactive_customers")


def source_validation(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Per-rule report over every source data-quality rule, passing rules included; written, then returned.

    Whoever runs this as a job must fail when a rule failed, as the command line does.
    """
    st = star(spark, source_folder)
    return pipeline.write_validation(st.src, st.cfg, st.small, out)[1]


# Reconciliation and load constraints
recon_row_counts = _report(reconcile.recon_row_counts)
recon_sales_total = _report(reconcile.recon_sales_total)
recon_unknown_members = _report(reconcile.recon_unknown_members)
recon_lines_subtotal = _report(reconcile.recon_lines_subtotal)
recon_measures = _report(reconcile.recon_measures)
recon_sales_marts = _report(reconcile.recon_sales_marts)
recon_other_marts = _report(reconcile.recon_other_marts)
star_constraints = _report(reconcile.star_constraints)

# Dashboard serving
kpi_slice = _report(serving.kpi_slice)
monthly_series = _report(serving.monthly_series)
growth_trend = _report(serving.growth_trend)
findings_facts = _report(serving.findings_facts)
top_detractor_comments = _report(serving.top_detractor_comments)
approx_active_users = _report(serving.approx_active_users)
approx_delivery_p90 = _report(serving.approx_delivery_p90)


# Business rules
def price_orders(spark: SparkSession, source_folder: str) -> DataFrame:
    """Orders repriced from their lines by the pricing rules (list prices, tax, shipping tariff)."""
    st = star(spark, source_folder)
    return rules.price_orders(st.src, st.cfg, st.small)


# An earlier cut-off than the extract's: the end of the second quarter of 2025.
STATUS_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)


def status_as_of(spark: SparkSession, source_folder: str, as_of: dt.datetime = STATUS_AS_OF) -> DataFrame:
    """Order, payment and shipment statuses as they stood at ``as_of``."""
    st = star(spark, source_folder)
    return rules.status_as_of(st.src, as_of, st.cfg, st.src.optional("order_event"))


def order_status_history(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Every status that orders have held, stored as a table from which ``lifecycle.statuses_from_history`` reads any moment."""
    history = lifecycle.order_status_history(_sources(spark, source_folder), DEFAULT_CONFIG)
    return published(history, pipeline.output_root(spark, out), "order_status_history")


def delay_notices(spark: SparkSession, source_folder: str) -> DataFrame:
    """Whom to write to about a late parcel, and when."""
    return lifecycle.delay_notices(_sources(spark, source_folder), DEFAULT_CONFIG)


def failed_payment_recovery(spark: SparkSession, source_folder: str) -> DataFrame:
    """Orders with a failed payment that were saved or lost, per payment method."""
    return lifecycle.failed_payment_recovery(_sources(spark, source_folder))


def sales_ledger(spark: SparkSession, source_folder: str) -> DataFrame:
    """Monthly sales, reversals and tax due per channel, as posted."""
    return lifecycle.sales_ledger(_sources(spark, source_folder), DEFAULT_CONFIG)


def retail_calendar(spark: SparkSession, source_folder: str) -> DataFrame:
    """Daily retail calendar with business-day flags and a running business-day index."""
    return rules.retail_calendar(spark, DEFAULT_CONFIG)


def dispatch_dates(spark: SparkSession, source_folder: str) -> DataFrame:
    """Promised dispatch date and due date of every paid payment."""
    return rules.dispatch_dates(star(spark, source_folder).src.payment, DEFAULT_CONFIG)


def survey_schedule(spark: SparkSession, source_folder: str) -> DataFrame:
    """When each finished order's satisfaction survey is due."""
    st = star(spark, source_folder)
    return rules.survey_schedule(st.src, st.cfg)


# Customers and baskets
def customer_scores(spark: SparkSession, source_folder: str) -> DataFrame:
    """Recency, frequency and sales scores of every buyer."""
    return customers.customer_scores(_sources(spark, source_folder))


def session_conversion(spark: SparkSession, source_folder: str) -> DataFrame:
    """Conversion and sales per traffic source, from the session in which each online order was placed."""
    return customers.session_conversion(_sources(spark, source_folder))


def sales_forecast(spark: SparkSession, source_folder: str) -> DataFrame:
    """Daily sales per channel for the next four weeks, with a test on the last four."""
    return forecast.sales_forecast(_sources(spark, source_folder))


def merge_customers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Accounts of one person by e-mail address, with the person's purchases."""
    return customers.merge_customers(_sources(spark, source_folder))


def product_affinity(spark: SparkSession, source_folder: str) -> DataFrame:
    """Pairs of products that are bought together."""
    return customers.product_affinity(_sources(spark, source_folder))


def nps_by_purchase(spark: SparkSession, source_folder: str) -> DataFrame:
    """NPS by how the rated purchase was delivered."""
    return customers.nps_by_purchase(_sources(spark, source_folder))


# Warehouse jobs
def table_row_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Row counts of every source table."""
    return pipeline.table_row_counts(star(spark, source_folder).src)


def stage_sources(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Stage every source table, typed by its declared schema, as a new staging run."""
    return pipeline.stage_sources(star(spark, source_folder).src, out)


def clean_sources(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Split the extract into a clean one and quarantined rows with their reason."""
    return cleaning.clean_sources(_sources(spark, source_folder), pipeline.output_root(spark, out))


def csv_export(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Export dimensions, facts and marts as header CSV files."""
    return pipeline.csv_export(star(spark, source_folder), out)


def warehouse_rebuild(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Full rebuild; published only when the star's load constraints hold."""
    return pipeline.warehouse_rebuild(Star(_sources(spark, source_folder), DEFAULT_CONFIG), out)


def load_csv_extract(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Load a CSV extract as typed tables, which ``current_tables(spark, out, "csv_load")`` then names; returns measures of each table."""
    return pipeline.load_csv_extract(spark, source_folder, out)


def published_dashboard(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Clean the extract, build and publish the warehouse from it, and read the dashboard's cards from the published marts."""
    pipeline.publish_dashboard(_sources(spark, source_folder), out)
    return pipeline.published_cards(spark, out)


def apply_delivery(spark: SparkSession, source_folder: str, out: str | None = None) -> DataFrame:
    """Bring the facts stored by month under ``out`` up to date with the tables in a folder; returns their months."""
    root = pipeline.output_root(spark, out)
    refresh.apply_delivery(spark, _sources(spark, source_folder).delivered(), root)
    return refresh.stored_months(spark, root)


DEFAULT_ADHOC = "SELECT status, count(*) AS orders, sum(total_amount) AS total_amount FROM sales_order GROUP BY status"


def adhoc_sql(spark: SparkSession, source_folder: str, statement: str = DEFAULT_ADHOC) -> DataFrame:
    """Run a SQL statement over the source tables and the star."""
    return pipeline.adhoc_sql(star(spark, source_folder), statement)


def monthly_source_summary(spark: SparkSession, source_folder: str) -> DataFrame:
    """Monthly KPIs computed straight from the sources."""
    st = star(spark, source_folder)
    return pipeline.monthly_source_summary(st.src, st.small)


# Streaming
def _state_folder(spark: SparkSession, kind: str, state: str | None) -> str:
    return state or new_run(work_folder(spark, "tillstar"), kind)[1]


def session_kpis_stream(spark: SparkSession, source_folder: str, state: str | None = None) -> DataFrame:
    """Monthly session KPIs maintained from web_session read as a stream.

    ``state`` holds the de-duplicated sessions and the stream checkpoint; a
    rerun with the same ``state`` resumes where the last run stopped.
    """
    folder = _state_folder(spark, "session_stream", state)
    ingest.ingest_sessions(spark, source_folder, f"{folder}/sessions", f"{folder}/_checkpoint")
    return published(ingest.monthly_sessions(spark.read.parquet(f"{folder}/sessions")), folder, "monthly_sessions")


def orders_latest_state(spark: SparkSession, source_folder: str, state: str | None = None) -> DataFrame:
    """The table of current orders, one row per order in its most advanced version, after merging what sales_order has delivered since the last run.

    ``state`` holds all versions, the stream checkpoint and the published tables; ``order_sales_stream`` can share it.
    """
    folder = _state_folder(spark, "order_stream", state)
    ingest.ingest_orders(spark, source_folder, f"{folder}/versions", f"{folder}/_checkpoint")
    return published(ingest.latest_orders(spark.read.parquet(f"{folder}/versions")), folder, "current_orders")


def order_sales_stream(spark: SparkSession, source_folder: str, state: str | None = None) -> DataFrame:
    """Daily sales per channel maintained from sales_order read as a stream, latest version per order."""
    folder = _state_folder(spark, "order_stream", state)
    return published(ingest.daily_sales(orders_latest_state(spark, source_folder, folder)), folder, "daily_sales")
