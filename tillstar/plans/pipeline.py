"""Warehouse jobs: staging, full rebuild, export, counts, ad-hoc SQL and the
source-side monthly summary.

Each writing job takes an output root (by default a folder under the
cluster's ``spark.checkpoint.dir``), writes into a fresh run folder and
publishes by pointer (see ``tillstar.sources.runs``). The rebuild writes the
star first, reads it back to cut lineage, checks the load constraints on the
written copy, and publishes only when none is violated.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tillstar.config import DEFAULT_CONFIG, WarehouseConfig
from tillstar.functions.columns import double_ratio, year_month
from tillstar.plans import cleaning, marts, reconcile, serving
from tillstar.plans.star import DIMENSIONS, FACTS, Star
from tillstar.session import work_folder
from tillstar.sources.catalog import SourceTables, row_counts, table_path
from tillstar.sources.runs import current_tables, new_run, run_together, write_counted, write_pointer
from tillstar.sources.schemas import SOURCE_TABLES

MART_ORDER = (
    "mart_sales_kpi",
    "mart_order_status",
    "mart_sales_product",
    "mart_product_leaders",
    "mart_customer_kpi",
    "mart_session_mix",
    "mart_nps_kpi",
    "mart_nps_group",
    "mart_delivery_kpi",
    "mart_payment_kpi",
    "mart_growth",
    "mart_dim_period",
    "mart_dim_channel",
    "mart_dim_province",
)
# Marts built from other marts, with the marts they read.
MART_INPUTS = {
    "mart_product_leaders": ("mart_sales_product",),
    "mart_nps_group": ("mart_nps_kpi",),
    "mart_dim_province": ("mart_sales_kpi",),
}


def output_root(spark: SparkSession, out: str | None) -> str:
    return out or work_folder(spark, "tillstar")


def table_row_counts(src: SourceTables) -> DataFrame:
    return row_counts({t: src[t] for t in SOURCE_TABLES})


def stage_sources(src: SourceTables, out: str | None = None) -> DataFrame:
    """Copy each source, typed by its declared schema, to a new staging run."""
    spark = src.spark
    root = output_root(spark, out)
    run_id, folder = new_run(root, "staging")
    rows = []
    tables = {}
    for t in SOURCE_TABLES:
        df = src[t]
        path = f"{folder}/{t}"
        staged = write_counted(df, path)
        tables[t] = path
        rows.append((t, df.count(), staged))
    write_pointer(spark, root, "staging", run_id, True, tables)
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_staged bigint")


def load_csv_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a CSV extract as typed Parquet tables, and measure what was loaded.

    The run's folder is a source folder for all other jobs; ``current_tables(spark, root, "csv_load")`` names it once all tables are complete. A value that
    can't be read as its type fails the load, with table and column in the message, and the tables loaded before stay current. Returns for each table its
    rows, NULLs, characters of text, sum of money and latest time, to compare with what the sender says.
    """
    src = SourceTables(spark, folder, "csv")
    root = output_root(spark, out)
    run_id, loaded = new_run(root, "csv_load")
    run_together({t: (lambda t=t: src[t].write.parquet(table_path(loaded, t, "parquet"))) for t in SOURCE_TABLES})
    write_pointer(spark, root, "csv_load", run_id, True, {"folder": loaded})
    tables = SourceTables(spark, loaded)
    return reduce(DataFrame.unionByName, [table_measures(tables[t], t) for t in SOURCE_TABLES])


def table_measures(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, null_values, characters, money and latest_time, over all columns of the fitting types."""
    columns = {kind: [F.col(f.name) for f in df.schema.fields if f.dataType.typeName() == kind] for kind in ("string", "decimal", "timestamp_ntz")}
    total = lambda values, start: reduce(lambda a, b: a + b, values, start)
    nulls = total([F.count_if(F.col(c).isNull()) for c in df.columns], F.lit(0))
    characters = total([F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in columns["string"]], F.lit(0))
    money = total([F.coalesce(F.sum(c), F.lit(0)).cast("decimal(27,2)") for c in columns["decimal"]], F.lit(0).cast("decimal(27,2)"))
    latest = [F.max(c) for c in columns["timestamp_ntz"]]
    none = F.lit(None).cast("timestamp_ntz")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        nulls.cast("bigint").alias("null_values"),
        characters.cast("bigint").alias("characters"),
        money.cast("decimal(28,2)").alias("money"),
        (F.greatest(none, *latest) if latest else none).alias("latest_time"),
    ).select(F.lit(name).alias("table_name"), "*")


def build_marts(star: Star) -> dict[str, DataFrame]:
    """All marts as lazy DataFrames; marts that read other marts get them passed in."""
    out: dict[str, DataFrame] = {}
    for name in MART_ORDER:
        fn = getattr(marts, name)
        inputs = [out[i] for i in MART_INPUTS.get(name, ())]
        out[name] = fn(star, *inputs)
    return out


def plain_csv_columns(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text (never exponent form); other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            text = c.cast("decimal(38,10)").cast("string")
            text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, DecimalType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(c)
    return df.select(cols)


def write_csv(df: DataFrame, path: str, single_file: bool) -> int:
    """Header CSV at ``path``; returns the data rows written."""
    out = plain_csv_columns(df)
    if single_file:
        out = out.coalesce(1)
    return write_counted(
        out, path, "csv", header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """CSV with header per table: marts under ``marts/`` (one file each), star tables under ``model/``.

    Marts are bounded by periods and filter members, so each is one file.
    Dimensions and facts grow with the data and are written as a folder of
    part files, each with its header, so no single task writes a whole fact.
    """
    done = run_together(export_tasks(tables, folder))
    rows = [(n, _export_folder(n), done[n]) for n in tables]
    return spark.createDataFrame(rows, "table_name string, folder string, rows bigint")


def _export_folder(name: str) -> str:
    return "marts" if name.startswith("mart_") else "model"


def export_tasks(tables: dict[str, DataFrame], folder: str) -> dict:
    """One CSV write per table, as callables to run together; each returns the rows written."""
    return {
        n: (lambda n=n, df=df: write_csv(df, f"{folder}/{_export_folder(n)}/{n}", single_file=_export_folder(n) == "marts"))
        for n, df in tables.items()
    }


def csv_export(star: Star, out: str | None = None) -> DataFrame:
    spark = star.spark
    root = output_root(spark, out)
    run_id, folder = new_run(root, "export")
    tables = {n: star[n] for n in DIMENSIONS + FACTS}
    tables.update(build_marts(star))
    result = export_tables(spark, tables, folder)
    write_pointer(spark, root, "export", run_id, True, {"folder": folder})
    return result


def write_marts(star: Star, folder: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write all marts below ``folder``; returns the written marts and their row counts.

    Marts that read only facts are written together; marts built on other marts follow and read the written copies.
    """
    written: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    first = [n for n in MART_ORDER if n not in MART_INPUTS]
    for wave in (first, list(MART_INPUTS)):
        plans = {n: getattr(marts, n)(star, *[written[i] for i in MART_INPUTS.get(n, ())]) for n in wave}
        counts |= run_together({n: (lambda n=n: write_counted(plans[n], f"{folder}/{n}")) for n in wave})
        written |= {n: star.spark.read.parquet(f"{folder}/{n}") for n in wave}
    return written, counts


def warehouse_rebuild(star: Star, out: str | None = None) -> DataFrame:
    """Rebuild dimensions, facts and marts; publish only if the star's constraints hold."""
    spark = star.spark
    root = output_root(spark, out)
    run_id, folder = new_run(root, "warehouse")
    paths, counts = star.materialize(folder, DIMENSIONS + FACTS)
    ok = reconcile.star_constraints(star).isEmpty()
    written, rows = write_marts(star, folder)
    counts |= rows
    paths |= {n: f"{folder}/{n}" for n in written}
    recon = {
        "recon_row_counts": reconcile.recon_row_counts(star),
        "recon_sales_total": reconcile.recon_sales_total(star),
        "recon_unknown_members": reconcile.recon_unknown_members(star),
        "recon_lines_subtotal": reconcile.recon_lines_subtotal(star),
        "recon_measures": reconcile.recon_measures(star),
        "recon_sales_marts": reconcile.recon_sales_marts(
            star, written["mart_sales_kpi"], written["mart_order_status"], written["mart_sales_product"]
        ),
        "recon_other_marts": reconcile.recon_other_marts(
            star, written["mart_customer_kpi"], written["mart_nps_kpi"], written["mart_nps_group"], written["mart_delivery_kpi"], written["mart_payment_kpi"]
        ),
    }
    # Reconciliation reports and, for a clean build, the mart CSVs are written together.
    tasks = {name: (lambda name=name: recon[name].coalesce(1).write.parquet(f"{folder}/_reports/{name}")) for name in recon}
    if ok:
        tasks.update({f"export:{n}": task for n, task in export_tasks(written, f"{folder}/_export").items()})
    run_together(tasks)
    write_pointer(spark, root, "warehouse", run_id, ok, paths if ok else {})
    rows = [(name, counts[name], ok) for name in DIMENSIONS + FACTS + MART_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, published boolean")


class LoadConstraintError(RuntimeError):
    """Raised instead of publishing a warehouse that violates the star's constraints."""


def publish_dashboard(src: SourceTables, out: str | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """From the raw extract to published tables in one step: clean, build the star, check it, build the marts, publish.

    One pointer publishes the clean extract, the quarantined rows and all tables of the warehouse together. Before it is written, readers of
    ``current_tables(spark, root, "dashboard")`` see the build before, also if this one stops or its star violates a constraint, which raises LoadConstraintError.
    """
    spark = src.spark
    root = output_root(spark, out)
    run_id, folder = new_run(root, "dashboard")
    cleaning.split_extract(src, folder, cfg)
    star = Star(SourceTables(spark, f"{folder}/clean"), cfg)
    paths, _ = star.materialize(folder, DIMENSIONS + FACTS)
    violations = reconcile.star_constraints(star).collect()  # at most one row for each constraint
    if violations:
        found = ", ".join(f"{v.kind} {v.table_name}.{v.column_name}: {v.violations}" for v in violations)
        raise LoadConstraintError(f"nothing was published, the star in {folder} violates {found}")
    written, _ = write_marts(star, folder)
    tables = paths | {n: f"{folder}/{n}" for n in written} | {"clean": f"{folder}/clean", "quarantine": f"{folder}/quarantine"}
    write_pointer(spark, root, "dashboard", run_id, True, tables)
    return tables


def published_cards(spark: SparkSession, out: str | None = None) -> DataFrame:
    """The dashboard's card values for every filter, from the published marts only."""
    tables = current_tables(spark, output_root(spark, out), "dashboard")
    if not tables:
        raise LookupError("no dashboard has been published")
    return serving.card_values(*(spark.read.parquet(tables[n]) for n in ("mart_sales_kpi", "mart_customer_kpi", "mart_nps_kpi")))


class SourceValidationError(RuntimeError):
    """Raised after the validation report is written when any source rule failed."""


def write_validation(src: SourceTables, cfg, small=None, out: str | None = None) -> tuple[str, DataFrame]:
    """Evaluate every source rule and write the report, one row per rule; returns its folder and the written report."""
    from tillstar.plans import quality

    spark = src.spark
    root = output_root(spark, out)
    run_id, folder = new_run(root, "validation")
    path = f"{folder}/report"
    quality.validation_report(quality.all_violations(src, cfg, small), spark).coalesce(1).write.parquet(path)
    write_pointer(spark, root, "validation", run_id, True, {"report": path})
    return path, spark.read.parquet(path)


def validate_sources(src: SourceTables, cfg, small=None, out: str | None = None) -> tuple[str, DataFrame]:
    """Write the validation report, then fail if any rule failed.

    All rules run in one plan, so a failing rule never stops the others.
    """
    path, written = write_validation(src, cfg, small, out)
    failed = written.where(~F.col("passed")).select("rule").collect()
    if failed:
        names = ", ".join(sorted(r.rule for r in failed))
        raise SourceValidationError(f"{len(failed)} source rules failed (report in {path}): {names}")
    return path, written


def published_tables(spark: SparkSession, out: str | None = None) -> dict[str, str]:
    """Paths of the tables of the current published build (empty if the newest build failed)."""
    return current_tables(spark, output_root(spark, out), "warehouse")


def adhoc_sql(star: Star, statement: str) -> DataFrame:
    """Run ``statement`` over the source tables, the star and the marts, registered as temporary views.

    Only tables whose names occur in the statement are built.
    """
    words = set(re.findall(r"\w+", statement.lower()))
    star.src.register_views()
    for name in words.intersection(DIMENSIONS + FACTS):
        star[name].createOrReplaceTempView(name)
    if words.intersection(MART_ORDER):
        for name, df in build_marts(star).items():
            df.createOrReplaceTempView(name)
    return star.spark.sql(statement)


def monthly_source_summary(src: SourceTables, small=lambda df: df) -> DataFrame:
    """Monthly KPIs straight from the sources, as an independent check of the star."""

    def month(c: str):
        return year_month(F.col(c))

    sale_rows = src.sales_order.where(F.col("status").isin("PAID", "FULFILLED"))
    sales = sale_rows.groupBy(month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_orders"), F.sum("total_amount").alias("sales_amount")
    )
    ws = src.web_session
    sessions = ws.groupBy(month("started_at").alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count_if(F.col("customer_id").isNull()).alias("anonymous_sessions")
    )
    nps = src.nps_response.groupBy(month("responded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_responses"),
        F.count_if(F.col("score") >= 9).alias("_prom"),
        F.count_if(F.col("score") <= 6).alias("_det"),
    )
    names = src.product.select("product_id", F.col("name").alias("product"))
    lines = (
        src.sales_order_item.join(sale_rows.select("order_id", month("order_date").alias("month")), "order_id")
        .join(small(names), "product_id")
        .groupBy("month", "product")
        .agg(F.sum("line_total").alias("_sales"))
    )
    top = (
        lines.withColumn("_rn", F.row_number().over(Window.partitionBy("month").orderBy(F.col("_sales").desc(), F.col("product"))))
        .where(F.col("_rn") == 1)
        .select("month", F.col("product").alias("top_product"))
    )
    months = sales.select("month").union(nps.select("month")).distinct()
    j = months.join(sales, "month", "left").join(sessions, "month", "left").join(nps, "month", "left").join(top, "month", "left")
    orders = F.coalesce(F.col("sale_orders"), F.lit(0))
    amount = F.coalesce(F.col("sales_amount"), F.lit(0)).cast("decimal(22,2)")
    return j.select(
        "month",
        orders.cast("bigint").alias("sale_orders"),
        amount.alias("sales_amount"),
        F.coalesce(double_ratio(amount, orders), F.lit(0.0)).alias("ticket_amount"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("anonymous_sessions"), F.lit(0)).cast("bigint").alias("anonymous_sessions"),
        F.coalesce(double_ratio((F.col("_prom") - F.col("_det")) * 100, F.col("_responses")), F.lit(0.0)).alias("nps"),
        F.coalesce(F.col("top_product"), F.lit("-")).alias("top_product"),
    )
