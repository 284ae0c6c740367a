"""Source reading: declared schemas, CSV round trip, text scan with tolerant casts."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import same_rows
from tillstar import jobs
from tillstar.sources.catalog import (
    CSV_FILE_ROWS,
    SourceTables,
    read_table,
    read_table_strings,
    typed_from_strings,
    unparseable_values,
    write_csv_sources,
)
from tillstar.sources.runs import current_tables
from tillstar.sources.schemas import SOURCE_TABLES, source_schema


def test_parquet_sources_have_declared_schemas(spark, small_dir):
    src = SourceTables(spark, small_dir)
    for t in SOURCE_TABLES:
        assert src[t].schema == source_schema(t)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_round_trip_keeps_every_value(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    parquet = SourceTables(spark, folder)
    out = tempfile.mkdtemp(prefix="tillstar-test-")
    csv_dir = os.path.join(out, "extract")
    write_csv_sources({t: parquet[t] for t in SOURCE_TABLES}, csv_dir)
    csv = SourceTables(spark, csv_dir, fmt="csv")
    for t in SOURCE_TABLES:
        want = parquet[t].collect()
        ok, msg = same_rows(csv[t].collect(), want, t)
        assert ok, msg
        text = read_table_strings(spark, csv_dir, t)
        ok, msg = same_rows(typed_from_strings(text, t).collect(), want, t)
        assert ok, msg
        assert unparseable_values(text, t).count() == 0


def test_text_scan_reports_values_that_do_not_parse(spark):
    # A made-up extract with a broken id and a broken amount.
    folder = tempfile.mkdtemp(prefix="tillstar-test-")
    path = os.path.join(folder, "payment.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("payment_id,order_id,method,status,amount,paid_at,transaction_ref\n")
        fh.write("1,10,CARD,PAID,100.50,2024-01-02 10:00:00,TX1\n")
        fh.write("x2,11,CASH,PAID,abc,2024-01-02 11:00:00,\n")
    text = read_table_strings(spark, folder, "payment")
    bad = sorted(tuple(r) for r in unparseable_values(text, "payment").collect())
    assert bad == [("amount", "abc"), ("payment_id", "x2")]
    typed = typed_from_strings(text, "payment").orderBy("order_id").collect()
    assert typed[0].amount is not None and typed[1].payment_id is None


def csv_file(table: str, text: str) -> str:
    """A folder with one CSV file for a table."""
    folder = tempfile.mkdtemp(prefix="tillstar-test-")
    os.makedirs(os.path.join(folder, f"{table}.csv"))
    with open(os.path.join(folder, f"{table}.csv", "part-0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


PAYMENT = "payment_id,order_id,method,status,amount,paid_at,transaction_ref\n"


@pytest.mark.parametrize(
    "table, text, named",
    [  # made-up extracts with one fault each
        ("province", "province_id,name,code\n1,Norte,TAL\nx2,Sur,LLV\n", "province.province_id"),
        ("payment", PAYMENT + "1,10,CARD,PAID,100.505,2024-01-02 10:00:00,TX1\n", "payment.amount"),
        ("payment", PAYMENT + "1,10,CARD,PAID,,2024-01,TX1\n", "payment.paid_at"),
        ("payment", PAYMENT + '1,"",CARD,PAID,,,TX1\n', "payment.order_id"),
        ("province", "province_id,name,code\n1,Norte\n", ""),
        ("province", "province_id,code,name\n1,Norte,TAL\n", ""),
    ],
)
def test_unreadable_values_fail_the_typed_read(spark, table, text, named):
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        read_table(spark, csv_file(table, text), table, "csv").collect()
    assert named in str(err.value)


def test_odd_texts_survive_csv(spark):
    texts = ["", None, " a ", "a\nb", "a\r\nb", "\r", '"', ',"', "\\", '\\"', "é😀", "#x", "x" * 100_000, "null", "\t"]
    folder = tempfile.mkdtemp(prefix="tillstar-test-")
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], source_schema("province"))
    write_csv_sources({"province": rows}, folder)
    assert sorted(read_table(spark, folder, "province", "csv").collect()) == sorted(rows.collect())


def test_failed_load_keeps_the_loaded_tables(spark, small_dir, tmp_path):
    src = SourceTables(spark, small_dir)
    good, bad, out = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "out")
    write_csv_sources({t: src[t] for t in SOURCE_TABLES}, good)
    measures = {r.table_name: r for r in jobs.load_csv_extract(spark, good, out).collect()}
    loaded = current_tables(spark, out, "csv_load")["folder"]
    for t in SOURCE_TABLES:
        assert SourceTables(spark, loaded)[t].exceptAll(src[t]).isEmpty() and measures[t].rows == src[t].count()
    assert measures["payment"].money == src.payment.agg({"amount": "sum"}).first()[0]
    texts = {t: src[t] if t != "store" else src[t].selectExpr("concat('x', store_id) AS store_id", "name", "address_id") for t in SOURCE_TABLES}
    write_csv_sources(texts, bad)
    with pytest.raises((PySparkException, Py4JJavaError), match="store.store_id"):
        jobs.load_csv_extract(spark, bad, out)
    assert current_tables(spark, out, "csv_load")["folder"] == loaded


def test_csv_files_have_bounded_length(spark, tmp_path):
    rows = CSV_FILE_ROWS + 10
    write_csv_sources({"channel": spark.range(0, rows, 1, 1)}, str(tmp_path))
    lengths = [sum(1 for _ in open(f)) - 1 for f in (tmp_path / "channel.csv").glob("*.csv")]
    assert sorted(lengths) == [10, CSV_FILE_ROWS]
