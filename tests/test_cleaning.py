"""Clean rows, quarantined rows and what follows for a warehouse built from the clean ones."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tillstar import jobs
from tillstar.plans.cleaning import with_outcome
from tillstar.sources.runs import current_tables
from tillstar.sources.schemas import SOURCE_TABLES, source_schema


def test_payments(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [  # made up for the test
        (1, 7, "CARD", "FAILED", None, None, None), (2, 7, "CARD", "PAID", None, day, None), (2, 7, "CARD", "PAID", None, day, None),
        (3, 7, "CARD", "REFUNDED", None, day, None), (4, 8, "CARD", "PAID", None, dt.datetime(2023, 12, 31), None), (5, 8, "CARD", None, None, None, None),
    ]
    marked = with_outcome(spark.createDataFrame(rows, source_schema("payment")), "payment").select("payment_id", "outcome").collect()
    assert sorted(map(tuple, marked)) == [(1, "superseded"), (2, "kept"), (2, "repeated"), (3, "superseded"), (4, "outside_calendar"), (5, "kept")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_extract(spark, scale, tmp_path):
    source = data_dir(scale)
    counts = jobs.clean_sources(spark, source, str(tmp_path)).collect()
    for table in SOURCE_TABLES:
        assert sum(r.rows for r in counts if r.table_name == table) == spark.read.parquet(f"{source}/{table}.parquet").count()
    clean = current_tables(spark, str(tmp_path), "clean_sources")["clean"]
    assert {r.outcome for r in jobs.clean_sources(spark, clean, str(tmp_path)).collect()} == {"kept"}
    if scale != "odd":
        assert jobs.star_constraints(spark, clean).where("violations > 0").count() == 0
