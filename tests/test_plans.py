"""Plan checks: every report runs on built-in expressions, without Python UDFs or keyless joins."""

import contextlib
import inspect
import io

import pytest

from tillstar import jobs

# Jobs that write output or run streams; their plans are checked through the reports they build.
WRITING = {"stage_sources", "csv_export", "warehouse_rebuild", "session_kpis_stream", "order_sales_stream", "load_csv_extract", "published_dashboard", "apply_delivery", "order_status_history"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Joins that pair rows without an equality key.
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def report_jobs():
    for name, fn in sorted(vars(jobs).items()):
        if callable(fn) and not name.startswith("_") and name not in WRITING and name != "star":
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_folder"]:
                yield name


@pytest.mark.parametrize("name", list(report_jobs()))
def test_no_python_in_plan(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    plan = buf.getvalue()
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIRING_NODES), name
