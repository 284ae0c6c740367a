"""Broadcast only behind a size check.

Catalogue tables (provinces, categories, products, stores) have a fixed size
by design, but the builders do not take that on trust: a side is broadcast
only when the catalogue is measured under a limit. When the tables are files,
their stored size is read from file-system metadata, which needs no Spark job;
otherwise their rows are counted in one job. Above the limit the join falls
back to a shuffle join chosen by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000
# Stored (compressed) bytes under which a table may be broadcast.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def measured_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several (small) tables in a single Spark job."""
    if not tables:
        return {}
    parts = [df.select(F.lit(name).alias("t")) for name, df in tables.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    counts = {r["t"]: r["n"] for r in u.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) for name in tables}
