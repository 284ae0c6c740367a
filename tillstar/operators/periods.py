"""Reporting periods and totals.

Marts report every measure for the whole span, each year and each month, and
for every combination of their filter dimensions with an ``all`` member. The
builders first reduce facts to month grain (a shuffle whose output is bounded
by months x dimension members), then fan each aggregated row out to its three
periods and roll the filter dimensions up with grouping sets. The fan-out
therefore never multiplies fact rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.config import ALL

PERIOD_TYPES = ("total", "year", "month")


def period_rows(month: Column) -> Column:
    """Array of the three ``(period_type, period)`` structs of a ``yyyy-MM`` month."""
    return F.array(
        F.struct(F.lit("total").alias("period_type"), F.lit(ALL).alias("period")),
        F.struct(F.lit("year").alias("period_type"), F.substring(month, 1, 4).alias("period")),
        F.struct(F.lit("month").alias("period_type"), month.alias("period")),
    )


def with_periods(df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """Repeat each row once per reporting period of its month."""
    others = [c for c in df.columns if c != month_col]
    return df.select(F.inline(period_rows(F.col(month_col))), *others)


def rollup_all(
    df: DataFrame,
    fixed: list[str],
    dims: list[str],
    aggs: list[Column],
) -> DataFrame:
    """Group by ``fixed`` plus every subset of ``dims``; rolled-up dims read ``all``.

    Uses ``GROUPING SETS`` so the fixed keys are never rolled up, and
    ``grouping()`` rather than NULL tests to tell totals from NULL members.
    """
    sets = []
    for r in range(len(dims), -1, -1):
        for subset in combinations(dims, r):
            sets.append([F.col(c) for c in fixed] + [F.col(c) for c in subset])
    flags = [F.grouping(d).alias(f"_g_{d}") for d in dims]
    grouped = df.groupingSets(sets, *[F.col(c) for c in fixed + dims]).agg(*aggs, *flags)
    out = grouped
    for d in dims:
        out = out.withColumn(d, F.when(F.col(f"_g_{d}") == 1, F.lit(ALL)).otherwise(F.col(d).cast("string")))
    return out.drop(*[f"_g_{d}" for d in dims])
