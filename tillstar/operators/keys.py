"""Surrogate keys and key lookups.

``dense_key`` numbers rows 1..n in ascending id order like a global
``ROW_NUMBER() OVER (ORDER BY id)`` but without funnelling the table through
one partition: ids are cut into range buckets at approximate quantiles, each
bucket is numbered in parallel, and a running total of the bucket sizes (one
row per bucket) offsets the numbers. The result is the same dense sequence.

``lookup_key`` attaches a dimension key to fact rows by a natural key, with
``-1`` for rows whose key is NULL or unknown. NULL keys never match, so they
are spread over all shuffle partitions instead of piling into one; hot
non-NULL keys are split at run time by adaptive execution's skew-join handling
(``spark.sql.adaptive.skewJoin.enabled``), which is safe here because the
dimension side is unique per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_key(df: DataFrame, id_col: str, key_col: str, bounded: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``key_col`` = 1, 2, ... in ascending ``id_col``.

    ``bounded=True`` is for tables of a fixed, small size (the catalogue),
    where one ordered window is the simplest plan. Other tables are numbered
    in range buckets of at most about ``BUCKET_ROWS`` rows, at least eight.
    """
    if bounded:
        return df.withColumn(key_col, F.row_number().over(Window.orderBy(F.col(id_col).asc_nulls_last())).cast("int"))
    n = buckets or max(8, df.count() // BUCKET_ROWS)
    # Bucket boundaries at approximate quantiles: n - 1 values, a bounded
    # literal. Buckets only need to be ordered, not equal, for exact keys.
    bounds = df.approxQuantile(id_col, [i / n for i in range(1, n)], 1.0 / (4 * n)) if n > 1 else []
    bucket = _bucket_of(F.col(id_col), sorted(set(bounds)), 0)
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running total is over at most n rows.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(id_col).asc_nulls_last()))
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, (F.col("_rn") + F.col("_offset")).cast("int"))
        .drop("_bucket", "_rn", "_offset")
    )


BUCKET_ROWS = 500_000


def _bucket_of(value: Column, bounds: list, first: int) -> Column:
    """Index of the range bucket of ``value``: a balanced comparison tree.

    ``bounds`` are sorted; bucket ``first + i`` holds values above ``bounds[i-1]``
    and at most ``bounds[i]``. Each row does log2(len(bounds)) comparisons.
    """
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(
        value <= F.lit(bounds[mid]), _bucket_of(value, bounds[:mid], first)
    ).otherwise(_bucket_of(value, bounds[mid + 1 :], first + mid + 1))


def spread_nulls(key: Column, spread_by: list[str] | None, ways: int = 4096) -> Column:
    """Second join column that scatters NULL-key rows over partitions.

    Rows with a key get 0 (matching the dimension side); rows without one get
    a hash-based value in 1..ways, so they are shuffled evenly and still never
    match.
    """
    seed = F.xxhash64(*[F.col(c) for c in spread_by]) if spread_by else F.monotonically_increasing_id()
    return F.when(key.isNull(), F.pmod(seed, F.lit(ways)) + 1).otherwise(F.lit(0)).cast("long")


def lookup_key(
    fact: DataFrame,
    mapping: DataFrame,
    fact_col: str,
    map_col: str,
    key_col: str,
    out_col: str | None = None,
    spread_by: list[str] | None = None,
    default: int | None = -1,
    hot: list | None = None,
) -> DataFrame:
    """Left-join ``mapping(map_col -> key_col)`` onto ``fact`` by ``fact_col``.

    ``mapping`` must be unique per ``map_col``, so the row count of ``fact``
    is kept. Unmatched and NULL keys give ``default``. ``hot`` lists keys
    known to hold a large share of the fact's rows (a bounded list): their
    dimension rows are broadcast and matched map-side, and the rows carrying
    them enter the shuffle join with a NULL key, so they are spread over all
    partitions instead of filling one.
    """
    out_col = out_col or key_col
    f = fact
    resolved = None
    if hot:
        hot_map = mapping.where(F.col(map_col).isin(*hot)).select(
            F.col(map_col).alias("_hk_id"), F.col(key_col).alias("_hk_key")
        )
        f = f.join(F.broadcast(hot_map), f[fact_col] == F.col("_hk_id"), "left").drop("_hk_id")
        resolved = F.col("_hk_key")
    probe = F.when(~F.col(fact_col).isin(*hot), F.col(fact_col)) if hot else F.col(fact_col)
    f = f.withColumn("_lk_probe", probe).withColumn("_lk_spread", spread_nulls(F.col("_lk_probe"), spread_by))
    # The dimension side's spread is 0 for every row, written as an expression
    # of its key: a literal 0 would be folded by the optimizer into a filter
    # after the join, and the spread column would stop being a join key.
    zero = F.pmod(F.xxhash64(F.col(map_col)), F.lit(1)).cast("long")
    m = mapping.select(F.col(map_col).alias("_lk_id"), F.col(key_col).alias("_lk_key"), zero.alias("_lk_spread"))
    joined = f.join(m, (f["_lk_probe"] == m["_lk_id"]) & (f["_lk_spread"] == m["_lk_spread"]), "left")
    key = F.col("_lk_key") if resolved is None else F.coalesce(resolved, F.col("_lk_key"))
    if default is not None:
        key = F.coalesce(key, F.lit(default))
    return joined.select(*[f[c] for c in fact.columns], key.cast("int").alias(out_col))


def hot_keys(df: DataFrame, col: str, share: int = 1000) -> dict:
    """Keys holding more than 1/``share`` of the non-NULL rows, with their row counts.

    Fewer than ``share`` keys can pass, so the result is bounded; it is computed
    with one aggregation whose map side combines counts before shuffling.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    largest = counts.orderBy(F.desc("_n")).limit(share).collect()
    rows = counts.agg(F.sum("_n")).first()[0] or 0
    return {r[col]: r["_n"] for r in largest if r["_n"] * share > rows}


def join_hot(rows: DataFrame, other: DataFrame, key: str, hot, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``other``, which has few rows per key, on the column ``key`` of both, whatever share of the rows one key holds.

    Rows of the ``hot`` keys (a bounded list, see ``hot_keys``) and rows without a key stay where they are and meet a broadcast copy of the hot
    keys' rows of ``other``. Only the rest is shuffled. ``how`` is inner or left.
    """
    is_hot = F.col(key).isin(*hot)
    spread = F.col(key).isNull() | is_hot
    return rows.where(~spread).join(other.where(~is_hot), key, how).unionByName(rows.where(spread).join(F.broadcast(other.where(is_hot)), key, how))


def literal_lookup(value: Column, pairs, default=None) -> Column:
    """Map a column through a small literal table, exactly (case and blanks count)."""
    expr = None
    for k, v in pairs:
        cond = value == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
