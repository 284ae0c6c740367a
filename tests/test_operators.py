"""Operators against brute-force versions on small frames built here."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.functions.columns import minute_number, ratio
from tillstar.operators.keys import dense_key, join_hot, lookup_key
from tillstar.operators.periods import rollup_all, with_periods


def test_dense_key_matches_global_row_number(spark):
    rnd = random.Random(7)
    # Odd ids on purpose: negatives, gaps, values above 2^31 and far-apart blocks.
    ids = rnd.sample(range(-5000, 5000), 300) + [2**40 + i for i in range(50)] + [9 * 10**15]
    df = spark.createDataFrame([(i, f"x{i}") for i in ids], "id bigint, v string")
    got = {r.id: r.k for r in dense_key(df, "id", "k", buckets=7).collect()}
    want = {r.id: r.k for r in df.withColumn("k", F.row_number().over(Window.orderBy("id"))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(ids) + 1))


def test_lookup_key_keeps_rows_and_defaults(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10), (5, None)], "rid int, cid bigint")
    dim = spark.createDataFrame([(10, 1), (11, 2)], "cid bigint, key int")
    out = {r.rid: r.key for r in lookup_key(fact, dim, "cid", "cid", "key", spread_by=["rid"]).collect()}
    assert out == {1: 1, 2: -1, 3: -1, 4: 1, 5: -1}


def _p90_reference(values):
    v = sorted(values)
    pos9 = (len(v) - 1) * 9
    lo, r = divmod(pos9, 10)
    hi = lo + (1 if r else 0)
    return (v[lo] * 10 + r * (v[hi] - v[lo])) // 10


def test_rollup_all_totals(spark):
    df = spark.createDataFrame(
        [("2024-01", "ONLINE", "A", 1), ("2024-01", "OFFLINE", "A", 2), ("2024-02", "ONLINE", "B", 4)],
        "year_month string, channel string, province string, n int",
    )
    out = rollup_all(with_periods(df), ["period_type", "period"], ["channel", "province"], [F.sum("n").alias("n")])
    got = {(r.period_type, r.period, r.channel, r.province): r.n for r in out.collect()}
    assert got[("total", "all", "all", "all")] == 7
    assert got[("year", "2024", "ONLINE", "all")] == 5
    assert got[("month", "2024-01", "all", "A")] == 3
    assert ("month", "2024-02", "OFFLINE", "all") not in got


def test_minute_boundaries_and_half_away_rounding(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:50", "2024-03-01 10:01:10")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select((minute_number(F.col("b")) - minute_number(F.col("a"))).alias("m")).first().m == 1
    r = spark.range(1).select(
        ratio(F.lit(25), F.lit(41), 4).alias("p"), ratio(F.lit(5), F.lit(41), 4).alias("d"), ratio(F.lit(1), F.lit(8), 2).alias("h")
    ).first()
    assert (r.p, r.d, r.h) == (0.6098, 0.122, 0.13)


def test_null_keys_are_spread_by_the_join_partitioning(spark):
    fact = spark.range(1000).select(F.col("id").alias("rid"), F.when(F.col("id") % 3 == 0, F.col("id") % 7).alias("cid"))
    dim = spark.range(7).select(F.col("id").alias("cid"), (F.col("id") + 100).cast("int").alias("key"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lookup_key(fact, dim, "cid", "cid", "key", spread_by=["rid"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
        assert joins and all("_lk_spread" in line.split("],")[0] for line in joins)
        rows = {r.rid: r.key for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows[3] == 103 and rows[1] == -1 and len(rows) == 1000


def _half_away(num: int, den: int, digits: int) -> float:
    from fractions import Fraction

    q = Fraction(num, den) * 10**digits
    n = int(abs(q) + Fraction(1, 2))
    return (n if q >= 0 else -n) / 10**digits


def test_ratio_rounds_like_exact_fractions(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        den = rnd.choice([rnd.randint(1, 50), rnd.randint(1, 10**6), 8, 16, 20, 40, 80, 200, 2000])
        num = rnd.randint(-(10**7), 10**7)
        if rnd.random() < 0.3:  # aim at exact halves
            num = den * rnd.randint(-1000, 1000) + den // 2
        rows.append((num, den, rnd.randint(0, 4)))
    df = spark.createDataFrame(rows, "num bigint, den bigint, digits int")
    got = []
    for d in range(5):
        part = df.where(F.col("digits") == d).select("num", "den", "digits", ratio(F.col("num"), F.col("den"), d).alias("r"))
        got += part.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.r == _half_away(r.num, r.den, r.digits), (r.num, r.den, r.digits, r.r)


def test_known_kpi_values(spark):
    from decimal import Decimal

    from tillstar.functions.columns import rounded

    r = spark.range(1).select(
        ratio(F.lit(25), F.lit(41), 4).alias("promoter_share"),
        ratio(F.lit(5), F.lit(41), 4).alias("detractor_share"),
        ratio(F.lit((25 - 5) * 100), F.lit(41), 1).alias("nps"),
        ratio(F.lit((16 - 34) * 100), F.lit(16 + 18 + 34), 1).alias("negative_nps"),
        ratio(F.lit(2), F.lit(108), 4).alias("failed_share"),
        ratio(F.lit((4906 - 4196) * 100), F.lit(4196), 1).alias("growth_pct"),
        rounded(F.lit(Decimal("33.92")) - F.lit(Decimal("23.31")), 1).alias("nps_points"),
    ).first()
    assert (r.promoter_share, r.detractor_share, r.nps) == (0.6098, 0.122, 48.8)
    assert (r.negative_nps, r.failed_share, r.growth_pct, r.nps_points) == (-26.5, 0.0185, 16.9, 10.6)


def test_join_hot_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else 1 if i % 2 else i % 11) for i in range(200)], "n int, k int")
    other = spark.createDataFrame([(k, k * 10) for k in (1, 1, 2, 3, 5, 99)] + [(None, 0)], "k int, v int")
    for how in ("inner", "left"):
        want = sorted(rows.join(other, "k", how).collect(), key=str)
        for hot in ([], [1], [1, 2, 4]):
            assert sorted(join_hot(rows, other, "k", hot, how).collect(), key=str) == want
