"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Each vector is padded, rotated at random and kept as the signs of its coordinates, packed into 64-bit words, with one number: how well the signs line up with the vector.
Bit operations between these words and the bits of a rotated query estimate the cosine, and how far the estimate can be
off follows from that number. Only vectors that could be among the nearest by this bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.stored import stored

CODE_BITS = 256
QUERY_BITS = 6
#: Standard deviations that an estimate may be off; the bound then fails for about one vector in thousands.
SURE = 3.0
BLOCK_ROWS = 8192


@lru_cache(maxsize=4)
def rotation(dimension: int, bits: int, seed: int = 5) -> np.ndarray:
    """The first ``dimension`` columns of a random rotation of ``bits`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    return (q * np.sign(np.diag(r)))[:, :dimension].astype(np.float32)


def code_bits(dimension: int) -> int:
    return max(CODE_BITS, -(-dimension // 64) * 64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and the cosine between each vector and its signs."""
    bits = code_bits(vectors.shape[1])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = units @ rotation(vectors.shape[1], bits).T
    return np.packbits(turned > 0, axis=1).view(np.uint64), np.abs(turned).sum(axis=1) / np.sqrt(bits)


def query_planes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit queries rounded to QUERY_BITS, as one packed word array for each bit; their lowest value and step."""
    bits = code_bits(vectors.shape[1])
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1], bits).T
    low = turned.min(axis=1)
    step = np.maximum(turned.max(axis=1) - low, 1e-12) / (2**QUERY_BITS - 1)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    return np.stack([np.packbits(levels >> j & 1, axis=1).view(np.uint64) for j in range(QUERY_BITS)], axis=1), low, step


def nearest_in_block(query_ids, queries, ids, vectors, codes, fit, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the ``k`` nearest of a block for each query, its own id left out."""
    bits, ones = code_bits(vectors.shape[1]), np.bitwise_count(codes).sum(axis=1).astype(np.float64)
    bound = SURE * np.sqrt(np.maximum(1 - fit**2, 0) / (bits - 1)) / fit
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for i, (planes, low, step) in enumerate(zip(*query_planes(queries))):
        both = sum((np.bitwise_count(codes & plane).sum(axis=1).astype(np.float64) * 2**j for j, plane in enumerate(planes)))
        level_sum = sum(int(np.bitwise_count(plane).sum()) * 2**j for j, plane in enumerate(planes))
        signed = 2 * (step * both + low * ones) - (step * level_sum + low * bits)
        estimate = signed / np.sqrt(bits) / fit
        others = ids != query_ids[i]
        estimate[~others] = -np.inf
        floor = np.partition(estimate - bound, -k)[-k] if len(ids) > k else -np.inf
        near = np.flatnonzero((estimate + bound >= floor) & others)
        q = queries[i]
        exact = (vectors[near] * q).sum(axis=1) / (lengths[near] * np.sqrt((q * q).sum()))
        for j in np.lexsort((ids[near], -exact))[:k]:
            yield query_ids[i], ids[near[j]], exact[j]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): the ``k`` nearest rows of ``vectors`` for each row of ``queries``, by cosine; ties go to the smaller id.

    Both have (vec_id, embedding). Vectors that are null, empty, all zero or hold null or non-finite numbers take no part; vectors of other lengths aren't compared.
    A query never finds its own id. Vectors and queries are dealt into blocks by a hash, and each pair of blocks is searched on its own, so no
    task holds more than two blocks.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.coalesce(F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("numbers", lambda x: x != 0), F.lit(False))

    @F.pandas_udf("code binary, fit double")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for numbers in batches:
            out = pd.DataFrame({"code": [b""] * len(numbers), "fit": 0.0})
            for _, rows in numbers.groupby(numbers.map(len)):
                codes, fit = encode(np.stack(rows))
                out.loc[rows.index, "code"] = [c.tobytes() for c in codes]
                out.loc[rows.index, "fit"] = fit
            yield out

    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), number.alias("numbers")).where(F.col("id").isNotNull() & usable).withColumn("length", F.size("numbers"))
    base = stored(clean(vectors).withColumn("c", coded("numbers")).select("id", "numbers", "length", "c.*"), "codes")
    asked = stored(clean(queries), "queries")
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    n, m = blocks(base), blocks(asked)
    deal = lambda df, own, of, other, count: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    keys = ("length", "block", "query_block")

    def search(rows: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        found: list = []
        if len(rows) and len(ask):
            codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
            found = list(nearest_in_block(ask["id"].to_numpy(), np.stack(ask["numbers"]), rows["id"].to_numpy(), np.stack(rows["numbers"]), codes, rows["fit"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = deal(base, "block", n, "query_block", m).groupBy(*keys).cogroup(deal(asked, "query_block", m, "block", n).groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all embeddings of a corpus folder for every 50th of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
