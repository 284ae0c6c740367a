"""Merkle manifest of a dataset: one root that vouches for all rows, and for every row a proof that it belongs to it.

Rows are leaves in the order of their doc_id within their language. No sort finds their places: the ids of a language form a bitmap, kept as its non-empty
64-bit words, with a directory of how many rows lie before each word. A row's place is the directory's count plus the bits below its own.
Places then are keys: every 4096 consecutive nodes form an array in one task, which reduces it by four levels of eight, until one node is left.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillstar.llm.stored import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that become one node of the next level, and the levels that one task reduces.
RUN, LEVELS = 8, 4
BLOCK = RUN**LEVELS
#: Nodes of a group that are added up in one go.
DIRECTORY_NODES = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*columns: Column) -> Column:
    """SHA-256 of the values one after the other: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    text = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def with_starts(nodes: DataFrame) -> DataFrame:
    """Add ``start``, the sum of ``n`` over the smaller nodes of the group, to stored (g, node, n), whose nodes are different longs.

    Nodes are added up in runs of 4096 and the runs' sums in the same way, so no task gets more, however the nodes are spread.
    """
    before = lambda *by: F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if (nodes.groupBy("g").count().agg(F.max("count")).first()[0] or 0) <= DIRECTORY_NODES:
        return nodes.withColumn("start", before("g"))
    run = F.shiftright("node", 12)
    runs = with_starts(stored(nodes.groupBy("g", run.alias("node")).agg(F.sum("n").alias("n")), "directory"))
    inner = nodes.withColumn("run", run).withColumn("start", before("g", "run"))
    return inner.join(runs.select("g", F.col("node").alias("run"), F.col("start").alias("_before")), ["g", "run"]).withColumn("start", F.col("start") + F.col("_before")).drop("run", "_before")


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``p``, the place of a row in its group from 0, and ``size``, the group's number of rows, to stored (g, id, leaf, ...).

    Rows ascend by id. Those that share one ascend by leaf, and equal ones get a place each.
    """
    bit = F.col("id").bitwiseAND(63).cast("int")
    shifted = lambda value: F.call_function("shiftleft", F.lit(value).cast("long"), bit)
    shared = F.collect_list(F.when(F.col("n") > 1, F.struct(bit.alias("bit"), "n")))
    ids = leaves.groupBy("g", "id").agg(F.count("*").alias("n"))
    words = stored(ids.groupBy("g", F.shiftright("id", 6).alias("node")).agg(F.bit_or(shifted(1)).alias("bits"), shared.alias("shared"), F.sum("n").alias("n")), "bitmaps")
    directory = with_starts(words).drop("n").join(words.groupBy("g").agg(F.sum("n").alias("size")), "g")
    found = leaves.withColumn("node", F.shiftright("id", 6)).join(directory, ["g", "node"])
    more = F.aggregate(F.filter("shared", lambda s: s["bit"] < bit), F.lit(0).cast("long"), lambda total, s: total + s["n"] - 1)
    found = found.withColumn("p", F.col("start") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1)))) + more)
    alone = ~F.exists("shared", lambda s: s["bit"] == bit)
    columns = [*leaves.columns, "p", "size"]
    if words.where(F.size("shared") > 0).isEmpty():
        return found.select(columns)
    # Rows with one id: first by the start of their leaf, then, for equal leaves, by the part of the stored table that they are in.
    several = found.where(~alone).select(*columns, F.concat_ws(":", "id", "g").alias("same"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long").alias("by_leaf"), F.spark_partition_id().cast("long").alias("part"))
    several = stored(several, "shared")
    leaf_nodes = with_starts(stored(several.groupBy(F.col("same").alias("g"), F.col("by_leaf").alias("node")).agg(F.count("*").alias("n")), "directory"))
    part_nodes = with_starts(stored(several.groupBy(F.concat_ws(":", "by_leaf", "same").alias("g"), F.col("part").alias("node")).agg(F.count("*").alias("n")), "directory"))
    several = several.join(leaf_nodes.select(F.col("g").alias("same"), F.col("node").alias("by_leaf"), F.col("start").alias("s1")), ["same", "by_leaf"])
    several = several.withColumn("equal", F.concat_ws(":", "by_leaf", "same")).join(part_nodes.select(F.col("g").alias("equal"), F.col("node").alias("part"), F.col("start").alias("s2")), ["equal", "part"])
    number = F.row_number().over(Window.partitionBy("equal", "part").orderBy("leaf")) - 1
    return found.where(alone).select(columns).union(several.withColumn("p", F.col("p") + F.col("s1") + F.col("s2") + number).select(columns))


def levels_left(size: int) -> int:
    """Levels of a tree from ``size`` nodes to one."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def reduced(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a block on every level, from the given ones up to the block's only node. ``size`` counts the nodes of the whole level."""
    levels = [digests]
    for _ in range(min(LEVELS, levels_left(size))):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return levels


def nodes_above(nodes: DataFrame) -> DataFrame:
    """(g, p, size, digest): the nodes up to four levels above (g, p, size, digest)."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows, size = rows.sort_values("p"), int(rows["size"].iloc[0])
        top = reduced(list(rows["digest"]), size)[-1]
        return pd.DataFrame({"g": [rows["g"].iloc[0]], "p": [int(rows["p"].iloc[0]) // BLOCK], "size": [-(-size // BLOCK)], "digest": top})

    return nodes.select("g", "p", "size", "digest").groupBy("g", F.shiftright("p", 3 * LEVELS)).applyInPandas(block, "g string, p long, size long, digest string")


def with_siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each node what stands to the left and right of it on every level: in its own block, then as ``above`` (g, p, left, right) says for the block."""

    def block(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("p")
        levels = reduced(list(rows["digest"]), int(rows["size"].iloc[0]))[:-1]
        top_left, top_right = list(top["left"].iloc[0]), list(top["right"].iloc[0])
        left, right = [], []
        for i in range(len(rows)):
            before, after = [], []
            for nodes in levels:
                first = i - i % RUN
                before.append("".join(nodes[first:i]))
                after.append("".join(nodes[i + 1 : first + RUN]))
                i //= RUN
            left.append(before + top_left)
            right.append(after + top_right)
        return rows.assign(left=left, right=right)

    schema = StructType([*nodes.schema.fields, StructField("left", ArrayType(StringType())), StructField("right", ArrayType(StringType()))])
    blocks = nodes.groupBy("g", F.shiftright("p", 3 * LEVELS).alias("block"))
    return blocks.cogroup(above.groupBy("g", F.col("p").alias("block"))).applyInPandas(block, schema)


def reduced_levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (g, p, size, digest, ...) and those above, every four levels, up to one node for each group."""
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(stored(nodes_above(levels[-1]), "nodes"))
    return levels


def with_proofs(docs: DataFrame, *keep: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, left, right, ...), one row for each row of ``docs``, with the columns ``keep`` of it.

    ``subroot`` vouches for the rows of a language and ``root`` for all. ``left`` and ``right`` hold, level by level, the siblings on either side of the node
    above the row: see ``root_from``. Languages are ordered by their UTF-8 bytes, with null first. Rows without doc_id come first in their language.
    Rows that share a doc_id are ordered by their leaf; every copy of a row is a leaf of its own. An empty table has no root.
    """
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    id = F.coalesce("doc_id", F.lit(-(2**63)))
    names = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(group.alias("g"), id.cast("long").alias("id"), "doc_id", digest(*(F.col(c) for c in COLUMNS)).alias("leaf"), *(c.alias(n) for c, n in zip(keep, names)))
    leaves = stored(with_places(stored(rows, "leaves")).drop("id").withColumnRenamed("leaf", "digest"), "places")
    levels = reduced_levels(leaves)
    subroots = levels[-1].select("g", "digest").distinct() if len(levels) == 1 else levels[-1].select("g", "digest")
    # One row for each language.
    languages = subroots.select(F.lit("").alias("g"), (F.row_number().over(Window.orderBy("g")) - 1).cast("long").alias("p"), F.count("*").over(Window.partitionBy()).alias("size"), "digest", F.col("g").alias("language"))
    tops = reduced_levels(stored(languages, "languages"))
    none = F.array().cast("array<string>")
    above = tops[-1].select("g", "p", none.alias("left"), none.alias("right"))
    for nodes in reversed(tops[:-1]):
        above = with_siblings(nodes, above)
    languages = above if len(tops) > 1 else tops[0].withColumns({"left": none, "right": none})
    languages = stored(languages.select(F.col("language").alias("g"), F.lit(0).cast("long").alias("p"), "left", "right", F.col("digest").alias("subroot")), "languages")
    above = languages.drop("subroot")
    for nodes in reversed(levels[:-1] or levels):
        above = with_siblings(nodes, above)
    roots = languages.select("g", "subroot").crossJoin(F.broadcast(tops[-1].select(F.col("digest").alias("root")).limit(1)))
    return above.join(roots, "g").select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "left", "right", *names)


def root_from(leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings in ``left`` and ``right``; any change of the row gives another."""
    return F.aggregate(F.arrays_zip("left", "right"), leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents of a corpus folder, and whether it notices that a third of the texts were put in lower case."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = digest(*(F.translate("text", _UPPER, _LOWER) if c == "text" else F.col(c) for c in COLUMNS))
    proofs = with_proofs(docs, F.when(chosen, lowered))
    siblings = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    found = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root_from(F.coalesce("k0", "leaf")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
