"""Shards of a corpus in random order, shuffled in two passes because no shard fits in memory.

The first pass deals every record to a shard and, within it, to one of many buckets by seeded hashes. A bucket is small enough for one task's memory.
The second pass puts each bucket in random order by a seeded hash of every place in it. Spark's ``shuffle`` would depend on which task gets a bucket, and when. Buckets one after the other then are the shard in uniformly random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.stored import stored

BUCKET_BYTES = 16 << 20
#: Copies of one record that a task writes out at a time.
COPIES = 1000
#: The buckets' offsets go to every executor up to this many buckets, at some 20 bytes each, and are joined by a shuffle beyond.
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, shards: int, seed: int = 11) -> Column:
    """The shard whose seeded hash with the key is largest. One more shard takes keys only into itself."""
    scores = [F.struct(F.xxhash64(key, F.lit(seed * 1_000_003 + i)).alias("score"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*scores) if shards > 1 else scores[0])["shard"]


def dealt(docs: DataFrame, shards: int, seed: int, bucket_bytes: int) -> tuple[DataFrame, int]:
    """(record, size, mark, shard, grown_shard, bucket) for every row, and the number of buckets in a shard.

    Equal records have the same hash. Where their copies would fill a bucket, they are counted, and numbered copies are dealt instead.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    fullest = docs.groupBy(shard_of(F.col("doc_id"), shards, seed).alias("shard")).agg(F.sum(size).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    buckets = max(1, -(-fullest // bucket_bytes))
    marked = docs.select(F.struct(*columns).alias("record"), size.alias("size"), F.xxhash64(*columns).alias("mark"))
    many = stored(marked.groupBy("mark").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where((F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 4)).select("mark"), "copies")
    rows = marked.withColumn("copy", F.lit(0).cast("long"))
    if not many.isEmpty():
        many = F.broadcast(many) if shards * buckets <= BROADCAST_BUCKETS else many
        counted = marked.join(many, "mark", "left_semi").groupBy("record", "size", "mark").agg(F.count("*").alias("n"))
        parts = counted.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES).cast("long")))).repartition("mark", "from")
        copies = parts.select("record", "size", "mark", F.explode(F.sequence("from", F.least(F.col("from") + COPIES, "n") - 1)).alias("copy"))
        rows = rows.join(many, "mark", "left_anti").select("record", "size", "mark", "copy").union(copies)
    doc_id = F.col("record.doc_id")
    return rows.select(
        "record", "size", "mark", shard_of(doc_id, shards, seed).alias("shard"), shard_of(doc_id, shards + 1, seed).alias("grown_shard"),
        F.pmod(F.xxhash64("mark", "copy", F.lit(seed)), F.lit(buckets)).alias("bucket"),
    ), buckets


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` with its place: (record, size, shard, slot, grown_shard).

    ``record`` holds all columns of ``docs``, so their names can't clash. ``size`` is the text's UTF-8 bytes plus 8. ``shard`` depends on doc_id and
    ``shards`` alone; rows with a null doc_id count as one key. ``slot`` numbers a shard's rows from 0 without gaps in random order, the same for the same rows and seed. ``grown_shard`` is
    the shard if there were one more. Rows that are equal in every column are interchangeable, and each gets a place.
    """
    records, buckets = dealt(docs, shards, seed, bucket_bytes)
    # Sorted first: rows arrive in any order, but the same seed must give the same shuffle.
    rows = F.array_sort(F.collect_list(F.struct("mark", "size", "grown_shard", "record")))
    drawn = F.array_sort(F.transform(rows, lambda row, at: F.struct(F.xxhash64(row["mark"], at, F.lit(seed)).alias("draw"), row.alias("row"))))
    mixed = stored(records.groupBy("shard", "bucket").agg(F.transform(drawn, lambda d: d["row"]).alias("rows")), "buckets")
    order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = mixed.select("shard", "bucket", F.size("rows").cast("long").alias("n")).select("shard", "bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    before = F.broadcast(before) if shards * buckets <= BROADCAST_BUCKETS else before
    placed = mixed.join(before, ["shard", "bucket"]).select("shard", "before", F.posexplode("rows").alias("at", "row"))
    return placed.select("row.record", "row.size", "shard", (F.col("before") + F.col("at")).alias("slot"), "row.grown_shard")


def write_shards(docs: DataFrame, folder: str, shards: int = 24, seed: int = 11) -> None:
    """Write the columns of ``docs`` and their slot as Parquet, one folder for each shard, each file in slot order.

    ``folder`` must not exist.
    """
    placed = shuffled_shards(docs, shards, seed)
    columns = placed.select("shard", "slot", "record.*") if not {"shard", "slot"} & set(docs.columns) else placed.select("shard", "slot", "record")
    columns.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of all documents of a corpus folder, with the size and CRC-32 of their texts."""
    placed = shuffled_shards(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return placed.select(
        "record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )
