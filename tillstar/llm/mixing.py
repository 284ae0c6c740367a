"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of each source are packed end to end, in pseudorandom order of its documents, and cut into blocks. The mix is a number of shards, each with as many slots for blocks. Every
shard draws how many of its slots go to each source from a multinomial distribution of what the sources still lack, so the totals come out even.
A source's slots then walk through a pseudorandom permutation of its blocks, and through another one each time all blocks are used. Slots and blocks meet in a join on the
block's number, so the same corpus and seed always give the same mix.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.stored import stored
from tillstar.llm.words import mixed

WEIGHTS = (3, 1, 2)
#: Documents of a source are packed in this many groups, which many tasks can add up.
GROUPS = 1 << 14
#: Slots, or copies of one document, that a task writes out at a time.
AT_ONCE = 10_000
_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space, counted by their last characters; null has none."""
    last = F.lit(rf"[^{_SPACE}](?=[{_SPACE}]|\z)")
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, last, F.lit(""))), F.lit(0)).cast("long")


def targets(sizes: list[int], share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> list[Fraction]:
    """Words to take from each source: ``share`` of all words by the repeating weights, but ``most`` times a source's own at most.

    What sources can't give is shared among the others by weight, until none is above its limit.
    """
    rest, found = sum(sizes) * Fraction(share), [Fraction(0)] * len(sizes)
    open_ones = [i for i, size in enumerate(sizes) if size]
    while open_ones:
        total = sum(weights[i % len(weights)] for i in open_ones)
        for i in open_ones:
            found[i] = rest * weights[i % len(weights)] / total
        full = [i for i in open_ones if found[i] >= most * sizes[i]]
        if not full:
            break
        for i in full:
            found[i] = Fraction(most * sizes[i])
            rest -= found[i]
        open_ones = [i for i in open_ones if i not in set(full)]
    return found


def draws(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many slots of each shard (row) go to each source (column). Columns add up to ``slots``, and shards differ by one slot at most."""
    rng, left, rows = np.random.default_rng(seed), slots.astype(np.int64).copy(), []
    for shard in range(shards):
        size = int(left.sum()) // (shards - shard)
        drawn = np.minimum(rng.multinomial(size, left / max(left.sum(), 1)), left) if size else np.zeros_like(left)
        while short := size - int(drawn.sum()):
            free = left - drawn
            drawn += np.minimum(rng.multinomial(short, free / free.sum()), free)
        left -= drawn
        rows.append(drawn)
    return np.array(rows).reshape(shards, len(slots))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` chooses.

    Four Feistel rounds permute the next larger power of four; places beyond ``size`` are permuted again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, k = found[todo], half[todo], key[todo]
        mask = (np.uint64(1) << h) - np.uint64(1)
        left, right = x >> h, x & mask
        for r in range(4):
            left, right = right, left ^ (mixed(right + k + np.uint64(r * 0x9E3779B9)) & mask)
        found[todo] = left << h | right
        todo = todo[found[todo] >= size[todo].astype(np.uint64)]
    return found.astype(np.int64)


def _counted_up(df: DataFrame, n: str, number: str) -> DataFrame:
    """Each row ``n`` times, numbered from 0. Rows with a large ``n`` are spread over tasks first, whose number is given: by the few rows they read, Spark would merge them."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = df.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1, F.lit(AT_ONCE).cast("long"))))
    return parts.repartition(tasks, *df.columns, "_from").withColumn(number, F.explode(F.sequence("_from", F.least(F.col("_from") + AT_ONCE, n) - 1))).drop("_from")


def placed(docs: DataFrame, seed: int) -> DataFrame:
    """(g, doc_id, mark, size, copy, start): where each row's words begin in those of its source ``g``. Equal rows are numbered copies."""
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.select(group.alias("g"), "doc_id", F.xxhash64("text").alias("mark"), word_count(F.col("text")).alias("size"))
    records = rows.groupBy("g", "doc_id", "mark", "size").agg(F.count("*").alias("n")).withColumn("order", F.xxhash64("doc_id", "mark", F.lit(seed)))
    records = stored(records.withColumn("part", F.pmod("order", F.lit(GROUPS))), "records")
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    running = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    words = F.col("size") * F.col("n")
    parts = records.groupBy("g", "part").agg(F.sum(words).alias("words")).select("g", "part", running("words", before("g").orderBy("part")).alias("first"))
    start = F.col("first") + running(words, before("g", "part").orderBy("order", F.col("doc_id").asc_nulls_first(), "mark", "size"))
    found = records.join(parts, ["g", "part"]).withColumn("start", start).select("g", "doc_id", "mark", "size", "n", "start")
    found = stored(found, "places")
    copies = _counted_up(found.where("n > 1"), "n", "copy").withColumn("start", F.col("start") + F.col("copy") * F.col("size"))
    columns = ["g", "doc_id", "mark", "size", "copy", "start"]
    return found.where("n = 1").withColumn("copy", F.lit(0).cast("long")).select(columns).union(copies.select(columns))


def mixture(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS, block_words: int = 128, shards: int = 64, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """The places of all rows of ``docs`` (doc_id, source, text), and the pieces of the mix.

    Places are (g, doc_id, mark, size, copy, start, source_size, target): ``g`` tells sources apart, ``mark`` texts, and ``copy`` equal rows; ``target`` is the number of words to take from
    the source. Pieces are (shard, slot, at, g, doc_id, mark, copy, first, words): these words of the document stand at word ``at`` of that slot. Null and blank texts have no
    words and no pieces. Sources are ordered by code point with null last; one row for each comes to the driver, and one for each source and shard.
    """
    spark = docs.sparkSession
    places = stored(placed(docs, seed), "packed")
    sizes = {r["g"]: r["size"] for r in places.groupBy("g").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda g: (g == "", g))
    wanted = targets([sizes[g] for g in sources], share, most, weights)
    blocks = [-(-sizes[g] // block_words) for g in sources]
    slots = np.array([min(most * m, round(t * m / sizes[g])) if m else 0 for g, t, m in zip(sources, wanted, blocks)], np.int64)
    drawn = draws(slots, shards, seed)
    first_slot, first_turn = np.cumsum(drawn, axis=1) - drawn, np.cumsum(drawn, axis=0) - drawn
    rows = [(g, i, blocks[i], s, int(drawn[s].sum()), int(first_slot[s, i]), int(first_turn[s, i]), int(drawn[s, i])) for i, g in enumerate(sources) for s in range(shards) if drawn[s, i]]
    table = spark.createDataFrame(rows, "g string, source int, blocks long, shard int, slots long, first_slot long, first_turn long, n long")
    wanted = spark.createDataFrame([(g, sizes[g], float(t)) for g, t in zip(sources, wanted)], "g string, source_size long, target double")

    @F.pandas_udf("block long, slot long")
    def chosen(source: pd.Series, blocks: pd.Series, turn: pd.Series, shard: pd.Series, slots: pd.Series, slot: pd.Series) -> pd.DataFrame:
        m, t = blocks.to_numpy(), turn.to_numpy()
        key = lambda kind, a, b: mixed(mixed(a.to_numpy().astype(np.uint64) + np.uint64(kind + 2 * seed)) + b.astype(np.uint64))
        block = permuted(t % m, m, key(0, source, t // m))
        return pd.DataFrame({"block": block, "slot": permuted(slot.to_numpy(), slots.to_numpy(), key(1, shard, np.zeros(len(shard))))})

    turns = _counted_up(table, "n", "i")
    filled = turns.select("g", "shard", chosen("source", "blocks", F.col("first_turn") + F.col("i"), "shard", "slots", F.col("first_slot") + F.col("i")).alias("c")).select("g", "shard", "c.*")
    end = F.col("start") + F.col("size")
    number = lambda word: F.floor(word / block_words)
    pieces = places.where("size > 0").withColumn("block", F.explode(F.sequence(number(F.col("start")), number(end - 1))))
    begin = F.greatest("start", F.col("block") * block_words)
    pieces = pieces.select(
        "g", "block", "doc_id", "mark", "copy", (begin - F.col("start")).alias("first"), (F.least(end, (F.col("block") + 1) * block_words) - begin).alias("words"), (begin - F.col("block") * block_words).alias("at")
    )
    # Slots grow with the corpus, but come from a small table, by whose size Spark would choose to broadcast them.
    return places.join(wanted, "g"), filled.hint("merge").join(pieces, ["g", "block"]).select("shard", "slot", "at", "g", "doc_id", "mark", "copy", "first", "words")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """(shard, slot, text): the mix itself, with one space between words; options as for ``mixture``. Blocks are cut without regard to documents."""
    pieces = mixture(docs, **options)[1]
    words = F.filter(F.split("text", f"[{_SPACE}]+"), lambda w: w != "")
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), words.alias("all")).dropDuplicates(["doc_id", "mark"])
    found = pieces.join(texts, pieces["doc_id"].eqNullSafe(texts["doc_id"]) & (pieces["mark"] == texts["mark"]))
    piece = F.struct("at", F.array_join(F.slice("all", F.col("first").cast("int") + 1, F.col("words").cast("int")), " ").alias("text"))
    return found.select("shard", "slot", piece.alias("piece")).groupBy("shard", "slot").agg(F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["text"]), " ").alias("text"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of a corpus folder the mix takes, repeats counted."""
    places, pieces = mixture(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
    key = ["g", "doc_id", "mark", "copy"]
    taken = pieces.groupBy(*key).agg(F.sum("words").alias("taken"))
    same = [places[k].eqNullSafe(taken[k]) if k == "doc_id" else places[k] == taken[k] for k in key]
    joined = places.join(taken, same, "left")
    return joined.select(places["doc_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
