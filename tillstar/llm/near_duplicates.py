"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents are sets of word shingles. Each tree of the forest sorts all sets by a signature of its own: a list of minima under random hashes, which two sets
share from the start with a chance that grows with their similarity. Neighbours in such an order have the longest common prefixes there are, so
they are the candidates. This is linear in the documents, however many of them are alike.

Where more sets than the nearest ones share a prefix, the region is crowded, and links could hide behind other sets. The sets of such regions are sorted
again, by signatures of twice the depth that combine the same minima in other ways, to find neighbours in other components. In a large group of copies with
edits of their own, most are alike only to those with few edits, which seldom stand next to them. So each set of a crowded region is also paired with the centre of
its region: the set with most others close by. All minima of a pair say whether it can be a link. Candidates that are left are confirmed on the full sets of their texts, and links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.stored import stored
from tillstar.llm.words import mixed, shingles, word_hashes

TREES = 24
DEPTH = 6
#: Neighbours become candidates from this common prefix on: sets with similarity 0.75 share it in 42 % of the trees.
LEAST_DEPTH = 3
NEIGHBOURS = 3


#: More ways to combine the minima, by which crowded regions are sorted: the first joins most of a region, so the others find few pairs across components.
COMBINATIONS = range(2), range(2, 8)
#: The minima of each signature then.
DEEPER = 12
#: Pairs that share fewer of all minima aren't links: at a similarity of 0.75 the share is below that once in some 30,000 pairs.
LEAST_SHARED = 0.6
#: Sets of a crowded region that share so many minima from the start have a centre.
CENTRES = 3, 6
#: Pairs that share fewer of the two bits that a sketch has of each minimum aren't links either: four standard deviations below the mean at a similarity of 0.75.
LEAST_SKETCH = 0.68
_MINIMA = TREES * DEPTH
_SEEDS = mixed(np.arange(1, _MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(sets: np.ndarray) -> bytes:
    """The minima of all random hashes of a non-empty set, 16 bits each, in an order that bytes keep."""
    least = np.full(_MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(sets), 2048):
        hashes = ((sets[at : at + 2048, None] ^ _SEEDS) * (_SEEDS | np.uint64(1))) >> np.uint64(32)
        np.minimum(least, hashes.astype(np.uint32).min(axis=0), out=least)
    return (mixed(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(">u2").tobytes()


def shingle_sets(texts) -> Iterator[np.ndarray]:
    words, starts = word_hashes(list(texts))
    return (shingles(words[a:b]) for a, b in zip(starts, starts[1:]))


def with_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest, n_shingles, set_key, minima); set_key is equal for equal sets, and null for texts without words.

    ``rest`` has a number of the row's own and, by their places, the other columns of ``docs``. The number holds once the result is stored.
    """

    @F.pandas_udf("n_shingles long, set_key binary, minima binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for s in shingle_sets(texts):
                key = np.array([s.sum(), np.bitwise_xor.reduce(mixed(s))]).tobytes() if len(s) else None
                rows.append((len(s), key, signatures(s) if len(s) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "minima"])

    others = (F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text"))
    rest = F.struct(F.monotonically_increasing_id().alias("row"), *others).alias("rest")
    return docs.select("doc_id", "text", rest, signed("text").alias("s")).select("doc_id", "text", "rest", "s.*")


def sorted_by(sets: DataFrame, depth: int, combinations: range | None = None) -> DataFrame:
    """The sets (node, n_shingles, minima, ...) once for each ``tree``, whose ``signature`` has ``depth`` minima.

    The trees share all minima out among them, or do so in a random way for each of ``combinations``.
    """
    order = np.concatenate([np.random.default_rng(i).permutation(_MINIMA) for i in combinations]) if combinations else np.arange(_MINIMA)

    @F.pandas_udf("array<binary>")
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for minima in batches:
            rows = (np.frombuffer(m, np.uint16)[order].tobytes() for m in minima)
            yield pd.Series([[row[i : i + 2 * depth] for i in range(0, len(row), 2 * depth)] for row in rows], dtype="object")

    return sets.select(*(c for c in sets.columns if c != "minima"), F.posexplode(trees("minima")).alias("tree", "signature"))


def with_sketch(sets: DataFrame) -> DataFrame:
    """Add ``sketch``: two bits of each minimum, first one of all, then the other."""

    @F.pandas_udf("binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for minima in batches:
            last = (np.frombuffer(m, np.uint8)[1::2] for m in minima)
            yield pd.Series([np.packbits([m & 1, m >> 1 & 1]).tobytes() for m in last], dtype="object")

    return sets.withColumn("sketch", sketch("minima"))


def centres(tree: np.ndarray, signature: np.ndarray, density: np.ndarray, shared: int) -> np.ndarray:
    """For each of the sorted rows the place of the densest one among those that share the first ``shared`` minima."""
    new = np.append(True, (tree[1:] != tree[:-1]) | (signature[1:, :shared] != signature[:-1, :shared]).any(axis=1))
    run = np.cumsum(new) - 1
    order = np.lexsort((density, run))
    return order[np.append(np.flatnonzero(new)[1:], len(run)) - 1][run]


def neighbours(signed: DataFrame, depth: int) -> DataFrame:
    """(a, b, depth, crowded): sets that stand next to each other in a tree's order, with their longest common prefix.

    A row without ``b`` says that ``a`` stands in a crowded region: more than its nearest neighbours share LEAST_DEPTH minima with it. Its ``depth`` tells how many they share. There
    only sets right next to each other, which share the longest prefixes, are paired, and ``crowded`` marks such pairs. If the sets have a ``component``, a ``density`` and a ``sketch``, they are
    those of crowded regions: they are also paired with centres, and only pairs across components whose sketches are alike count. The orders are cut into ranges, so that many equal signatures don't meet in one task. Neighbours on either
    side of a cut are missed in that tree alone.
    """
    rows = signed.withColumn("tie", F.xxhash64("node", "signature"))
    order = ("tree", "signature", "tie")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in batches:
            rows = rows if before is None else pd.concat([before, rows], ignore_index=True)
            before = rows.tail(NEIGHBOURS)
            if len(rows) < 2:
                continue
            signature = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, depth)
            tree, n, key = rows["tree"].to_numpy(), rows["n_shingles"].to_numpy(), rows["node"].to_numpy()
            crowded, close = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
            large = lambda i, j: 100 * np.minimum(n[i], n[j]) >= 75 * np.maximum(n[i], n[j])
            if "component" in rows:
                component, bits = rows["component"].to_numpy(), np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), 2, -1)
                places = np.arange(len(rows))
                for i, j in [(places[1:], places[:-1]), *((places, centres(tree, signature, rows["density"].to_numpy(), shared)) for shared in CENTRES)]:
                    same = np.minimum.accumulate(signature[i] == signature[j], axis=1).sum(axis=1)
                    fits = np.flatnonzero((same >= LEAST_DEPTH) & (tree[i] == tree[j]) & large(i, j) & (component[i] != component[j]))
                    i, j, same = i[fits], j[fits], same[fits]
                    differ = np.bitwise_count(np.bitwise_or.reduce(bits[i] ^ bits[j], axis=1)).sum(axis=1)
                    fits = differ <= (1 - LEAST_SKETCH) * _MINIMA
                    yield pd.DataFrame({"a": key[i[fits]], "b": key[j[fits]], "depth": same[fits], "crowded": True})
                continue
            for gap in range(min(NEIGHBOURS, len(rows) - 1), 0, -1):
                common = np.minimum.accumulate(signature[gap:] == signature[:-gap], axis=1).sum(axis=1)
                near = (common >= LEAST_DEPTH) & (tree[gap:] == tree[:-gap])
                if gap == NEIGHBOURS:
                    close[gap:] = common * near
                    close[:-gap] = np.maximum(close[:-gap], common * near)
                    crowded = close > 0
                    yield pd.DataFrame({"a": key[crowded], "b": None, "depth": close[crowded], "crowded": True})
                    continue
                both = crowded[gap:] & crowded[:-gap]
                at = np.flatnonzero(near & large(slice(gap, None), slice(None, -gap)) & ~(both & (gap > 1)))
                yield pd.DataFrame({"a": key[at], "b": key[at + gap], "depth": common[at], "crowded": both[at]})

    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pairs, "a long, b long, depth int, crowded boolean")
    ends = [F.when(F.col("b").isNull(), F.col("a")).otherwise(F.least("a", "b")).alias("a"), F.when(F.col("b").isNotNull(), F.greatest("a", "b")).alias("b")]
    return found.select(*ends, "depth", "crowded").where("b is null or a != b").groupBy("a", "b").agg(F.sum("depth").alias("depth"), F.min("crowded").alias("crowded"))


def rows_of(needed: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` with a needed node, and a few others: enough to join instead of all.

    The nodes' hashes are bits of a map of 16 MB, whatever their number, which every task gets. So rows that no pair needs aren't shuffled.
    """
    bit = F.xxhash64("node")
    chunk, place = F.shiftright(bit, 15).bitwiseAND(4095), bit.bitwiseAND(2**15 - 1)
    bits = needed.groupBy(chunk.alias("chunk")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.bit_get(byte, place.bitwiseAND(7).cast("int")) == 1
    return sets.withColumn("chunk", chunk).join(F.broadcast(bits), "chunk").where(held).select(*sets.columns)


def likely_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): the pairs of sets (node, minima) that share enough of all minima."""

    @F.pandas_udf("double")
    def share(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            equal = np.frombuffer(b"".join(left), np.uint16) == np.frombuffer(b"".join(right), np.uint16)
            yield pd.Series(equal.reshape(-1, _MINIMA).mean(axis=1))

    side = lambda key, minima: sets.select(F.col("node").alias(key), F.col("minima").alias(minima))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").where(share("left", "right") >= LEAST_SHARED).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int = 75) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out = []
            for at in range(0, len(left), 256):
                for a, b in zip(shingle_sets(left[at : at + 256]), shingle_sets(right[at : at + 256])):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    out.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pd.Series(out, dtype=bool)

    side = lambda key, text: texts.select(F.col("node").alias(key), F.col("text").alias(text))
    return pairs.select("a", "b").join(side("b", "right_text"), "b").join(side("a", "left_text"), "a").where(alike("left_text", "right_text")).select("a", "b")


def not_joined(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose ends aren't in one component."""
    of = lambda end: members.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where("component_a is null or component_b is null or component_a != component_b")


def closest_pairs(pairs: DataFrame) -> DataFrame:
    """(a, b): for every set the pair with the longest common prefixes in all trees."""
    either = pairs.select(F.col("a").alias("end"), F.col("b").alias("other"), "depth").union(pairs.select("b", "a", "depth"))
    best = either.groupBy("end").agg(F.max_by("other", F.struct("depth", "other")).alias("other"))
    return best.select(F.least("end", "other").alias("a"), F.greatest("end", "other").alias("b")).distinct()


def first_rows(signed: DataFrame) -> DataFrame:
    """(set_key, first): for every set the first row of its component, as (unnamed, doc_id, row): that with the smallest doc_id, if any has one.

    Candidates are compared in three rounds: each set's closest neighbour and all neighbours outside of crowded regions, the closest of what a few deeper trees
    find for sets of crowded regions, and all others, with those of the remaining deeper trees. Each round leaves out pairs that those before have joined, so most of
    a crowd's pairs are never compared. A set's ``node`` is the number of one of its rows.
    """
    sets = signed.where("set_key is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("rest.row").alias("row"))
    alike = F.min("rest.row").alias("node"), F.min(row).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima")
    different = stored(sets.groupBy("set_key").agg(*alike), "sets")
    found = stored(neighbours(sorted_by(different.select("node", "n_shingles", "minima"), DEPTH), DEPTH), "neighbours")
    pairs, dense = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("node"), F.col("depth").alias("density"))
    ends = found.select(F.col("a").alias("node")).union(pairs.select("b"))
    texts = stored(rows_of(ends, sets.select(F.col("rest.row").alias("node"), "n_shingles", "minima", "text")), "texts")
    to_compare = F.array_union(F.array(F.max_by("a", "depth")), F.collect_set(F.when(~F.col("crowded"), F.col("a"))))
    members = connected_components(confirmed(pairs.groupBy("b").agg(to_compare.alias("a")).select(F.explode("a").alias("a"), "b"), texts))
    crowded = stored(texts.join(dense, "node"), "crowded")

    def across(combinations: range) -> DataFrame:
        placed = crowded.drop("text").join(members.select("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
        return neighbours(sorted_by(stored(with_sketch(placed), "placed"), DEEPER, combinations), DEEPER)

    few, others = COMBINATIONS
    beside = stored(across(few), "neighbours")
    near = stored(closest_pairs(beside), "pairs")
    members = connected_components(confirmed(likely_links(near, crowded), crowded).union(members))
    left = not_joined(beside, members).select("a", "b").union(across(others).select("a", "b")).withColumn("compared", F.lit(False))
    far = left.union(near.withColumn("compared", F.lit(True))).groupBy("a", "b").agg(F.max("compared").alias("compared")).where("not compared")
    members = connected_components(confirmed(likely_links(far, crowded), crowded).union(members))
    first = different.select("set_key", "node", "first").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = first.groupBy("component").agg(F.min("first").alias("first"))
    return first.select("set_key", "component").join(smallest, "component").select("set_key", "first")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row for each row of ``docs``.

    Documents are linked if their sets of 5-word shingles overlap by 75 % of their union or more. ``component_id`` is the smallest doc_id reachable by links, and ``kept`` says
    whether the row is that document. Texts with equal sets are linked without a comparison, so any number of copies costs no more than one.
    Null and blank texts have no shingles and stand alone. Rows that share a doc_id get results of their own.
    """
    signed = stored(with_signatures(docs.select("doc_id", "text")), "signatures")
    return signed.select("doc_id", "n_shingles", "set_key").join(first_rows(signed), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row, with all its columns, of each group of near-duplicates: that with the smallest doc_id, if any has one.

    Rows are told apart even if they share a doc_id or have none. Those without words all stay.
    """
    signed = stored(with_signatures(docs), "signatures")
    first = first_rows(signed).select(F.col("first.row").alias("first")).distinct()
    left = signed.join(first, signed["rest.row"] == first["first"], "left").where("set_key is null or first is not null")
    return left.select(*(F.col(c if c in ("doc_id", "text") else f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents of a corpus folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
