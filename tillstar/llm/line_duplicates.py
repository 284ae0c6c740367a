"""Lines that repeat across documents, equal or up to a few edits apart.

Two lines at most ``edits`` edits apart share one of ``edits + 1`` segments unchanged. So each distinct line is cut into that many segments, which form an index by line length, segment and
content, and looks up those of its own substrings that a segment of a similar line could have moved to. What is found is verified
with a banded edit distance that handles all states of the band as bits of one number, for thousands of pairs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.stored import stored
from tillstar.llm.words import mixed

_BASE = np.uint64(0x2545F4914F6CDD1D)
GROUP_CHARS = 1 << 20
#: Characters of lines cut into segments at a time, at some 100 bytes each.
SEGMENT_CHARS = 1 << 18
#: Short lines that are notices and not part of what a text says.
NOTICES = r"(?i)©|\(c\) ?[0-9]{4}|copyright|\blicen[cs]ed?\b|rights? reserved|rechte vorbehalten|droits réservés|derechos reservados"


def within_edits(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """For each pair of texts whether inserting, deleting or replacing at most ``edits`` characters makes them equal.

    After j characters of the right text, bit i of ``reach[e]`` says that the left text's first j - edits + i characters are at most e edits away.
    Other lengths can't be reached, so the band of 2 * edits + 1 bits is all there is to keep.
    """
    found = np.zeros(len(left), bool)
    m, n = np.array([*map(len, left)], np.int64), np.array([*map(len, right)], np.int64)
    order = np.flatnonzero(np.abs(m - n) <= edits)
    order = order[np.argsort(n[order], kind="stable")]
    width, at = 2 * edits + 1, 0
    while at < len(order):
        longest = n[order[at]]
        take = at + max(1, int(GROUP_CHARS // (longest + 64)))
        group = order[at:take]
        at += len(group)
        size = int(n[group].max())
        a = np.zeros((size + 3 * edits + 1, len(group)), np.uint32)
        b = np.zeros((size, len(group)), np.uint32)
        for k, i in enumerate(group):
            a[edits : edits + m[i], k] = np.frombuffer(left[i].encode("utf-32-le", "surrogatepass"), np.uint32) + 1
            b[: n[i], k] = np.frombuffer(right[i].encode("utf-32-le", "surrogatepass"), np.uint32) + 1
        full = np.uint32(2**width - 1)
        # Before any character of the right text: e deletions reach the first e characters of the left.
        reach = [np.full(len(group), (2 ** (e + 1) - 1) << edits, np.uint32) & full for e in range(edits + 1)]
        goal = (m[group] - n[group] + edits).astype(np.uint32)
        for j in range(size + 1):
            ends = n[group] == j
            if ends.any():
                found[group[ends]] = (reach[edits][ends] >> goal[ends] & 1).astype(bool)
            if j == size:
                break
            same = np.zeros(len(group), np.uint32)
            for i in range(width):
                same |= (a[j + i] == b[j]).astype(np.uint32) << np.uint32(i)
            old = reach
            reach = [old[0] & same]
            for e in range(1, edits + 1):
                reach.append((old[e] & same | old[e - 1] | old[e - 1] >> np.uint32(1) | reach[e - 1] << np.uint32(1)) & full)
    return found


def segment_keys(lines: list[str], edits: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each line the hashes of its segments, those of the substrings to look up, and a sketch.

    Substrings are chosen for all lengths from ``edits`` shorter up to equal, so longer lines look up shorter ones. Where a segment can begin follows from the edits
    that are possible before and after it. The sketch has one bit for each of 64 classes of letter pairs, set if the line has an odd number of
    them; an edit changes four bits at most.
    """
    n = np.array([*map(len, lines)], np.int64)
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(n)])[:-1]
    value = mixed(chars + np.uint64(1))
    power = np.full(len(chars) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    back = np.full(len(chars) + 1, pow(int(_BASE), -1, 2**64), np.uint64)
    back[0] = 1
    back = np.cumprod(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * power[:-1])])

    def key(start: np.ndarray, size: np.ndarray, length: np.ndarray, segment: int) -> np.ndarray:
        at = first + start
        return mixed((sums[at + size] - sums[at]) * back[at] + mixed((length * 64 + segment).astype(np.uint64)))

    parts = edits + 1
    begin = lambda length, i: i * length // parts
    own = [key(begin(n, i), begin(n, i + 1) - begin(n, i), n, i) for i in range(parts)]
    asked = []
    for less in range(edits + 1):
        length = n - less
        for i in range(parts):
            start, size = begin(length, i), begin(length, i + 1) - begin(length, i)
            for shift in range(max(-i, less - (parts - 1 - i)), min(i, less + parts - 1 - i) + 1):
                fits = (start + shift >= 0) & (start + shift + size <= n) & (size > 0)
                asked.append(np.where(fits, key(np.where(fits, start + shift, 0), np.where(fits, size, 0), length, i), np.uint64(0)))
    pairs = np.uint64(1) << (mixed(value[:-1] * np.uint64(3) + value[1:]) & np.uint64(63)) if len(chars) > 1 else np.zeros(0, np.uint64)
    running = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(pairs)]) if len(pairs) else np.zeros(1, np.uint64)
    sketch = running[np.maximum(first + n - 1, first).clip(0, len(running) - 1)] ^ running[first.clip(0, len(running) - 1)]
    return own, asked, sketch


def similar_lines(lines: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ids of distinct lines at most ``edits`` edits apart. ``lines`` has (id long, line)."""

    @F.pandas_udf("own array<long>, asked array<long>, sketch long")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            cut = np.flatnonzero(np.diff(np.cumsum(texts.map(len)) // SEGMENT_CHARS, prepend=0))
            groups = [g for g in np.split(np.arange(len(texts)), cut) if len(g)]
            done = [segment_keys(list(texts.iloc[g]), edits) for g in groups]
            column = lambda k: [row for d in done for row in np.stack(d[k], axis=1).view(np.int64)]
            yield pd.DataFrame({"own": column(0), "asked": column(1), "sketch": np.concatenate([d[2] for d in done]).view(np.int64) if done else []})

    keyed = stored(lines.select("id", keys("line").alias("k")).select("id", "k.*"), "segments")
    index = keyed.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"), F.explode("own").alias("key"))
    lookups = keyed.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"), F.explode("asked").alias("key")).where("key != 0")
    near = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= 4 * edits
    found = index.join(lookups, (index["key"] == lookups["key"]) & near & (F.col("a") != F.col("b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = stored(found, "candidates")
    needed = found.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(lines.join(needed, "id", "left_semi"), "lines")

    @F.pandas_udf("boolean")
    def close(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series(within_edits(list(left), list(right), edits))

    side = lambda i, line: texts.select(F.col("id").alias(i), F.col("line").alias(line))
    return found.join(side("a", "line_a"), "a").join(side("b", "line_b"), "b").where(close("line_a", "line_b")).select("a", "b")


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 24, short: str = NOTICES) -> DataFrame:
    """(record, text, n_lines, n_removed, n_links), one row for each row of ``docs``: the texts without lines that an earlier document has.

    ``record`` holds the row's columns as they were, so their names can't clash.

    Lines of at least ``least_chars`` characters that are equal, or joined by steps of at most ``edits`` edits, form a class. A class stays once: where it first stands in the document
    with the smallest doc_id. Shorter lines that match the pattern ``short`` form a class with their exact copies only; the other short ones stay, as ordinary
    sentences of a word or two repeat by chance. ``n_links`` counts the different lines within ``edits`` edits of the document's lines.
    A text all of whose lines are removed becomes empty; null texts stay null, with no lines. Documents without doc_id are left as they are.
    Rows that share a doc_id are taken as one document's versions, and each keeps its lines. Positions belong to a version, told apart by
    a hash of its text; rows equal in both have the same positions, which are kept once.
    """
    version = F.xxhash64("text").alias("version")
    same = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"), "doc_id", version)
    placed = docs.where("doc_id is not null").select("doc_id", version, F.posexplode(F.split("text", "\n", -1)).alias("at", "line")).where((F.length("line") >= least_chars) | F.col("line").rlike(short))
    key = [F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2")]
    distinct = stored(placed.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).select("*", *key, F.monotonically_increasing_id().alias("id")), "lines")
    links = stored(similar_lines(distinct.where(F.length("line") >= least_chars).select("id", "line"), edits), "links")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count().withColumnRenamed("count", "links")
    members = connected_components(links).withColumnRenamed("node", "id").join(degree, "id")
    known = distinct.select("id", "k1", "k2", "first_id", "n").join(members, "id", "left").where("n > 1 or component is not null")
    known = stored(known.select("k1", "k2", "first_id", F.coalesce("component", "id").alias("class"), F.coalesce("links", F.lit(0)).alias("links")), "classes")
    owner = known.groupBy("class").agg(F.min("first_id").alias("owner"))
    known = known.join(owner, "class").select("k1", "k2", "class", "owner", "links")
    hits = placed.select("doc_id", "version", "at", *key).join(known, ["k1", "k2"]).select("doc_id", "version", F.struct("at", "class", (F.col("doc_id") == F.col("owner")).alias("own"), "links").alias("hit"))
    by_version = hits.groupBy("doc_id", "version").agg(F.collect_set("hit").alias("hits"))

    @F.pandas_udf("text string, n_removed long, n_links long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, hits in zip(texts, found):
                if text is None or hits is None or not len(hits):
                    rows.append((text, 0, 0))
                    continue
                lines, seen, gone = text.split("\n"), set(), set()
                for h in sorted(hits, key=lambda h: h["at"]):
                    if h["own"] and h["class"] not in seen:
                        seen.add(h["class"])
                    else:
                        gone.add(h["at"])
                rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone), sum(h["links"] for h in hits)))
            yield pd.DataFrame(rows, columns=["text", "n_removed", "n_links"])

    # Else Spark runs it a second time, in more Python workers, for each filter on its result.
    without = without.asNondeterministic()
    text = F.col("record.text")
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n", -1))).cast("long")
    return same.join(by_version, ["doc_id", "version"], "left").select("record", n_lines.alias("n_lines"), without(text, "hits").alias("w")).select("record", "w.text", "n_lines", "w.n_removed", "w.n_links")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and shorter texts; documents of which nothing is left go. ``n_chars``, if there, is counted anew."""
    cleaned = drop_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*((new[c] if c in new else F.col(f"record.`{c}`")).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder without the lines that earlier documents have, short ones included unless they are blank."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), short=r"\S")
    return cleaned.select("record.doc_id", "text", "n_lines", "n_removed", "n_links")
