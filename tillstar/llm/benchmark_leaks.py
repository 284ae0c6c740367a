"""Passages of training documents that contain test items.

The test items form a BM25 index, and every passage of every document is a query against it. All items that score above a threshold are retrieved, not just
the best few. Most passages can't reach it with any item, which upper bounds for blocks of items show at once; the others go through WAND, which moves
along the postings and skips items and blocks that can't reach the threshold either. A retrieved item counts as leaked if both its
question and its answer occur in the passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.stored import stored
from tillstar.llm.words import shingles, word_hashes

K1, B = 1.2, 0.75
BLOCKS = 32
#: Items in one index. Larger benchmarks are searched in as many parts as needed; scores don't depend on it.
INDEX_ITEMS = 20_000
GROUP_CHARS = 1 << 20
RUN = 3


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer is what follows the last line break or, in a single line, the last sentence; the rest is the question."""
    text = text.strip()
    at = text.rfind("\n") + 1 or max(text.rfind(s, 0, -1) + 2 for s in (". ", "? ", "! "))
    return (text[:at], text[at:]) if at > 1 else (text, text)


@dataclass
class ItemTotals:
    """What scores need to know of all test items, whichever index holds them: their number, mean and largest length in words, and the items of each word."""

    items: int
    mean_length: float
    longest: int
    frequency: dict[int, int]


class ItemIndex:
    """Postings of test items. Weights are BM25 shares: those of an item's own words add up to 1.

    ``common`` terms are left out of the first bounds; ``common_most`` is what they can add at most in each block.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, totals: ItemTotals | None = None):
        self.threshold, self.ids = threshold, [i for i, _ in items]
        words, starts = word_hashes([t for _, t in items], split_at_signs=True)
        each = [Counter(words[a:b].tolist()) for a, b in zip(starts, starts[1:])]
        lengths = np.diff(starts)
        frequency = Counter(w for c in each for w in c)
        totals = totals or ItemTotals(len(items), max(lengths.mean(), 1), int(lengths.max(initial=1)), frequency)
        self.longest = totals.longest
        idf = {w: np.log(1 + (totals.items - (n := totals.frequency[w]) + 0.5) / (n + 0.5)) for w in frequency}
        self.terms = np.array(sorted(frequency), np.uint64)
        number = {w: k for k, w in enumerate(self.terms.tolist())}
        self.items: list[list[int]] = [[] for _ in number]
        self.weights: list[list[float]] = [[] for _ in number]
        self.block_size = -(-len(items) // BLOCKS)
        self.block_most = np.zeros((len(number), BLOCKS), np.float32)
        for i, counts in enumerate(each):
            norm = K1 * (1 - B + B * lengths[i] / totals.mean_length)
            score = {w: idf[w] * n * (K1 + 1) / (n + norm) for w, n in counts.items()}
            whole = sum(score.values())
            for w, s in score.items():
                t = number[w]
                self.items[t].append(i)
                self.weights[t].append(s / whole)
                self.block_most[t, i // self.block_size] = max(self.block_most[t, i // self.block_size], s / whole)
        self.most = self.block_most.max(axis=1, initial=0)
        self.common, by_item = np.zeros(len(number), bool), defaultdict(float)
        for w, _ in frequency.most_common():
            t = number[w]
            if any(by_item[i] + s > threshold / 2 for i, s in zip(self.items[t], self.weights[t])):
                break
            self.common[t] = True
            for i, s in zip(self.items[t], self.weights[t]):
                by_item[i] += s
        self.common_most = np.zeros(BLOCKS, np.float32)
        for i, s in by_item.items():
            self.common_most[i // self.block_size] = max(self.common_most[i // self.block_size], s)
        parts = [question_and_answer(t) for _, t in items]
        self.parts = [[self.runs(word_hashes([p], split_at_signs=True)[0]) for p in pair] for pair in parts]

    @staticmethod
    def runs(words: np.ndarray) -> tuple[int, np.ndarray]:
        return min(RUN, len(words)), shingles(words, RUN)

    def search(self, terms: list[int]) -> Iterator[tuple[int, float]]:
        """Block-max WAND: every item whose weights for these distinct terms add up to the threshold."""
        cursors = [[self.items[t][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, t in cursors:
                bound += self.most[t]
                if bound >= self.threshold:
                    pivot = item
                    break
            if pivot is None:
                return
            block = pivot // self.block_size
            if sum(self.block_most[t, block] for item, _, t in cursors if item <= pivot) < self.threshold:
                later = [item for item, _, _ in cursors if item > pivot]
                goal = min([(block + 1) * self.block_size, *later])
            else:
                score = 0.0
                for item, at, t in cursors:
                    place = at if item >= pivot else bisect_left(self.items[t], pivot, at)
                    if place < len(self.items[t]) and self.items[t][place] == pivot:
                        score += self.weights[t][place]
                if score >= self.threshold:
                    yield pivot, score
                goal = pivot + 1
            moved = []
            for item, at, t in cursors:
                at = at if item >= goal else bisect_left(self.items[t], goal, at)
                if at < len(self.items[t]):
                    moved.append([self.items[t][at], at, t])
            cursors = moved

    def leaks(self, texts: list[str | None], least_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text's place, item's place, score, question overlap, answer overlap) for all passages of the texts.

        Passages are two neighbouring stretches, each as long as the longest item, so any item lies whole in one of them.
        """
        words, starts = word_hashes(texts, split_at_signs=True)
        if not len(words) or not len(self.terms):
            return
        at = np.searchsorted(self.terms, words).clip(0, len(self.terms) - 1)
        known = self.terms[at] == words
        stretches = -(-np.diff(starts) // self.longest)
        first = np.concatenate([[0], np.cumsum(stretches)])
        hits = np.flatnonzero(known & ~self.common[at])
        doc = np.searchsorted(starts, hits, side="right") - 1
        stretch = first[doc] + (hits - starts[doc]) // self.longest
        both = np.unique(stretch * len(self.terms) + at[hits])
        stretch, term = np.divmod(both, len(self.terms))
        bound = np.zeros((first[-1] + 1, BLOCKS), np.float32)
        if len(both):
            begin = np.flatnonzero(np.diff(stretch, prepend=-1))
            bound[stretch[begin]] = np.add.reduceat(self.block_most[term], begin)
        possible = np.flatnonzero((bound[:-1] + bound[1:] + self.common_most >= self.threshold - 1e-6).any(axis=1))
        for s in possible:
            d = int(np.searchsorted(first, s, side="right") - 1)
            a = starts[d] + (s - first[d]) * self.longest
            b = min(a + 2 * self.longest, starts[d + 1])
            passage = words[a:b]
            runs = {n: shingles(passage, n) for n in range(1, RUN + 1)}
            for item, score in self.search(np.unique(at[a:b][known[a:b]]).tolist()):
                overlap = [np.isin(part, runs[n]).mean() if n else 1.0 for n, part in self.parts[item]]
                if min(overlap) >= least_overlap:
                    yield d, item, score, *overlap


def item_indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """Indexes that together hold all items with words. Lengths and frequencies are those of all items, so any split finds the same with the same scores."""

    @F.pandas_udf("array<long>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found, starts = word_hashes(list(texts), split_at_signs=True)
            yield pd.Series([found[a:b].view(np.int64) for a, b in zip(starts, starts[1:])], dtype="object")

    words = words.asNondeterministic()  # else the filter on its result runs it a second time, in more Python workers
    usable = items.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    usable = stored(usable.select("item_id", "text", words("text").alias("words")).where("size(words) > 0"), "items")
    n, mean, longest = usable.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    each_word = lambda rows: rows.select(F.explode(F.array_distinct("words")).alias("word"))
    frequency = stored(each_word(usable).groupBy("word").count(), "frequency")
    parts = max(1, -(-n // INDEX_ITEMS))
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        known = frequency.join(each_word(rows).distinct(), "word", "left_semi").collect()
        totals = ItemTotals(n, mean or 1, longest or 1, {r["word"] % 2**64: r["count"] for r in known})
        yield ItemIndex([(r.item_id, r.text) for r in rows.select("item_id", "text").orderBy("item_id", "text").collect()], threshold, totals)


def leaks_in(text: Column, index: ItemIndex, least_overlap: float) -> Column:
    """The items of an index found in a text, as array of (item_id, score, question_overlap, answer_overlap)."""

    @F.pandas_udf("array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        for texts in batches:
            found: list[list[dict]] = [[] for _ in texts]
            cut = np.flatnonzero(np.diff(np.cumsum([len(t or "") for t in texts]) // GROUP_CHARS, prepend=0))
            for g in np.split(np.arange(len(texts)), cut):
                for d, i, *rest in index.leaks([texts.iloc[k] for k in g], least_overlap) if len(g) else ():
                    found[g[d]].append(dict(zip(names, (index.ids[i], *map(float, rest)))))
            yield pd.Series(found, dtype="object")

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap), one row for each test item found in a document.

    ``items`` has (item_id, text). ``score`` is the share of the item's BM25 weight that the best passage holds, the overlaps are the shares of the
    question's and the answer's runs of three words in it. Null texts and texts or items without words find nothing; without items the result is empty. Repeated rows of either
    table give one result. Different texts without doc_id are different documents.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    rows = docs.where("text is not null")
    found = [rows.select(F.col("doc_id").cast("long"), unnamed, F.explode(leaks_in(F.col("text"), index, least_overlap)).alias("leak")) for index in item_indexes(items, threshold)]
    every = reduce(DataFrame.union, found).select("doc_id", "unnamed", "leak.*")
    return every.groupBy("doc_id", "unnamed", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap"))).drop("unnamed")


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose own text no test item was found."""
    for index in item_indexes(items, threshold):
        docs = docs.where(F.size(leaks_in(F.col("text"), index, least_overlap)) == 0)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items of a corpus folder found in its documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
