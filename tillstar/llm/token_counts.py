"""Token counts by heap-driven byte-pair merging, without producing any token."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import Vocabulary, default_vocabulary, vocabulary

KEPT_WORDS = 400_000


def merge_pairs(symbols: list[int], vocab: Vocabulary) -> tuple[list[int], int]:
    """Merge adjacent pairs, lowest rank first and leftmost among equals, until none is left. Returns what stands in each place, -1 for nothing, and the number of merges.

    ``symbols`` becomes a linked list: ``after`` and ``before`` hold neighbours' places, and a merged pair stays in the left place.
    The heap holds rank and place in one number. An entry whose pair has changed since is skipped when popped.
    """
    rank, n = vocab.rank, len(symbols)
    symbols, after, before = [*symbols, -1], [*range(1, n + 1)], [*range(-1, n - 1)]
    heap = [r << 32 | i for i in range(n - 1) if (r := rank.get(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        top = heappop(heap)
        i, r = top & 0xFFFFFFFF, top >> 32
        if symbols[i] < 0 or symbols[j := after[i]] < 0 or rank.get(symbols[i] << 32 | symbols[j]) != r:
            continue
        symbols[i], symbols[j] = (s := vocab.merged[r]), -1
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank.get(s << 32 | symbols[k])) is not None:
                heappush(heap, r << 32 | i)
        if (h := before[i]) >= 0 and (r := rank.get(symbols[h] << 32 | s)) is not None:
            heappush(heap, r << 32 | h)
    return symbols, merges


def merge(symbols: list[int], vocab: Vocabulary) -> list[int]:
    """The symbols that are left once all pairs are merged."""
    return [s for s in merge_pairs(symbols, vocab)[0] if s >= 0]


class WordCounts(dict):
    """Tokens of each word: its bytes less the merges done. Filled on first use and emptied when it grows too large."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab

    def count(self, word: str) -> int:
        if word in self.vocab.special:
            return 1
        symbols = [self.vocab.byte_ids[b] for b in word.encode()]
        return len(symbols) - merge_pairs(symbols, self.vocab)[1]

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = n = self.count(word)
        return n


class PartCounts(WordCounts):
    """Tokens of what stands between two blanks, the first blank included."""

    def __init__(self, vocab: Vocabulary):
        super().__init__(vocab)
        self.by_word = WordCounts(vocab)

    def count(self, part: str) -> int:
        return sum(map(self.by_word.__getitem__, self.vocab.words(" " + part)))


_counts: dict[str, PartCounts] = {}


def count_tokens(text: str | None, path: str) -> int:
    """Tokens of a text with the vocabulary file at ``path``; 0 for null and empty texts."""
    if not text:
        return 0
    counts = _counts[path] if path in _counts else _counts.setdefault(path, PartCounts(vocabulary(path)))
    head, rest = counts.vocab.cut(text)
    return sum(map(counts.__getitem__, rest)) + sum(map(counts.by_word.__getitem__, counts.vocab.words(head)))


def token_counts(docs: DataFrame, vocabulary_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Size each document for training: (doc_id, n_bytes, n_tokens, over_limit), one row for each row of ``docs``.

    Null texts count as empty, with 0 tokens; repeated rows give repeated results; other columns are ignored. The vocabulary file must be
    readable on every machine.
    """
    path = vocabulary_file or default_vocabulary()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(t, path) for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a corpus folder."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"))
