"""Collocations: phrases of two or three words that occur together more often than their parts would suggest.

The counts are stripes: every prefix, of one word and then of two, has a counter of the words that follow it. Its entries are the phrases, and the largest of
them says whether the prefix is just a part of a longer phrase. Stripes are kept as their entries (prefix, next word, count) and merged entry by entry, so a
prefix that millions of different words follow needs no more room in one task than any other.

A phrase is no more frequent than its parts. So each level only counts entries whose parts may be frequent, by a bitmap of fixed size: the more frequent parts
a corpus has, the fewer entries it spares, but it never drops one that counts.

Within tasks words are 64-bit hashes of language and text; the words themselves are looked up for frequent phrases only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.stored import stored
from tillstar.llm.words import mixed

#: Size of the bitmap of parts that may be frequent: 16 MB.
FILTER_BITS = 27
CHUNK_BYTES = 1 << 20
#: Words counted together before their counts leave a task.
COUNTED_WORDS = 1 << 20
_BETWEEN = np.isin(np.arange(256), [*b" \t"])
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_LOWER = (np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(data: np.ndarray, offsets: np.ndarray, salts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, piece, begin, end) of the words in ``data``, the lower-cased bytes of texts that begin at ``offsets``, in parts of about CHUNK_BYTES.

    Words of one piece have the same ``piece``. The hash depends on the word and on the salt of its text.
    """
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    blank = _BETWEEN[data] | _BREAKS[data]
    at, pieces = 0, 0
    while at < len(data):
        end = at + CHUNK_BYTES
        if end < len(data):
            # A part ends before a blank or a new text, so no word is cut.
            ahead = np.flatnonzero((blank[end:] | first[end:-1])[: 1 << 16])
            while not len(ahead) and end < len(data):
                end += 1 << 16
                ahead = np.flatnonzero((blank[end:] | first[end:-1])[: 1 << 16])
            end = end + int(ahead[0]) if len(ahead) else len(data)
        end = min(end, len(data))
        part, word = data[at:end], ~blank[at:end]
        starts = word & (first[at:end] | np.concatenate([[True], ~word[:-1]]))
        stops = word & np.concatenate([~word[1:] | first[at + 1 : end], [True]])
        begin, stop = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        piece = pieces + np.cumsum(_BREAKS[part] | first[at:end])
        pieces = int(piece[-1])
        if len(begin):
            length = stop - begin
            place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
            letters = mixed(part[word].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + _STEP)
            sums = np.add.reduceat(letters, np.cumsum(length) - length)
            salt = salts[np.searchsorted(offsets, begin + at, "right") - 1]
            yield np.maximum(mixed(sums ^ salt), np.uint64(1)), piece[begin], begin + at, stop + at
        at = end


def batch_words(batch: pa.RecordBatch) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """The lower-cased bytes of a batch of (lang, text), and its hashed words."""
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))] if size else np.zeros(0, np.uint8)
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in langs.dictionary.to_pylist()], np.uint64)
    return data, hashed_words(data, offsets[:-1] - offsets[0], salt[langs.indices.to_numpy()])


def _entries(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The places of different tuples, and how often each occurs. A tuple may be listed more than once, with parts of its count."""
    joint = keys[0]
    for k in keys[1:]:
        joint = mixed(joint * _STEP + k)
    order = np.argsort(joint)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    at = np.flatnonzero(new)
    return order[at], np.diff(at, append=len(order))


def may_be_frequent(parts: DataFrame) -> bytes:
    """A bitmap with the bits of all words (a) or pairs (a, b) set: bit ``a``, or ``a ^ b >> 7``, cut to FILTER_BITS."""
    joint = F.col("a").bitwiseXOR(F.shiftrightunsigned("b", 7)) if "b" in parts.columns else F.col("a")
    bit = joint.bitwiseAND(2**FILTER_BITS - 1)
    found = parts.groupBy(F.shiftright(bit, 15).alias("chunk")).agg(F.bitmap_construct_agg(bit.bitwiseAND(2**15 - 1)).alias("bits")).collect()  # 4096 rows of 4 KB at most
    bitmap = bytearray(2 ** (FILTER_BITS - 3))
    for row in found:
        bitmap[row["chunk"] << 12 : row["chunk"] + 1 << 12] = row["bits"]
    return bytes(bitmap)


def stripe_entries(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """How often words follow a prefix: (a, b, n) for the prefix a, or (a, b, next, n) for the prefix (a, b).

    ``texts`` has (lang, text), and ``parts`` the frequent words (a), or pairs (a, b), that the phrases consist of.
    """
    names = ["a", "b", "next"] if "b" in parts.columns else ["a", "b"]
    size = len(names)
    shared = texts.sparkSession.sparkContext.broadcast(may_be_frequent(parts))

    def counted(words: np.ndarray, piece: np.ndarray) -> pa.RecordBatch:
        bitmap = np.frombuffer(shared.value, np.uint8)
        part = words if size == 2 else words[:-1] ^ words[1:] >> np.uint64(7)
        bit = part & np.uint64(2**FILTER_BITS - 1)
        frequent = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        i = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: 1 - size] == piece[size - 1 :])) if len(words) >= size else np.zeros(0, np.int64)
        keys = [words[i + k] for k in range(size)]
        at, n = _entries(keys) if len(i) else (i, i)
        return pa.RecordBatch.from_arrays([*(pa.array(k[at].view(np.int64)) for k in keys), pa.array(n.astype(np.int64))], [*names, "n"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, pieces, held = [], [], 0
            for part in batch_words(batch)[1]:
                words.append(part[0])
                pieces.append(part[1])
                held += len(part[0])
                if held > COUNTED_WORDS:
                    word, piece = np.concatenate(words), np.concatenate(pieces)
                    yield counted(word, piece)
                    # Phrases that begin in the last words end in what follows.
                    words, pieces, held = [word[1 - size :]], [piece[1 - size :]], size - 1
            if held:
                yield counted(np.concatenate(words), np.concatenate(pieces))

    return texts.mapInArrow(entries, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, lang, text, n): how often each lower-cased word of a language occurs, and its hash ``word``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, parts = batch_words(batch)
            offsets = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(offsets.buffers()[1], np.int64, len(offsets) + 1, offsets.offset * 8)
            for word, _, begin, end in parts:
                at, n = _entries([word])
                text = np.searchsorted(offsets[:-1] - offsets[0], begin[at], "right") - 1
                strings = [data[b:e].tobytes() for b, e in zip(begin[at], end[at])]
                yield pa.RecordBatch.from_arrays([pa.array(word[at].view(np.int64)), batch.column("lang").take(pa.array(text)), pa.array(strings, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))], ["word", "lang", "text", "n"])

    return texts.mapInArrow(counts, "word long, lang string, text string, n long").groupBy("word", "lang", "text").agg(F.sum("n").alias("n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10**16."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.call_function("div", wide(wide(a) * wide(a)) * F.lit(1_000_000).cast("decimal(7,0)"), wide(wide(left) * wide(right)))


def collocations(docs: DataFrame, least: int = 10, part_percent: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs`` (lang, text).

    Phrases lie within a piece between punctuation marks or line ends, with A-Z lower-cased, and occur ``a`` >= ``least`` times. A phrase is cut where that gives the lowest score, into parts
    that occur ``l`` and ``r`` times; ``n`` counts all words of the language. Two-word phrases go if ``part_percent`` of their occurrences or more lie in one
    longer phrase. Texts without lang count as ``und``; null and blank texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(texts), "words")
    known = words.where(F.col("n") >= least)
    two = stored(stripe_entries(texts, known.select(F.col("word").alias("a"))).where(F.col("n") >= least), "pairs")
    three = stored(stripe_entries(texts, two.select("a", "b")).where(F.col("n") >= least), "triples")

    word = lambda key: known.select(F.col("word").alias(key), F.col("text").alias(f"text_{key}"), F.col("n").alias(f"n_{key}"))
    pair = lambda a, b, n: two.select(F.col("a").alias(a), F.col("b").alias(b), F.col("n").alias(n))
    longest = three.select("a", "b", "n").union(three.select("b", "next", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    twos = two.join(longest, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < part_percent * F.col("n"), F.lit(True)))
    twos = twos.join(word("a"), "a").join(word("b"), "b").select(
        "a", F.concat_ws(" ", "text_a", "text_b").alias("phrase"), "n", F.array(F.struct(_score(F.col("n"), F.col("n_a"), F.col("n_b")).alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.col("n_b").alias("r"))).alias("cuts")
    )
    threes = three.join(pair("a", "b", "n_ab"), ["a", "b"]).join(pair("b", "next", "n_bc"), ["b", "next"]).join(word("a"), "a").join(word("b"), "b").join(word("next"), "next")
    cut = lambda k, left, right: F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    threes = threes.select("a", F.concat_ws(" ", "text_a", "text_b", "text_next").alias("phrase"), "n", F.array(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_next")).alias("cuts"))

    languages = words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = twos.union(threes).select("a", "phrase", F.col("n").alias("f"), F.array_min("cuts").alias("cut"))
    found = found.join(known.select(F.col("word").alias("a"), "lang"), "a").select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
    best = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # The best of each part of a language first, so that no task sorts all phrases of one.
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", best("lang", "part")).where(F.col("rank") <= top)
    ranked = parts.withColumn("rank", best("lang")).where(F.col("rank") <= top)
    return ranked.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in all documents of a corpus folder."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
