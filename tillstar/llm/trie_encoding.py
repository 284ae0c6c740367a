"""BPE encoding of many words at once: words that begin alike share the work for their common beginning.

The encodings of a word's beginnings tell each other: the encoding of the first i bytes is that of the first
i - len(t) bytes followed by its last token t. And t is the last token exactly if it and the token before it would stay apart when merged on
their own. So each node of a trie of words only needs its last token, found from its ancestors'.

Words go into the trie in sorted order, which is a depth-first walk: each word goes on from the last node that it shares
with the word before, and only new nodes cost work. Sorted words never come back to a branch that the walk has left, so the
path to the current node is all of the trie that is kept in memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import WORD, default_vocabulary, vocabulary
from tillstar.llm.token_counts import merge

KEPT_PARTS = 250_000
KEPT_PAIRS = 400_000
GROUP_CHARS = 2_000_000
#: Tokens are looked up by their last bytes, so that few lengths need a try. Shorter tokens can end any text.
ENDING = 4
SHORT = tuple(range(ENDING - 1, 0, -1))


def token_lengths(tokens: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
    """By the last ENDING bytes of a text, the lengths that its last token can have, longest first."""
    found = defaultdict(set)
    for token in tokens:
        if len(token) >= ENDING:
            found[token[-ENDING:]].add(len(token))
    return {ending: (*sorted(lengths, reverse=True), *SHORT) for ending, lengths in found.items()}


class TrieEncoder:
    """Encodes texts to token ids and decodes ids to text, as the vocabulary's own library does."""

    def __init__(self, path: str):
        self.vocab = vocabulary(path)
        self.lengths = token_lengths(self.vocab.token_id)
        self.known: dict[str, tuple[int, ...]] = {}  # of what stands between two blanks, the first blank included
        self.apart: dict[int, bool] = {}
        self.digits = {i: str(i) for i in self.vocab.token}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two; ``left`` -1: ``right`` alone."""
        tokens = [t for t in (left, right) if t >= 0]
        data = b"".join(map(self.vocab.token.__getitem__, tokens))
        return merge([self.vocab.byte_ids[b] for b in data], self.vocab) == tokens

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``data[:end]``, given the last tokens of all shorter beginnings."""
        for length in self.lengths.get(data[max(0, end - ENDING) : end], SHORT):
            begin = end - length
            if begin >= 0 and (token := self.vocab.token_id.get(data[begin:end])) is not None:
                pair = last[begin] << 32 | token
                if (apart := self.apart.get(pair)) is None:
                    if len(self.apart) >= KEPT_PAIRS:
                        self.apart.clear()
                    apart = self.apart[pair] = self.stay_apart(last[begin], token)
                if apart:
                    return token
        raise ValueError("the vocabulary lacks single bytes")

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Insert distinct words into the trie and read off their tokens."""
        found = {s: (i,) for s, i in self.vocab.special.items()}
        path, last = b"", [-1]  # the current node's bytes, and the last token of each node from the root to it
        for word in sorted(words):
            data, shared = word.encode(), 0
            for old, new in zip(path, data):
                if old != new:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                last.append(self.last_token(data, end, last))
            path = data
            tokens, at = [], len(data)
            while at:
                tokens.append(last[at])
                at -= len(self.vocab.token[last[at]])
            found[word] = tuple(reversed(tokens))
        return found

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; none for null and empty texts. Texts share a trie up to GROUP_CHARS characters."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self.encode_group(group)
                group, chars = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> Iterator[list[int]]:
        cuts = [self.vocab.cut(t) for t in texts]
        parts = set(chain.from_iterable(rest for _, rest in cuts))
        if len(self.known) >= KEPT_PARTS:
            self.known = {part: self.known[part] for part in parts & self.known.keys()}
        new = {part: WORD.findall(" " + part) for part in parts.difference(self.known)}
        heads = [self.vocab.words(head) for head, _ in cuts]
        found = self.encode_words(set(chain(chain.from_iterable(new.values()), chain.from_iterable(heads))).difference(self.vocab.special))
        self.known.update((part, tuple(chain.from_iterable(map(found.__getitem__, words)))) for part, words in new.items())
        for head, (_, rest) in zip(heads, cuts):
            yield [*chain.from_iterable(map(found.__getitem__, head)), *chain.from_iterable(map(self.known.__getitem__, rest))]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special ones included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.vocab.token.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[str, TrieEncoder] = {}


def encoder(path: str) -> TrieEncoder:
    """One for each Python worker, so that later batches use what earlier ones have learnt."""
    return _encoders[path] if path in _encoders else _encoders.setdefault(path, TrieEncoder(path))


def encode(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every text. Null and empty texts get an empty array; repeated rows repeat."""
    path = vocabulary_file or default_vocabulary()

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(encoder(path).encode(texts)), dtype="object")

    return docs.select("doc_id", ids("text").alias("ids"))


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, text) of what ``encode`` returned."""
    path = vocabulary_file or default_vocabulary()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([encoder(path).decode(x) for x in ids], dtype="object")

    return encoded.select("doc_id", text("ids").alias("text"))


def round_trip(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every text and keep what is needed to compare: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The hashes are of the decimal ids joined by commas and of the decoded text in UTF-8. Null texts count as empty; repeated rows repeat.
    Ids and texts stay within the batch, so nothing larger than the result leaves the workers.
    """
    path = vocabulary_file or default_vocabulary()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = encoder(path)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for texts in batches:
            rows = [(len(ids), sha(",".join(map(coder.digits.__getitem__, ids)).encode()), sha(coder.decode(ids).encode())) for ids in coder.encode(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding and decoding digests of all documents of a corpus folder."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
