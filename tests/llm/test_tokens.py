"""Token counts and trie encoding against the vocabulary's own library."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillstar.llm import token_counts, trie_encoding
from tillstar.llm.bpe import default_vocabulary

TEXTS = [
    "", "Plain words, don't they? 12345 x² naïve", "a" * 5000, " " * 3000 + "x", "two  blanks   three\n\n \nlines\t\tend ",
    "<|endoftext|> a<|endoftext|><|endoftext|>b", "日本語 テキスト です。 👩‍👩‍👧", "abcabcabc" * 400, "\x1c\x1d a\x85b c",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_fixed_texts(library):
    path = default_vocabulary()
    ids = [e.ids for e in library.encode_batch(TEXTS, add_special_tokens=False)]
    assert [token_counts.count_tokens(t, path) for t in TEXTS] == [len(i) for i in ids]
    coder = trie_encoding.TrieEncoder(path)
    assert list(coder.encode(TEXTS)) == ids
    assert [coder.decode(i) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in ids] == TEXTS


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab eéñ'stl  \n\t1²,.!<|>😀"), max_size=80))
def test_random_texts(text):
    library, path = Tokenizer.from_file(default_vocabulary()), default_vocabulary()
    ids = library.encode(text, add_special_tokens=False).ids
    assert next(trie_encoding.encoder(path).encode([text])) == ids
    assert token_counts.count_tokens(text, path) == len(ids)


def test_caches_may_be_emptied_at_any_time(library, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 3)
    for name in ("KEPT_PARTS", "KEPT_PAIRS", "GROUP_CHARS"):
        monkeypatch.setattr(trie_encoding, name, 5)
    texts = ["one two three four five", "six two seven", "eight one"] * 3
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    path = default_vocabulary()
    counts = token_counts.PartCounts(trie_encoding.vocabulary(path))
    monkeypatch.setitem(token_counts._counts, path, counts)
    assert [token_counts.count_tokens(t, path) for t in texts] == [len(i) for i in ids]
    assert list(trie_encoding.TrieEncoder(path).encode(texts)) == ids


def test_frames(spark, library):
    rows = [(1, "Hello world", 7), (1, "Hello world", 7), (2, None, None), (None, "", 0), (3, "é" * 2000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    key = lambda r: (str(r[0]), str(r[1]))
    n = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    got = sorted(map(tuple, token_counts.token_counts(docs).collect()), key=key)
    assert got == sorted(((i, len((t or "").encode()), n(t), n(t) > 1024) for i, t, _ in rows), key=key)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    ids = lambda t: ",".join(map(str, library.encode(t or "", add_special_tokens=False).ids))
    got = sorted(map(tuple, trie_encoding.round_trip(docs).collect()), key=key)
    assert got == sorted(((i, n(t), sha(ids(t)), sha(t or "")) for i, t, _ in rows), key=key)
    back = {r.doc_id: r.text for r in trie_encoding.decode(trie_encoding.encode(docs)).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert token_counts.token_counts(docs.limit(0)).count() == trie_encoding.round_trip(docs.limit(0)).count() == 0
