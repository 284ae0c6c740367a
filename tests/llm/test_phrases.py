"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from tillstar.llm import phrases


def brute_force(docs, least=10, part_percent=50, top=2000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in candidates.items():
        longer = [b for q, b in candidates.items() if len(q) == 4 and len(words) == 2 and q[0] == lang and words in ([*q[1:3]], [*q[2:4]])]
        if any(100 * b >= part_percent * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def test_equal_to_brute_force(spark):
    rng = random.Random(3)
    words = ["New", "york", "é", "😀", "x y", "the", "of", "a", "city", "\x00", "ẞ", "it's"]
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))) for _ in range(600)]
    docs += [("en", None), ("en", ""), ("en", " \t"), ("fr", "."), ("en", "a"), ("en", "y" * 3000), ("en", "a " * 5000), (None, "a new york"), ("en", "the city,") , *[("en", "the new york city")] * 40]
    df = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, a int")
    assert sorted(map(tuple, phrases.collocations(df).collect())) == sorted(brute_force(docs))
    assert sorted(map(tuple, phrases.collocations(df, 3, 80, 5).collect())) == sorted(brute_force(docs, 3, 80, 5))
    assert phrases.collocations(df.limit(0)).isEmpty()


def test_small_parts_give_the_same_counts(monkeypatch):
    """Long texts are cut into parts; no phrase or word is lost or counted twice at a cut."""
    import numpy as np

    data = np.frombuffer(b"one two three. four" * 50 + b"w" * 500 + b" end", np.uint8)
    offsets, salts = np.array([0, 19, 19, 400]), np.arange(4, dtype=np.uint64)
    whole = [np.concatenate(x) for x in zip(*phrases.hashed_words(data, offsets, salts))]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 7)
    parts = [np.concatenate(x) for x in zip(*phrases.hashed_words(data, offsets, salts))]
    assert all((a == b).all() for a, b in zip(whole, parts))
