"""Near-duplicate documents against a comparison of all pairs, and components against a plain graph search."""

import random

from tillstar.llm import components
from tillstar.llm import near_duplicates as module
from tillstar.llm.components import connected_components
from tillstar.llm.near_duplicates import near_duplicates, one_of_each


def reachable(nodes, links):
    """The smallest node of each node's component."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").split(" ")
    words = [w for part in words for w in part.split("\n") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 60)]  # a path and a star
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    rng.shuffle(links)
    rows = [*links, (None, 5), (7, None), (400, 400), links[0]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "`from` long, `to` long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == reachable(nodes, links)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_links_are_shuffled_once_a_step(spark, monkeypatch, capsys):
    stored, shuffles = components.stored, []

    def counted(df, name):
        capsys.readouterr()
        df.explain()
        shuffles.append(capsys.readouterr().out.count("Exchange "))
        return stored(df, name)

    monkeypatch.setattr(components, "stored", counted)
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}
    assert shuffles and max(shuffles) == 1


def test_against_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    texts = [" ".join(word() for _ in range(rng.randint(30, 120))) for _ in range(40)]
    for base in list(texts):
        for _ in range(rng.randint(0, 6)):
            words = base.split()
            for _ in range(rng.randint(0, len(words) // 12)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [texts[0].upper().replace(" ", "\n ")] * 25 + [None, "", " \n", "one two", "One  two", "one two three", "x " * 40_000]
    docs = spark.createDataFrame([(1000 - i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = {1000 - i: shingle_set(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d in sets if want[d] == d}


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, False)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_its_id(spark):
    first, second = "one two three four five six", "quite another text of seven words here"
    rows = [(None, first, "a"), (None, first, "b"), (4, first, "c"), (4, first, "d"), (4, second, "e"), (None, second.upper(), "f"), (None, None, "g"), (None, "alone in the world", "h")]
    left = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, "alone in the world"), (4, first), (4, second)]


def test_links_in_a_crowd(spark):
    # All texts are 71 % alike, too little for a link, and each has one partner that is 77 % alike.
    word = lambda *parts: "w" + "x".join(map(str, parts))
    common = " ".join(word(i) for i in range(288))
    texts = [" ".join([common, *(word("p", i // 2, k) for k in range(14)), *(word("d", i, k) for k in range(42))]) for i in range(400)]
    sets = [shingle_set(t) for t in texts[:3]]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[1]) >= 0.75 > alike(sets[0], sets[2]) > 0.69
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id in (r.doc_id, r.doc_id - r.doc_id % 2) for r in found)
    assert sum(r.kept for r in found) <= 202


def test_copies_alike_only_to_their_original(spark):
    # Each copy has seven words of its own, so it is 78 % alike to the original, but 62 % to the other copies.
    rng, base = random.Random(5), [f"w{i}" for i in range(300)]
    texts = [" ".join(base)]
    for i in range(1, 800):
        words = list(base)
        for at in rng.sample(range(300), 7):
            words[at] = f"e{i}x{at}"
        texts.append(" ".join(words))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("kept").count() == 1


def test_few_pairs_of_a_crowd_are_compared(spark, monkeypatch):
    # Each text has four words of its own, so most pairs are links, and few comparisons a text are enough to join them all.
    rng, base, compared = random.Random(6), [f"w{i}" for i in range(300)], []
    texts = []
    for i in range(600):
        words = list(base)
        for at in rng.sample(range(300), 4):
            words[at] = f"e{i}x{at}"
        texts.append(" ".join(words))
    likely_links = module.likely_links
    monkeypatch.setattr(module, "likely_links", lambda pairs, sets: compared.append(pairs.count()) or likely_links(pairs, sets))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("kept").count() == 1
    assert sum(compared) <= 3 * len(texts)
