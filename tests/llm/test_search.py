"""Vector search and leaked test items against plain comparisons with everything."""

import random
from collections import defaultdict

import numpy as np

from tillstar.llm import benchmark_leaks
from tillstar.llm.benchmark_leaks import ItemIndex, find_leaks, without_leaks
from tillstar.llm.one_bit_search import nearest


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 48))
    good = {i: (centers[i % 12] + 0.6 * rng.normal(size=48)).tolist() for i in range(1500)}
    good |= {i: [2 * x for x in good[0]] for i in range(1500, 1540)}  # many with the same direction
    odd = [(2000, None), (2001, []), (2002, [0.0] * 48), (2003, [float("nan")] * 48), (2004, [float("inf")] * 48), (2005, [None] * 48), (2006, [1.0, 2.0]), (None, [1.0] * 48)]
    rows = spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<double>")
    asked = rows.where("vec_id % 50 = 0")
    got = defaultdict(list)
    for r in nearest(rows, asked).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    ids, matrix = np.array(list(good)), np.array(list(good.values()))
    units = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    hits = 0
    assert set(got) == {i for i in good if i % 50 == 0}
    for q, found in got.items():
        score = units @ units[q]
        score[q] = -2
        best = ids[np.lexsort((ids, -np.round(score, 12)))[:5]]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert all(abs(score[v] - s) < 1e-12 for v, s in found)
    assert hits / (5 * len(got)) >= 0.98
    assert [v for v, _ in got[0]] == list(range(1500, 1505))  # ties go to the smaller ids
    assert nearest(rows, asked.limit(0)).count() == nearest(rows.limit(0), asked).count() == 0


def test_index_finds_all_above_the_threshold():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(words[: rng.choice([20, 300])]) for _ in range(rng.randint(5, 40)))) for i in range(150)]
    index = ItemIndex(items, 0.3)
    for _ in range(300):
        terms = sorted(rng.sample(range(len(index.terms)), rng.choice([3, 30, 120])))
        score = defaultdict(float)
        for t in terms:
            for i, w in zip(index.items[t], index.weights[t]):
                score[i] += w
        assert {i for i, _ in index.search(terms)} == {i for i, s in score.items() if s >= 0.3}


def test_leaks(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, f"{text(rng.randint(8, 30))}?\n{text(rng.randint(1, 8))}") for i in range(60)]
    docs = [(i, text(rng.randint(1, 900))) for i in range(150)]
    planted = {(200 + i, i) for i in range(60)} | {(None, 0)}
    docs += [(200 + i, f"{text(rng.randint(0, 300))} {t.upper()}### {text(rng.randint(0, 300))}") for i, t in items]
    docs += [(300 + i, f"{text(50)} {t.split('?')[0]} {text(50)}") for i, t in items[:20]]  # the question without its answer
    docs += [(400, None), (401, ""), (402, "..."), (None, items[0][1]), (200, docs[150][1])]
    items += [(90, None), (91, ""), (92, "?!"), items[0]]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(*i, 0.0) for i in items], "item_id long, text string, score double")
    found = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 16)  # several indexes find the same, with the same scores
    rounded = lambda rows: {(*r[:2], *(round(x, 9) for x in r[2:])) for r in rows}
    assert rounded(find_leaks(docs, items).collect()) == rounded(found)
    monkeypatch.undo()
    left = without_leaks(docs, items)
    assert left.columns == docs.columns and left.where("doc_id between 200 and 299").count() == 0 and left.count() == docs.count() - 62
    mixed = spark.createDataFrame([(1, "a clean text"), (1, items.first().text)], "doc_id long, text string")
    assert [r.text for r in without_leaks(mixed, items).collect()] == ["a clean text"]
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0
