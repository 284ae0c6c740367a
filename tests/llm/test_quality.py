"""Quality scores on made-up good and bad texts."""

import random

import numpy as np

from tillstar.llm.quality import good_documents, isotonic, quality_scores


def test_scores_of_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9)))

    def text(good):
        words = [word() for _ in range(rng.randint(20, 200))]
        if good:
            return " ".join(words).capitalize() + "."
        return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words[:9] for _ in range(12)), " | ".join(words)])

    rows = [(i, text(i % 3 > 0), "en") for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", "en"), (None, "some text", "en"), (5002, "word " * 50_000, "en"), rows[0]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(1200)] + [(9999, 1), (3, None)], "doc_id long, quality int")
    scored = quality_scores(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 1200]
    assert 150 < len(held) < 350 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.97
    left = good_documents(docs, labels)
    assert left.columns == docs.columns and left.where("doc_id % 3 > 0 and doc_id < 1200").count() > 780
    good, bad = rows[1][1], rows[0][1]
    odd = spark.createDataFrame([(None, good), (None, bad), (7000, good), (7000, bad)], "doc_id long, text string")
    kept = good_documents(docs.select("doc_id", "text").union(odd), labels).where("doc_id is null or doc_id = 7000").collect()
    assert {(r.doc_id, r.text) for r in kept} - {(None, "some text")} == {(None, good), (7000, good)}
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_curve_rises():
    rng = np.random.default_rng(1)
    raw = np.round(rng.normal(size=2000), 2)  # many rows share a score
    label = (raw + rng.normal(size=2000) > 0).astype(float)
    x, y = isotonic(raw, label)
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all() and 0 < y.min() and y.max() < 1
    assert isotonic(np.zeros(4), np.array([0.0, 1, 1, 0]))[1].tolist() == [0.5]
    order = rng.permutation(2000)
    assert np.allclose(isotonic(raw[order], label[order]), (x, y))
