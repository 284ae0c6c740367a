"""The mix: targets by hand, permutations, and word for word what is taken."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np

from tillstar.llm import mixing

SCHEMA = "doc_id long, source string, text string, at int"


def test_targets():
    assert mixing.targets([100, 100, 100]) == [200, Fraction(250, 3), Fraction(500, 3)]  # the first would get 225 of 450, but has 200 to give
    assert mixing.targets([1000, 1000, 1000, 0]) == [2000, Fraction(2500, 3), Fraction(5000, 3), 0]
    assert mixing.targets([]) == [] and mixing.targets([0, 0]) == [0, 0]


def test_permutations_and_draws():
    for n in [1, 2, 3, 5, 64, 1000]:
        for key in range(3):
            assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, key, np.uint64))) == [*range(n)]
    slots = np.array([0, 7, 1000, 93])
    drawn = mixing.draws(slots, 9, 1)
    assert (drawn.sum(axis=0) == slots).all() and np.ptp(drawn.sum(axis=1)) <= 1 and (drawn >= 0).all()
    assert mixing.draws(np.array([], int), 3, 1).shape == (3, 0)


def test_words_taken(spark, tmp_path):
    rng = random.Random(2)
    text = lambda i: "".join(f"w{i}-{k}" + rng.choice([" ", "\t\n", "  ", "\x0b"]) for k in range(rng.choice([0, 1, 5, 300])))
    rows = [(i, rng.choice(["a", "b", "é", None]), text(i), i) for i in range(400)]
    rows += [(1000, "a", None, 0), (1001, "b", " \n", 0), (1002, "c", "one", 0), (1003, "b", " x y", 0), (None, "a", "no id", 0), (7, "a", "same id", 0), *[(2000, "b", "copies of one row " * 9, 0)] * 30]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.document_mixture(spark, str(tmp_path)).collect()
    docs.repartition(7).write.parquet(f"{tmp_path}/again/documents.parquet")
    order = lambda rs: sorted(map(tuple, rs), key=repr)
    assert order(found) == order(mixing.document_mixture(spark, f"{tmp_path}/again").collect())
    count = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, count(t)) for i, _, t, _ in rows)
    assert all(r.taken <= 2 * r.size for r in found)
    for source in {(r.source_size, r.target) for r in found}:
        assert abs(sum(r.taken for r in found if (r.source_size, r.target) == source) - source[1]) <= 128
    mix = mixing.mixed_texts(docs).collect()
    used = Counter(w for r in mix for w in r.text.split(" ") if w.startswith("w"))
    assert used and all(sum(used[f"w{r.doc_id}-{k}"] for k in range(r.size)) == r.taken for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id != 7)
    assert max(count(r.text) for r in mix) == 128 and len({(r.shard, r.slot) for r in mix}) == len(mix)


def test_empty_table(spark):
    places, pieces = mixing.mixture(spark.createDataFrame([], SCHEMA))
    assert places.isEmpty() and pieces.isEmpty()


def test_slots_are_not_broadcast(spark):
    pieces = mixing.mixture(spark.createDataFrame([(i, "a", "some words " * 200, 0) for i in range(50)], SCHEMA))[1]
    assert pieces.collect()
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan.split("Initial Plan")[0] and "BroadcastHashJoin" not in plan.split("Initial Plan")[0]
