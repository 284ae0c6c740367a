"""The manifest against a tree built in plain Python."""

import hashlib
import random
import zlib

import pytest

from tillstar.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def siblings(nodes, i):
    """The root over ``nodes``, and what stands beside node i on every level."""
    found = []
    while len(nodes) > 1:
        first = i - i % 8
        found.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        nodes, i = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], i // 8
    return nodes[0], found


def brute_force(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    order = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in langs}
    leaves = {g: [leaf(r) for r in order[g]] for g in langs}
    subroots = [siblings(leaves[g], 0)[0] for g in langs]
    out = []
    for k, g in enumerate(langs):
        root, top = siblings(subroots, k)
        for i, row in enumerate(order[g]):
            beside = siblings(leaves[g], i)[1] + top
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if row[4] is not None else None
            node = leaf((*row[:4], lowered)) if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 else leaves[g][i]
            for left, right in beside:
                node = sha(left, node, right)
            out.append((row[0], leaves[g][i], subroots[k], root, sha(*(a + b for a, b in beside)), node, node == root))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("case", ["plain", "odd", "one"])
def test_equal_to_plain_tree(spark, tmp_path, monkeypatch, case):
    rng = random.Random(5)
    texts = ["Abc", "é😀", "", None, "x" * 5000, "lower"]
    row = lambda i: (i, rng.choice(["s", None]), rng.choice(["en", "de", "é"]), rng.choice([1, None]), rng.choice(texts))
    rows = [row(i) for i in rng.sample(range(-3000, 3000), 700)] + [row(2**62), row(-(2**62))]
    if case == "odd":  # repeated rows and ids, no ids, many languages
        monkeypatch.setattr(manifest, "DIRECTORY_NODES", 5)
        rows += rows[:60] + [row(i) for i in range(40)] + [(None, "s", "en", 1, str(i % 7)) for i in range(50)] + [(i, None, f"l{i}" if i else None, None, "A") for i in range(20)]
    if case == "one":
        rows = rows[:1]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, manifest.document_manifest(spark, str(tmp_path)).collect()), key=key) == sorted(brute_force(rows), key=key)


def test_empty_table(spark):
    assert manifest.with_proofs(spark.createDataFrame([], SCHEMA)).isEmpty()
