"""Similar lines against the plain edit distance of all pairs, and what is removed from texts."""

import itertools
import random

import pytest

from tillstar.llm.line_duplicates import document_lines, drop_repeated_lines, similar_lines, within_edits, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, text):
    chars = list(text)
    for _ in range(rng.randint(0, 4)):
        at = rng.randint(0, len(chars))
        chars[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "😀"])
    return "".join(chars)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_banded_distance(edits):
    rng = random.Random(edits)
    left = ["".join(rng.choice("abcé") for _ in range(rng.randint(0, 40))) for _ in range(800)]
    right = [edited(rng, t) for t in left]
    assert list(within_edits(left, right, edits)) == [distance(a, b) <= edits for a, b in zip(left, right)]


@pytest.mark.parametrize("edits", [1, 2])
def test_join_finds_every_pair(spark, edits):
    rng = random.Random(5)
    bases = ["".join(rng.choice("abc") for _ in range(rng.randint(6, 24))) for _ in range(40)]
    lines = sorted({edited(rng, b) for b in bases for _ in range(10)} - {""})
    got = {(r.a, r.b) for r in similar_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string"), edits).collect()}
    assert got == {(i, j) for i, j in itertools.combinations(range(len(lines)), 2) if min(len(lines[i]), len(lines[j])) > edits and distance(lines[i], lines[j]) <= edits}


def test_first_document_keeps_a_line(spark):
    notice = "All rights reserved by the owner, 2023."
    rows = [
        (3, f"Only here is this long line written.\n{notice}", 1), (1, f"{notice}\nshort\n{notice}", 2), (2, notice.replace("2023", "2024"), 3),
        (4, "short", 4), (5, None, None), (6, "", 0), (None, notice, 5), (7, "word " * 60_000 + "\n" + notice, 6),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links int")
    got = {r.record.doc_id: (r.text, r.n_lines, r.n_removed, r.n_links) for r in drop_repeated_lines(docs).collect()}
    assert got == {
        1: (f"{notice}\nshort", 3, 1, 2), 2: ("", 1, 1, 1), 3: ("Only here is this long line written.", 2, 1, 1), 4: ("short", 1, 0, 0),
        5: (None, 0, 0, 0), 6: ("", 1, 0, 0), None: (notice, 1, 0, 0), 7: ("word " * 60_000, 2, 1, 1),
    }
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 3, 4, 5, 6, 7, None}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    first, second, own = "This line stands in both of the texts.", "Another line that both of them have.", "Only one of the texts has this long line."
    rows = [(1, f"{first}\n{second}"), (1, f"{first}\n{second}"), (2, f"{own}\n{first}"), (2, f"{second}\n{own.upper()}"), (3, own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.record.doc_id, r.text, r.n_removed) for r in drop_repeated_lines(docs).collect())
    assert got == sorted([(1, rows[0][1], 0), (1, rows[0][1], 0), (2, own, 1), (2, own.upper(), 1), (3, "", 1)])
    assert without_repeated_lines(docs).count() == 4


def test_short_lines(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Yes.\n\nAll rights reserved."), (2, "All rights reserved.\n\nYes.\nNo.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: "Yes.\n\nAll rights reserved.", 2: "\nYes.\nNo."}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: (r.text, r.n_removed) for r in document_lines(spark, str(tmp_path)).collect()} == {1: ("Yes.\n\nAll rights reserved.", 0), 2: ("\nNo.", 2)}


def test_texts_are_cleaned_once(spark):
    docs = spark.createDataFrame([(1, "a line that stands in both of the texts\nfirst"), (2, "a line that stands in both of the texts\nsecond")], "doc_id long, text string")
    left = without_repeated_lines(docs)
    assert sorted(r.text for r in left.collect()) == ["a line that stands in both of the texts\nfirst", "second"]
    # A filter on the cleaned texts that moves below the step that cleans them would run it again.
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
