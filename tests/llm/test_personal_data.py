"""Spans of personal data against Python's own matching. All addresses and numbers are made up for the test."""

import re

from tillstar.llm.personal_data import KINDS, find_personal_data, reliabilities, summarise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_exact_spans(spark):
    texts = [
        "a@b.c_d@e.f é😀 x@y.org, +1 (017) 555-7713.", "pay 4111 1111 1111 1111, not 4111-1111-1111-1112", "1.2.3.4.5 999.1.1.1 10.0.0.255 0000000000000000000000001.1.1.1",
        None, "", "9" * 3000 + " " + "a" * 100_000 + "@", "1.2.3.4 " * 300, "+1 23 +49 (30) 1234-5678 99999999999", "x@y @z.de a@b.-", "\n+1 555\n0123456",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.spans if s.sure] == expected(texts[r.doc_id])
    first = next(r for r in summarise(find_personal_data(docs)).collect() if r.doc_id == 0)
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (3, 0, 0, 1)
    assert first.spans.startswith("email:0:5,email:5:11,email:")
    assert find_personal_data(docs.limit(0)).count() == 0


def test_votes_add_spans_that_look_right(spark):
    sure = [(i, f"call +1 555 010 {1000 + i} today") for i in range(60)]
    loose = [(100 + i, f"please phone 555-010-{2000 + i} today") for i in range(30)]
    refused = [(200 + i, f"order no 4111 1111 1111 {1112 + 10 * i}") for i in range(8)]
    docs = spark.createDataFrame(sure + loose + refused, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs, threshold=0.8).collect()}
    assert all(len(found[i]) == 1 and found[i][0].kind == KINDS.index("phone") for i, _ in sure + loose)
    assert all(not any(not s.sure for s in found[i]) for i, _ in refused)


def test_bracketed_number_before_other_digits(spark):
    rows = [(i, f"so +1 ({200 + i}) 555-{4000 + i} and more") for i in range(60)] + [(100, "so +1 (826) 555-4000 10.20.30.40 and more"), (101, "so (826) 555-4000 17 and more")]
    found = {r.doc_id: [(s.start, KINDS[s.kind], s.end, s.sure) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] == [(3, "phone", 20, False), (21, "ip", 32, True)]
    assert found[101] == [(3, "phone", 17, False)]


def test_reliable_labelers_outvote_a_random_one():
    # Two labelers that agree and one that answers at random.
    counts = {(y, y, r): 100 for y in (0, 1) for r in (0, 1)} | {(1, 0, 0): 2, (0, 1, 1): 2}
    chance = reliabilities(counts)
    assert chance[1, 1, 0] > 0.9 and chance[0, 0, 1] < 0.1
    assert reliabilities({}) == {}
