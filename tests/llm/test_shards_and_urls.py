"""Shard places and url verdicts on small tables."""

from collections import Counter, defaultdict

from tillstar.llm.shuffled_shards import dealt, shuffled_shards, write_shards
from tillstar.llm.url_rules import judge_urls, page_links


def test_shards(spark, tmp_path):
    rows = [(i, "é" * (i % 50), i) for i in range(2000)] + [(5000, None, 1), (5001, "", 2), (None, "x", 3), (7, "é" * 7, 7), (5002, "long " * 100_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    placed = shuffled_shards(docs, shards=5, bucket_bytes=4096).collect()
    assert Counter((r.record.doc_id, r.record.text, r.record.slot) for r in placed) == Counter(rows)
    slots, shard = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shard[r.record.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, 5) and r.size == len((r.record.text or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shard.values())
    assert min(map(len, slots.values())) > 300
    again = shuffled_shards(docs.repartition(7), shards=5, bucket_bytes=4096).collect()
    assert Counter(map(repr, placed)) == Counter(map(repr, again))  # the order of arrival doesn't matter
    by_slot = [r.record.doc_id or 0 for r in sorted(placed, key=lambda r: r.slot) if r.shard == 0]
    ups = sum(a < b for a, b in zip(by_slot, by_slot[1:])) / len(by_slot)
    assert 0.4 < ups < 0.6
    write_shards(docs.drop("slot"), str(tmp_path / "out"), shards=5)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert shuffled_shards(docs.limit(0)).count() == 0


def test_copies_of_one_record_are_spread(spark):
    rows = [(None, "the same text", 1)] * 3000 + [(i, "another text", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket int")
    records, buckets = dealt(docs, 5, 11, 4096)
    filled = records.groupBy("shard", "bucket").sum("size").collect()
    assert buckets > 10 and max(r[2] for r in filled) < 3 * 4096
    placed, again = (shuffled_shards(d, shards=5, bucket_bytes=4096).collect() for d in (docs, docs.repartition(7)))
    assert Counter(tuple(r.record) for r in placed) == Counter(rows) and Counter(map(repr, placed)) == Counter(map(repr, again))


def test_verdicts(spark):
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.NET/en/1?x=1", ""), (2, "http://a.net/b#c", ""), (3, "https://example.com/de/4", ""), (4, "http://other.com/x?utm_source=feed#top", ""),
        (5, "http://some.org/fr/", ""), (6, None, None), (7, "no address", ""), (8, "http://third.com/y", ""), (9, "http://notexample.com/de/", ""), (9, "http://some.org", ""),
    ], "page_id long, url string, verdict string")
    links = spark.createDataFrame([
        ("http://other.com/x", "http://third.com/y"), ("http://third.com/y?ref=z", "https://blocked.net/z"), ("http://some.org/fr/", "http://blocked.net/z"), (None, "http://a.com"), ("x", "y"),
    ], "a string, b string")
    got = sorted(map(tuple, judge_urls(pages, links).collect()), key=str)
    assert got == sorted([
        (1, "www.example.net", "/en/1", "example.net/en/", "allow"), (2, "a.net", "/b", "net/", "block"), (3, "example.com", "/de/4", "example.com/de/", "block"),
        (4, "other.com", "/x", None, "block"), (5, "some.org", "/fr/", "org/fr/", "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "third.com", "/y", None, "block"), (9, "notexample.com", "/de/", None, "allow"), (9, "some.org", "", None, "allow"),
    ], key=str)
    assert judge_urls(pages.limit(0), links).count() == 0 and judge_urls(pages, links.limit(0)).count() == 10


def test_links_in_pages(spark):
    html = ['<link href="http://b.com/1?utm_source=x" rel="canonical">', "<META http-equiv=refresh content='0; url=http://c.com/2'>", "<p>none</p>", None]
    pages = spark.createDataFrame([(i, f"http://a.com/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert {tuple(r) for r in page_links(pages).collect()} == {("a.com/0", "b.com/1"), ("a.com/1", "c.com/2")}


def test_relative_links_and_long_tags(spark):
    targets = {"/de/1": "a.com/de/1", "//b.com/x": "b.com/x", "y?q=1": "a.com/p/y?q=1", "../z/./w": "a.com/z/w", "?q=2": "a.com/p/0?q=2", "#top": None, "mailto:x": None, "../../..": "a.com/"}
    pages = [(f"https://a.com/p/0?n={i}", f'<link title="{"long " * 1000}" rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    pages += [("http://a.com", "<meta http-equiv=refresh content='0; url=next'><link "), ("http://c.com/1", None)]
    got = {tuple(r) for r in page_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got == {(f"a.com/p/0?n={i}", t) for i, t in enumerate(targets.values()) if t} | {("a.com/", "a.com/next")}
