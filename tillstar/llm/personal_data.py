"""Personal data in texts, found by exact patterns and by weakly supervised votes on what the patterns leave open.

Exact patterns with checks find e-mail addresses, IPv4 addresses, card numbers and phone numbers. Looser patterns propose
further spans. Labelers (checks, word lists, the words before a span) vote yes, no or nothing on every span. No span has a true
label, so expectation-maximisation estimates from the labelers' agreement how reliable each is and how likely each
combination of votes means personal data. A naive Bayes classifier, trained with these probabilities as soft labels on votes
and looks of the spans, decides on the proposed ones. All work on rows is done by Spark's own functions; only counts of vote combinations
and features, a few hundred numbers, reach the driver.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the look-behind find the same spans as plain ones, without trying long runs again from each place.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9.-]{1,255}+",
    "phone": r"(?<![0-9+(.-])(?:\+[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
#: Words that announce a kind just before a span, and words that announce some other number.
CUES = {"email": r"mail|contact|write", "ip": r"\bip\b|host|server|client", "card": r"card|visa|credit|karte|tarjeta|carte", "phone": r"phone|tel|call|fax|mobil"}
OTHER_CUES = r"version|isbn|order|invoice|token|\bid\b|\bno\b|serial|section"
#: First digits of card networks; the most used top-level domains; first parts of addresses that hosts can have;
#: phone numbers, looked at without their signs, that aren't all zeros.
GAZETTEER = {"email": r"\.(com|org|net|edu|gov|io|info|de|fr|es|uk|ar)$", "card": r"^(3[4-7]|4|5[1-5]|2[2-7]|6)", "ip": r"^0*([1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.", "phone": r"^0*[1-9]"}
LABELERS = ("check", "gazetteer", "context")


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array of (start, end, value), in characters from 0, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, empty, add, lambda s: s["spans"])).otherwise(empty["spans"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card check sum."""
    double = F.array(*(F.lit(2 * d - 9 * (d > 4)) for d in range(10)))
    value = lambda d, i: F.when(i % 2 == 1, F.element_at(double, d.cast("int") + 1)).otherwise(d.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _looked_at(text: Column, kind: str, order: int, found: Column, exact: bool) -> Column:
    """Spans with the labelers' votes (1 yes, 0 no, -1 none) and how they look."""

    def one(s: Column) -> Column:
        value = s["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        ahead = F.lower(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))))
        sure = passes(kind, value) if exact else F.lit(False)
        context = F.when(ahead.rlike(CUES[kind]), 1).when(ahead.rlike(OTHER_CUES), 0).otherwise(-1)
        votes = F.array(F.when(sure, 1).otherwise(0 if exact else -1), F.when((digits if kind == "phone" else value).rlike(GAZETTEER[kind]), 1).otherwise(0), context)
        looks = F.concat_ws(":", F.least(F.length(digits), F.lit(20)), F.when(value.rlike(r"[ ()-]"), "parted").otherwise("whole"))
        return F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"), sure.alias("sure"), votes.alias("votes"), looks.alias("looks"))

    return F.transform(found, one)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of yes for each combination of votes, by expectation-maximisation over how often each occurs.

    Starts from the share of yes among the votes given. Labelers are taken to err independently of each other and, as far as a sixth of the
    weight goes, to be right three times as often as wrong. That decides where votes alone can't, such as when all spans have the same votes.
    """
    belief = {(k, y): 1 / 3 if k < 0 else 1 / 2 if k == y else 1 / 6 for k in (-1, 0, 1) for y in (0, 1)}
    chance = {v: (sum(x == 1 for x in v) + 0.1) / (sum(x >= 0 for x in v) + 0.4) for v in counts}
    total = sum(counts.values())
    extra = 2 + 0.2 * total
    for _ in range(rounds if total else 0):
        yes = sum(n * chance[v] for v, n in counts.items())
        said = [{(k, y): (sum(n * (chance[v] if y else 1 - chance[v]) for v, n in counts.items() if v[i] == k) + extra * belief[k, y]) / ((yes if y else total - yes) + extra) for k, y in belief} for i in range(len(next(iter(counts))))]
        weigh = lambda v, y, prior: prior * prod(said[i][k, y] for i, k in enumerate(v))
        chance = {v: (a := weigh(v, 1, (yes + 1) / (total + 2))) / (a + weigh(v, 0, (total - yes + 1) / (total + 2))) for v in counts}
    return chance


def find_personal_data(docs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(doc_id, spans), one row for each row of ``docs``: array of (start, kind, end, sure) ordered by start, then kind.

    ``kind`` is a place in KINDS, ``start`` and ``end`` count characters from 0, end exclusive. ``sure`` spans come from the exact patterns and their checks and always stay;
    others were added because the classifier gives them at least ``threshold``, and overlap none of the sure ones. Null and empty texts have no
    spans. Repeated rows repeat.
    """
    text = F.coalesce("text", F.lit(""))
    groups = [_looked_at(text, k, i, spans(text, p), exact) for exact, patterns in ((True, EXACT), (False, LOOSE)) for i, k in enumerate(KINDS) if (p := patterns.get(k))]
    seen = stored(docs.select("doc_id", F.concat(*groups).alias("spans")), "spans")
    each = seen.select(F.explode("spans").alias("s")).select("s.kind", "s.votes", "s.looks")
    by_kind: dict[int, dict] = {}
    for r in each.groupBy("kind", "votes").count().collect():  # at most 4 x 27 rows
        by_kind.setdefault(r.kind, {})[tuple(r.votes)] = r["count"]
    chances = {(kind, v): p for kind, counts in by_kind.items() for v, p in reliabilities(counts).items()}
    # Naive Bayes on bounded features; the counts it needs are one aggregate.
    sums: dict[tuple, list[float]] = {}
    for r in each.groupBy("kind", "votes", "looks").count().collect():  # at most 4 x 27 x 42 rows
        p = chances[r.kind, tuple(r.votes)]
        for feature in (("",), ("looks", r.looks), *((name, v) for name, v in zip(LABELERS, r.votes))):
            old = sums.setdefault((r.kind, *feature), [0.0, 0.0])
            old[0] += p * r["count"]
            old[1] += (1 - p) * r["count"]

    def weight(kind: int, *feature) -> float:
        (yes, no), (all_yes, all_no) = sums[kind, *feature], sums[kind, ""]
        return log((yes + 1) / (all_yes + 3)) - log((no + 1) / (all_no + 3)) if feature != ("",) else log((yes + 1) / (no + 1))

    weights = {"/".join(map(str, f)): weight(*f) for f in sums}
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map(F.lit(""), F.lit(0.0))
    needed = -log(1 / threshold - 1)

    def odds(s: Column) -> Column:
        of = lambda *parts: F.coalesce(F.try_element_at(table, F.concat_ws("/", s["kind"], *parts)), F.lit(0.0))
        votes = (of(F.lit(name), s["votes"][i]) for i, name in enumerate(LABELERS))
        return sum(votes, of(F.lit("")) + of(F.lit("looks"), s["looks"]))

    sure = F.filter("spans", lambda s: s["sure"])
    free = lambda s: ~F.exists(sure, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    added = F.filter("spans", lambda s: ~s["sure"] & (odds(s) >= needed) & free(s))
    short = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["sure"].alias("sure"))
    return seen.select("doc_id", F.array_sort(F.transform(F.concat(sure, added), short)).alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts of the sure spans by kind, a hash of them, and all spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    sure = F.filter("spans", lambda s: s["sure"])
    of_kind = lambda i: F.size(F.filter(sure, lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a corpus folder."""
    return summarise(find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")))
