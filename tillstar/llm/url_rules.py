"""Block and allow rules for web pages that also reach pages under other addresses.

Pages often exist under several addresses: one redirects to another or names it as canonical. A rule that blocks one of them
should block all. So addresses are joined by such links, connected components are found, and a block anywhere in a component
reaches its pages that no rule names. A rule that fits a page itself always wins over what comes from its aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components

#: The longest that fits a url wins: (host and path, verdict).
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Query parameters that only say where a visitor came from.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://`` or for null."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One form for urls that lead to the same page: no scheme, fragment or tracking parameters. Null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})=")), "&")
    return F.when(host(url) != "", F.concat_ws("?", F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url))), F.when(query != "", query)))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits the host or one of its parent domains and the beginning of the path, as struct(rule, verdict); else null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def resolved(url: Column, target: Column) -> Column:
    """The whole url that ``target`` means on the page at ``url``, without ``.`` and ``..`` in its path."""
    origin, page = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(url, r"(?s)^[^?#]*", 0)
    folder = F.concat(origin, F.coalesce(F.nullif(F.regexp_extract(path(url), r"(?s)^.*/", 0), F.lit("")), F.lit("/")))
    whole = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(origin, target)).when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("#"), url).when(target != "", F.concat(folder, target))
    )
    steps = F.split(path(whole), "/")
    up = lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    # A last step of dots means a folder, whose address ends in a slash.
    short = F.array_join(F.aggregate(F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps), F.array().cast("array<string>"), up), "/")
    parts = [F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*", 0), short, F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1)]
    return F.when(path(whole).rlike(r"/\.\.?(/|$)"), F.concat(*parts)).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses that pages declare to be one, by a canonical link or an immediate refresh in their html."""
    # Up to the last end of a tag, so that no search for one runs through the rest of the text in vain.
    html = F.regexp_extract("html", r"(?s)^.*>", 0)
    tag = lambda name, mark: F.get(F.filter(F.regexp_extract_all(html, F.lit(rf"(?i)<{name}\b[^>]*+>"), F.lit(0)), lambda t: t.rlike(f"(?i){mark}")), F.lit(0))
    canonical = F.regexp_extract(tag("link", r"\brel\s*=\s*[\"']?canonical\b"), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(tag("meta", r"\bhttp-equiv\s*=\s*[\"']?refresh\b"), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    declared = pages.select("url", F.explode(F.array(canonical, refresh)).alias("to")).where("to != ''")
    return declared.select(address(F.col("url")).alias("a"), address(resolved(F.col("url"), F.col("to"))).alias("b")).where("b is not null and a != b")


def judge_urls(pages: DataFrame, links: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row for each row of ``pages`` (page_id, url).

    ``links`` has two columns of urls that lead to the same page, with or without tracking parameters. ``verdict`` is that of the longest rule that
    fits the url itself. Where none fits: block if a rule blocks any address of its component, pages' or links' own, else allow. An alias that is
    explicitly allowed neither passes that on nor shields others. Null and malformed urls have an empty host and path and are allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("address")).withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    ends = [address(F.col(f"`{c}`")).alias(n) for c, n in zip(links.columns, "ab")]
    members = connected_components(links.select(*ends))
    whole = F.concat(F.lit("x://"), F.col("node"))
    blocked = members.groupBy("component").agg(F.bool_or(F.coalesce(rule_for(host(whole), path(whole), rules)["verdict"] == "block", F.lit(False))).alias("blocked"))
    aliases = members.join(blocked.where("blocked"), "component").select(F.col("node").alias("alias")).distinct()
    return judged.join(aliases, judged["address"] == aliases["alias"], "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce(F.col("own.verdict"), F.when(F.col("alias").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages of a corpus folder; the links are those that the pages declare."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    with_scheme = [F.concat(F.lit("http://"), F.col(c)).alias(c) for c in "ab"]
    return judge_urls(pages, page_links(pages).select(*with_scheme))
