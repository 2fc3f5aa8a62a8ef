"""Filtering of pages by URL rules and by the reputation of their host.

DataFrame functions only. A host's share of bad pages is shrunk towards that of its registered
domain, the domain's towards its suffix, and the suffix's towards all pages, so that a host
with few pages is judged by its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemetrics.llm.line_dedup import UPPER
from pulsemetrics.session import materialize

#: A host is blocked if its share of bad pages exceeds this with the confidence of BOUND_WIDTH
#: standard deviations of the posterior.
MAX_BAD_SHARE = 0.5
BOUND_WIDTH = 1.645
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk"]

#: Words of a URL that mark gambling, pill shops, adult pages, spam and advertising.
JUNK_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ://."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (rule, verdict) that fits, and its verdict; else nulls.

    A rule is a host and the start of a path, like example.com/shop/. It also fits subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def is_poor_page(html: Column) -> Column:
    """Whether a page has too little text, or text that mostly repeats itself; null if it is
    not known, for want of HTML."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|head|footer)\b.*?</\1>|<[^>]*>", " ")
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return (F.size(words) < 30) | (F.size(F.array_distinct(words)) < 0.2 * F.size(words))


def has_junk_word(url: Column) -> Column:
    """Whether one of JUNK_WORDS is a word of the URL's host or path."""
    words = F.split(F.lower(F.concat_ws("/", *host_and_path(url))), r"[^\p{L}\p{N}]+")
    return F.arrays_overlap(words, F.array(*map(F.lit, JUNK_WORDS)))


def _strength(children: DataFrame) -> float:
    """How many pages the parent's share is worth as a prior, by the method of moments."""
    error = (F.col("bad") / F.col("n") - F.col("prior")) ** 2 * F.col("n")
    spread = F.col("prior") * (1 - F.col("prior"))
    row = children.agg(F.sum(error).alias("seen"), F.sum(spread).alias("noise"), F.sum(spread * F.col("n")).alias("most"), F.count("*").alias("n")).first()
    if not row["n"] or not row["noise"] or row["most"] <= row["noise"]:
        return 1.0
    # seen = noise * (1 - r) + most * r, where r = 1 / (strength + 1) is the correlation within a child.
    r = (row["seen"] - row["noise"]) / (row["most"] - row["noise"])
    return min(1000.0, max(1.0, 1 / r - 1)) if r > 0 else 1000.0


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, bad_share, bad_share_low) from ``pages`` (host, bad), for hosts with any page.

    Pages with a null outcome count for nothing, but their host still gets its prior.
    """
    outcome = F.col("bad").cast("long")
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    suffix = F.when(F.size(labels) < 2, F.col("host")).when(two.isin(TWO_LABEL_SUFFIXES), two).otherwise(F.element_at(labels, -1))
    depth = F.when(two.isin(TWO_LABEL_SUFFIXES), 3).otherwise(2)
    domain = F.when(F.size(labels) <= depth, F.col("host")).otherwise(
        F.array_join(F.slice(labels, F.size(labels) - depth + 1, depth), ".")
    )
    hosts = pages.groupBy("host").agg(F.coalesce(F.sum(outcome), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
    hosts = materialize(hosts.withColumn("suffix", suffix).withColumn("domain", domain))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    parent = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        counts = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        if parent is None:
            counts = counts.withColumn("prior", F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)))
        else:
            counts = counts.join(parent, keys[:-1])
        strength = _strength(counts.where("n > 0"))
        weight = F.col("n") + strength
        counts = counts.withColumn("share", (F.col("bad") + strength * F.col("prior")) / weight)
        parent = counts.select(*keys, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1))
    return counts.select("host", F.col("share").alias("bad_share"), (F.col("share") - BOUND_WIDTH * deviation).alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], bad: Column) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and bad_share.

    ``bad`` is the outcome of a page, or null where there is none. A rule decides if one fits.
    Otherwise a page is blocked if its host surely has more bad pages than MAX_BAD_SHARE.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    hosts = host_reputation(parsed.select("host", bad.alias("bad")))
    by_host = F.when(F.col("bad_share_low") > MAX_BAD_SHARE, "block").otherwise("allow")
    judged = parsed.drop("bad_share", "bad_share_low").join(hosts, "host", "left")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_host)}).drop("bad_share_low")
