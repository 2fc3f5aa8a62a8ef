"""Vector search against brute force, and URL verdicts, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from pulsemetrics.llm import queries, url_reputation, vector_search

VECTORS = "vec_id long, embedding array<float>"


def test_search_finds_the_nearest(spark):
    x = np.random.default_rng(2).standard_normal((1500, 32)).astype(np.float32)
    x[700:800] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, [1.0]), (2005, [])]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0, k=20).collect()
    x = x.astype(float)
    hits = 0
    for query in range(0, 1500, 20):
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:20]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in got] == [*range(1, 21)]
        hits += len({*best.tolist()} & {r[1] for r in got})
        assert np.allclose([r[2] for r in got], scores[[r[1] for r in got]])
    assert hits >= 0.99 * 75 * 20


def test_few_vectors_are_ranked_exactly(spark, monkeypatch):
    x = np.random.default_rng(5).standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    block = vector_search.add_codes(df).toArrow()
    queries_of = block.filter([i % 40 == 0 for i in block["vec_id"].to_pylist()])
    ranked, whole = [], vector_search.ranked_exactly

    def counted(*args):
        found = whole(*args)
        ranked.append(len(found[0]))
        return found

    monkeypatch.setattr(vector_search, "ranked_exactly", counted)
    found = vector_search._search_block(queries_of, block, 20).to_pandas()
    assert np.mean(ranked) < 0.1 * len(x)
    scores = x[::40] @ x.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    best = np.sort(scores, axis=1)[:, -20]
    hits = sum(score >= best[query // 40] - 1e-12 for query, score in zip(found["query_id"], found["score"]))
    assert hits >= 0.99 * 2000


def test_search_among_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], VECTORS)
    rows = vector_search.nearest(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(rows)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert vector_search.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_rules_then_reputation(spark):
    rules = [("net/", "block"), ("a.net/en/", "allow")]
    pages = [(f"http://Good.example.org/{i}", False) for i in range(40)]
    pages += [(f"http://bad.example.com/{i}?q", True) for i in range(40)]
    pages += [("https://x.a.net/en/1#t", True), ("https://x.a.net/de/", False), ("https://xa.net", None), ("no url", None), (None, None)]
    df = spark.createDataFrame(pages, "url string, bad boolean").withColumn("host", F.lit("replaced"))
    rows = {r["url"]: r for r in url_reputation.judge_urls(df, rules, F.col("bad")).collect()}
    assert len(rows) == len(pages)
    assert rows["http://Good.example.org/1"]["verdict"] == "allow"
    assert rows["http://bad.example.com/1?q"]["verdict"] == "block"
    assert rows["http://bad.example.com/1?q"]["path"] == "/1"
    assert (rows["https://x.a.net/en/1#t"]["rule"], rows["https://x.a.net/en/1#t"]["verdict"]) == ("a.net/en/", "allow")
    assert (rows["https://x.a.net/de/"]["rule"], rows["https://xa.net"]["rule"]) == ("net/", None)
    assert (rows[None]["host"], rows["no url"]["path"]) == ("", "")


def test_new_hosts_are_judged_by_their_domain(spark):
    # Made-up outcomes: every host of one domain is bad, those of another are fine.
    pages = [(f"http://h{h}.{domain}/{i}", bad) for domain, bad in (("farm.com", True), ("paper.com", False)) for h in range(8) for i in range(20)]
    pages += [("http://new.farm.com/1", None), ("http://new.paper.com/1", None), ("http://once.paper.com/1", True)]
    df = spark.createDataFrame(pages, "url string, bad boolean")
    rows = {r["host"]: r for r in url_reputation.judge_urls(df, [], F.col("bad")).collect()}
    assert rows["new.farm.com"]["verdict"] == "block" and rows["new.paper.com"]["verdict"] == "allow"
    # One bad page doesn't outweigh the good name of its domain.
    assert rows["once.paper.com"]["verdict"] == "allow"


def test_hosts_with_junk_words_are_blocked(spark, tmp_path):
    # Made-up pages whose text is fine everywhere.
    html = " ".join(f"word{i}" for i in range(50))
    hosts = ["www.casino-win.example.com", "news.example.com", "spamalot.example.org"]
    pages = [(k * 100 + i, f"http://{host}/en/{i}?from=casino", html) for k, host in enumerate(hosts) for i in range(30)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.page_url_verdicts(spark, str(tmp_path)).collect()
    assert {(r["host"], r["verdict"]) for r in rows} == {*zip(hosts, ["block", "allow", "allow"])}
