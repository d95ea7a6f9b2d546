"""Url rules and vector search against plain Python versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.nearest_vectors import nearest_vectors
from marquee.llm.url_rules import UrlRule, UrlTrie, judge_urls

RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
         UrlRule("block", "net", "/es/"), UrlRule("block", "org", "/priv")]


def test_urls(spark):
    cases = {
        "https://Shop.EXAMPLE.com/en/a?x=1": ("shop.example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/b#c": ("www.example.com", "/en/b", "www.example.com/en/", "allow"),
        "http://a.example.com/enx": ("a.example.com", "/enx", "com/", "allow"),
        "http://a.net/es/://x.com/": ("a.net", "/es/://x.com/", "net/es/", "block"),
        "http://a.org/private/x": ("a.org", "/private/x", "org/priv", "block"),
        "http://a.com?/en/": ("a.com", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "old", "own") for i, u in enumerate(cases)], "page_id int, url string, verdict string, judged string")
    rows = judge_urls(pages.unionByName(pages), RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases
    assert len(rows) == 2 * len(cases) and {r.judged for r in rows} == {"own"}
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_more_host_labels_win_over_a_longer_path():
    trie = UrlTrie([UrlRule("block", "com", "/a/b/c/"), UrlRule("allow", "x.com", "/a/")])
    assert trie.find("x.com", "/a/b/c/").verdict == "allow" and trie.find("y.com", "/a/b/c/d").verdict == "block"


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(900, 12)).astype(np.float32))}
    vectors |= {i: vectors[100] for i in range(900, 930)}  # copies, more than an answer holds
    odd = {2000: None, 2001: [0.0] * 12, 2002: [float("nan")] * 12, 2003: [1.0, None] * 6}
    rows = [(i, v) for i, v in (vectors | odd).items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_rows=300).orderBy("query_id", "rank").collect()
    ids, data, hits = np.array(list(vectors)), np.array(list(vectors.values())), 0
    for query in range(0, 930, 50):
        far = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        mine = [r for r in found if r.query_id == query]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], far[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(ids[np.lexsort((ids, far))[:10]].tolist()))
    assert hits >= 0.9 * 190
    assert [r.vec_id for r in found if r.query_id == 100] == list(range(900, 910))
    assert {r.query_id for r in found} == set(range(0, 930, 50))
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0
