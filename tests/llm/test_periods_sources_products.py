"""Periodic runs, differences of sources and exact vector search, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.metric_tree import MetricTree, largest_products
from marquee.llm.periodic_runs import collapse_runs, find_runs
from marquee.llm.queries import periodic_runs
from marquee.llm.source_divergence import source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    """Made-up words with planted repeats of many periods, several texts side by side."""
    rng = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 60])) for _ in range(rng.choice([0, 1, 5, 6, 7, 40, 150]))]
            for _ in range(rng.randint(0, 3) if words else 0):
                start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 5 + 1)
                for i in range(start + period, min(len(words), start + rng.randint(1, len(words)))):
                    words[i] = words[i - period]
            texts.append(words)
        borders = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        got = np.stack(find_runs(np.array([w for t in texts for w in t], dtype=np.int64), borders), axis=1).tolist()
        assert got == [[a + at, b + at, p] for t, at in zip(texts, borders.tolist()) for a, b, p in plain_runs(t)]


def test_words_without_overlap_have_no_runs():
    """The Thue-Morse sequence never repeats a stretch more than twice, and defeats weak hashes."""
    words = np.array([bin(i).count("1") & 1 for i in range(1 << 13)])
    assert len(find_runs(words, np.array([0, len(words)]))[0]) == 0


def test_collapsed_texts(spark):
    """Made-up texts: runs of one and two words, odd white space, and texts without words."""
    texts = {1: "so " * 9 + "then", 2: " a\tb a b\na b a b c ", 3: None, 4: "", 5: " \n ", 6: "one  two\x0bthree", 7: "ä ö " * 5000}
    data = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y")], "doc_id int, text string, runs string")
    got = collapse_runs(data).collect()
    assert len(got) == 8 and sum(r.doc_id == 1 for r in got) == 2
    left = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got}
    assert left == {1: (10, [(0, 9, 1)], "so then"), 2: (9, [(0, 8, 2)], "a b c"), 3: (0, [], ""), 4: (0, [], ""), 5: (0, [], ""),
                    6: (3, [], "one two three"), 7: (10000, [(0, 10000, 2)], "ä ö")}
    summary = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs(data).collect()}
    assert summary[2] == (1, 0, 8, 2, 4000) and summary[4] == (0, None, None, None, None)
    assert collapse_runs(data.where("false")).count() == 0


def plain_divergence(rows: list[tuple], least: int, most: int) -> set[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    groups, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in having[lang].items() if n >= least]
        mine = {s: c for (g, s), c in groups.items() if g == lang}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in mine.items()}, share(sum(mine.values(), Counter()))
        for source, own in shares.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), s) for s, other in shares.items() if s != source]
            terms = [(own[t] - whole[t], t) for t in kept if mine[source][t] and own[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:last]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_divergence_matches_brute_force(spark, shard_bytes):
    """Made-up texts whose sources prefer some words; also NULLs, blanks and a source without terms."""
    rng = random.Random(8)
    words = ["Éa", "b.b", "C", "c,", "dd-ee", "zü!", "(f)", "gG", "12", "h3h", "日本", "c"]
    rows = [(" ".join(rng.choices(words[s:] + words[:3], k=rng.randint(0, 30))), rng.choice("xy"), f"s{s}") for s in range(4) for _ in range(30)]
    rows += [(None, "x", "s9"), ("12 34", "z", None), ("", None, None), ("c c c", None, "s1"), (" \n", "y", "")] + [rows[0]] * 9
    data = spark.createDataFrame([(i, *r, "w") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, term string").repartition(3)
    got = [tuple(r) for r in source_divergence(data, min_documents=7, most_terms=4, shard_bytes=shard_bytes).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 7, 4)


def test_divergence_of_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def plain_products(vectors: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    whole, out = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in vectors.items()}, []
    for query in queries:
        scores = [(-int(whole[query] @ v), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_largest_products_match_brute_force(spark):
    """Made-up vectors in clusters, with more copies than an answer holds, a zero vector and odd ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = {i: (centres[i % 12] + rng.normal(size=6) / 20).tolist() for i in range(1500)}
    vectors |= {i: vectors[100] for i in range(1500, 1600)} | {1600: [0.0] * 6, 1650: [1.0, 2.0], 1651: [3.0, 1.0]}
    odd = [(2000, None), (2001, [float("nan")] * 6), (2002, [float("inf")] * 6), (2050, [1.0, None] * 3)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("size", F.lit("other"))
    expected = plain_products(vectors, [i for i in vectors if i % 50 == 0], 5)
    for limits in ({}, {"shard_rows": 100, "block_queries": 10}):
        found = largest_products(table, F.col("vec_id") % 50 == 0, **limits).orderBy("query_id", "rank")
        assert [tuple(r) for r in found.collect()] == expected
    assert largest_products(table.where("false"), F.lit(True)).count() == 0


def test_tree_leaves_out_what_is_far_away():
    """In well separated made-up clusters, a search computes few products."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(40, 8))[np.repeat(np.arange(40), 500)] * 1000 + rng.normal(size=(20000, 8))).astype(np.int64)
    tree = MetricTree.build(vectors, float((vectors ** 2).sum(axis=1).max()))
    seen, ids = [], np.arange(len(vectors))

    class Counted(np.ndarray):
        def __getitem__(self, at):
            seen.append(np.size(at))
            return super().__getitem__(at)

    place, _ = tree.search(vectors[:1], ids.view(Counted), 3, np.array([-np.inf]))
    scores = vectors @ vectors[0]
    assert place[0].tolist() == np.lexsort((ids, -scores))[:3].tolist()
    assert sum(seen) < 5000
