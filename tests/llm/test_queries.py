"""The queries over a folder of tables: whole tables come back, and what is held out is not learned from."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from marquee.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet").collect()


@pytest.mark.parametrize("query, held_out", [
    (queries.quality_rules, None), (queries.bpe_round_trip, None), (queries.source_mix, None), (queries.near_duplicates, None),
    (queries.repeated_passages, None), (queries.toxicity_scores, (5, 0)), (queries.document_languages, (4, 2)), (queries.model_scores, (5, 1))])
def test_every_row_has_a_result(spark, odd_dir, documents, query, held_out):
    """Also NULL texts and repeated rows."""
    rows = query(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in documents)
    if held_out:
        assert all(r.held_out == (fold(r.doc_id, held_out[0]) == held_out[1]) for r in rows)
        assert all(0 <= r.score <= 1 for r in rows) or query is queries.model_scores


def test_page_rules(spark, odd_dir):
    """The rules for pages, in plain Python: of those that fit, the one with the most text wins."""
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    for r in queries.url_verdicts(spark, odd_dir).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r.page_id] or "")
        host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == (max(fits)[2] if fits else "allow")


def test_pipeline_stages(spark, odd_dir):
    """Every stage keeps the columns of documents, and works on what the stage before it kept."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd_dir).checkpoint()
        kept = {r.doc_id for r in after.select("doc_id").collect()}
        assert kept and kept <= before, name
        if name == "near duplicates":
            assert after.select("text").distinct().count() == after.count()
        if name != "token ids":
            assert after.columns == columns, name
            assert all(r.n_chars == len(r.text) and WORD.search(r.text) for r in after.collect()), name
        docs, before = after, kept
    assert all(r.decoded is not None and r.n_tokens > 0 for r in docs.collect())
