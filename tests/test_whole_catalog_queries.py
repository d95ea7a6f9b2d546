"""Queries that combine feeds, dates or values, against plain Python over the sample tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import product
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import parse_stripped_date
from marquee.functions.text import UNICODE_WHITESPACE, strip_unicode
from marquee.plans import business, jobs, loads
from marquee.plans.catalog import CATALOG_COLUMNS, CATALOG_INPUT_COLUMNS, clean_catalog
from marquee.sources import feeds

SPACE = UNICODE_WHITESPACE


@pytest.fixture(params=["sf0.001", "odd"])
def source_dir(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def plain(text: str) -> str:
    for c in SPACE:
        text = text.replace(c, " ")
    return " ".join(t for t in text.split(" ") if t).lower()


def same(row) -> tuple | None:
    """What two rows must share to be the same title."""
    if None in (row.show_id, row.title, row.type, row.release_year) or row.director == "Not Available":
        return None
    title, director = plain(row.title), plain(row.director)
    return (title, director, row.type, row.release_year) if title and director else None


def test_drilldown_totals(spark, source_dir):
    expected: dict[tuple, list] = defaultdict(lambda: [0, 0, 0])
    for r in jobs.clean_catalog(spark, source_dir).collect():
        genres, countries = ({p.strip(SPACE) for p in (cell or "").split(",")} - {"", other} for cell, other in ((r.listed_in, ""), (r.country, "Not Available")))
        for cell in product(genres | {None}, countries | {None}, {r.added_year, None}):
            expected[cell][0] += 1
            expected[cell][1] += r.type == "Movie"
            expected[cell][2] += r.type == "TV Show"
    rows = jobs.drilldown_totals(spark, source_dir).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected and len(rows) == len(expected)


def test_kpis_at_each_report_date(spark, source_dir):
    raw = feeds.read_title_rows(spark, source_dir)
    dates = sorted(r[0] for r in raw.select(F.last_day("delivered_at")).distinct().collect())
    got = {r.report_date: tuple(r)[1:] for r in jobs.kpi_by_report_date(spark, source_dir).collect()}
    assert sorted(got) == dates
    for date in dates[::3] + dates[-1:]:
        until = raw.where(F.to_date("delivered_at") <= F.lit(date))
        assert got[date] == tuple(business.kpi_summary(clean_catalog(until, date.year)).first()), date


def test_gaps_are_filled_from_later_rows(spark, source_dir, scratch_dir):
    readable = lambda df, text: df.withColumn("__ok", parse_stripped_date(strip_unicode(text)).isNotNull())
    main = readable(feeds.read_title_rows(spark, source_dir), "DateAdded").orderBy("feed_file", "sheet_row").collect()
    partner = readable(feeds.read_partner_listings(spark, source_dir), "date_added").orderBy("listing_file", "line_no").collect()
    by_id = defaultdict(list)
    for row in [*main, *partner]:
        by_id[None if row.show_id == "Unknown" else row.show_id].append(row.asDict())
    columns, expected = CATALOG_INPUT_COLUMNS[1:], {}
    for show_id, rows in by_id.items():
        def value(row: dict, name: str):
            v = row.get(name, row.get("DateAdded")) if name == "date_added" else row[name]
            if v is None or v == "Unknown" or not str(v).strip(SPACE) or (name == "date_added" and not row["__ok"]):
                return None
            return v
        known = bool((show_id or "").strip(SPACE))
        filled = [c for c in columns if known and value(rows[0], c) is None and any(value(r, c) is not None for r in rows)]
        expected[show_id] = filled, {c: next(v for r in rows if (v := value(r, c)) is not None) for c in filled}
    combined = {r.show_id: r for r in loads.combined_catalog(
        feeds.read_title_rows(spark, source_dir), feeds.read_partner_listings(spark, source_dir)).collect()}
    got = jobs.fill_catalog_gaps(spark, source_dir, root=scratch_dir).collect()
    assert len(got) == len(expected) == len(combined) and any(r.filled for r in got)
    for r in got:
        filled, values = expected[r.show_id]
        assert r.filled == filled, r.show_id
        for c in columns:
            if c not in filled:
                assert r[c] == combined[r.show_id][c]
            elif c != "date_added":
                assert r[c] == values[c]
        assert r.added_year == (r.date_added.year if r.date_added else None)


def test_unified_catalog_counts_each_title_once(spark, sf0001, scratch_dir):
    got = jobs.unified_catalog_load(spark, sf0001, root=scratch_dir).collect()
    main, partner = loads.both_feeds(feeds.read_title_rows(spark, sf0001), feeds.read_partner_listings(spark, sf0001)).items()
    workbooks = jobs.ingest_workbook_folder(spark, sf0001, root=f"{scratch_dir}/own")
    stacked = loads.stack_feeds(dict([main, ("workbook_files", (workbooks, loads.WORKBOOK_POSITION)), partner]))
    first = {}
    for row in stacked.orderBy(*loads.COMBINED_ORDER).collect():
        first.setdefault(row.show_id, row)
    rank, groups = ["title_rows", "workbook_files", "partner_listings"], defaultdict(list)
    for show_id, row in first.items():
        groups[same(row) or ("alone", show_id)].append((rank.index(row.source), show_id, row.title))
    expected = {(min(g)[1], rank[min(g)[0]], min(g)[2], len(g)) for g in groups.values() if None not in [m[1] for m in g]}
    expected |= {(m[1], rank[m[0]], m[2], 1) for g in groups.values() for m in g if m[1] is None}
    assert {(r.show_id, r.source, r.title, r.ids) for r in got} == expected and len(got) == len(expected)
    assert sum(r.ids for r in got) == len(first)
    stored = spark.read.parquet(f"{scratch_dir}/titles")
    assert stored.columns == CATALOG_COLUMNS and stored.count() == len(got)


def pieces(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))}


def share(a: str, b: str) -> float:
    return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))


def test_partner_titles_match_brute_force(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        combined = loads.combined_catalog(feeds.read_title_rows(spark, folder), feeds.read_partner_listings(spark, folder)).collect()
        blocks = defaultdict(lambda: ([], []))
        for r in combined:
            if key := same(r):
                blocks[key[2:]][r.source == "title_rows"].append((r.show_id, *key[:2]))
        expected = {}
        for partner, main in blocks.values():
            for (p, title, director), (m, other, person) in product(partner, main):
                if (title, director) != (other, person) and share(title, other) >= 0.5 and share(director, person) >= 0.5:
                    expected[p, m] = (share(title, other), share(director, person))
        got = jobs.match_partner_titles(spark, folder).collect()
        assert {(r.partner_id, r.main_id): (r.title_similarity, r.director_similarity) for r in got} == expected
        assert len(got) == len(expected)


def test_similar_titles(spark, source_dir):
    """Against every pair of titles: all similarities are exact, and next to no place holds a worse title."""
    tags = {}
    for r in jobs.clean_catalog(spark, source_dir).where("show_id IS NOT NULL").collect():
        named = {(kind, p.strip(SPACE)) for kind, cell in (("genre", r.listed_in), ("person", r.director), ("person", r.cast)) for p in (cell or "").split(",")}
        tags[r.show_id] = {t for t in named if t[1] not in ("", "Unknown", "Not Available")}
    held = Counter(t for own in tags.values() for t in own)
    weight = {t: log(len(tags) / n) ** 2 for t, n in held.items()}
    total = {i: sum(weight[t] for t in own) for i, own in tags.items()}
    got = defaultdict(list)
    for r in jobs.similar_titles(spark, source_dir).orderBy("show_id", "position").collect():
        got[r.show_id].append(r)
    places = worse = 0
    for i, own in tags.items():
        alike = {j: sum(weight[t] for t in own & other) / sqrt(total[i] * total[j]) for j, other in tags.items() if j != i and total[i] * total[j] > 0}
        best = sorted((s for s in alike.values() if s > 0), reverse=True)[:10]
        assert [r.position for r in got[i]] == list(range(1, len(got[i]) + 1)) and len({r.similar_id for r in got[i]}) == len(got[i])
        assert [r.similarity for r in got[i]] == pytest.approx([alike[r.similar_id] for r in got[i]])
        assert [r.similarity for r in got[i]] == sorted((r.similarity for r in got[i]), reverse=True)
        places += len(best)
        worse += len(best) - sum(r.similarity >= best[-1] - 1e-9 for r in got[i])
    assert places > 0 and worse <= 0.01 * places


def casts(spark, rows):
    return spark.createDataFrame(rows, "show_id string, `cast` string").withColumns({c: F.lit(None).cast("string") for c in ("director", "listed_in")})
