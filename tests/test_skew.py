"""Hot keys: results equal a brute-force computation when one id, country or file dominates."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from marquee.plans import profiling, summaries
from marquee.plans.catalog import clean_catalog
from tests.fixtures import RAW_SCHEMA


def skewed_rows(n: int = 3000, seed: int = 7) -> list[tuple]:
    """Made-up delivered rows: a third share one id, most sit in one file, one country is hot."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        feed = "big.xlsx" if i % 10 < 8 else f"small_{i % 10}.xlsx"
        sid = "s_hot" if hot else (None if i % 97 == 0 else f"s{i % 1400}")
        country = "Norvania" if i % 2 == 0 else rng.choice(["Estoria, Norvania", "Rhune", "Unknown", ""])
        delivered = dt.datetime(2021, 1, 1 if feed == "big.xlsx" else 2 + i % 10)
        rows.append((feed, 2 + i, delivered, sid,
                     rng.choice(["Movie", "TV Show", "Special"]), f"T{i}", "D", "C", country,
                     rng.choice(["2020-01-01", "March 3, 2019", "bad", None]), 2000 + i % 20, "R",
                     rng.choice(["90 min", "2 Seasons"]), "Drama", "x"))
    return rows


def brute_force_keep_first(rows: list[tuple]) -> dict:
    """First row per id by (feed_file, sheet_row), sentinel 'Unknown' ids counting as NULL."""
    best: dict = {}
    for r in rows:
        sid = None if r[3] == "Unknown" else r[3]
        if sid not in best or (r[0], r[1]) < (best[sid][0], best[sid][1]):
            best[sid] = r
    return best


def test_hot_id_dedup_matches_brute_force(spark):
    rows = skewed_rows()
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(6)
    got = {r.show_id: r.title for r in clean_catalog(raw, 2025).collect()}
    want = {sid: r[5] for sid, r in brute_force_keep_first(rows).items()}
    assert got == want


def test_hot_country_counts_match_brute_force(spark):
    rows = skewed_rows()
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(6)
    got = dict(tuple(r) for r in summaries.summary_by_country(clean_catalog(raw, 2025), 50).collect())
    counts: dict[str, int] = {}
    for r in brute_force_keep_first(rows).values():
        country = "Not Available" if r[8] in (None, "Unknown") else r[8]
        for piece in (p.strip() for p in country.split(",")):
            if piece not in ("", "Not Available"):
                counts[piece] = counts.get(piece, 0) + 1
    assert got == counts


def test_hot_file_profile_matches_brute_force(spark):
    rows = skewed_rows()
    doubled = rows + rows[:500]  # second reads of the first 500 rows
    raw = spark.createDataFrame(doubled, RAW_SCHEMA).repartition(6)
    got = {r.feed_file: (r.rows, r.copied_rows, r.null_ids) for r in profiling.profile_by_feed_file(raw).collect()}
    frame = pd.DataFrame(doubled, columns=[c.split()[0].strip("`") for c in RAW_SCHEMA.split(", ")])
    want = {}
    for feed, group in frame.groupby("feed_file"):
        distinct = group.drop_duplicates(["feed_file", "sheet_row"])
        want[feed] = (len(distinct), len(group) - len(distinct), int(distinct["show_id"].isna().sum()))
    assert got == want
