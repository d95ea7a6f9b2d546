"""Every dataset of both report bundles and every profile, with values worked out by hand from the 16-row fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import business, loads, profiling, summaries
from marquee.plans.catalog import clean_catalog
from marquee.sources.feeds import RAW_CATALOG_COLUMNS
from marquee.sources.storage import TableStore
from tests.fixtures import golden_raw

COUNTRIES = [("India", 5, 3, 1), ("Japan", 3, 0, 3), ("France", 1, 0, 1), ("France,", 1, 1, 0), ("India, France", 1, 1, 0)]
GENRES = [("Drama", 5), ("Comedy", 4), ("Kids", 3), ("Action", 2), ("", 1)]
DIRECTORS = [("Ann", 3, "Movie,TV Show", 2018, 2020), ("Bo", 2, "Movie,TV Show", 2005, 2021),
             ("Cy", 2, "Movie,Special", 2020, 2021), ("Ann, Bo", 1, "Movie", 2030, 2030)]

ANALYSIS = {
    "KPI_Summary": [(14, 7, 6, 7, 6, 1995, 2030, 10.5)],
    "Content_Type": [("Movie", 7, 50.0), ("TV Show", 6, 42.86), ("Special", 1, 7.14)],
    "Top_Countries": COUNTRIES,
    "Content_Per_Year": [(2008, 1, 0, 1), (2019, 3, 1, 2), (2021, 6, 4, 1)],
    "Ratings": [("PG", 4, 28.57), ("R", 4, 28.57), ("TV-MA", 4, 28.57), ("Not Rated", 2, 14.29)],
    "Top_Directors": DIRECTORS,
    "Top_Genres": GENRES,
    "Monthly_Additions": [(1, "January", 3), (3, "March", 2), (9, "September", 3), (12, "December", 3)],
    "Duration_Categories": [
        ("Movie", "Epic", 1), ("Movie", "Long Film", 2), ("Movie", "Short Film", 1), ("Movie", "Standard", 2), ("Movie", "Unknown", 1),
        ("Special", "Unknown", 1), ("TV Show", "Long-Running", 1), ("TV Show", "Medium Series", 2), ("TV Show", "Mini-Series", 1),
        ("TV Show", "Short Series", 2)],
}
DASHBOARD = {
    "kpis": [(14, 7, 6, 7, 6, 11.0)],
    "content_type": [("Movie", 7), ("TV Show", 6), ("Special", 1)],
    "top_countries": [c[:2] for c in COUNTRIES],
    "per_year": [(2008, 0, 1, 1), (2019, 1, 2, 3), (2021, 4, 1, 6)],
    "ratings": [("PG", 4), ("R", 4), ("TV-MA", 4), ("Not Rated", 2)],
    "top_genres": GENRES,
    "top_directors": [d[:2] for d in DIRECTORS],
}


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark)


@pytest.mark.parametrize("write, expected", [(loads.analysis_report, ANALYSIS), (loads.dashboard_datasets, DASHBOARD)])
def test_written_datasets(spark, raw, scratch_dir, write, expected):
    store = TableStore(spark, f"{scratch_dir}/tables", register=False)
    loads.load_catalog_tables(store, raw)
    counts = dict(rows(write(store, f"{scratch_dir}/out")))
    assert counts == {name: len(values) for name, values in expected.items()}
    for name, values in expected.items():
        assert sorted(rows(spark.read.parquet(f"{scratch_dir}/out/{name}"))) == sorted(values), name


def test_ages_follow_the_year(spark, raw, scratch_dir):
    """Two years later all 13 known ages are two higher, but for the title of 2030, which stays at 0."""
    store = TableStore(spark, f"{scratch_dir}/tables", register=False)
    loads.load_catalog_tables(store, raw, 2027)
    loads.analysis_report(store, f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out/KPI_Summary").first().avg_content_age_yrs == 12.4  # (137 + 24) / 13


def test_additions_and_genres(raw):
    catalog = clean_catalog(raw, 2025)
    assert rows(business.additions_per_year(catalog)) == [(2007, 1, 1, 0), (2008, 1, 0, 1), (2019, 3, 1, 2), (2021, 6, 4, 1)]
    assert rows(business.top_genres(summaries.summary_by_genre(catalog))) == GENRES
    assert rows(profiling.cleaning_summary(catalog)) == [(14, 17, 7, 6, dt.date(2007, 12, 31), dt.date(2021, 12, 31))]


# Of the 16 rows: NULL cells, cells that read Unknown, and different values, in column order.
NULLS = dict(zip(RAW_CATALOG_COLUMNS, (0, 0, 0, 1, 0, 1, 1, 1, 1, 0, 1, 0)))
UNKNOWN = dict(zip(RAW_CATALOG_COLUMNS, (0, 0, 1, 4, 0, 1, 0, 0, 1, 0, 0, 0)))
DISTINCT = dict(zip(RAW_CATALOG_COLUMNS, (14, 3, 15, 7, 1, 8, 14, 10, 4, 15, 6, 1)))
TYPES = {c: "int" if c == "release_year" else "string" for c in RAW_CATALOG_COLUMNS}


def test_profiles_of_each_column(raw):
    assert rows(profiling.profile_missing(raw)) == [(c, NULLS[c], UNKNOWN[c], 6.2 if NULLS[c] else 0.0) for c in RAW_CATALOG_COLUMNS]
    assert rows(profiling.profile_columns(raw)) == [(c, i, TYPES[c], 16 - NULLS[c]) for i, c in enumerate(RAW_CATALOG_COLUMNS, 1)]
    assert dict(rows(profiling.profile_distinct(raw))) == DISTINCT
    assert rows(profiling.value_counts(raw)) == [
        ("rating", "PG", 5), ("rating", "R", 5), ("rating", "TV-MA", 4), ("rating", "Unknown", 1),
        ("type", "Movie", 8), ("type", "TV Show", 7), ("type", "Special", 1)]
    assert [(r.preview_pos, r.show_id, r.DateAdded) for r in profiling.preview_rows(raw).collect()] == [
        (1, "s1", "September 25, 2021"), (2, "s2", "2021-09-01"), (3, "s3", " January 5, 2019")]


def test_profile_record(raw):
    record = profiling.profile_raw_catalog(raw).first().asDict()
    text_unknown = {c: n for c, n in UNKNOWN.items() if c != "release_year"}
    assert record == {"total_rows": 16, "total_columns": 12, "columns": RAW_CATALOG_COLUMNS, "dtypes": TYPES, "duplicate_rows": 1,
                      "null_counts": NULLS, "unknown_counts": text_unknown, "movies_count": 8, "tvshows_count": 7}
