"""The 16-row golden catalog: cleaned rows and every summary, worked out by hand."""

from __future__ import annotations

import pytest

from marquee.plans import business, profiling, reports, summaries
from marquee.plans.catalog import CATALOG_COLUMNS, clean_catalog
from tests.fixtures import GOLDEN_DERIVED, golden_raw


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark).repartition(4)


@pytest.fixture(scope="module")
def catalog(raw):
    return clean_catalog(raw, 2025).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaned_rows(catalog):
    got = {r.show_id: r for r in catalog.collect()}
    assert catalog.columns == CATALOG_COLUMNS
    assert set(got) == set(GOLDEN_DERIVED)
    for sid, (date, age, category) in GOLDEN_DERIVED.items():
        r = got[sid]
        assert (r.date_added, r.content_age, r.duration_category) == (date, age, category), sid
    # The first delivery of s2 wins over a later, different one; the sentinel title is NULL.
    assert got["s2"].title == "B" and got["s2"].type == "Movie"
    assert got["s4"].title is None and got["s4"].rating == "Not Rated"
    assert got["s3"].director == "Not Available" and got["s8"].director == ""
    assert got["s1"].added_month_name == "September" and got["s1"].added_month == 9
    assert got["s5"].added_year is None and got["s5"].country == "Not Available"


def test_profile_counts(raw):
    shape = rows(profiling.profile_shape(raw))
    assert shape == [(16, 12)]
    missing = {r.column_name: (r.null_count, r.unknown_count) for r in profiling.profile_missing(raw).collect()}
    assert sum(v[0] for v in missing.values()) == 6
    assert sum(v[1] for v in missing.values()) == 7
    assert rows(profiling.profile_duplicates(raw)) == [(1, 0)]


def test_cleaning_audit(raw, catalog):
    audit = dict(rows(profiling.cleaning_audit(raw, catalog)))
    assert audit == {"sentinels_replaced": 7, "null_cells_after_replace": 13, "filled_director": 5,
                     "filled_cast": 0, "filled_country": 2, "filled_rating": 2,
                     "duplicates_removed": 2, "rows_left": 14, "null_dates": 3}


def test_summaries(catalog):
    assert rows(summaries.summary_by_year(catalog)) == [
        (2007, 1, 1, 0), (2008, 1, 0, 1), (2019, 3, 1, 2), (2021, 6, 4, 1)]
    assert rows(summaries.summary_by_country(catalog)) == [("India", 6), ("France", 3), ("Japan", 3)]
    assert rows(summaries.summary_by_rating(catalog)) == [
        ("PG", 4), ("R", 4), ("TV-MA", 4), ("Not Rated", 2)]
    assert rows(summaries.summary_by_genre(catalog)) == [
        ("Drama", 5), ("Comedy", 4), ("Kids", 3), ("Action", 2), ("", 1)]
    assert rows(summaries.summary_top_directors(catalog)) == [
        ("Ann", 3), ("Bo", 2), ("Cy", 2), ("", 1), ("Ann, Bo", 1)]


def test_business_queries(catalog):
    assert rows(business.type_share(catalog)) == [
        ("Movie", 7, 50.0), ("TV Show", 6, 42.9), ("Special", 1, 7.1)]
    assert [(r.country, r.total_titles) for r in business.top_countries(catalog).collect()] == [
        ("India", 5), ("Japan", 3), ("France", 1), ("France,", 1), ("India, France", 1)]
    assert rows(business.top_directors(catalog)) == [
        ("Ann", 3, "Movie,TV Show"), ("Bo", 2, "Movie,TV Show"), ("Cy", 2, "Movie,Special"),
        ("Ann, Bo", 1, "Movie")]
    assert [(r.added_month_name, r.total_added) for r in business.additions_per_month(catalog).collect()] == [
        ("January", 3), ("March", 2), ("September", 3), ("December", 3)]
    assert sorted(rows(business.age_by_type(catalog))) == [
        ("Movie", 10.8, 0, 30), ("Special", 4.0, 4, 4), ("TV Show", 11.3, 4, 25)]
    assert rows(business.top_release_years(catalog)) == [
        (2020, 3), (2018, 2), (2021, 2), (None, 1), (1995, 1), (2000, 1), (2005, 1), (2010, 1),
        (2015, 1), (2030, 1)]
    assert rows(business.kpi_summary(catalog)) == [(14, 7, 6, 7, 6, 4, 1995, 2030, 10.5)]
    assert rows(business.yoy_growth(summaries.summary_by_year(catalog))) == [
        (2007, 1, None, None), (2008, 1, 1, 0), (2019, 3, 1, 2), (2021, 6, 3, 3)]


def test_shares_and_durations(catalog, raw):
    assert rows(business.total_titles(catalog)) == [(14,)]
    assert rows(business.rating_share(catalog)) == [
        ("PG", 4, 28.6), ("R", 4, 28.6), ("TV-MA", 4, 28.6), ("Not Rated", 2, 14.3)]
    assert set(rows(business.duration_distribution(catalog))) == {
        ("Movie", "Short Film", 1), ("Movie", "Standard", 2), ("Movie", "Long Film", 2), ("Movie", "Epic", 1),
        ("Movie", "Unknown", 1), ("TV Show", "Mini-Series", 1), ("TV Show", "Short Series", 2),
        ("TV Show", "Medium Series", 2), ("TV Show", "Long-Running", 1), ("Special", "Unknown", 1)}
    (oldest, newest, mean), = rows(profiling.release_year_range(raw))
    assert (oldest, newest) == (1995, 2030) and mean == 2015  # 30232 / 15, in whole years


def test_report_presets(catalog):
    assert [r.added_year for r in reports.report_content_per_year(catalog).collect()] == [2008, 2019, 2021]
    assert rows(reports.dashboard_kpis(catalog)) == [(14, 7, 6, 7, 6, 11.0)]
    assert rows(reports.report_content_type(catalog)) == [
        ("Movie", 7, 50.0), ("TV Show", 6, 42.86), ("Special", 1, 7.14)]


def test_empty_input(spark, raw):
    empty = clean_catalog(raw.limit(0), 2025)
    assert rows(business.kpi_summary(empty)) == [(0, None, None, 0, 0, 0, None, None, None)]
    assert rows(business.type_share(empty)) == []
    assert rows(profiling.release_year_range(raw.limit(0))) == [(None, None, None)]


def test_results_do_not_depend_on_partitioning(raw):
    one = rows(clean_catalog(raw.coalesce(1), 2025).orderBy("show_id"))
    many = rows(clean_catalog(raw.repartition(7, "title"), 2025).orderBy("show_id"))
    assert one == many
