"""Every job with a DuckDB statement returns the same rows and column names at sf0.01."""

from __future__ import annotations

import pytest

from marquee.plans import jobs
from marquee.plans.result_sql import result_statements
from tests.helpers import diff, duckdb_rows, multiset, normalize, spark_rows

# Jobs whose row order is part of their result.
ORDERED = {"type_share", "rating_share", "summary_by_rating", "summary_by_year", "additions_per_year",
           "additions_per_month", "duration_distribution", "yoy_growth", "value_counts",
           "report_content_type", "report_ratings", "report_content_per_year",
           "dashboard_content_type", "dashboard_per_year", "preview_rows", "top_genres",
           "dashboard_top_genres", "summary_by_country", "summary_by_genre", "top_countries",
           "top_directors", "top_release_years", "dashboard_ratings", "full_catalog_run"}

CASES = sorted(result_statements())


def _check(spark, source_dir, name):
    sql = result_statements()[name]
    exp_cols, expected = duckdb_rows(source_dir, sql)
    got_cols, actual = spark_rows(getattr(jobs, name)(spark, source_dir))
    assert got_cols == exp_cols
    assert multiset(actual) == multiset(expected), diff(expected, actual)
    if name in ORDERED:
        assert actual == [tuple(normalize(v) for v in r) for r in expected]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    _check(spark, odd_dir, name)
