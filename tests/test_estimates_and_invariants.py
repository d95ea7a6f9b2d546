"""Estimated distinct counts stay within their bound; cleaned catalogs keep their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marquee.plans import business, profiling
from marquee.plans.catalog import MOVIE, TV_SHOW, clean_catalog
from marquee.sources.feeds import read_title_rows


def within_bound(estimate: int, exact: int) -> bool:
    """Within 10% relative, and within 2 when the exact count is at most 100."""
    if exact <= 100:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.10 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts(spark, folder):
    import os
    raw = read_title_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    exact = dict(tuple(r) for r in profiling.profile_distinct(raw).collect())
    for layout in (raw, raw.repartition(5, "title"), raw.coalesce(1)):
        approx = dict(tuple(r) for r in profiling.profile_distinct_approx(layout).collect())
        assert set(approx) == set(exact)
        for column, value in exact.items():
            assert within_bound(approx[column], value), (folder, column, approx[column], value)


def test_approximate_kpis(spark, sf001):
    catalog = clean_catalog(read_title_rows(spark, sf001), 2025)
    exact = business.kpi_summary(catalog).first().asDict()
    approx = business.kpi_summary_approx(catalog).first().asDict()
    for key, value in exact.items():
        if key.startswith("unique_"):
            assert within_bound(approx[key], value), key
        else:
            assert approx[key] == value, key


def test_catalog_invariants(spark, sf001):
    raw = read_title_rows(spark, sf001)
    catalog = clean_catalog(raw, 2025)
    figures = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("show_id").alias("ids"),
        F.count_if(F.col("show_id").isNull()).alias("null_ids"),
        F.count_if(F.col("type") == MOVIE).alias("movies"),
        F.count_if(F.col("type") == TV_SHOW).alias("shows"),
        F.count_if((F.col("type") != MOVIE) & (F.col("type") != TV_SHOW) | F.col("type").isNull())
        .alias("others"),
        F.count_if(F.col("director").isNull() | F.col("country").isNull() | F.col("rating").isNull())
        .alias("unfilled"),
        F.count_if(F.col("content_age") < 0).alias("negative_ages"),
    ).first()
    assert figures.rows == figures.ids + min(figures.null_ids, 1)
    assert figures.null_ids <= 1
    assert figures.movies + figures.shows + figures.others == figures.rows
    assert figures.unfilled == 0 and figures.negative_ages == 0
    raw_ids = raw.select(F.when(F.col("show_id") == "Unknown", None).otherwise(F.col("show_id"))
                         .alias("id")).distinct().count()
    assert raw_ids == figures.rows
