"""Physical plan properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io

from marquee.plans import jobs, summaries


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def country_summary(spark, source_dir):
    """The summary as it is worked out, before its job stores it."""
    return summaries.summary_by_country(jobs.clean_catalog(spark, source_dir))


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.clean_catalog(spark, sf001))
    partial = text.index("row_number(), 1, Partial")
    final = text.index("row_number(), 1, Final")
    # Formatted plans list operators from the scan upward, so the partial limit comes first.
    assert partial < final


def test_summaries_read_only_needed_columns(spark, sf001):
    text = plan_text(country_summary(spark, sf001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "country" in schema and "show_id" in schema
    for unused in ("description", "cast", "title", "listed_in"):
        assert unused not in schema


def test_catalog_plans_stay_in_the_jvm(spark, sf001):
    for name in ("clean_catalog", "kpi_summary", "title_genres", "profile_raw_catalog",
                 "profile_by_feed_file", "conflicting_show_ids"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in text, name


def test_rankings_use_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(country_summary(spark, sf001))
    for name in ("top_directors", "top_release_years", "dashboard_ratings"):
        assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, sf001)), name


def test_country_counts_are_pre_aggregated(spark, sf001):
    text = plan_text(country_summary(spark, sf001))
    assert "partial_count" in text
