"""Stored tables, CSV export round trips, report bundles and the resumable full run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee.plans import jobs, loads
from marquee.plans.catalog import CATALOG_COLUMNS, clean_catalog, clean_catalog_with_position
from marquee.sources.storage import TableStore
from tests.fixtures import RAW_SCHEMA, golden_raw


def _text_rows(spark):
    """Rows whose text needs quoting: quotes, commas, line breaks, padding (made up for the test)."""
    when = dt.datetime(2021, 1, 1)
    base = ["Movie", None, "Dir", "Cast", "India", None, 2020, "PG", "90 min", "Drama", None]
    texts = ['She said "hi", then left', "line one\nline two", "  padded  ", "comma, inside", "",
             "tab\there", "curly “quotes”"]
    dates = ["2021-01-02", None, "2020-05-05", None, "2021-01-02", "2019-07-07", "2022-02-02"]
    rows = []
    for i, (t, d) in enumerate(zip(texts, dates)):
        r = list(base)
        r[1], r[5], r[10] = t, d, t
        rows.append(("f.xlsx", i + 2, when, f"s{i}", *r))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_export_round_trip(spark, scratch_dir):
    raw = _text_rows(spark)
    folder = f"{scratch_dir}/export"
    back = loads.export_catalog_csv(raw.repartition(3), folder).orderBy("export_pos").collect()
    expected = clean_catalog(raw, 2025).collect()
    assert [r.export_pos for r in back] == list(range(1, len(expected) + 1))
    # Missing dates first, then by date; ties by delivery position.
    assert [r.show_id for r in back] == ["s1", "s3", "s5", "s2", "s0", "s4", "s6"]
    by_id = {r.show_id: r for r in expected}
    for r in back:
        want = by_id[r.show_id]
        for c in CATALOG_COLUMNS:
            got, exp = r[c], want[c]
            if c == "date_added":
                exp = exp.isoformat() if exp else None
            if exp == "":
                assert got in ("", None)
            else:
                assert got == exp, (c, got, exp)
    # A second export replaces the first.
    again = loads.export_catalog_csv(raw, folder)
    assert again.count() == len(expected)


def test_export_moves_whole_rows_once(spark, capsys):
    """Titles delivered twice, in one file and in two; only the sort shuffles their texts."""
    raw = golden_raw(spark)
    raw = raw.unionByName(raw).unionByName(raw.withColumn("feed_file", F.lit("a.xlsx")).withColumn("title", F.lit("earlier")))
    ordered = loads.catalog_by_date_added(raw)
    ordered.explain()
    plan = capsys.readouterr().out.splitlines()
    exchanges = [i for i, line in enumerate(plan) if "Exchange" in line]
    assert len(exchanges) == 2 and "rangepartitioning" in plan[exchanges[0]]
    assert not any("description" in line for line in plan[exchanges[1] - 2:exchanges[1] + 3])
    expected = clean_catalog_with_position(raw, 2025).orderBy("date_added", "feed_file", "sheet_row").collect()
    assert ordered.collect() == expected and {r.title for r in expected} == {"earlier"}


def test_load_twice_gives_same_tables(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    raw = golden_raw(spark)
    first = sorted(tuple(r) for r in loads.load_catalog_tables(store, raw).collect())
    second = sorted(tuple(r) for r in loads.load_catalog_tables(store, raw).collect())
    assert first == second
    assert dict(first) == {"titles": 14, "movies": 7, "tv_shows": 6, "summary_by_year": 4,
                           "summary_by_country": 3, "summary_by_rating": 4, "summary_by_genre": 5,
                           "summary_top_directors": 5}
    assert spark.sql("SELECT count(*) FROM titles WHERE type = 'Special'").first()[0] == 1
    report = dict(tuple(r) for r in loads.analysis_report(store, f"{scratch_dir}/report").collect())
    assert report["Top_Genres"] == 5 and report["KPI_Summary"] == 1 and len(report) == 9


def test_missing_input_path_raises(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        jobs.etl_load_catalog(spark, f"{scratch_dir}/absent", root=f"{scratch_dir}/tables")
    with pytest.raises(AnalysisException):
        jobs.profile_raw_catalog(spark, f"{scratch_dir}/absent").collect()


def test_full_run_stops_and_resumes(spark, scratch_dir):
    raw = golden_raw(spark)
    calls = {"n": 0}

    def failing_reader():
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("input went away")
        return raw

    root = f"{scratch_dir}/run"
    with pytest.raises(loads.StepFailed, match="etl_load_catalog"):
        loads.full_catalog_run(spark, failing_reader, root)
    resumed = [tuple(r) for r in loads.full_catalog_run(spark, lambda: raw, root).collect()]
    fresh = [tuple(r) for r in loads.full_catalog_run(spark, lambda: raw, f"{scratch_dir}/fresh").collect()]
    assert resumed == fresh
    assert [r[0] for r in fresh] == loads.FULL_RUN_STEPS
    assert fresh[0][2] == 1 and fresh[1][2] == 14
    # A finished run reruns nothing and reports the same.
    assert [tuple(r) for r in loads.full_catalog_run(spark, lambda: raw, root).collect()] == fresh


def test_combined_catalog_prefers_main_feed(spark):
    raw = golden_raw(spark)
    partner = spark.createDataFrame(
        [("p.csv", 2, "s1", "TV Show", "Other", None, None, None, "2019-04-07", 2001, None, None, None, None),
         ("p.csv", 3, "p9", "Movie", "Own", None, None, None, "04/07/2019", 2002, None, "80 min", None, None),
         ("p.csv", 3, "p9", "Movie", "Own", None, None, None, "04/07/2019", 2002, None, "80 min", None, None)],
        "listing_file string, line_no bigint, show_id string, type string, title string, "
        "director string, `cast` string, country string, date_added string, release_year int, "
        "rating string, duration string, listed_in string, description string")
    combined = {r.show_id: r for r in loads.combined_catalog(raw, partner, 2025).collect()}
    assert combined["s1"].source == "title_rows" and combined["s1"].title == "A"
    assert combined["p9"].source == "partner_listings" and combined["p9"].date_added is None
    assert combined["p9"].duration_category == "Standard"
    assert len(combined) == 15


def test_report_bundle_as_csv(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    loads.load_catalog_tables(store, golden_raw(spark)).collect()
    counts = dict(tuple(r) for r in loads.dashboard_datasets(store, f"{scratch_dir}/dash", "csv").collect())
    assert counts["top_directors"] == 4 and counts["kpis"] == 1 and len(counts) == 7
    back = spark.read.option("header", True).csv(f"{scratch_dir}/dash/content_type")
    assert sorted(r.type for r in back.collect()) == ["Movie", "Special", "TV Show"]


def test_run_sql_over_stored_tables(spark, scratch_dir):
    from marquee.sources import feeds

    src = f"{scratch_dir}/src"
    golden_raw(spark).write.parquet(feeds.table_path(src, feeds.TITLE_ROWS))
    root = f"{scratch_dir}/tables"
    default = {tuple(r) for r in jobs.run_sql(spark, src, root=root).collect()}
    assert default == {("Movie", 7), ("TV Show", 6), ("Special", 1)}
    genres = jobs.run_sql(spark, src, "SELECT genre FROM summary_by_genre WHERE count = 5", root=root)
    assert [r.genre for r in genres.collect()] == ["Drama"]
    with pytest.raises(AnalysisException):
        jobs.run_sql(spark, src, "SELECT no_such_column FROM titles", root=root).collect()


def test_store_in_a_named_database(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_test_db")
    store = TableStore(spark, f"{scratch_dir}/tables", database="catalog_test_db")
    store.write("titles", clean_catalog(golden_raw(spark), 2025))
    assert spark.table("catalog_test_db.titles").count() == 14
