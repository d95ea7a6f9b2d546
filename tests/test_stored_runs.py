"""Jobs that store tables may run at the same time, over several source folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.plans import jobs
from marquee.sources import feeds
from marquee.sources.storage import TableNameTaken, path_exists
from marquee.sources.workbooks import _number_text
from tests.fixtures import golden_raw


def test_storing_jobs_side_by_side_keep_their_rows(spark, scratch_dir):
    raw = golden_raw(spark)
    raw.write.parquet(feeds.table_path(f"{scratch_dir}/all", feeds.TITLE_ROWS))
    raw.where("type = 'Movie'").write.parquet(feeds.table_path(f"{scratch_dir}/movies", feeds.TITLE_ROWS))
    wanted = [(job, folder) for job in (jobs.movies_subset, jobs.tv_shows_subset, jobs.summary_by_rating)
              for folder in ("all", "movies")]
    with ThreadPoolExecutor(len(wanted)) as pool:
        results = list(pool.map(lambda w: w[0](spark, f"{scratch_dir}/{w[1]}"), wanted))
    counts = [r.count() for r in results]
    assert counts[:4] == [7, 7, 6, 0]
    assert sum(r["count"] for r in results[4].collect()) == 14


def test_tables_of_others_keep_their_rows(spark, scratch_dir):
    """Made-up table ``titles`` of someone else: no storing job may replace it, whatever it would write."""
    golden_raw(spark).write.parquet(feeds.table_path(scratch_dir, feeds.TITLE_ROWS))
    spark.sql("CREATE DATABASE IF NOT EXISTS their_catalog")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("their_catalog")
    try:
        spark.range(3).write.saveAsTable("titles")
        for job in (jobs.etl_load_catalog, jobs.analysis_report):
            with pytest.raises(TableNameTaken, match="titles"):
                job(spark, scratch_dir, root=f"{scratch_dir}/tables")
        assert not path_exists(spark, f"{scratch_dir}/tables/titles")
        assert spark.table("titles").count() == 3
        # Other names are free, and the library replaces its own tables.
        for _ in range(2):
            assert jobs.movies_subset(spark, scratch_dir).count() == spark.table("movies").count() == 7
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_queries_at_the_same_time_read_their_own_tables(spark, scratch_dir):
    """A view ``titles`` of the caller is neither read nor replaced."""
    raw = golden_raw(spark)
    for name, rows in (("all", raw), ("movies", raw.where("type = 'Movie'"))):
        rows.write.parquet(feeds.table_path(f"{scratch_dir}/{name}", feeds.TITLE_ROWS))
    spark.range(5).createOrReplaceTempView("titles")
    try:
        with ThreadPoolExecutor(4) as pool:
            results = list(pool.map(lambda name: jobs.run_sql(spark, f"{scratch_dir}/{name}", "SELECT count(*) AS n FROM titles"), ["all", "movies"] * 3))
        assert [r.first().n for r in results] == [14, 7] * 3
        assert spark.sql("SELECT count(*) AS n FROM titles").first().n == 5
    finally:
        spark.catalog.dropTempView("titles")


def test_number_cells_have_no_exponent():
    assert [_number_text(v) for v in ("0.00001", "1e-5", "95.5", "3.0", "1E3")] == [
        "0.00001", "0.00001", "95.5", "3", "1000"]
