"""Title versions, checks and ids of the same title, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.catalog import clean_catalog
from marquee.sources import feeds
from tests.fixtures import golden_raw


def test_failing_titles_are_kept_apart(spark, scratch_dir):
    golden_raw(spark).write.parquet(feeds.table_path(scratch_dir, feeds.TITLE_ROWS))
    root = f"{scratch_dir}/out"
    got = {r.show_id: r.failed_checks for r in jobs.validate_catalog(spark, scratch_dir, root=root).collect()}
    assert got == {"s4": ["release_year"], "s5": ["date_added"], "s12": ["date_added"], "s13": ["duration"], "s14": ["type"]}
    valid = jobs.TableStore(spark, root).read("valid_titles")
    expected = clean_catalog(golden_raw(spark)).where(~F.col("show_id").isin(*got))
    assert valid.columns == expected.columns
    assert sorted(map(str, valid.collect())) == sorted(map(str, expected.collect()))
