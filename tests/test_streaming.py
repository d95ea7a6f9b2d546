"""Incremental and streaming maintenance: late files, restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.catalog import clean_catalog
from marquee.plans.summaries import summary_by_year
from marquee.sources import feeds
from marquee.streaming.incremental import DeliveredCatalog
from marquee.streaming.stream import land_deliveries, run_catalog_stream, run_delivery_watch
from tests.fixtures import RAW_SCHEMA, golden_raw

DAY = dt.timedelta(days=1)


def _rows(spark):
    """Three delivery files; 'a.xlsx' arrives last although its name sorts first."""
    t = dt.datetime
    def row(f, n, when, sid, title, date):
        return (f, n, when, sid, "Movie", title, None, None, "India", date, 2020, "PG", "90 min",
                "Drama", None)
    return spark.createDataFrame([
        row("b.xlsx", 2, t(2021, 1, 1), "s1", "from b", "2020-01-01"),
        row("b.xlsx", 3, t(2021, 1, 1), "s2", "from b", "2020-01-01"),
        row("b.xlsx", 3, t(2021, 1, 1), "s2", "from b", "2020-01-01"),
        row("b.xlsx", 4, t(2021, 1, 1), None, "null id", "2021-01-01"),
        row("c.xlsx", 2, t(2021, 2, 1), "s1", "from c", "2019-01-01"),
        row("c.xlsx", 3, t(2021, 2, 1), "s3", "from c", "2019-01-01"),
        row("a.xlsx", 9, t(2021, 3, 1), "s1", "from late a", "2018-01-01"),
        row("a.xlsx", 8, t(2021, 3, 1), "s4", "from late a", None),
        row("a.xlsx", 7, t(2021, 3, 1), None, "late null id", "2018-06-01"),
    ], RAW_SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_equals_full_clean(spark, scratch_dir):
    raw = _rows(spark)
    state = DeliveredCatalog(spark, scratch_dir).apply(raw, 2025)
    assert _sorted(state.catalog()) == _sorted(clean_catalog(raw, 2025))
    got = {r.show_id: r.title for r in state.catalog().collect()}
    assert got["s1"] == "from late a" and got[None] == "late null id"
    # Applying again skips every file and changes nothing.
    before = _sorted(state.applied())
    assert _sorted(state.apply(raw, 2025).applied()) == before and len(before) == 3


def _jobs_of(spark, group, action):
    """What ``action`` returns, and how many Spark jobs it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        return action(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _many_files(spark, n):
    """``n`` files of two rows; each brings an id of its own and one that all have, and later ones sort earlier."""
    rows = [(f"{n - i:03d}.xlsx", k, dt.datetime(2021, 1, 1) + i * DAY, f"s{k * i}", "Movie", f"{i}") for i in range(n) for k in (0, 1)]
    return spark.createDataFrame([(*r, *[None] * 9) for r in rows], RAW_SCHEMA)


def test_many_files_take_no_more_jobs_than_few(spark, scratch_dir):
    few = _jobs_of(spark, "few", lambda: DeliveredCatalog(spark, f"{scratch_dir}/few").apply(_many_files(spark, 2)))[1]
    raw = _many_files(spark, 25)
    state, many = _jobs_of(spark, "many", lambda: DeliveredCatalog(spark, f"{scratch_dir}/many").apply(raw))
    assert 0 < many < few + 10
    # Each file is still a step of its own.
    for batch in (0, 7, 24):
        arrived = raw.where(F.col("delivered_at") <= F.lit(dt.datetime(2021, 1, 1) + batch * DAY))
        assert _sorted(state.catalog(batch)) == _sorted(clean_catalog(arrived, 2025))


def test_records_of_many_files_share_folders(spark, scratch_dir):
    raw = _many_files(spark, 70)
    state = DeliveredCatalog(spark, scratch_dir).apply(raw)
    assert len(list((Path(scratch_dir) / "applied").glob("batch=*"))) <= 32
    assert [r.feed_file for r in state.applied().orderBy("batch").collect()] == [f"{70 - i:03d}.xlsx" for i in range(70)]
    assert [tuple(r)[1:] for r in state.changes().orderBy("batch").collect()] == brute_force_changes(raw.collect())
    # A stop between two records: the files of the lost one are applied again.
    (Path(scratch_dir) / "applied/batch=3").rename(Path(scratch_dir) / "taken-away")
    assert state.applied().count() == 67
    assert _sorted(state.apply(raw).catalog()) == _sorted(clean_catalog(raw, 2025)) and state.applied().count() == 70


def test_resume_after_a_stop(spark, scratch_dir):
    raw = _rows(spark)
    state = DeliveredCatalog(spark, scratch_dir)
    with pytest.raises(ValueError, match="no delivery file"):
        state.catalog()
    state.apply(raw.where("feed_file <> 'a.xlsx'"), 2025)
    # A stop after the first record: the second file is staged but doesn't count yet.
    (Path(scratch_dir) / "applied/batch=1").rename(Path(scratch_dir) / "taken-away")
    fresh = DeliveredCatalog(spark, scratch_dir)
    assert _sorted(fresh.catalog()) == _sorted(clean_catalog(raw.where("feed_file = 'b.xlsx'"), 2025))
    fresh.apply(raw, 2025)
    assert _sorted(fresh.catalog()) == _sorted(clean_catalog(raw, 2025))
    assert [tuple(r)[1:] for r in fresh.changes().orderBy("batch").collect()] == brute_force_changes(raw.collect())


def test_stream_with_restart(spark, scratch_dir):
    raw = _rows(spark)
    landing, progress = f"{scratch_dir}/landing", (f"{scratch_dir}/rows", f"{scratch_dir}/progress", 2025, 1)
    land_deliveries(raw.where("feed_file <> 'a.xlsx'"), landing, steps=2)
    run_catalog_stream(spark, landing, raw.schema, *progress)
    # The late file lands after the stream stopped; the restart picks up only the new file.
    raw.where("feed_file = 'a.xlsx'").coalesce(1).write.parquet(f"{landing}/late")
    for _ in range(2):
        assert _sorted(run_catalog_stream(spark, landing, raw.schema, *progress)) == _sorted(clean_catalog(raw, 2025))
    assert spark.read.parquet(f"{scratch_dir}/rows").count() == raw.count()


def test_stream_jobs_go_on_where_they_stopped(spark, scratch_dir):
    raw = _rows(spark)
    raw.write.parquet(feeds.table_path(scratch_dir, feeds.TITLE_ROWS))
    for _ in range(2):
        assert _sorted(jobs.stream_catalog_load(spark, scratch_dir, root=f"{scratch_dir}/a")) == _sorted(clean_catalog(raw, 2025))
        assert _sorted(jobs.stream_summary_by_year(spark, scratch_dir, root=f"{scratch_dir}/b")) == _sorted(summary_by_year(clean_catalog(raw, 2025)))
    assert spark.read.parquet(f"{scratch_dir}/a/rows").count() == raw.count()


def plain_alerts(arrivals: dict[str, dt.datetime], now: dt.datetime) -> set[tuple]:
    """Watched files that weren't there seven days after a higher number of their series."""
    series: dict[str, dict[int, dt.datetime]] = {}
    for name, at in arrivals.items():
        if found := re.fullmatch(r"delivery_([0-9]{3})_([0-9]{5})\.xlsx", name, re.ASCII):
            series.setdefault(found[1], {})[int(found[2])] = at
    out = set()
    for key, numbers in series.items():
        for number in range(max(numbers)):
            due, at = min(a for n, a in numbers.items() if n > number) + 7 * DAY, numbers.get(number)
            if now > due and (at is None or at > due):
                out.add((f"delivery_{key}_{number:05d}.xlsx", due, at))
    return out


def test_alerts_for_missing_deliveries(spark, scratch_dir):
    """Invented deliveries: one very late, one just in time, two that never come, and names that aren't watched."""
    start = dt.datetime(2021, 1, 1)
    days = {"delivery_000_00000.xlsx": 0, "delivery_000_00003.xlsx": 1, "delivery_000_00002.xlsx": 8, "delivery_001_00001.xlsx": 20,
            "delivery_000_00001.xlsx": 30, "delivery_1_00009.xlsx": 31, "delivery_000_00009.xlsx\n": 31, "other.xlsx": 33, "delivery_000_00005.xlsx": 40}
    arrivals = {name: start + n * DAY for name, n in days.items()}
    rows = [(name, i, at + extra * DAY) for name, at in arrivals.items() for i, extra in ((2, 0), (2, 0), (3, 0))]
    raw = spark.createDataFrame([(*r, *[None] * 12) for r in rows], RAW_SCHEMA)
    expected = plain_alerts(arrivals, start + 40 * DAY)
    assert {(name[9:18], at is None) for name, _, at in expected} == {("000_00001", False), ("001_00000", True)}
    # Stopped half way and started again.
    land_deliveries(raw.where(F.col("delivered_at") < F.lit(start + 25 * DAY)), f"{scratch_dir}/landing", steps=3)
    first = run_delivery_watch(spark, f"{scratch_dir}/landing", raw.schema, f"{scratch_dir}/watch", 1)
    assert {tuple(r) for r in first.collect()} == plain_alerts({n: a for n, a in arrivals.items() if a < start + 25 * DAY}, start + 20 * DAY)
    raw.where(F.col("delivered_at") >= F.lit(start + 25 * DAY)).coalesce(1).write.parquet(f"{scratch_dir}/landing/rest")
    for _ in range(2):
        found = run_delivery_watch(spark, f"{scratch_dir}/landing", raw.schema, f"{scratch_dir}/watch", 1).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    # Raised while the stream ran, each once, and at a time when the late file wasn't there yet.
    raised = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/watch/alerts").select("feed_file", "due_at").collect()]
    assert sorted(raised) == sorted(e[:2] for e in expected)


def brute_force_changes(rows) -> list[tuple]:
    """Files in arrival order; per file, ids new to the catalog and ids it displaced."""
    by_file: dict = {}
    for r in rows:
        by_file.setdefault(r.feed_file, []).append(r)
    order = sorted(by_file, key=lambda f: (by_file[f][0].delivered_at, f))
    kept: dict = {}
    out = []
    for f in order:
        winners: dict = {}
        for r in by_file[f]:
            sid = None if r.show_id == "Unknown" else r.show_id
            if sid not in winners or r.sheet_row < winners[sid]:
                winners[sid] = r.sheet_row
        inserted = replaced = 0
        for sid, row in winners.items():
            if sid not in kept:
                inserted += 1
                kept[sid] = (f, row)
            elif (f, row) < kept[sid]:
                replaced += 1
                kept[sid] = (f, row)
        out.append((f, inserted, replaced))
    return out


def test_changes_of_many_files_take_no_more_jobs_than_few(spark, scratch_dir):
    def changes(n):
        _many_files(spark, n).write.parquet(feeds.table_path(f"{scratch_dir}/{n}", feeds.TITLE_ROWS))
        return _jobs_of(spark, f"changes-{n}", lambda: jobs.catalog_changes_by_file(spark, f"{scratch_dir}/{n}", f"{scratch_dir}/state-{n}").collect())

    (_, few), (rows, many) = changes(2), changes(25)
    assert 0 < many < few + 10
    assert [tuple(r)[1:] for r in rows] == brute_force_changes(_many_files(spark, 25).collect())


def test_changes_by_file_match_brute_force(spark, scratch_dir):
    raw = _rows(spark)
    got = [tuple(r)[1:] for r in DeliveredCatalog(spark, scratch_dir).apply(raw).changes().orderBy("batch").collect()]
    assert got == brute_force_changes(raw.collect())
    assert got == [("b.xlsx", 3, 0), ("c.xlsx", 1, 0), ("a.xlsx", 1, 2)]


def test_changed_delivery_file_is_an_error(spark, scratch_dir):
    raw = golden_raw(spark)
    files = raw.where("sheet_row < 6").unionByName(raw.where("sheet_row >= 6").withColumn("feed_file", F.lit("later.xlsx")))
    state = DeliveredCatalog(spark, scratch_dir).apply(files.where("feed_file = 'golden.xlsx'"))
    # New files extend the state, in any row order; other rows under an applied name do not pass.
    assert state.apply(files.repartition(3)).catalog().count() == 14
    with pytest.raises(ValueError, match="golden.xlsx"):
        state.apply(files.withColumn("title", F.upper("description")))
