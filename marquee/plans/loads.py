"""Loads: the stored catalog tables, CSV export, report bundles, the combined feed and a full run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import format_iso_date, parse_stripped_date
from marquee.functions.text import strip_unicode
from marquee.operators.cleaning import keep_first
from marquee.plans import catalog as cat
from marquee.plans import checks, profiling, reports, summaries
from marquee.sources import workbooks
from marquee.sources.feeds import PARTNER_POSITION, RAW_CATALOG_COLUMNS, TITLE_POSITION
from marquee.sources.storage import (TableStore, path_exists, read_csv_in_written_order,
                                     run_concurrently, write_datasets, write_ordered_csv)

SUMMARY_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary_by_year": summaries.summary_by_year,
    "summary_by_country": summaries.summary_by_country,
    "summary_by_rating": summaries.summary_by_rating,
    "summary_by_genre": summaries.summary_by_genre,
    "summary_top_directors": summaries.summary_top_directors,
}
STORED_TABLES = ["titles", "movies", "tv_shows", *SUMMARY_TABLES]


def movies_subset(titles: DataFrame) -> DataFrame:
    """Titles whose type is exactly 'Movie'."""
    return titles.where(F.col("type") == F.lit(cat.MOVIE))


def tv_shows_subset(titles: DataFrame) -> DataFrame:
    """Titles whose type is exactly 'TV Show'."""
    return titles.where(F.col("type") == F.lit(cat.TV_SHOW))


def load_catalog_tables(store: TableStore, raw: DataFrame, as_of_year: int = cat.DEFAULT_AS_OF_YEAR,
                        position: Sequence[str] = TITLE_POSITION) -> DataFrame:
    """Clean ``raw`` once, store titles, the two subsets and five summaries; list row counts.

    Subsets and summaries read the stored titles table, so cleaning runs once and their plans
    start from Parquet rather than from the cleaning lineage.
    """
    return store_catalog_tables(store, cat.clean_catalog(raw, as_of_year, position))


def store_catalog_tables(store: TableStore, catalog: DataFrame) -> DataFrame:
    """Store a cleaned catalog as titles, the two subsets and five summaries; list row counts.

    If one of the eight names belongs to someone else's table, nothing is written.
    """
    store.check_names(STORED_TABLES)
    titles = store.write("titles", catalog)
    derived = {"movies": movies_subset(titles), "tv_shows": tv_shows_subset(titles),
               **{name: build(titles) for name, build in SUMMARY_TABLES.items()}}
    # The seven derived tables are independent small jobs over the stored titles.
    run_concurrently([lambda n=n, df=df: store.write(n, df) for n, df in derived.items()])
    return store.row_counts(STORED_TABLES)


def analysis_report(store: TableStore, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the nine analysis datasets from the stored tables; list their row counts."""
    sets = reports.analysis_datasets(store.read("titles"), store.read("summary_by_genre"))
    return write_datasets(sets, out_root, fmt)


def dashboard_datasets(store: TableStore, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the seven dashboard datasets from the stored tables; list their row counts."""
    sets = reports.dashboard_sets(store.read("titles"), store.read("summary_by_genre"))
    return write_datasets(sets, out_root, fmt)


def export_schema() -> T.StructType:
    """The cleaned catalog as it reads back from CSV: dates as text, integers as integers."""
    ints = {"release_year", "added_year", "added_month", "content_age"}
    return T.StructType([T.StructField(c, T.IntegerType() if c in ints else T.StringType())
                         for c in cat.CATALOG_COLUMNS])


def catalog_by_date_added(raw: DataFrame, as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The cleaned catalog with positions, by date added (missing first) and then by position.

    Ids and positions alone settle which rows stay. They are then sorted in among the whole rows as
    marks, so whole rows are shuffled once, and each row that follows its mark is kept.
    """
    rows = cat.derive_columns(cat.prepare_rows(raw), as_of_year)
    order = ["date_added", *TITLE_POSITION]
    marks = keep_first(rows.select("show_id", *order), ["show_id"], TITLE_POSITION).withColumn("__mark", F.lit(True))
    both = rows.withColumn("__mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    place = Window.partitionBy(*order, "show_id").orderBy(F.desc("__mark"))
    kept = both.repartitionByRange(*order).withColumn("__follows", F.lag("__mark").over(place)).where("__follows AND NOT __mark")
    return kept.orderBy(*order).select(*TITLE_POSITION, *cat.CATALOG_COLUMNS)


def export_catalog_csv(raw: DataFrame, folder: str,
                       as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Clean ``raw``, export it as CSV ordered by date added (missing first), read it back.

    Ties keep delivery order of the kept rows. The result has each row's 1-based written position.
    """
    text_dates = catalog_by_date_added(raw, as_of_year).withColumn("date_added", format_iso_date("date_added"))
    write_ordered_csv(text_dates, folder, [], cat.CATALOG_COLUMNS)
    return read_csv_in_written_order(raw.sparkSession, folder, export_schema())


WORKBOOK_POSITION = ["source_path", "sheet_row"]


def ingest_workbooks(files: DataFrame, store: TableStore) -> DataFrame:
    """Decode a workbook listing into raw title rows; store rows and the quarantine list.

    Decoding runs once: its output is stored as ``workbook_decoded``, from which the data rows
    are returned and unreadable files are stored as ``workbook_quarantine``.
    """
    decoded = store.write("workbook_decoded", workbooks.decode_workbooks(
        files, RAW_CATALOG_COLUMNS, ["release_year"]))
    store.write("workbook_quarantine", workbooks.quarantined_files(decoded))
    return workbooks.decoded_rows(decoded)


def workbook_catalog(rows: DataFrame, as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Clean decoded workbook rows, in (source_path, sheet_row) order, into the catalog."""
    return cat.clean_catalog(rows, as_of_year, position=WORKBOOK_POSITION)


COMBINED_ORDER = ["__feed", "__file", "__line"]


def stack_feeds(feeds: Mapping[str, tuple[DataFrame, Sequence[str]]], prepare=cat.prepare_rows) -> DataFrame:
    """Rows of several feeds after row-level cleaning, with the name of their feed as ``source``.

    ``feeds`` has for each name its raw rows and their position columns, file and line. In
    :data:`COMBINED_ORDER` the feeds follow each other as given, each in its own order.
    """
    parts = []
    for rank, (source, (raw, position)) in enumerate(feeds.items()):
        parts.append(prepare(raw, position).select(
            F.lit(rank).alias("__feed"), F.col(position[0]).alias("__file"), F.col(position[1]).cast("bigint").alias("__line"),
            F.lit(source).alias("source"), *cat.CATALOG_INPUT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def both_feeds(title_raw: DataFrame, partner_rows: DataFrame) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    """The main feed and the partner feed, as :func:`stack_feeds` takes them."""
    return {"title_rows": (title_raw, TITLE_POSITION), "partner_listings": (partner_rows, PARTNER_POSITION)}


def combined_catalog(title_raw: DataFrame, partner_rows: DataFrame,
                     as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Clean the main delivery rows and the partner feed together, the main feed first.

    Rows are stacked main feed then partner feed, each in its own file and line order, and then
    cleaned as one catalog: where both list a ``show_id`` the main feed's row is kept.
    """
    rows = stack_feeds(both_feeds(title_raw, partner_rows))
    return cat.clean_rows(rows, COMBINED_ORDER, as_of_year).select(*cat.CATALOG_COLUMNS, "source")


def completed_catalog(title_raw: DataFrame, partner_rows: DataFrame,
                      as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The combined catalog with missing values taken from later rows of the same ``show_id``.

    Each column takes the first value that any row has, in the order of :func:`combined_catalog`.
    Missing are NULL, blank and sentinel cells, and dates that can't be read. ``filled`` names the
    columns that the kept row lacked. Rows without an id are not completed. Aggregates pick
    the values, so an id with very many rows is reduced before the shuffle.
    """
    columns = cat.CATALOG_INPUT_COLUMNS[1:]
    rows = stack_feeds(both_feeds(title_raw, partner_rows), prepare=cat.named_rows)

    def value(name: str) -> Column:
        if name == "release_year":
            return F.col(name)
        text = strip_unicode(name)
        there = (text != "") & (F.col(name) != cat.SENTINEL)
        return F.when(there & parse_stripped_date(text).isNotNull() if name == "date_added" else there, F.col(name))

    place = F.struct(*COMBINED_ORDER)
    show_id = F.when(F.col("show_id") != cat.SENTINEL, F.col("show_id"))
    rows = rows.select(show_id.alias("show_id"), place.alias("__place"), F.struct(*columns).alias("__row"), *[value(c).alias(c) for c in columns])
    found = rows.groupBy("show_id").agg(
        F.min_by("__row", "__place").alias("__row"), F.min_by(F.struct(*columns), "__place").alias("__own"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("__place"))).alias(c) for c in columns])
    known = F.coalesce(strip_unicode("show_id") != "", F.lit(False))
    filled = F.array_compact(F.array(*[F.when(known & F.col("__own")[c].isNull() & F.col(c).isNotNull(), F.lit(c)) for c in columns]))
    # What no row can fill is cleaned as usual.
    completed = found.select("show_id", filled.alias("filled"), *[
        F.when(known, F.coalesce(F.col(c), F.col("__row")[c])).otherwise(F.col("__row")[c]).alias(c) for c in columns])
    prepared = cat.prepare_rows(completed, ["filled"])
    return cat.derive_columns(prepared, as_of_year).select(*cat.CATALOG_COLUMNS, "filled")


def unified_catalog(feeds: Mapping[str, tuple[DataFrame, Sequence[str]]],
                    as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """One catalog of several feeds in which each title counts once, whatever its ids.

    Of the rows that are the same title (see :func:`marquee.plans.checks.same_title`) the one from the
    first feed stays, and within that feed the one with the smallest ``show_id``. Adds ``source``
    and ``ids``, the number of rows that became one.
    """
    cleaned = cat.clean_rows(stack_feeds(feeds), COMBINED_ORDER, as_of_year).withColumn("__same", checks.same_title())
    # Narrow rows settle who stays; ids are unique by now.
    stays = (cleaned.where("__same IS NOT NULL").groupBy("__same")
                    .agg(F.min(F.struct("__feed", "show_id")).alias("first"), F.count("*").alias("ids"))
                    .select(F.col("first.show_id").alias("show_id"), "ids"))
    joined = cleaned.join(stays, "show_id", "left").where("__same IS NULL OR ids IS NOT NULL")
    return joined.select(*cat.CATALOG_COLUMNS, "source", F.coalesce("ids", F.lit(1)).cast("bigint").alias("ids"))


class StepFailed(RuntimeError):
    """A step of a full run failed; later steps did not run."""


FULL_RUN_STEPS = ["profile_raw_catalog", "clean_and_export_csv", "etl_load_catalog",
                  "analysis_report", "dashboard_datasets"]
STEP_SCHEMA = "step string, position int, rows_out bigint"


def full_catalog_run(spark: SparkSession, raw_reader: Callable[[], DataFrame], work_root: str,
                     as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Profile, clean and export, load, report and dashboard, in order, in one application.

    Each finished step records ``(step, position, rows_out)`` under ``work_root/_steps``; a rerun
    skips recorded steps and redoes an interrupted one, whose writes all replace earlier output.
    The first failing step raises :class:`StepFailed` and later steps do not run.
    """
    root = work_root.rstrip("/")
    store = TableStore(spark, f"{root}/tables")

    def profile() -> int:
        out = TableStore(spark, f"{root}/profile", register=False).write(
            "raw_profile", profiling.profile_raw_catalog(raw_reader()))
        return out.count()

    def export() -> int:
        return export_catalog_csv(raw_reader(), f"{root}/export/catalog_csv", as_of_year).count()

    def load() -> int:
        return _total(load_catalog_tables(store, raw_reader(), as_of_year))

    def report() -> int:
        return _total(analysis_report(store, f"{root}/reports/analysis"))

    def dashboard() -> int:
        return _total(dashboard_datasets(store, f"{root}/reports/dashboard"))

    actions = [profile, export, load, report, dashboard]
    for position, (step, action) in enumerate(zip(FULL_RUN_STEPS, actions), start=1):
        marker = f"{root}/_steps/{step}"
        if path_exists(spark, marker):
            continue
        try:
            rows_out = action()
        except Exception as exc:
            raise StepFailed(f"step {position} ({step}) failed: {exc}") from exc
        (spark.createDataFrame([(step, position, rows_out)], STEP_SCHEMA)
              .coalesce(1).write.mode("overwrite").parquet(marker))
    return spark.read.schema(STEP_SCHEMA).parquet(
        *[f"{root}/_steps/{s}" for s in FULL_RUN_STEPS]).orderBy("position")


def _total(counts: DataFrame) -> int:
    return counts.agg(F.sum("row_count")).first()[0] or 0
