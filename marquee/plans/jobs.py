"""Jobs over a source folder of raw catalog tables: each takes ``(spark, source_dir)``.

Every job reads the raw feeds it needs from ``source_dir`` (``title_rows.parquet``,
``partner_listings.parquet``, ``workbook_files.parquet``) and returns a DataFrame. Jobs that store
tables or datasets write under the session's warehouse directory unless given a root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import parse_stripped_date
from marquee.functions.text import strip_unicode
from marquee.functions.duration import category_of_value, leading_int
from marquee.operators.cleaning import sentinel_to_null
from marquee.operators.names import column_name_mapping
from marquee.plans import (business, checks, library, loads, matching, profiling, reporting_dates, reports,
                           suggestions, summaries)
from marquee.plans import catalog as cat
from marquee.sources import feeds, workbooks
from marquee.sources.storage import TableStore, checkpoint_root, run_root
from marquee.streaming import stream
from marquee.streaming.incremental import DeliveredCatalog, cleaned_rows

AS_OF = cat.DEFAULT_AS_OF_YEAR


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_title_rows(spark, source_dir)


def _catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    return cat.clean_catalog(_raw(spark, source_dir), as_of_year)


def _store(spark: SparkSession, root: str | None) -> TableStore:
    return TableStore(spark, root or run_root(spark, "marquee_catalog"))


# Cleaning ---------------------------------------------------------------------------------------

def clean_catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """The cleaned, deduplicated 17-column catalog of the delivered title rows."""
    return _catalog(spark, source_dir, as_of_year)


def parse_added_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-NULL raw date text with the date it reads as (NULL if unreadable)."""
    texts = _raw(spark, source_dir).select("DateAdded").where(F.col("DateAdded").isNotNull()).distinct()
    stripped = texts.withColumn("__text", strip_unicode("DateAdded"))
    return stripped.select("DateAdded", parse_stripped_date("__text").alias("date_added"))


def duration_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (type, duration) pair, sentinel as NULL, with its value and category."""
    pairs = sentinel_to_null(_raw(spark, source_dir).select("type", "duration"), cat.SENTINEL).distinct()
    valued = pairs.withColumn("duration_value", leading_int("duration"))
    return valued.select("type", "duration", "duration_value",
                         category_of_value("type", "duration_value", cat.MOVIE, cat.TV_SHOW)
                         .alias("duration_category"))


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-name mapping of the two catalog feeds, from their schemas."""
    return column_name_mapping(spark, {
        feeds.TITLE_ROWS: feeds.read_table(spark, source_dir, feeds.TITLE_ROWS),
        feeds.PARTNER_LISTINGS: feeds.read_table(spark, source_dir, feeds.PARTNER_LISTINGS),
    })


def ingest_partner_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner feed lines, one per (listing_file, line_no), with release years read leniently."""
    return feeds.read_partner_listings(spark, source_dir)


def clean_combined_catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                           root: str | None = None) -> DataFrame:
    """Main and partner feeds cleaned into one catalog, stored as ``combined_titles``."""
    combined = loads.combined_catalog(_raw(spark, source_dir),
                                      feeds.read_partner_listings(spark, source_dir), as_of_year)
    return _store(spark, root).write("combined_titles", combined)


def ingest_workbook_folder(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Decode the delivered workbooks in parallel into raw title rows; quarantine unreadable files."""
    files = feeds.read_table(spark, source_dir, feeds.WORKBOOK_FILES)
    return loads.ingest_workbooks(files, _store(spark, root))


def workbook_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delivered workbooks that could not be read, with the reason, after decoding the folder."""
    store = _store(spark, root)
    loads.ingest_workbooks(feeds.read_table(spark, source_dir, feeds.WORKBOOK_FILES), store)
    return store.read("workbook_quarantine")


def clean_workbook_catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                           root: str | None = None) -> DataFrame:
    """Decode and clean the delivered workbooks; store the result as ``workbook_titles``."""
    store = _store(spark, root)
    rows = loads.ingest_workbooks(feeds.read_table(spark, source_dir, feeds.WORKBOOK_FILES), store)
    return store.write("workbook_titles", loads.workbook_catalog(rows, as_of_year))


def load_workbook_folder(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                         root: str | None = None) -> DataFrame:
    """Load the ``.xlsx`` files under a folder into the eight catalog tables; list their row counts.

    Files that cannot be read are listed in the stored ``workbook_quarantine`` and the others still
    load. A missing folder is an error.
    """
    store = _store(spark, root)
    rows = loads.ingest_workbooks(workbooks.read_workbook_folder(spark, source_dir), store)
    return loads.load_catalog_tables(store, rows, as_of_year, loads.WORKBOOK_POSITION)


def load_archived_workbooks(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                            root: str | None = None) -> DataFrame:
    """Write the archived workbooks back as a folder of files, and load that folder."""
    folder = checkpoint_root(spark, f"marquee_workbooks/{uuid.uuid4().hex}")
    workbooks.restore_files(feeds.read_table(spark, source_dir, feeds.WORKBOOK_FILES), folder)
    return load_workbook_folder(spark, folder, as_of_year, root)


def title_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned title's country list split into one row per listed country."""
    return summaries.title_countries(_catalog(spark, source_dir))


def title_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned title's genre list split into one row per listed genre."""
    return summaries.title_genres(_catalog(spark, source_dir))


# Summaries --------------------------------------------------------------------------------------

def _stored_summary(spark: SparkSession, source_dir: str, root: str | None, name: str) -> DataFrame:
    """Store one summary table, a few rows in one file that keeps their order, and return it."""
    summary = loads.SUMMARY_TABLES[name](_catalog(spark, source_dir))
    return _store(spark, root).write(name, summary.coalesce(1))


def summary_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Titles added per year with the movie and show split (stored summary)."""
    return _stored_summary(spark, source_dir, root, "summary_by_year")


def summary_by_country(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The 20 individual countries with the most titles (stored summary)."""
    return _stored_summary(spark, source_dir, root, "summary_by_country")


def summary_by_rating(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Titles per rating, largest first (stored summary)."""
    return _stored_summary(spark, source_dir, root, "summary_by_rating")


def summary_by_genre(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The 20 individual genres with the most titles (stored summary)."""
    return _stored_summary(spark, source_dir, root, "summary_by_genre")


def summary_top_directors(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The 20 unsplit director entries on the most titles (stored summary)."""
    return _stored_summary(spark, source_dir, root, "summary_top_directors")


def genre_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre counts per year of addition, every pair, for trend charts."""
    return summaries.genre_by_year(_catalog(spark, source_dir))


def country_type_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 individual countries with the most titles, split into movies and shows."""
    return summaries.country_type_split(_catalog(spark, source_dir))


# Business queries -------------------------------------------------------------------------------

def total_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of titles in the cleaned catalog."""
    return business.total_titles(_catalog(spark, source_dir))


def type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles and their percentage per content type, largest first."""
    return business.type_share(_catalog(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten unsplit country entries with the most titles, with the movie and show split."""
    return business.top_countries(_catalog(spark, source_dir))


def additions_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles added per year, with the movie and show split."""
    return business.additions_per_year(_catalog(spark, source_dir))


def rating_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles and their percentage per rating, largest first."""
    return business.rating_share(_catalog(spark, source_dir))


def top_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 director entries with the most titles and the content types they cover."""
    return business.top_directors(_catalog(spark, source_dir))


def additions_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles added per calendar month over all years, in month order."""
    return business.additions_per_month(_catalog(spark, source_dir))


def duration_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles per content type and duration category."""
    return business.duration_distribution(_catalog(spark, source_dir))


def age_by_type(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """Mean, newest and oldest content age per content type."""
    return business.age_by_type(_catalog(spark, source_dir, as_of_year))


def top_release_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten release years with the most cleaned titles."""
    return business.top_release_years(_catalog(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """One row of headline catalog figures."""
    return business.kpi_summary(_catalog(spark, source_dir, as_of_year))


def kpi_summary_approx(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """The headline figures with estimated distinct counts, cheap on very large catalogs."""
    return business.kpi_summary_approx(_catalog(spark, source_dir, as_of_year))


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in titles added against the previous year of the yearly summary."""
    return business.yoy_growth(summaries.summary_by_year(_catalog(spark, source_dir)))


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most common genres of the genre summary."""
    return business.top_genres(summaries.summary_by_genre(_catalog(spark, source_dir)))


def library_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of the library at the end of every month and its growth against a year earlier."""
    return library.library_growth(_catalog(spark, source_dir))


def title_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every delivered version of each title with its period of validity, stored as ``title_history``."""
    return _store(spark, root).write("title_history", checks.title_history(_raw(spark, source_dir)))


def validate_catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                     root: str | None = None) -> DataFrame:
    """Titles that fail a check, with the reasons.

    Stores them as ``quarantined_titles`` and the rest as ``valid_titles``; ``checked_titles`` holds both.
    """
    store = _store(spark, root)
    checked = store.write("checked_titles", checks.checked_titles(_raw(spark, source_dir), as_of_year))
    failed = F.size("failed_checks") > 0
    store.write("valid_titles", checked.where(~failed).select(*cat.CATALOG_COLUMNS))
    return store.write("quarantined_titles", checked.where(failed)).select(
        *feeds.TITLE_POSITION, "show_id", "failed_checks")


def titles_under_several_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids under which the main and partner feeds list the same title, and the id to count it under."""
    combined = loads.combined_catalog(_raw(spark, source_dir), feeds.read_partner_listings(spark, source_dir))
    return checks.titles_under_several_ids(combined)


def match_partner_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner titles that are probably in the main feed under another id and another spelling."""
    return matching.match_partner_titles(
        loads.combined_catalog(_raw(spark, source_dir), feeds.read_partner_listings(spark, source_dir)))


def fill_catalog_gaps(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                      root: str | None = None) -> DataFrame:
    """Complete each title from later deliveries and the partner feed; stored as ``completed_titles``."""
    completed = loads.completed_catalog(_raw(spark, source_dir), feeds.read_partner_listings(spark, source_dir), as_of_year)
    return _store(spark, root).write("completed_titles", completed)


def unified_catalog_load(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                         root: str | None = None) -> DataFrame:
    """One catalog from all three feeds in which each title counts once, stored with its report tables.

    ``unified_titles`` also names each title's feed and how many ids it had.
    """
    store = _store(spark, root)
    store.check_names([*loads.STORED_TABLES, "unified_titles"])
    workbook_rows = loads.ingest_workbooks(feeds.read_table(spark, source_dir, feeds.WORKBOOK_FILES), store)
    main, partner = loads.both_feeds(_raw(spark, source_dir), feeds.read_partner_listings(spark, source_dir)).items()
    stacked = dict([main, (feeds.WORKBOOK_FILES, (workbook_rows, loads.WORKBOOK_POSITION)), partner])
    unified = store.write("unified_titles", loads.unified_catalog(stacked, as_of_year))
    loads.store_catalog_tables(store, unified.select(*cat.CATALOG_COLUMNS))  # the writes run here
    return unified


def kpi_by_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures as they stood at the end of every month with deliveries."""
    return reporting_dates.kpi_by_report_date(_raw(spark, source_dir))


def drilldown_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles per genre, country and year of addition with every subtotal."""
    return summaries.drilldown_totals(_catalog(spark, source_dir))


def people_index(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Everyone who directed or acted, with their titles and years, stored as ``people``."""
    return _store(spark, root).write("people", library.people_index(_catalog(spark, source_dir)))


def similar_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten titles most like each title in genres and people."""
    return suggestions.similar_titles(_catalog(spark, source_dir))


# Report and dashboard presets -------------------------------------------------------------------

def report_kpi_summary(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """Headline figures for the analysis report: no rating count, renamed columns."""
    return reports.report_kpi_summary(_catalog(spark, source_dir, as_of_year))


def report_content_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type split for the analysis report, percentages to two places."""
    return reports.report_content_type(_catalog(spark, source_dir))


def report_content_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly additions for the analysis report, from 2008 on."""
    return reports.report_content_per_year(_catalog(spark, source_dir))


def report_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating split for the analysis report, percentages to two places."""
    return reports.report_ratings(_catalog(spark, source_dir))


def report_top_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top directors for the analysis report, with first and latest release years."""
    return reports.report_top_directors(_catalog(spark, source_dir))


def dashboard_kpis(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """Figures for the dashboard's KPI cards, mean content age in whole years."""
    return reports.dashboard_kpis(_catalog(spark, source_dir, as_of_year))


def dashboard_content_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles per content type for the dashboard's pie chart."""
    return reports.dashboard_content_type(_catalog(spark, source_dir))


def dashboard_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten unsplit country entries with the most titles, for a bar chart."""
    return reports.dashboard_top_countries(_catalog(spark, source_dir))


def dashboard_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies, shows and total added per year from 2008 on, for a line chart."""
    return reports.dashboard_per_year(_catalog(spark, source_dir))


def dashboard_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most common ratings, for a bar chart."""
    return reports.dashboard_ratings(_catalog(spark, source_dir))


def dashboard_top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most common genres of the genre summary, for a bar chart."""
    return reports.dashboard_top_genres(summaries.summary_by_genre(_catalog(spark, source_dir)))


def dashboard_top_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten director entries with the most titles, for the drill-down sheet."""
    return reports.dashboard_top_directors(_catalog(spark, source_dir))


# Profiles and audits ----------------------------------------------------------------------------

def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and catalog-column counts of the raw title rows."""
    return profiling.profile_shape(_raw(spark, source_dir))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw catalog column with its type and number of filled cells."""
    return profiling.profile_columns(_raw(spark, source_dir))


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw catalog column: missing cells, sentinel cells and the missing share."""
    return profiling.profile_missing(_raw(spark, source_dir))


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row, in the catalog columns and in whole."""
    return profiling.profile_duplicates(_raw(spark, source_dir))


def profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct values per raw catalog column."""
    return profiling.profile_distinct(_raw(spark, source_dir))


def profile_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct values per raw catalog column."""
    return profiling.profile_distinct_approx(_raw(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three raw rows in delivery order."""
    return profiling.preview_rows(_raw(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each raw type and rating value, most frequent first."""
    return profiling.value_counts(_raw(spark, source_dir))


def release_year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest, newest and mean release year of the raw rows."""
    return profiling.release_year_range(_raw(spark, source_dir))


def profile_raw_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw profile as one record: size, duplicates, missing and sentinel cells, type split."""
    return profiling.profile_raw_catalog(_raw(spark, source_dir))


def profile_by_feed_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures per delivery file: rows, second reads, missing ids, sentinels, bad dates."""
    return profiling.profile_by_feed_file(_raw(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What cleaning changed, one (metric, value) row per figure."""
    raw = _raw(spark, source_dir)
    return profiling.cleaning_audit(raw, cat.clean_catalog(raw))


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the cleaned catalog."""
    return profiling.cleaning_summary(_catalog(spark, source_dir))


def conflicting_show_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered with differing values, and the delivery cleaning keeps."""
    return profiling.conflicting_show_ids(_raw(spark, source_dir))


def catalog_file_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: rows delivered, distinct ids and rows kept by the cleaned catalog."""
    raw = _raw(spark, source_dir)
    return profiling.catalog_file_contribution(raw, cat.clean_catalog_with_position(raw))


def delivery_lateness(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """Per delivery file: how late it arrived and how many catalog rows that changed."""
    raw = _raw(spark, source_dir)
    return library.delivery_lateness(raw, cleaned_rows(raw, as_of_year))


def partner_overlap(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    """Ids listed by both feeds whose cleaned values differ, naming the differing columns."""
    partner = cat.clean_catalog(feeds.read_partner_listings(spark, source_dir), as_of_year,
                                position=feeds.PARTNER_POSITION)
    return profiling.partner_overlap(_catalog(spark, source_dir, as_of_year), partner)


# Stored tables, exports and bundles -------------------------------------------------------------

def etl_load_catalog(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                     root: str | None = None) -> DataFrame:
    """Store the eight catalog tables and list each with its row count."""
    return loads.load_catalog_tables(_store(spark, root), _raw(spark, source_dir), as_of_year)


def movies_subset(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                  root: str | None = None) -> DataFrame:
    """Store and return the movies table of the cleaned catalog."""
    return _store(spark, root).write("movies", loads.movies_subset(_catalog(spark, source_dir, as_of_year)))


def tv_shows_subset(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                    root: str | None = None) -> DataFrame:
    """Store and return the TV shows table of the cleaned catalog."""
    return _store(spark, root).write("tv_shows", loads.tv_shows_subset(_catalog(spark, source_dir, as_of_year)))


def clean_and_export_csv(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                         folder: str | None = None) -> DataFrame:
    """Export the cleaned catalog as CSV ordered by date added and read it back with positions."""
    folder = folder or run_root(spark, "marquee_exports/catalog_csv")
    return loads.export_catalog_csv(_raw(spark, source_dir), folder, as_of_year)


def analysis_report(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF, root: str | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Load the stored tables, then write the nine analysis datasets from them."""
    store = _store(spark, root)
    loads.load_catalog_tables(store, _raw(spark, source_dir), as_of_year)  # the writes run here
    return loads.analysis_report(store, out_root or run_root(spark, "marquee_reports/analysis"))


def dashboard_datasets(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF, root: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """Load the stored tables, then write the seven dashboard datasets from them."""
    store = _store(spark, root)
    loads.load_catalog_tables(store, _raw(spark, source_dir), as_of_year)  # the writes run here
    return loads.dashboard_datasets(store, out_root or run_root(spark, "marquee_reports/dashboard"))


def full_catalog_run(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                     work_root: str | None = None) -> DataFrame:
    """Profile, export, load, report and dashboard in one run; resumable from its step records.

    By default each state of the source files gets its own run folder, so a rerun over the same
    input resumes where it stopped and a run over changed input starts afresh.
    """
    if work_root is None:
        work_root = checkpoint_root(spark, f"marquee_run/{_input_key(spark, source_dir)}-{as_of_year}")
    return loads.full_catalog_run(spark, lambda: _raw(spark, source_dir), work_root, as_of_year)


def _source_key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]


def _input_key(spark: SparkSession, source_dir: str) -> str:
    """Names the source folder with its files' sizes and times, so changed input gets another key."""
    files = _raw(spark, source_dir).select("_metadata.file_path", "_metadata.file_size",
                                           "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return _source_key(f"{source_dir.rstrip('/')}|{state}")


def incremental_catalog_load(spark: SparkSession, source_dir: str, state_root: str | None = None,
                             as_of_year: int = AS_OF) -> DataFrame:
    """Apply the delivery files one at a time in arrival order; return the stored catalog.

    The state folder defaults to one per source folder, so a rerun resumes after the last
    applied file.
    """
    root = state_root or _incremental_root(spark, source_dir, as_of_year, "catalog")
    return DeliveredCatalog(spark, root).apply(_raw(spark, source_dir), as_of_year).catalog()


def _incremental_root(spark: SparkSession, source_dir: str, as_of_year: int, job: str) -> str:
    """One state per job, source folder and year: ages differ by year, and jobs may run at once."""
    return checkpoint_root(spark, f"marquee_incremental/{job}-{_source_key(source_dir)}-{as_of_year}")


def catalog_changes_by_file(spark: SparkSession, source_dir: str, state_root: str | None = None,
                            as_of_year: int = AS_OF) -> DataFrame:
    """Per delivery file, in the order applied: how many ids it added and how many it replaced.

    Runs (or resumes) the incremental load first; a file that only repeats earlier deliveries
    adds and replaces nothing, and a late file with earlier positions shows up as replacements.
    """
    root = state_root or _incremental_root(spark, source_dir, as_of_year, "changes")
    return DeliveredCatalog(spark, root).apply(_raw(spark, source_dir), as_of_year).changes().orderBy("batch")


def _landed(spark: SparkSession, source_dir: str, job: str, root: str | None) -> str:
    """A folder per job and state of the source, so a rerun goes on where the stream stopped.

    It holds the delivered rows as a landing folder for the stream, and the stream's progress.
    """
    root = root or checkpoint_root(spark, f"marquee_stream/{job}-{_input_key(spark, source_dir)}")
    stream.land_deliveries(_raw(spark, source_dir), f"{root}/landing")
    return root


def stream_catalog_load(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF,
                        root: str | None = None) -> DataFrame:
    """Stream the delivered rows in arrival order into a maintained catalog, and return it."""
    root = _landed(spark, source_dir, f"catalog-{as_of_year}", root)
    return stream.run_catalog_stream(spark, f"{root}/landing", _raw(spark, source_dir).schema, f"{root}/rows", f"{root}/progress", as_of_year)


def stream_summary_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the delivered rows and store the yearly additions of the catalog they make up."""
    root = _landed(spark, source_dir, "summary", root)
    catalog = stream.run_catalog_stream(spark, f"{root}/landing", _raw(spark, source_dir).schema, f"{root}/rows", f"{root}/progress")
    return TableStore(spark, root, register=False).write("summary_by_year", summaries.summary_by_year(catalog).coalesce(1))


def missing_delivery_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the deliveries and raise an alert for each numbered file that isn't there when due."""
    root = _landed(spark, source_dir, "alerts", root)
    return stream.run_delivery_watch(spark, f"{root}/landing", _raw(spark, source_dir).schema, f"{root}/watch")


def run_sql(spark: SparkSession, source_dir: str, query: str | None = None,
            root: str | None = None) -> DataFrame:
    """Run SQL text over the stored catalog tables; errors propagate to the caller.

    Without ``query`` or ``root``, the tables are loaded first. The default query counts the stored
    titles per type.
    """
    store = _store(spark, root)
    if query is None or root is None:
        loads.load_catalog_tables(store, _raw(spark, source_dir))  # the writes run here
    if query is None:
        query = "SELECT type, count(*) AS titles FROM titles GROUP BY type ORDER BY titles DESC, type"
    return store.sql(query, loads.STORED_TABLES)
