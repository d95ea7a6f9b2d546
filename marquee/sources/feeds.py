"""Readers for the raw catalog feeds stored as Parquet tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import strip_unicode

TITLE_ROWS = "title_rows"
PARTNER_LISTINGS = "partner_listings"
WORKBOOK_FILES = "workbook_files"

# Where a delivered title row sat: its delivery file and sheet row. Smaller is earlier.
TITLE_POSITION = ["feed_file", "sheet_row"]
# Where a partner line sat: its listing file and line number.
PARTNER_POSITION = ["listing_file", "line_no"]

# Catalog columns shared by every feed, in delivery order; DateAdded is the raw header.
RAW_CATALOG_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "DateAdded",
    "release_year", "rating", "duration", "listed_in", "description",
]

# A signed integer and nothing else, once white space is stripped.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the source folder; a missing path raises."""
    return spark.read.parquet(table_path(source_dir, name))


def read_title_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered catalog sheet rows: position columns, delivery time and the 12 catalog columns."""
    return read_table(spark, source_dir, TITLE_ROWS)


def lenient_int(c) -> F.Column:
    """Text to INT when it is an optional sign and digits after stripping; otherwise NULL."""
    s = strip_unicode(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def ingest_partner_listings(listings: DataFrame) -> DataFrame:
    """One row per (listing_file, line_no), release_year read leniently, all else unchanged.

    A line read twice is a whole copy of the same line, so any one copy may stand for it.
    """
    cols = [c for c in listings.columns if c not in PARTNER_POSITION]
    return (listings.dropDuplicates(PARTNER_POSITION)
                    .select(*PARTNER_POSITION,
                            *[lenient_int(F.col(c)).alias(c) if c == "release_year" else F.col(c)
                              for c in cols]))


def read_partner_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_partner_listings(read_table(spark, source_dir, PARTNER_LISTINGS))
