"""Cleaning of raw catalog rows into the 17-column catalog.

Order of work, as one lazy plan: normalize column names, sentinel 'Unknown' to NULL, fill default
labels, keep the first row per ``show_id`` by delivery position, then parse the added date and
derive calendar fields, content age and duration category on the surviving rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import month_name, parse_stripped_date
from marquee.functions.duration import category_of_value, leading_int
from marquee.functions.text import strip_unicode
from marquee.operators.cleaning import keep_first
from marquee.operators.names import normalize_column_names, normalize_name
from marquee.sources.feeds import TITLE_POSITION

# Reports are computed against a pinned year so that a rerun on another day stores the same tables.
DEFAULT_AS_OF_YEAR = 2025
SENTINEL = "Unknown"
NOT_AVAILABLE = "Not Available"
NOT_RATED = "Not Rated"
MOVIE = "Movie"
TV_SHOW = "TV Show"
# Labels written into missing cells after the sentinel is removed.
FILL_DEFAULTS = {"director": NOT_AVAILABLE, "cast": NOT_AVAILABLE, "country": NOT_AVAILABLE,
                 "rating": NOT_RATED}

# The 12 catalog columns after name normalization.
CATALOG_INPUT_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
DERIVED_COLUMNS = ["added_year", "added_month", "added_month_name", "content_age",
                   "duration_category"]
CATALOG_COLUMNS = CATALOG_INPUT_COLUMNS + DERIVED_COLUMNS


def prepare_rows(raw: DataFrame, keep: Sequence[str] = TITLE_POSITION) -> DataFrame:
    """Row-level cleaning before dedup: names, sentinel to NULL and default fills.

    Returns ``keep`` (the position columns) followed by the 12 catalog columns, ``date_added``
    still raw text. Renaming, the sentinel rule and the fills are one projection: the same as
    :func:`normalize_column_names`, :func:`sentinel_to_null` and :func:`fill_defaults` in turn.
    """
    source = {normalize_name(c): c for c in raw.columns}
    missing = [c for c in [*keep, *CATALOG_INPUT_COLUMNS] if c not in source]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {raw.columns}")
    if len(source) != len(raw.columns):
        normalize_column_names(raw)  # raises, naming the colliding columns
    strings = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}

    def cleaned(name: str) -> Column:
        c = F.col(source[name])
        if source[name] in strings:
            c = F.when(c == F.lit(SENTINEL), F.lit(None).cast("string")).otherwise(c)
        if name in FILL_DEFAULTS:
            c = F.coalesce(c, F.lit(FILL_DEFAULTS[name]))
        return c.alias(name)

    return raw.select(*[F.col(source[k]).alias(k) for k in keep],
                      *[cleaned(c) for c in CATALOG_INPUT_COLUMNS])


def named_rows(raw: DataFrame, keep: Sequence[str] = TITLE_POSITION) -> DataFrame:
    """``keep`` and the 12 catalog columns under their normalized names, values as delivered."""
    return normalize_column_names(raw).select(*keep, *CATALOG_INPUT_COLUMNS)


def derive_columns(df: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Parse ``date_added`` and add calendar parts, content age and duration category.

    Three projections: the stripped date text and the duration value get their own columns
    first, because Spark does not share a subexpression between the branches of a CASE.
    """
    staged = df.select("*", strip_unicode("date_added").alias("__date_text"),
                       leading_int("duration").alias("__duration_value"))
    parsed = staged.select(*[parse_stripped_date("__date_text").alias(c) if c == "date_added"
                             else F.col(c) for c in df.columns], "__duration_value")
    age = F.lit(as_of_year) - F.col("release_year")
    return parsed.select(
        *df.columns,
        F.year("date_added").cast("int").alias("added_year"),
        F.month("date_added").cast("int").alias("added_month"),
        month_name("date_added").alias("added_month_name"),
        F.when(age < 0, F.lit(0)).otherwise(age).cast("int").alias("content_age"),
        category_of_value("type", "__duration_value", MOVIE, TV_SHOW).alias("duration_category"))


def clean_rows(prepared: DataFrame, order: Sequence[str] = TITLE_POSITION,
               as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Keep-first dedup by ``show_id`` in ``order``, then derived columns; keeps ``order`` columns."""
    kept = keep_first(prepared, ["show_id"], [F.col(c).asc_nulls_first() for c in order])
    return derive_columns(kept, as_of_year)


def clean_catalog_with_position(raw: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR,
                                position: Sequence[str] = TITLE_POSITION) -> DataFrame:
    """The cleaned catalog plus the position columns of each kept row."""
    return clean_rows(prepare_rows(raw, position), position, as_of_year).select(
        *position, *CATALOG_COLUMNS)


def clean_catalog(raw: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR,
                  position: Sequence[str] = TITLE_POSITION) -> DataFrame:
    """Raw delivered rows to the cleaned, deduplicated 17-column catalog."""
    return clean_rows(prepare_rows(raw, position), position, as_of_year).select(*CATALOG_COLUMNS)
