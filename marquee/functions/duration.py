"""Duration reading and bucketing as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE_CLASS, _col

# Optional leading white space, an optional sign and ASCII digits, then white space or the end.
# '95 min' and '3 Seasons' read; '95.5 min' and '95min' do not.
LEADING_INT = "^" + WHITESPACE_CLASS + "*([+-]?[0-9]+)(?:" + WHITESPACE_CLASS + "|$)"

# Movie length buckets in minutes: (exclusive upper bound, label); longer is EPIC_FILM.
MOVIE_BUCKETS = [(60, "Short Film"), (100, "Standard"), (150, "Long Film")]
EPIC_FILM = "Epic"
# Show length buckets in seasons: (inclusive upper bound, label); one season is MINI_SERIES.
MINI_SERIES = "Mini-Series"
SHOW_BUCKETS = [(3, "Short Series"), (6, "Medium Series")]
LONG_RUNNING = "Long-Running"
UNKNOWN_CATEGORY = "Unknown"


def leading_int(c: Column | str) -> Column:
    """The integer at the start of a duration text, ignoring its unit; NULL if there is none."""
    return F.regexp_extract(_col(c), LEADING_INT, 1).try_cast("bigint")


def duration_category(type_col: Column | str, duration_col: Column | str,
                      movie_type: str = "Movie", show_type: str = "TV Show") -> Column:
    """Bucket a title's length: movies by minutes, shows by seasons, anything else 'Unknown'."""
    return category_of_value(type_col, leading_int(duration_col), movie_type, show_type)


def category_of_value(type_col: Column | str, value_col: Column | str,
                      movie_type: str = "Movie", show_type: str = "TV Show") -> Column:
    """:func:`duration_category` from an already read duration value.

    Spark does not share a subexpression between the branches of a CASE, so reading the value
    into its own column first saves re-running the regex in every branch.
    """
    t = _col(type_col)
    v = _col(value_col)
    movie = t == F.lit(movie_type)
    show = t == F.lit(show_type)
    expr = F.when(v.isNull(), F.lit(UNKNOWN_CATEGORY))
    for bound, label in MOVIE_BUCKETS:
        expr = expr.when(movie & (v < bound), F.lit(label))
    expr = expr.when(movie, F.lit(EPIC_FILM))
    expr = expr.when(show & (v == 1), F.lit(MINI_SERIES))
    for bound, label in SHOW_BUCKETS:
        expr = expr.when(show & (v <= bound), F.lit(label))
    expr = expr.when(show, F.lit(LONG_RUNNING))
    return expr.otherwise(F.lit(UNKNOWN_CATEGORY))
