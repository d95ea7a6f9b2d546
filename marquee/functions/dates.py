"""Lenient, explicit parsing of the catalog's free-text addition dates.

Accepted shapes, after stripping Unicode white space from both ends:

* ``2021-09-25``                      ISO date
* ``2021-09-25 00:00:00``             ISO date and a valid time of day, which is dropped
* ``September 25, 2021``              English full month name (capital first), day of 1-2 digits
* ``44464``                           exactly five digits: days after 1899-12-30 (spreadsheet serial)

Anything else, including impossible dates such as ``February 30, 2021``, gives NULL.
Each shape is guarded by a regex before a ``try_*`` conversion, so nothing raises under ANSI mode
and Spark's case-insensitive month parsing cannot accept ``september``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col, strip_unicode

# English month names in calendar order; also the output of date_format(d, "MMMM").
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A capitalised word, a day of one or two digits, a comma and a year. Spark then accepts only a
# full English month name for the word, so together they read 'September 5, 2021' but not
# 'september 5, 2021' or 'Sept 5, 2021'.
LONG_DATE = r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}$"
DAY_SERIAL = r"^[0-9]{5}$"
# Day zero of spreadsheet serial dates in the 1900 date system.
SERIAL_EPOCH = _dt.date(1899, 12, 30)


def parse_added_date(c: Column | str) -> Column:
    """Parse one free-text date cell into a DATE, or NULL when it is unreadable."""
    return parse_stripped_date(strip_unicode(_col(c)))


def parse_stripped_date(c: Column | str) -> Column:
    """:func:`parse_added_date` for text already stripped of edge white space.

    Spark does not share a subexpression between the branches of a CASE, so callers that parse a
    column should strip it into its own column first and parse that.
    """
    s = _col(c)
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
        .when(s.rlike(LONG_DATE), F.try_to_date(s, "MMMM d, yyyy"))
        .when(s.rlike(DAY_SERIAL), F.date_add(F.lit(SERIAL_EPOCH), s.cast("int")))
    )


def month_name(d: Column | str) -> Column:
    """Full English month name of a date ('September'); NULL for NULL."""
    return F.date_format(_col(d), "MMMM")


def format_iso_date(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, for text outputs such as CSV; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM-dd")
