"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from marquee.functions.dates import (MONTH_NAMES, format_iso_date, month_name, parse_added_date,
                                     parse_stripped_date)
from marquee.functions.duration import category_of_value, duration_category, leading_int
from marquee.functions.numeric import percent_half_up, ratio_half_even, ratio_half_up
from marquee.functions.text import is_sentinel, split_list, strip_unicode

__all__ = [
    "MONTH_NAMES",
    "category_of_value",
    "duration_category",
    "format_iso_date",
    "is_sentinel",
    "leading_int",
    "month_name",
    "parse_added_date",
    "parse_stripped_date",
    "percent_half_up",
    "ratio_half_even",
    "ratio_half_up",
    "split_list",
    "strip_unicode",
]
