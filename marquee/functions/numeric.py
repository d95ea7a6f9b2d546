"""Exact rounding of ratios of non-negative integer counts.

Floating-point rounding differs between engines at exact ties (1.005 -> 1.01 or 1.0). Shares and
means here are ratios ``n / d`` of integer counts, so they are rounded with integer arithmetic and
only the final quotient is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col


def _div(a: Column, b: Column) -> Column:
    """Integer division (SQL ``div``), exact for longs."""
    return F.call_function("div", a, b)


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    scale = 10 ** places
    q = _div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d != 0, q.cast("double") / F.lit(float(scale)))


def ratio_half_even(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, exact halves to the even digit."""
    n, d = _col(num).cast("bigint") * F.lit(10 ** places), _col(den).cast("bigint")
    q = _div(n, d)
    r = n - q * d
    bump = F.when((r * 2 > d) | ((r * 2 == d) & (q % 2 == 1)), F.lit(1)).otherwise(F.lit(0))
    return F.when(d != 0, (q + bump).cast("double") / F.lit(float(10 ** places)))


def percent_half_up(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` rounded half up, computed exactly from the counts."""
    return ratio_half_up(_col(part).cast("bigint") * F.lit(100), whole, places)
