"""Aggregation building blocks: counts, conditional counts, shares, top-k and period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import percent_half_up


def count_equal(column: str, value: str) -> Column:
    """Rows whose ``column`` equals ``value`` exactly, as a BIGINT sum; NULL on empty input."""
    return F.sum(F.when(F.col(column) == F.lit(value), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def count_by(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a key. Partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and a final merge."""
    return df.orderBy(*order).limit(k)


def with_share(counts: DataFrame, count_col: str, share_col: str, places: int) -> DataFrame:
    """Add ``100 * count / total`` rounded half up, where total sums ``count_col`` over all rows.

    The total is a scalar subquery over the already aggregated rows, so no window funnels the
    groups into one partition and no join is needed.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, percent_half_up(F.col(count_col), total, places))


def previous_row_change(df: DataFrame, order_col: str, value_col: str,
                        prev_name: str, change_name: str) -> DataFrame:
    """Previous row's value and the difference, in ``order_col`` order; NULL on the first row.

    Meant for small summaries (one row per year): the window has no partition key.
    """
    w = Window.orderBy(F.col(order_col).asc_nulls_first())
    prev = F.lag(value_col).over(w)
    return (df.withColumn(prev_name, prev)
              .withColumn(change_name, F.col(value_col) - F.col(prev_name)))
