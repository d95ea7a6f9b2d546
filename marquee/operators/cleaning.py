"""Row cleaning operators: sentinels, default fills and deterministic keep-first dedup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[str]:
    """Names of the string-typed columns, optionally limited to ``columns``."""
    wanted = set(columns) if columns is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted)]


def sentinel_to_null(df: DataFrame, sentinel: str = "Unknown",
                     columns: Iterable[str] | None = None) -> DataFrame:
    """Turn string cells exactly equal to ``sentinel`` into NULL.

    Only string columns are compared: comparing an integer with text raises under ANSI mode.
    """
    targets = set(string_columns(df, columns))
    return df.select(*[
        F.when(F.col(c) == F.lit(sentinel), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill NULL cells with per-column labels; columns absent from ``df`` are skipped.

    Empty strings are left alone.
    """
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key in ``order``; all-NULL keys form one group.

    ``row_number() == 1`` lets Spark plan a partial ``WindowGroupLimit`` before the shuffle, so
    each map task forwards at most one row per key: a hot key costs no more shuffle than any other.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
