"""Multi-valued text columns: split comma lists into one row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_list


def explode_list(df: DataFrame, column: str, value_name: str, keep: Sequence[str] = (),
                 position_name: str | None = None, separator: str = ",") -> DataFrame:
    """One row per token of ``column``, stripped of Unicode white space; NULL lists give nothing.

    Empty tokens and repeats are kept. ``position_name`` adds the 1-based token position.
    """
    tokens = split_list(column, separator)
    if position_name is None:
        return df.select(*keep, F.explode(tokens).alias(value_name))
    return (df.select(*keep, F.posexplode(tokens).alias("__pos", value_name))
              .select(*keep, (F.col("__pos") + 1).cast("int").alias(position_name), value_name))


def drop_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; NULL is dropped too, as in SQL ``NOT IN``."""
    return df.where(~F.col(column).isin(*values))
