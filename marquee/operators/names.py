"""Column-name normalization to snake_case."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def normalize_name(name: str) -> str:
    """Strip, split camel case with '_', lower-case, and turn spaces into '_'.

    'DateAdded' -> 'date_added', 'Show ID' -> 'show_id'; snake_case names are unchanged.
    """
    s = _CAMEL_BOUNDARY.sub("_", name.strip())
    return s.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; raise if two names collide."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, names):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both normalize to {dst!r}")
        seen[dst] = src
    return df.toDF(*names)


NAME_MAPPING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("normalized_name", T.StringType()),
])


def column_name_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its position, source name and normalized name.

    Only the schemas are read, so this costs nothing per row of data.
    """
    rows = [
        (table, pos, col, normalize_name(col))
        for table, df in tables.items()
        for pos, col in enumerate(df.columns, start=1)
    ]
    return spark.createDataFrame(rows, NAME_MAPPING_SCHEMA)
