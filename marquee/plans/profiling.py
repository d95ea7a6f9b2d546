"""Profiles of the raw delivered rows and audits of what cleaning changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_stripped_date
from marquee.functions.text import strip_unicode
from marquee.operators import profiling as prof
from marquee.plans.catalog import CATALOG_COLUMNS, FILL_DEFAULTS, MOVIE, SENTINEL, TV_SHOW
from marquee.sources.feeds import RAW_CATALOG_COLUMNS, TITLE_POSITION


def _flag(cond) -> F.Column:
    """1 where ``cond`` holds, else 0 (also when it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def profile_shape(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.lit(len(RAW_CATALOG_COLUMNS)).alias("total_columns"))


def profile_columns(raw: DataFrame) -> DataFrame:
    return prof.profile_columns(raw, RAW_CATALOG_COLUMNS)


def profile_missing(raw: DataFrame) -> DataFrame:
    return prof.profile_missing(raw, RAW_CATALOG_COLUMNS, SENTINEL, 1)


def profile_distinct(raw: DataFrame) -> DataFrame:
    return prof.profile_distinct(raw, RAW_CATALOG_COLUMNS)


def profile_distinct_approx(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    return prof.profile_distinct(raw, RAW_CATALOG_COLUMNS, approximate=True, rsd=rsd)


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in the 12 catalog columns, and in all columns.

    Delivered rows that share a (feed_file, sheet_row) position are whole copies of each other,
    so whole copies are counted on that narrow key; only the catalog-column count compares rows
    in full.
    """
    return raw.agg(prof.duplicate_count(raw, RAW_CATALOG_COLUMNS).alias("duplicate_rows"),
                   prof.duplicate_count(raw, TITLE_POSITION).alias("whole_copies"))


def preview_rows(raw: DataFrame, n: int = 3) -> DataFrame:
    return prof.preview_rows(raw, TITLE_POSITION, RAW_CATALOG_COLUMNS, n)


def value_counts(raw: DataFrame) -> DataFrame:
    return prof.value_counts(raw, ["type", "rating"])


def release_year_range(raw: DataFrame) -> DataFrame:
    return prof.numeric_range(raw, "release_year", ("min_year", "max_year", "mean_year"))


def profile_raw_catalog(raw: DataFrame) -> DataFrame:
    """The whole raw profile as one record, from a single aggregate over the input."""
    cols = RAW_CATALOG_COLUMNS
    types = prof.column_types(raw, cols)
    strings = [c for c in cols if types[c] == "string"]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)]
    unknowns = [F.count_if(F.col(c) == F.lit(SENTINEL)).alias(f"__unk_{i}")
                for i, c in enumerate(strings)]
    row = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                  prof.duplicate_count(raw, cols).alias("duplicate_rows"),
                  F.count_if(F.col("type") == F.lit(MOVIE)).alias("movies_count"),
                  F.count_if(F.col("type") == F.lit(TV_SHOW)).alias("tvshows_count"),
                  *nulls, *unknowns)
    return row.select(
        "total_rows",
        F.lit(len(cols)).alias("total_columns"),
        F.array(*[F.lit(c) for c in cols]).alias("columns"),
        F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))]).alias("dtypes"),
        "duplicate_rows",
        F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"__null_{i}"))])
        .alias("null_counts"),
        F.create_map(*[x for i, c in enumerate(strings) for x in (F.lit(c), F.col(f"__unk_{i}"))])
        .alias("unknown_counts"),
        "movies_count", "tvshows_count")


def profile_by_feed_file(raw: DataFrame) -> DataFrame:
    """Quality figures per delivery file, counting each (file, sheet row) once.

    Two narrow aggregations (per sheet row, then per file) carry only flags and counts, so a file
    holding a large share of all rows is pre-aggregated on every map task before the shuffle.
    """
    strings = [c for c in RAW_CATALOG_COLUMNS if prof._is_string(raw, c)]
    unknown_cells = sum(_flag(F.col(c) == F.lit(SENTINEL)) for c in strings)
    date_text = F.col("DateAdded")
    unreadable = (date_text.isNotNull() & (date_text != F.lit(SENTINEL))
                  & parse_stripped_date("__date_text").isNull())
    per_row = (raw.withColumn("__date_text", strip_unicode("DateAdded"))
                  .groupBy("feed_file", "sheet_row")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.max("delivered_at").alias("delivered_at"),
                       F.max(F.col("show_id").isNull().cast("int")).alias("null_id"),
                       F.max(unknown_cells).alias("unknown_cells"),
                       F.max(unreadable.cast("int")).alias("unreadable")))
    return (per_row.groupBy("feed_file")
                   .agg(F.max("delivered_at").alias("delivered_at"),
                        F.count(F.lit(1)).alias("rows"),
                        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copied_rows"),
                        F.sum("null_id").cast("bigint").alias("null_ids"),
                        F.sum("unknown_cells").cast("bigint").alias("unknown_cells"),
                        F.sum("unreadable").cast("bigint").alias("unreadable_dates"))
                   .orderBy("feed_file"))


def cleaning_audit(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """What cleaning changed, as (metric, value) rows.

    Sentinels and fills are counted over all input rows before dedup; rows left and NULL dates
    over the cleaned catalog, whose figures enter as scalar subqueries.
    """
    strings = [c for c in RAW_CATALOG_COLUMNS if prof._is_string(raw, c)]
    # NULL cells right after the sentinel became NULL, i.e. before the fills.
    after_replace = sum(((F.col(c).isNull()) | (F.col(c) == F.lit(SENTINEL))).cast("bigint")
                        if c in strings else F.col(c).isNull().cast("bigint")
                        for c in RAW_CATALOG_COLUMNS)
    fills = {c: F.sum(((F.col(c).isNull()) | (F.col(c) == F.lit(SENTINEL))).cast("bigint"))
             for c in FILL_DEFAULTS}
    # One subquery over the cleaned catalog yields both of its figures, so it is deduplicated once.
    cleaned = catalog.select(F.struct(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("date_added").isNull()).alias("null_dates"))
                             ).scalar()
    rows_left, null_dates = cleaned.getField("rows"), cleaned.getField("null_dates")
    figures = raw.agg(
        F.sum(sum(_flag(F.col(c) == F.lit(SENTINEL)) for c in strings)).alias("s"),
        F.sum(after_replace).alias("n"),
        *[v.alias(f"fill_{c}") for c, v in fills.items()],
        F.count(F.lit(1)).alias("rows"))
    metrics = [("sentinels_replaced", F.col("s")), ("null_cells_after_replace", F.col("n"))]
    metrics += [(f"filled_{c}", F.col(f"fill_{c}")) for c in FILL_DEFAULTS]
    metrics += [("duplicates_removed", F.col("rows") - rows_left), ("rows_left", rows_left),
                ("null_dates", null_dates)]
    return figures.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(v, F.lit(0)).cast("bigint").alias("value"))
        for m, v in metrics])))


def cleaning_summary(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).alias("records"),
                       F.lit(len(CATALOG_COLUMNS)).alias("columns"),
                       F.count_if(F.col("type") == F.lit(MOVIE)).alias("movies"),
                       F.count_if(F.col("type") == F.lit(TV_SHOW)).alias("tv_shows"),
                       F.min("date_added").alias("earliest_added"),
                       F.max("date_added").alias("latest_added"))


def conflicting_show_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered with two or more different versions, and the delivery cleaning keeps.

    A version is an id's values in the 12 catalog columns. Only counting versions needs whole
    rows: distinct versions are reduced map-side, then counted per id over narrow rows.
    Deliveries and the kept position come from the narrow position columns alone; rows sharing
    a position are whole copies, so a position belongs to one version.
    """
    ids = raw.where(F.col("show_id").isNotNull())
    versions = (ids.select(*RAW_CATALOG_COLUMNS).distinct()
                   .groupBy("show_id").agg(F.count(F.lit(1)).alias("versions"))
                   .where(F.col("versions") >= 2))
    pos = F.struct(*[F.col(c) for c in TITLE_POSITION])
    positions = (ids.select("show_id", pos.alias("pos"))
                    .groupBy("show_id")
                    .agg(F.count_distinct("pos").alias("deliveries"), F.min("pos").alias("kept")))
    return (versions.join(positions, "show_id")
                    .select("show_id", "versions", "deliveries",
                            F.col("kept.feed_file").alias("kept_file"),
                            F.col("kept.sheet_row").alias("kept_row")))


def catalog_file_contribution(raw: DataFrame, catalog_with_position: DataFrame) -> DataFrame:
    """Per delivery file: rows delivered, distinct ids, and rows the cleaned catalog keeps.

    A file whose rows all repeat earlier deliveries keeps none. Both sides are reduced to one
    narrow row per file before they meet, so the join is tiny.
    """
    show_id = F.when(F.col("show_id") == F.lit(SENTINEL), F.lit(None)).otherwise(F.col("show_id"))
    delivered = raw.groupBy("feed_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(show_id).alias("distinct_ids"))
    kept = catalog_with_position.groupBy("feed_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    return (delivered.join(kept, "feed_file", "left")
                     .select("feed_file", "delivered_at", "rows", "distinct_ids",
                             F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"))
                     .orderBy("delivered_at", "feed_file"))


# Catalog columns compared between the main and the partner feed.
COMPARED_COLUMNS = ["type", "title", "director", "cast", "country", "date_added", "release_year",
                    "rating", "duration", "listed_in", "description"]


def partner_overlap(main_catalog: DataFrame, partner_catalog: DataFrame) -> DataFrame:
    """Ids in both cleaned feeds whose cleaned values differ, with the differing columns named.

    Both sides hold one row per id, so the join on ``show_id`` has no hot key.
    """
    m = main_catalog.select("show_id", *[F.col(c).alias(f"m_{c}") for c in COMPARED_COLUMNS])
    p = partner_catalog.select("show_id", *[F.col(c).alias(f"p_{c}") for c in COMPARED_COLUMNS])
    both = m.join(p, "show_id").where(F.col("show_id").isNotNull())
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]))
    return (both.select("show_id", differs.alias("cols"), F.col("m_title").alias("main_title"),
                        F.col("p_title").alias("partner_title"))
                .where(F.size("cols") > 0)
                .select("show_id", F.size("cols").cast("int").alias("differing_count"),
                        F.array_join("cols", ",").alias("differing_columns"),
                        "main_title", "partner_title"))
