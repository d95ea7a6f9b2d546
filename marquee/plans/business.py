"""Business queries over the cleaned catalog: shares, rankings, yearly and monthly additions, KPIs.

Limits, decimal places and lower year bounds are arguments, so the report and dashboard presets
reuse these functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import ratio_half_up
from marquee.operators.aggregates import count_by, count_equal, previous_row_change, top_k, with_share
from marquee.operators.lists import drop_values
from marquee.plans.catalog import MOVIE, NOT_AVAILABLE, TV_SHOW

# Entries that name nobody or nowhere in the unsplit director and country columns.
PLACEHOLDERS = [NOT_AVAILABLE, ""]


def total_titles(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).alias("total_titles"))


def type_share(catalog: DataFrame, places: int = 1) -> DataFrame:
    """Titles and percentage per type (NULL is a group), largest first."""
    counts = count_by(catalog, ["type"], "total").withColumnRenamed("type", "content_type")
    return (with_share(counts, "total", "percentage", places)
            .orderBy(F.desc("total"), F.asc_nulls_first("content_type")))


def rating_share(catalog: DataFrame, places: int = 1, count_name: str = "total") -> DataFrame:
    """Titles and percentage per rating, largest first."""
    counts = count_by(catalog, ["rating"], count_name)
    return (with_share(counts, count_name, "pct", places)
            .orderBy(F.desc(count_name), F.asc_nulls_first("rating")))


def _type_split(total_name: str, movies_name: str, shows_name: str) -> list[Column]:
    return [F.count(F.lit(1)).alias(total_name),
            count_equal("type", MOVIE).alias(movies_name),
            count_equal("type", TV_SHOW).alias(shows_name)]


def top_countries(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` unsplit country entries with most titles, with the movie and show split."""
    counts = (drop_values(catalog, "country", PLACEHOLDERS)
              .groupBy("country").agg(*_type_split("total_titles", "movies", "tv_shows")))
    return top_k(counts, [F.desc("total_titles"), F.asc("country")], k)


def additions_per_year(catalog: DataFrame, min_year: int | None = None) -> DataFrame:
    """Additions per non-NULL added_year, ascending, optionally from ``min_year`` on."""
    cond = F.col("added_year").isNotNull()
    if min_year is not None:
        cond = cond & (F.col("added_year") >= min_year)
    return (catalog.where(cond).groupBy("added_year")
                   .agg(*_type_split("total_added", "movies_added", "shows_added"))
                   .orderBy("added_year"))


def _sorted_distinct_types() -> Column:
    """Distinct non-NULL types, sorted by code point and joined by ','; NULL if there are none.

    The set per group is bounded by the number of type values.
    """
    types = F.array_sort(F.collect_set("type"))
    return F.when(F.size(types) > 0, F.array_join(types, ","))


def top_directors(catalog: DataFrame, k: int = 15, count_name: str = "titles_directed",
                  with_years: bool = False) -> DataFrame:
    """The ``k`` unsplit director entries with most titles and the content types they cover."""
    aggs = [F.count(F.lit(1)).alias(count_name), _sorted_distinct_types().alias("content_types")]
    if with_years:
        aggs += [F.min("release_year").alias("first_title_year"),
                 F.max("release_year").alias("latest_title_year")]
    counts = drop_values(catalog, "director", PLACEHOLDERS).groupBy("director").agg(*aggs)
    return top_k(counts, [F.desc(count_name), F.asc("director")], k)


def additions_per_month(catalog: DataFrame) -> DataFrame:
    """Additions per calendar month over all years, in month order."""
    return (catalog.where(F.col("added_month").isNotNull())
                   .groupBy("added_month", "added_month_name")
                   .agg(F.count(F.lit(1)).alias("total_added"))
                   .orderBy("added_month"))


def duration_distribution(catalog: DataFrame) -> DataFrame:
    """Titles per (type, duration_category)."""
    return (count_by(catalog, ["type", "duration_category"])
            .orderBy(F.asc_nulls_first("type"), F.desc("count"), F.asc("duration_category")))


def _mean_half_up(column: str, places: int) -> Column:
    return ratio_half_up(F.sum(column), F.count(column), places)


def age_by_type(catalog: DataFrame) -> DataFrame:
    """Mean (1 place, half up), newest and oldest content age per type."""
    return catalog.groupBy("type").agg(
        _mean_half_up("content_age", 1).alias("avg_age_years"),
        F.min("content_age").alias("newest_content_age"),
        F.max("content_age").alias("oldest_content_age"))


def top_release_years(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` release years (NULL is a year) with most titles."""
    counts = count_by(catalog, ["release_year"], "titles_released")
    return top_k(counts, [F.desc("titles_released"), F.asc_nulls_first("release_year")], k)


def kpi_figures(catalog: DataFrame, age_places: int = 1, approximate: bool = False,
                rsd: float = 0.02) -> DataFrame:
    """One row of headline figures; distinct counts use whole, unsplit texts.

    ``approximate`` swaps the three exact distinct counts for HyperLogLog++ estimates with
    relative standard deviation ``rsd``; everything else stays exact.
    """
    distinct = ((lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct)
    return catalog.agg(
        F.count(F.lit(1)).alias("total_titles"),
        count_equal("type", MOVIE).alias("total_movies"),
        count_equal("type", TV_SHOW).alias("total_tv_shows"),
        distinct("country").cast("bigint").alias("unique_countries"),
        distinct("director").cast("bigint").alias("unique_directors"),
        distinct("rating").cast("bigint").alias("unique_ratings"),
        F.min("release_year").alias("oldest_release_year"),
        F.max("release_year").alias("newest_release_year"),
        _mean_half_up("content_age", age_places).alias("avg_content_age"))


def kpi_summary(catalog: DataFrame) -> DataFrame:
    return kpi_figures(catalog)


def kpi_summary_approx(catalog: DataFrame, rsd: float = 0.02) -> DataFrame:
    return kpi_figures(catalog, approximate=True, rsd=rsd)


def yoy_growth(year_summary: DataFrame) -> DataFrame:
    """Change in titles added against the previous row of the yearly summary."""
    df = year_summary.select("added_year", F.col("total_content").alias("total_added"))
    return previous_row_change(df, "added_year", "total_added", "prev_year", "yoy_growth")


def top_genres(genre_summary: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` rows of the stored genre summary."""
    return top_k(genre_summary.select("genre", "count"),
                 [F.desc("count"), F.asc_nulls_first("genre")], k)
