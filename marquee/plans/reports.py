"""Report and dashboard presets of the business queries, and the bundles that write them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.aggregates import count_by, top_k
from marquee.operators.lists import drop_values
from marquee.plans import business


def report_kpi_summary(catalog: DataFrame) -> DataFrame:
    k = business.kpi_figures(catalog, age_places=1)
    return k.select("total_titles", "total_movies", "total_tv_shows", "unique_countries",
                    "unique_directors", F.col("oldest_release_year").alias("oldest_year"),
                    F.col("newest_release_year").alias("newest_year"),
                    F.col("avg_content_age").alias("avg_content_age_yrs"))


def report_content_type(catalog: DataFrame) -> DataFrame:
    return business.type_share(catalog, places=2)


def report_content_per_year(catalog: DataFrame, min_year: int = 2008) -> DataFrame:
    return business.additions_per_year(catalog, min_year=min_year)


def report_ratings(catalog: DataFrame) -> DataFrame:
    return business.rating_share(catalog, places=2, count_name="count")


def report_top_directors(catalog: DataFrame, k: int = 15) -> DataFrame:
    return business.top_directors(catalog, k, count_name="titles_count", with_years=True)


def dashboard_kpis(catalog: DataFrame) -> DataFrame:
    k = business.kpi_figures(catalog, age_places=0)
    return k.select("total_titles", "total_movies", "total_tv_shows", "unique_countries",
                    "unique_directors", "avg_content_age")


def dashboard_content_type(catalog: DataFrame) -> DataFrame:
    return count_by(catalog, ["type"]).orderBy(F.desc("count"), F.asc_nulls_first("type"))


def dashboard_top_countries(catalog: DataFrame, k: int = 10) -> DataFrame:
    return business.top_countries(catalog, k).select(
        "country", F.col("total_titles").alias("total"))


def dashboard_per_year(catalog: DataFrame, min_year: int = 2008) -> DataFrame:
    return business.additions_per_year(catalog, min_year=min_year).select(
        "added_year", F.col("movies_added").alias("movies"),
        F.col("shows_added").alias("tv_shows"), F.col("total_added").alias("total"))


def dashboard_ratings(catalog: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(catalog, ["rating"]), [F.desc("count"), F.asc_nulls_first("rating")], k)


def dashboard_top_genres(genre_summary: DataFrame, k: int = 10) -> DataFrame:
    return business.top_genres(genre_summary, k)


def dashboard_top_directors(catalog: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by(drop_values(catalog, "director", business.PLACEHOLDERS), ["director"],
                      "titles")
    return top_k(counts, [F.desc("titles"), F.asc("director")], k)


def analysis_datasets(catalog: DataFrame, genre_summary: DataFrame) -> dict[str, DataFrame]:
    """The nine named analysis datasets, built from the stored catalog and genre summary."""
    return {
        "KPI_Summary": report_kpi_summary(catalog),
        "Content_Type": report_content_type(catalog),
        "Top_Countries": business.top_countries(catalog, 10),
        "Content_Per_Year": report_content_per_year(catalog),
        "Ratings": report_ratings(catalog),
        "Top_Directors": report_top_directors(catalog, 15),
        "Top_Genres": business.top_genres(genre_summary, 15),
        "Monthly_Additions": business.additions_per_month(catalog),
        "Duration_Categories": business.duration_distribution(catalog),
    }


def dashboard_sets(catalog: DataFrame, genre_summary: DataFrame) -> dict[str, DataFrame]:
    """The seven datasets behind the dashboard's KPI cards, charts and drill-down sheets."""
    return {
        "kpis": dashboard_kpis(catalog),
        "content_type": dashboard_content_type(catalog),
        "top_countries": dashboard_top_countries(catalog),
        "per_year": dashboard_per_year(catalog),
        "ratings": dashboard_ratings(catalog),
        "top_genres": dashboard_top_genres(genre_summary),
        "top_directors": dashboard_top_directors(catalog),
    }
