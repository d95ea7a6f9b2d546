"""Stored summary tables and the exploded country and genre views of the cleaned catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_list
from marquee.operators.aggregates import count_by, count_equal, top_k
from marquee.operators.lists import drop_values, explode_list
from marquee.plans.catalog import MOVIE, NOT_AVAILABLE, TV_SHOW

# Country pieces that name no country.
NON_COUNTRIES = [NOT_AVAILABLE, ""]


def title_countries(catalog: DataFrame) -> DataFrame:
    """One row per listed country of each title: (show_id, token_pos, country)."""
    return explode_list(catalog, "country", "country", keep=["show_id"], position_name="token_pos")


def title_genres(catalog: DataFrame) -> DataFrame:
    """One row per listed genre of each title: (show_id, token_pos, genre); empty pieces kept."""
    return explode_list(catalog, "listed_in", "genre", keep=["show_id"], position_name="token_pos")


def summary_by_year(catalog: DataFrame) -> DataFrame:
    """Per non-NULL added_year: titles with an id, movies and TV shows; ascending years."""
    return (catalog.where(F.col("added_year").isNotNull())
                   .groupBy("added_year")
                   .agg(F.count("show_id").alias("total_content"),
                        count_equal("type", MOVIE).alias("movies"),
                        count_equal("type", TV_SHOW).alias("tv_shows"))
                   .orderBy("added_year"))


def summary_by_country(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` individual countries with the most listings (split, stripped, placeholders out)."""
    pieces = drop_values(explode_list(catalog, "country", "country"), "country", NON_COUNTRIES)
    counts = count_by(pieces, ["country"], "content_count")
    return top_k(counts, [F.desc("content_count"), F.asc("country")], k)


def summary_by_rating(catalog: DataFrame) -> DataFrame:
    """Titles per rating value, 'Not Rated' included; largest first."""
    return count_by(catalog, ["rating"]).orderBy(F.desc("count"), F.asc_nulls_first("rating"))


def summary_by_genre(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` individual genres with the most listings; the empty genre '' counts."""
    counts = count_by(explode_list(catalog, "listed_in", "genre"), ["genre"])
    return top_k(counts, [F.desc("count"), F.asc_nulls_first("genre")], k)


def summary_top_directors(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` unsplit director entries on most titles, 'Not Available' left out."""
    counts = count_by(drop_values(catalog, "director", [NOT_AVAILABLE]), ["director"],
                      "titles_directed")
    return top_k(counts, [F.desc("titles_directed"), F.asc("director")], k)


def genre_by_year(catalog: DataFrame) -> DataFrame:
    """Genre pieces per (added_year, genre), all pairs, for trend charts."""
    pieces = explode_list(catalog.where(F.col("added_year").isNotNull()), "listed_in", "genre",
                          keep=["added_year"])
    return count_by(pieces, ["added_year", "genre"], "titles").orderBy("added_year", "genre")


def country_type_split(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` individual countries with most listings, with the movie and show split."""
    pieces = drop_values(explode_list(catalog, "country", "country", keep=["type"]),
                         "country", NON_COUNTRIES)
    counts = pieces.groupBy("country").agg(F.count(F.lit(1)).alias("total_titles"),
                                           count_equal("type", MOVIE).alias("movies"),
                                           count_equal("type", TV_SHOW).alias("tv_shows"))
    return top_k(counts, [F.desc("total_titles"), F.asc("country")], k)


def drilldown_totals(catalog: DataFrame) -> DataFrame:
    """Titles per genre, country and year of addition, with all subtotals and the grand total.

    NULL stands for all titles. A title with several genres or countries counts once in every total that
    covers it: each title gives one row for every combination of its own values and NULL, and these
    are then only counted.
    """
    def own(values: Column, none: list[str]) -> Column:
        listed = F.array_distinct(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: ~v.isin(*none)))
        return F.array_append(listed, F.lit(None).cast("string"))

    year = F.array_distinct(F.array("added_year", F.lit(None).cast("int")))
    titles = catalog.select("type", own(split_list("listed_in"), [""]).alias("genres"), own(split_list("country"), NON_COUNTRIES).alias("countries"), year.alias("years"))
    cells = (titles.select("*", F.explode("genres").alias("genre")).select("*", F.explode("countries").alias("country"))
                   .select("type", "genre", "country", F.explode("years").alias("added_year")))
    return cells.groupBy("genre", "country", "added_year").agg(
        F.count("*").alias("titles"), count_equal("type", MOVIE).alias("movies"), count_equal("type", TV_SHOW).alias("tv_shows"))
