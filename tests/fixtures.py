"""A 16-row raw catalog covering every bucket boundary and kind of dirt, with known results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = ("feed_file string, sheet_row bigint, delivered_at timestamp_ntz, show_id string, "
              "type string, title string, director string, `cast` string, country string, "
              "DateAdded string, release_year int, rating string, duration string, "
              "listed_in string, description string")

# (show_id, type, title, director, country, DateAdded, release_year, rating, duration, listed_in)
GOLDEN_ROWS = [
    ("s1", "Movie", "A", "Ann", "India", "September 25, 2021", 2020, "PG", "59 min", "Drama, Comedy"),
    ("s2", "Movie", "B", "Ann", "India, France", "2021-09-01", 2020, "PG", "60 min", "Drama"),
    ("s3", "Movie", "C", "Unknown", "France,", " January 5, 2019", 1995, "R", "99 min", "Drama,"),
    ("s4", "Movie", "Unknown", "Ann, Bo", "Unknown", "44464", 2030, "Unknown", "100 min", None),
    ("s5", "Movie", "E", None, None, "not a date", None, None, "149 min", "Comedy"),
    ("s6", "Movie", "F", "Bo", "India", "2007-12-31", 2005, "R", "150 min", "Action"),
    ("s7", "TV Show", "G", "Ann", "Japan", "2019-01-20", 2018, "TV-MA", "1 Season", "Drama"),
    ("s8", "TV Show", "H", "", "", "2019-03-02", 2018, "TV-MA", "3 Seasons", "Kids"),
    ("s9", "TV Show", "I", "Bo", "Japan", "2021-03-02", 2021, "TV-MA", "4 Seasons", "Kids"),
    ("s10", "TV Show", "J", "Unknown", "India", None, 2015, "TV-MA", "6 Seasons", "Kids"),
    ("s11", "TV Show", "K", "Unknown", "Japan", "2008-01-01", 2000, "PG", "7 Seasons", "Drama"),
    ("s12", "TV Show", "L", "Unknown", "France", "February 30, 2021", 2010, "PG", "0 Seasons", "Comedy"),
    ("s13", "Movie", "M", "Cy", "India", "2021-12-31", 2020, "R", "90.5 min", "Action"),
    ("s14", "Special", "N", "Cy", "India", "2021-12-01", 2021, "R", "45 min", "Comedy"),
    ("s1", "Movie", "A", "Ann", "India", "September 25, 2021", 2020, "PG", "59 min", "Drama, Comedy"),
    ("s2", "TV Show", "B2", "Zed", "Peru", "2020-01-01", 2019, "R", "2 Seasons", "Kids"),
]

DELIVERED = dt.datetime(2021, 1, 1, 12, 0, 0)


def golden_raw(spark: SparkSession) -> DataFrame:
    """The fixture as delivered title rows: one file, sheet rows 2 to 17 in table order."""
    rows = [("golden.xlsx", i + 2, DELIVERED, sid, typ, title, director, "X", country, date, year,
             rating, duration, listed, "X")
            for i, (sid, typ, title, director, country, date, year, rating, duration, listed)
            in enumerate(GOLDEN_ROWS)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


D = dt.date
# show_id -> (date_added, content_age, duration_category) with as_of_year 2025.
GOLDEN_DERIVED = {
    "s1": (D(2021, 9, 25), 5, "Short Film"),
    "s2": (D(2021, 9, 1), 5, "Standard"),
    "s3": (D(2019, 1, 5), 30, "Standard"),
    "s4": (D(2021, 9, 25), 0, "Long Film"),
    "s5": (None, None, "Long Film"),
    "s6": (D(2007, 12, 31), 20, "Epic"),
    "s7": (D(2019, 1, 20), 7, "Mini-Series"),
    "s8": (D(2019, 3, 2), 7, "Short Series"),
    "s9": (D(2021, 3, 2), 4, "Medium Series"),
    "s10": (None, 10, "Medium Series"),
    "s11": (D(2008, 1, 1), 25, "Long-Running"),
    "s12": (None, 15, "Short Series"),
    "s13": (D(2021, 12, 31), 5, "Unknown"),
    "s14": (D(2021, 12, 1), 4, "Unknown"),
}
