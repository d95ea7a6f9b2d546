"""Column functions: date parsing, duration reading and bucketing, names, rounding, lists."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.functions.dates import parse_added_date
from marquee.functions.duration import duration_category, leading_int
from marquee.functions.numeric import percent_half_up, ratio_half_even, ratio_half_up
from marquee.functions.text import split_list, strip_unicode
from marquee.operators.names import normalize_column_names, normalize_name

D = dt.date
DATE_CASES = [
    ("September 25, 2021", D(2021, 9, 25)),
    ("September 5, 2021", D(2021, 9, 5)),
    ("September 05, 2021", D(2021, 9, 5)),
    ("  January 5, 2019\t", D(2019, 1, 5)),
    ("2021-09-25", D(2021, 9, 25)),
    ("2021-09-25 00:00:00", D(2021, 9, 25)),
    ("2021-09-25 23:59:59", D(2021, 9, 25)),
    ("44464", D(2021, 9, 25)),
    ("\t44464 ", D(2021, 9, 25)),
    ("2021-09-25 24:00:00", None),
    ("February 30, 2021", None),
    ("2021-02-30", None),
    ("31/12/2019", None),
    ("2020/07/04", None),
    ("2021-09-25T10:00:00Z", None),
    ("september 5, 2021", None),
    ("Sept 5 2020", None),
    ("Sept 5, 2020", None),
    ("Sep 5, 2020", None),
    ("SEPTEMBER 5, 2021", None),
    ("Mayday 5, 2021", None),
    ("May 5, 2021", D(2021, 5, 5)),
    ("\u00a0\u2003May 5, 2021\u3000", D(2021, 5, 5)),
    ("September  5, 2021", None),
    ("2021-9-5", None),
    ("4446", None),
    ("444640", None),
    ("Unknown", None),
    ("TBD", None),
    ("", None),
    ("0", None),
    (None, None),
]


def test_parse_added_date(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATE_CASES)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", parse_added_date("s").alias("d")).collect()}
    for i, (text, want) in enumerate(DATE_CASES):
        assert got[i] == want, text


DURATION_CASES = [
    # (type, duration, value, category)
    ("Movie", "59 min", 59, "Short Film"),
    ("Movie", "60 min", 60, "Standard"),
    ("Movie", "99 min", 99, "Standard"),
    ("Movie", "100 min", 100, "Long Film"),
    ("Movie", "149 min", 149, "Long Film"),
    ("Movie", "150 min", 150, "Epic"),
    ("Movie", " 95 min ", 95, "Standard"),
    ("Movie", " 95 min", 95, "Standard"),
    ("Movie", "95", 95, "Standard"),
    ("Movie", "95.5 min", None, "Unknown"),
    ("Movie", "95min", None, "Unknown"),
    ("Movie", "", None, "Unknown"),
    ("Movie", None, None, "Unknown"),
    ("TV Show", "1 Season", 1, "Mini-Series"),
    ("TV Show", "0 Seasons", 0, "Short Series"),
    ("TV Show", "-2 Seasons", -2, "Short Series"),
    ("TV Show", "+3 Seasons", 3, "Short Series"),
    ("TV Show", "4 Seasons", 4, "Medium Series"),
    ("TV Show", "6 Seasons", 6, "Medium Series"),
    ("TV Show", "7 Seasons", 7, "Long-Running"),
    ("TV Show", "74 min", 74, "Long-Running"),
    ("Movie ", "90 min", 90, "Unknown"),
    ("movie", "90 min", 90, "Unknown"),
    ("TV show", "2 Seasons", 2, "Unknown"),
    ("Special", "45 min", 45, "Unknown"),
    (None, "45 min", 45, "Unknown"),
]


def test_duration_value_and_category(spark):
    df = spark.createDataFrame([(i, t, d) for i, (t, d, _, _) in enumerate(DURATION_CASES)],
                               "i int, t string, d string")
    rows = df.select("i", leading_int("d").alias("v"), duration_category("t", "d").alias("c")).collect()
    got = {r.i: (r.v, r.c) for r in rows}
    for i, (t, d, v, c) in enumerate(DURATION_CASES):
        assert got[i] == (v, c), (t, d)


@pytest.mark.parametrize("name,expected", [
    ("DateAdded", "date_added"),
    ("Show ID", "show_id"),
    ("  feed_file ", "feed_file"),
    ("modificationTime", "modification_time"),
    ("release_year", "release_year"),
    ("listedIn2", "listed_in2"),
    ("Top10List", "top10_list"),
])
def test_normalize_name(name, expected):
    assert normalize_name(name) == expected


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`DateAdded` int, `date_added` int")
    with pytest.raises(ValueError, match="date_added"):
        normalize_column_names(df)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (1, 3), (2, 3), (0, 5), (7, 0)],
                               "n long, d long")
    rows = df.select(ratio_half_up("n", "d", 2).alias("up"), ratio_half_even("n", "d", 2).alias("even"),
                     percent_half_up("n", "d", 1).alias("pct")).collect()
    assert [r.up for r in rows] == [0.13, 0.38, 0.63, 0.33, 0.67, 0.0, None]
    assert [r.even for r in rows] == [0.12, 0.38, 0.62, 0.33, 0.67, 0.0, None]
    assert [r.pct for r in rows] == [12.5, 37.5, 62.5, 33.3, 66.7, 0.0, None]


def test_strip_and_split(spark):
    df = spark.createDataFrame([("\tIndia, France , ,Peru,",), (None,), ("",)], "s string")
    rows = df.select(strip_unicode("s").alias("t"), split_list("s").alias("parts")).collect()
    assert rows[0].t == "India, France , ,Peru,"
    assert rows[0].parts == ["India", "France", "", "Peru", ""]
    assert rows[1].parts is None
    assert rows[2].parts == [""]
