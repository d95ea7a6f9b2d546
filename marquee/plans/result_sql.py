"""DuckDB SQL stating what the catalog jobs return, used to test them.

Each constant is one statement over the raw tables registered as views under their own names
(``title_rows``, ``partner_listings``). The statements are written from the job descriptions, not
from the Spark plans, so a test that compares the two checks one against the other.
"""

from __future__ import annotations

AS_OF_YEAR = 2025

# Unicode white space: RE2's \s is ASCII only, so vertical tab, NEL and the separators are added.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
MONTHS = ("January|February|March|April|May|June|July|August|September|October|November|"
          "December")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def parsed_date(stripped: str) -> str:
    """DATE read from already stripped text, or NULL."""
    s = stripped
    return f"""CASE
      WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE)
      WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN TRY_CAST(substr({s}, 1, 10) AS DATE)
      WHEN regexp_full_match({s}, '({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')
        THEN CAST(try_strptime({s}, '%B %d, %Y') AS DATE)
      WHEN regexp_full_match({s}, '[0-9]{{5}}') THEN DATE '1899-12-30' + CAST({s} AS INTEGER)
    END"""


def duration_value(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{WS}*([+-]?[0-9]+)(?:{WS}|$)', 1) AS BIGINT)"


def duration_bucket(type_expr: str, duration_expr: str) -> str:
    v = duration_value(duration_expr)
    t = type_expr
    return f"""CASE
      WHEN {v} IS NULL THEN 'Unknown'
      WHEN {t} = 'Movie' AND {v} < 60 THEN 'Short Film'
      WHEN {t} = 'Movie' AND {v} < 100 THEN 'Standard'
      WHEN {t} = 'Movie' AND {v} < 150 THEN 'Long Film'
      WHEN {t} = 'Movie' THEN 'Epic'
      WHEN {t} = 'TV Show' AND {v} = 1 THEN 'Mini-Series'
      WHEN {t} = 'TV Show' AND {v} <= 3 THEN 'Short Series'
      WHEN {t} = 'TV Show' AND {v} <= 6 THEN 'Medium Series'
      WHEN {t} = 'TV Show' THEN 'Long-Running'
      ELSE 'Unknown'
    END"""


def _prepared(source: str, date_col: str, extra: str) -> str:
    """Sentinel to NULL and default fills over one raw feed."""
    return f"""SELECT {extra},
      NULLIF(show_id, 'Unknown') AS show_id, NULLIF("type", 'Unknown') AS "type",
      NULLIF(title, 'Unknown') AS title,
      COALESCE(NULLIF(director, 'Unknown'), 'Not Available') AS director,
      COALESCE(NULLIF("cast", 'Unknown'), 'Not Available') AS "cast",
      COALESCE(NULLIF(country, 'Unknown'), 'Not Available') AS country,
      NULLIF({date_col}, 'Unknown') AS date_text, release_year,
      COALESCE(NULLIF(rating, 'Unknown'), 'Not Rated') AS rating,
      NULLIF(duration, 'Unknown') AS duration, NULLIF(listed_in, 'Unknown') AS listed_in,
      NULLIF(description, 'Unknown') AS description
    FROM {source}"""


def _derived(kept: str, extra: str = "") -> str:
    """The 17 catalog columns from kept prepared rows."""
    return f"""SELECT {extra} show_id, "type", title, director, "cast", country, date_added,
      release_year, rating, duration, listed_in, description,
      CAST(year(date_added) AS INTEGER) AS added_year,
      CAST(month(date_added) AS INTEGER) AS added_month,
      strftime(date_added, '%B') AS added_month_name,
      CAST(CASE WHEN {AS_OF_YEAR} - release_year < 0 THEN 0 ELSE {AS_OF_YEAR} - release_year END AS INTEGER)
        AS content_age,
      {duration_bucket('"type"', 'duration')} AS duration_category
    FROM (SELECT *, {parsed_date('date_stripped')} AS date_added
          FROM (SELECT *, {strip('date_text')} AS date_stripped FROM ({kept})))"""


_KEPT_TITLES = f"""SELECT * FROM ({_prepared('title_rows', 'DateAdded', 'feed_file, sheet_row')})
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY feed_file, sheet_row) = 1"""

CATALOG_COLUMNS = ('show_id, "type", title, director, "cast", country, date_added, release_year, '
                   'rating, duration, listed_in, description, added_year, added_month, '
                   'added_month_name, content_age, duration_category')

# The cleaned catalog with the kept row's position.
CLEAN_CATALOG_WITH_POSITION_SQL = _derived(_KEPT_TITLES, "feed_file, sheet_row,")
CLEAN_CATALOG_SQL = f"SELECT {CATALOG_COLUMNS} FROM ({CLEAN_CATALOG_WITH_POSITION_SQL})"


def over_catalog(body: str) -> str:
    """``body`` may name ``clean_catalog``."""
    return f"WITH clean_catalog AS ({CLEAN_CATALOG_SQL}) {body}"


def half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (f"CASE WHEN ({den}) <> 0 THEN CAST((2 * ({num}) * {scale} + ({den})) // (2 * ({den})) "
            f"AS DOUBLE) / {scale} END")


def half_even(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    n, d = f"(({num}) * {scale})", f"({den})"
    return (f"CASE WHEN {d} <> 0 THEN CAST(CASE WHEN 2 * ({n} % {d}) > {d} OR "
            f"(2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) THEN {n} // {d} + 1 "
            f"ELSE {n} // {d} END AS DOUBLE) / {scale} END")


def _count_eq(col: str, value: str) -> str:
    return f"CAST(sum(CASE WHEN {col} = '{value}' THEN 1 ELSE 0 END) AS BIGINT)"


def _pieces(column: str, alias: str, keep: str) -> str:
    """Comma pieces of ``column``, stripped, with their 1-based position."""
    return f"""SELECT {keep}, CAST(generate_subscripts(parts, 1) AS INTEGER) AS token_pos,
        {strip('unnest(parts)')} AS {alias}
      FROM (SELECT {keep}, string_split({column}, ',') AS parts FROM clean_catalog
            WHERE {column} IS NOT NULL)"""


# Cleaning --------------------------------------------------------------------------------------

PARSE_ADDED_DATES_SQL = f"""SELECT DateAdded, {parsed_date(strip('DateAdded'))} AS date_added
  FROM (SELECT DISTINCT DateAdded FROM title_rows WHERE DateAdded IS NOT NULL)"""

DURATION_CATEGORY_SQL = f"""SELECT "type", duration, {duration_value('duration')} AS duration_value,
    {duration_bucket('"type"', 'duration')} AS duration_category
  FROM (SELECT DISTINCT NULLIF("type", 'Unknown') AS "type", NULLIF(duration, 'Unknown') AS duration
        FROM title_rows)"""

NORMALIZE_COLUMN_NAMES_SQL = r"""SELECT table_name, CAST(ordinal_position AS INTEGER) AS position,
    column_name AS source_name,
    replace(lower(regexp_replace(trim(column_name), '([a-z0-9])([A-Z])', '\1_\2', 'g')), ' ', '_')
      AS normalized_name
  FROM information_schema.columns
  WHERE table_name IN ('title_rows', 'partner_listings')"""

_LENIENT_YEAR = (f"CASE WHEN regexp_full_match({strip('release_year')}, '[+-]?[0-9]+') "
                 f"THEN TRY_CAST({strip('release_year')} AS INTEGER) END")

INGEST_PARTNER_LISTINGS_SQL = f"""SELECT DISTINCT listing_file, line_no, show_id, "type", title,
    director, "cast", country, date_added, {_LENIENT_YEAR} AS release_year, rating, duration,
    listed_in, description
  FROM partner_listings"""

_COMBINED_KEPT = f"""SELECT * FROM (
      {_prepared('title_rows', 'DateAdded', "0 AS feed_rank, feed_file AS file, sheet_row AS line, 'title_rows' AS source")}
      UNION ALL
      {_prepared(f'({INGEST_PARTNER_LISTINGS_SQL})', 'date_added', "1 AS feed_rank, listing_file AS file, line_no AS line, 'partner_listings' AS source")})
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY feed_rank, file, line) = 1"""

CLEAN_COMBINED_CATALOG_SQL = (f"SELECT {CATALOG_COLUMNS}, source FROM "
                              f"({_derived(_COMBINED_KEPT, 'source,')})")

MOVIES_SUBSET_SQL = over_catalog("SELECT * FROM clean_catalog WHERE \"type\" = 'Movie'")
TV_SHOWS_SUBSET_SQL = over_catalog("SELECT * FROM clean_catalog WHERE \"type\" = 'TV Show'")

_EXPORT_TEXT = {"title", "director", "cast", "country", "duration", "listed_in", "description",
                "show_id", "type", "rating", "added_month_name", "duration_category"}
CLEAN_AND_EXPORT_CSV_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY date_added NULLS FIRST,
      feed_file, sheet_row) AS BIGINT) AS export_pos,
    NULLIF(show_id, '') AS show_id, NULLIF("type", '') AS "type", NULLIF(title, '') AS title,
    NULLIF(director, '') AS director, NULLIF("cast", '') AS "cast", NULLIF(country, '') AS country,
    strftime(date_added, '%Y-%m-%d') AS date_added, release_year, NULLIF(rating, '') AS rating,
    NULLIF(duration, '') AS duration, NULLIF(listed_in, '') AS listed_in,
    NULLIF(description, '') AS description, added_year, added_month, added_month_name,
    content_age, duration_category
  FROM ({CLEAN_CATALOG_WITH_POSITION_SQL})"""

TITLE_COUNTRIES_SQL = over_catalog(_pieces("country", "country", "show_id"))
TITLE_GENRES_SQL = over_catalog(_pieces("listed_in", "genre", "show_id"))

# Summaries -------------------------------------------------------------------------------------

_SUMMARY_BY_YEAR = f"""SELECT added_year, CAST(count(show_id) AS BIGINT) AS total_content,
    {_count_eq('"type"', 'Movie')} AS movies, {_count_eq('"type"', 'TV Show')} AS tv_shows
  FROM clean_catalog WHERE added_year IS NOT NULL GROUP BY added_year ORDER BY added_year"""
SUMMARY_BY_YEAR_SQL = over_catalog(_SUMMARY_BY_YEAR)

SUMMARY_BY_COUNTRY_SQL = over_catalog(f"""SELECT country, CAST(count(*) AS BIGINT) AS content_count
  FROM ({_pieces('country', 'country', 'show_id')}) WHERE country NOT IN ('Not Available', '')
  GROUP BY country ORDER BY content_count DESC, country LIMIT 20""")

SUMMARY_BY_RATING_SQL = over_catalog("""SELECT rating, CAST(count(*) AS BIGINT) AS "count"
  FROM clean_catalog GROUP BY rating ORDER BY "count" DESC, rating NULLS FIRST""")

_SUMMARY_BY_GENRE = f"""SELECT genre, CAST(count(*) AS BIGINT) AS "count"
  FROM ({_pieces('listed_in', 'genre', 'show_id')})
  GROUP BY genre ORDER BY "count" DESC, genre NULLS FIRST LIMIT 20"""
SUMMARY_BY_GENRE_SQL = over_catalog(_SUMMARY_BY_GENRE)

SUMMARY_TOP_DIRECTORS_SQL = over_catalog("""SELECT director, CAST(count(*) AS BIGINT) AS titles_directed
  FROM clean_catalog WHERE director <> 'Not Available'
  GROUP BY director ORDER BY titles_directed DESC, director LIMIT 20""")

GENRE_BY_YEAR_SQL = over_catalog(f"""SELECT added_year, genre, CAST(count(*) AS BIGINT) AS titles
  FROM ({_pieces('listed_in', 'genre', 'added_year')}) WHERE added_year IS NOT NULL
  GROUP BY added_year, genre ORDER BY added_year, genre""")

COUNTRY_TYPE_SPLIT_SQL = over_catalog(f"""SELECT country, CAST(count(*) AS BIGINT) AS total_titles,
    {_count_eq('"type"', 'Movie')} AS movies, {_count_eq('"type"', 'TV Show')} AS tv_shows
  FROM ({_pieces('country', 'country', '"type"')}) WHERE country NOT IN ('Not Available', '')
  GROUP BY country ORDER BY total_titles DESC, country LIMIT 20""")

# Business queries ------------------------------------------------------------------------------

TOTAL_TITLES_SQL = over_catalog("SELECT CAST(count(*) AS BIGINT) AS total_titles FROM clean_catalog")


def _share(key: str, alias: str, count_name: str, share_name: str, places: int) -> str:
    return over_catalog(f"""SELECT {key} AS {alias}, CAST(count(*) AS BIGINT) AS {count_name},
    {half_up('count(*) * 100', '(SELECT count(*) FROM clean_catalog)', places)} AS {share_name}
  FROM clean_catalog GROUP BY {key} ORDER BY {count_name} DESC, {alias} NULLS FIRST""")


TYPE_SHARE_SQL = _share('"type"', "content_type", "total", "percentage", 1)
RATING_SHARE_SQL = _share("rating", "rating", "total", "pct", 1)
REPORT_CONTENT_TYPE_SQL = _share('"type"', "content_type", "total", "percentage", 2)
REPORT_RATINGS_SQL = _share("rating", "rating", '"count"', "pct", 2)


def _top_countries(k: int) -> str:
    return f"""SELECT country, CAST(count(*) AS BIGINT) AS total_titles,
    {_count_eq('"type"', 'Movie')} AS movies, {_count_eq('"type"', 'TV Show')} AS tv_shows
  FROM clean_catalog WHERE country NOT IN ('Not Available', '')
  GROUP BY country ORDER BY total_titles DESC, country LIMIT {k}"""


TOP_COUNTRIES_SQL = over_catalog(_top_countries(10))


def _additions(min_year: int | None) -> str:
    bound = f" AND added_year >= {min_year}" if min_year is not None else ""
    return f"""SELECT added_year, CAST(count(*) AS BIGINT) AS total_added,
    {_count_eq('"type"', 'Movie')} AS movies_added, {_count_eq('"type"', 'TV Show')} AS shows_added
  FROM clean_catalog WHERE added_year IS NOT NULL{bound} GROUP BY added_year ORDER BY added_year"""


ADDITIONS_PER_YEAR_SQL = over_catalog(_additions(None))
REPORT_CONTENT_PER_YEAR_SQL = over_catalog(_additions(2008))


def _top_directors(k: int, count_name: str, with_years: bool) -> str:
    years = (", min(release_year) AS first_title_year, max(release_year) AS latest_title_year"
             if with_years else "")
    return f"""SELECT director, CAST(count(*) AS BIGINT) AS {count_name},
    string_agg(DISTINCT "type", ',' ORDER BY "type") AS content_types{years}
  FROM clean_catalog WHERE director NOT IN ('Not Available', '')
  GROUP BY director ORDER BY {count_name} DESC, director LIMIT {k}"""


TOP_DIRECTORS_SQL = over_catalog(_top_directors(15, "titles_directed", False))
REPORT_TOP_DIRECTORS_SQL = over_catalog(_top_directors(15, "titles_count", True))

_ADDITIONS_PER_MONTH = """SELECT added_month, added_month_name, CAST(count(*) AS BIGINT) AS total_added
  FROM clean_catalog WHERE added_month IS NOT NULL
  GROUP BY added_month, added_month_name ORDER BY added_month"""
ADDITIONS_PER_MONTH_SQL = over_catalog(_ADDITIONS_PER_MONTH)

_DURATION_DISTRIBUTION = """SELECT "type", duration_category, CAST(count(*) AS BIGINT) AS "count"
  FROM clean_catalog GROUP BY "type", duration_category
  ORDER BY "type" NULLS FIRST, "count" DESC, duration_category"""
DURATION_DISTRIBUTION_SQL = over_catalog(_DURATION_DISTRIBUTION)

AGE_BY_TYPE_SQL = over_catalog(f"""SELECT "type",
    {half_up('sum(content_age)', 'count(content_age)', 1)} AS avg_age_years,
    min(content_age) AS newest_content_age, max(content_age) AS oldest_content_age
  FROM clean_catalog GROUP BY "type\"""")

TOP_RELEASE_YEARS_SQL = over_catalog("""SELECT release_year, CAST(count(*) AS BIGINT) AS titles_released
  FROM clean_catalog GROUP BY release_year
  ORDER BY titles_released DESC, release_year NULLS FIRST LIMIT 10""")


def _kpis(places: int) -> str:
    return f"""SELECT CAST(count(*) AS BIGINT) AS total_titles,
    {_count_eq('"type"', 'Movie')} AS total_movies, {_count_eq('"type"', 'TV Show')} AS total_tv_shows,
    CAST(count(DISTINCT country) AS BIGINT) AS unique_countries,
    CAST(count(DISTINCT director) AS BIGINT) AS unique_directors,
    CAST(count(DISTINCT rating) AS BIGINT) AS unique_ratings,
    min(release_year) AS oldest_release_year, max(release_year) AS newest_release_year,
    {half_up('sum(content_age)', 'count(content_age)', places)} AS avg_content_age
  FROM clean_catalog"""


KPI_SUMMARY_SQL = over_catalog(_kpis(1))
REPORT_KPI_SUMMARY_SQL = over_catalog(f"""SELECT total_titles, total_movies, total_tv_shows,
    unique_countries, unique_directors, oldest_release_year AS oldest_year,
    newest_release_year AS newest_year, avg_content_age AS avg_content_age_yrs FROM ({_kpis(1)})""")
DASHBOARD_KPIS_SQL = over_catalog(f"""SELECT total_titles, total_movies, total_tv_shows,
    unique_countries, unique_directors, avg_content_age FROM ({_kpis(0)})""")

YOY_GROWTH_SQL = over_catalog(f"""SELECT added_year, total_content AS total_added,
    lag(total_content) OVER (ORDER BY added_year) AS prev_year,
    total_content - lag(total_content) OVER (ORDER BY added_year) AS yoy_growth
  FROM ({_SUMMARY_BY_YEAR}) ORDER BY added_year""")


def _top_genres(k: int) -> str:
    return f"""SELECT genre, "count" FROM ({_SUMMARY_BY_GENRE})
  ORDER BY "count" DESC, genre NULLS FIRST LIMIT {k}"""


TOP_GENRES_SQL = over_catalog(_top_genres(15))
DASHBOARD_TOP_GENRES_SQL = over_catalog(_top_genres(10))

DASHBOARD_CONTENT_TYPE_SQL = over_catalog("""SELECT "type", CAST(count(*) AS BIGINT) AS "count"
  FROM clean_catalog GROUP BY "type" ORDER BY "count" DESC, "type" NULLS FIRST""")

DASHBOARD_TOP_COUNTRIES_SQL = over_catalog(
    f"SELECT country, total_titles AS total FROM ({_top_countries(10)})")

DASHBOARD_PER_YEAR_SQL = over_catalog(f"""SELECT added_year, movies_added AS movies,
    shows_added AS tv_shows, total_added AS total FROM ({_additions(2008)})""")

DASHBOARD_RATINGS_SQL = over_catalog("""SELECT rating, CAST(count(*) AS BIGINT) AS "count"
  FROM clean_catalog GROUP BY rating ORDER BY "count" DESC, rating LIMIT 10""")

DASHBOARD_TOP_DIRECTORS_SQL = over_catalog("""SELECT director, CAST(count(*) AS BIGINT) AS titles
  FROM clean_catalog WHERE director NOT IN ('Not Available', '')
  GROUP BY director ORDER BY titles DESC, director LIMIT 10""")

# Profiles --------------------------------------------------------------------------------------

RAW_COLUMNS = ["show_id", "type", "title", "director", "cast", "country", "DateAdded",
               "release_year", "rating", "duration", "listed_in", "description"]
RAW_TYPES = {c: ("int" if c == "release_year" else "string") for c in RAW_COLUMNS}


def _q(c: str) -> str:
    return f'"{c}"'


def _union_per_column(select_for) -> str:
    return "\n  UNION ALL ".join(select_for(i, c) for i, c in enumerate(RAW_COLUMNS, start=1))


PROFILE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_rows, 12 AS total_columns FROM title_rows"

PROFILE_COLUMNS_SQL = _union_per_column(
    lambda i, c: f"SELECT '{c}' AS column_name, {i} AS position, '{RAW_TYPES[c]}' AS data_type, "
                 f"CAST(count({_q(c)}) AS BIGINT) AS non_null_count FROM title_rows")


def _unknown(c: str) -> str:
    if RAW_TYPES[c] != "string":
        return "CAST(0 AS BIGINT)"
    return f"CAST(count(*) FILTER (WHERE {_q(c)} = 'Unknown') AS BIGINT)"


PROFILE_MISSING_SQL = _union_per_column(
    lambda i, c: f"SELECT '{c}' AS column_name, CAST(count(*) - count({_q(c)}) AS BIGINT) AS null_count, "
                 f"{_unknown(c)} AS unknown_count, "
                 f"{half_even(f'(count(*) - count({_q(c)})) * 100', 'count(*)', 1)} AS null_pct "
                 f"FROM title_rows")

PROFILE_DISTINCT_SQL = _union_per_column(
    lambda i, c: f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {_q(c)}) AS BIGINT) AS distinct_count "
                 f"FROM title_rows")

_ALL_RAW = ", ".join(_q(c) for c in RAW_COLUMNS)
PROFILE_DUPLICATES_SQL = f"""SELECT
    CAST((SELECT count(*) FROM title_rows) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_RAW} FROM title_rows)) AS BIGINT) AS duplicate_rows,
    CAST((SELECT count(*) FROM title_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_rows)) AS BIGINT) AS whole_copies"""

PREVIEW_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY feed_file, sheet_row) AS INTEGER) AS preview_pos,
    {_ALL_RAW} FROM title_rows ORDER BY feed_file, sheet_row LIMIT 3"""

VALUE_COUNTS_SQL = """SELECT column_name, value, CAST(count(*) AS BIGINT) AS "count" FROM (
    SELECT 'type' AS column_name, "type" AS value FROM title_rows
    UNION ALL SELECT 'rating', rating FROM title_rows)
  WHERE value IS NOT NULL GROUP BY column_name, value ORDER BY column_name, "count" DESC, value"""

RELEASE_YEAR_RANGE_SQL = f"""SELECT min(release_year) AS min_year, max(release_year) AS max_year,
    {half_even('sum(release_year)', 'count(release_year)', 0)} AS mean_year FROM title_rows"""

_UNKNOWN_CELLS = " + ".join(f"CASE WHEN {_q(c)} = 'Unknown' THEN 1 ELSE 0 END"
                            for c in RAW_COLUMNS if RAW_TYPES[c] == "string")
PROFILE_BY_FEED_FILE_SQL = f"""SELECT feed_file, max(delivered_at) AS delivered_at,
    CAST(count(*) AS BIGINT) AS "rows", CAST(sum(n) - count(*) AS BIGINT) AS copied_rows,
    CAST(sum(null_id) AS BIGINT) AS null_ids, CAST(sum(unknown_cells) AS BIGINT) AS unknown_cells,
    CAST(sum(unreadable) AS BIGINT) AS unreadable_dates
  FROM (SELECT feed_file, sheet_row, count(*) AS n, max(delivered_at) AS delivered_at,
          max(CASE WHEN show_id IS NULL THEN 1 ELSE 0 END) AS null_id,
          max({_UNKNOWN_CELLS}) AS unknown_cells,
          max(CASE WHEN DateAdded IS NOT NULL AND DateAdded <> 'Unknown'
                    AND ({parsed_date(strip('DateAdded'))}) IS NULL THEN 1 ELSE 0 END) AS unreadable
        FROM title_rows GROUP BY feed_file, sheet_row)
  GROUP BY feed_file ORDER BY feed_file"""

_NULL_AFTER_REPLACE = " + ".join(
    (f"CASE WHEN {_q(c)} IS NULL OR {_q(c)} = 'Unknown' THEN 1 ELSE 0 END"
     if RAW_TYPES[c] == "string" else f"CASE WHEN {_q(c)} IS NULL THEN 1 ELSE 0 END")
    for c in RAW_COLUMNS)


def _filled(c: str) -> str:
    return f"(SELECT count(*) FROM title_rows WHERE {_q(c)} IS NULL OR {_q(c)} = 'Unknown')"


CLEANING_AUDIT_SQL = over_catalog(f"""SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'sentinels_replaced' AS metric, (SELECT sum({_UNKNOWN_CELLS}) FROM title_rows) AS value
    UNION ALL SELECT 'null_cells_after_replace', (SELECT sum({_NULL_AFTER_REPLACE}) FROM title_rows)
    UNION ALL SELECT 'filled_director', {_filled('director')}
    UNION ALL SELECT 'filled_cast', {_filled('cast')}
    UNION ALL SELECT 'filled_country', {_filled('country')}
    UNION ALL SELECT 'filled_rating', {_filled('rating')}
    UNION ALL SELECT 'duplicates_removed',
      (SELECT count(*) FROM title_rows) - (SELECT count(*) FROM clean_catalog)
    UNION ALL SELECT 'rows_left', (SELECT count(*) FROM clean_catalog)
    UNION ALL SELECT 'null_dates', (SELECT count(*) FROM clean_catalog WHERE date_added IS NULL))""")

CLEANING_SUMMARY_SQL = over_catalog(f"""SELECT CAST(count(*) AS BIGINT) AS records, 17 AS columns,
    CAST(count(*) FILTER (WHERE "type" = 'Movie') AS BIGINT) AS movies,
    CAST(count(*) FILTER (WHERE "type" = 'TV Show') AS BIGINT) AS tv_shows,
    min(date_added) AS earliest_added, max(date_added) AS latest_added FROM clean_catalog""")

CONFLICTING_SHOW_IDS_SQL = f"""SELECT show_id, versions, deliveries, kept_file, kept_row FROM (
    SELECT show_id, CAST(count(DISTINCT ({_ALL_RAW})) AS BIGINT) AS versions,
      CAST(count(DISTINCT (feed_file, sheet_row)) AS BIGINT) AS deliveries,
      arg_min(feed_file, (feed_file, sheet_row)) AS kept_file,
      arg_min(sheet_row, (feed_file, sheet_row)) AS kept_row
    FROM title_rows WHERE show_id IS NOT NULL GROUP BY show_id)
  WHERE versions >= 2"""

CATALOG_FILE_CONTRIBUTION_SQL = f"""SELECT d.feed_file, d.delivered_at, d."rows", d.distinct_ids,
    CAST(coalesce(k.kept_rows, 0) AS BIGINT) AS kept_rows
  FROM (SELECT feed_file, min(delivered_at) AS delivered_at, CAST(count(*) AS BIGINT) AS "rows",
          CAST(count(DISTINCT NULLIF(show_id, 'Unknown')) AS BIGINT) AS distinct_ids
        FROM title_rows GROUP BY feed_file) d
  LEFT JOIN (SELECT feed_file, count(*) AS kept_rows FROM ({CLEAN_CATALOG_WITH_POSITION_SQL})
             GROUP BY feed_file) k USING (feed_file)
  ORDER BY d.delivered_at, d.feed_file"""

_COMPARED = ["type", "title", "director", "cast", "country", "date_added", "release_year",
             "rating", "duration", "listed_in", "description"]
_PARTNER_KEPT = f"""SELECT * FROM ({_prepared(f'({INGEST_PARTNER_LISTINGS_SQL})', 'date_added', 'listing_file, line_no')})
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY listing_file, line_no) = 1"""
_DIFFS = "list_filter([" + ", ".join(
    f"CASE WHEN m.{_q(c)} IS DISTINCT FROM p.{_q(c)} THEN '{c}' END" for c in _COMPARED) + "], lambda x: x IS NOT NULL)"
PARTNER_OVERLAP_SQL = over_catalog(f"""SELECT show_id, CAST(len(cols) AS INTEGER) AS differing_count,
    array_to_string(cols, ',') AS differing_columns, main_title, partner_title
  FROM (SELECT m.show_id, {_DIFFS} AS cols, m.title AS main_title, p.title AS partner_title
        FROM clean_catalog m JOIN ({_derived(_PARTNER_KEPT)}) p ON m.show_id = p.show_id)
  WHERE len(cols) > 0""")

# Stored tables and bundles ---------------------------------------------------------------------


def _counts(named: dict[str, str], name_col: str) -> str:
    parts = [f"SELECT '{n}' AS {name_col}, CAST(count(*) AS BIGINT) AS row_count FROM ({q})"
             for n, q in named.items()]
    return over_catalog("\n  UNION ALL ".join(parts))


def _strip_with(sql: str) -> str:
    """The body of an ``over_catalog`` statement, to nest it inside another."""
    prefix = f"WITH clean_catalog AS ({CLEAN_CATALOG_SQL}) "
    assert sql.startswith(prefix)
    return sql[len(prefix):]


_STORED = {
    "titles": "SELECT * FROM clean_catalog",
    "movies": "SELECT * FROM clean_catalog WHERE \"type\" = 'Movie'",
    "tv_shows": "SELECT * FROM clean_catalog WHERE \"type\" = 'TV Show'",
    "summary_by_year": _SUMMARY_BY_YEAR,
    "summary_by_country": _strip_with(SUMMARY_BY_COUNTRY_SQL),
    "summary_by_rating": _strip_with(SUMMARY_BY_RATING_SQL),
    "summary_by_genre": _SUMMARY_BY_GENRE,
    "summary_top_directors": _strip_with(SUMMARY_TOP_DIRECTORS_SQL),
}
ETL_LOAD_CATALOG_SQL = _counts(_STORED, "table_name")

_ANALYSIS = {
    "KPI_Summary": _strip_with(REPORT_KPI_SUMMARY_SQL),
    "Content_Type": _strip_with(REPORT_CONTENT_TYPE_SQL),
    "Top_Countries": _top_countries(10),
    "Content_Per_Year": _additions(2008),
    "Ratings": _strip_with(REPORT_RATINGS_SQL),
    "Top_Directors": _top_directors(15, "titles_count", True),
    "Top_Genres": _top_genres(15),
    "Monthly_Additions": _ADDITIONS_PER_MONTH,
    "Duration_Categories": _DURATION_DISTRIBUTION,
}
ANALYSIS_REPORT_SQL = _counts(_ANALYSIS, "dataset")

_DASHBOARD = {
    "kpis": _strip_with(DASHBOARD_KPIS_SQL),
    "content_type": _strip_with(DASHBOARD_CONTENT_TYPE_SQL),
    "top_countries": _top_countries(10),
    "per_year": _additions(2008),
    "ratings": _strip_with(DASHBOARD_RATINGS_SQL),
    "top_genres": _top_genres(10),
    "top_directors": _strip_with(DASHBOARD_TOP_DIRECTORS_SQL),
}
DASHBOARD_DATASETS_SQL = _counts(_DASHBOARD, "dataset")


def _sum_counts(named: dict[str, str]) -> str:
    return " + ".join(f"(SELECT count(*) FROM ({q}))" for q in named.values())


FULL_CATALOG_RUN_SQL = over_catalog(f"""SELECT step, CAST(position AS INTEGER) AS position,
    CAST(rows_out AS BIGINT) AS rows_out FROM (
      SELECT 'profile_raw_catalog' AS step, 1 AS position, 1 AS rows_out
      UNION ALL SELECT 'clean_and_export_csv', 2, (SELECT count(*) FROM clean_catalog)
      UNION ALL SELECT 'etl_load_catalog', 3, {_sum_counts(_STORED)}
      UNION ALL SELECT 'analysis_report', 4, {_sum_counts(_ANALYSIS)}
      UNION ALL SELECT 'dashboard_datasets', 5, {_sum_counts(_DASHBOARD)})
  ORDER BY position""")


def result_statements() -> dict[str, str]:
    """Job name to the DuckDB statement stating its result."""
    return {
        "clean_catalog": CLEAN_CATALOG_SQL,
        "parse_added_dates": PARSE_ADDED_DATES_SQL,
        "duration_category": DURATION_CATEGORY_SQL,
        "normalize_column_names": NORMALIZE_COLUMN_NAMES_SQL,
        "ingest_partner_listings": INGEST_PARTNER_LISTINGS_SQL,
        "clean_combined_catalog": CLEAN_COMBINED_CATALOG_SQL,
        "movies_subset": MOVIES_SUBSET_SQL,
        "tv_shows_subset": TV_SHOWS_SUBSET_SQL,
        "clean_and_export_csv": CLEAN_AND_EXPORT_CSV_SQL,
        "title_countries": TITLE_COUNTRIES_SQL,
        "title_genres": TITLE_GENRES_SQL,
        "summary_by_year": SUMMARY_BY_YEAR_SQL,
        "summary_by_country": SUMMARY_BY_COUNTRY_SQL,
        "summary_by_rating": SUMMARY_BY_RATING_SQL,
        "summary_by_genre": SUMMARY_BY_GENRE_SQL,
        "summary_top_directors": SUMMARY_TOP_DIRECTORS_SQL,
        "genre_by_year": GENRE_BY_YEAR_SQL,
        "country_type_split": COUNTRY_TYPE_SPLIT_SQL,
        "total_titles": TOTAL_TITLES_SQL,
        "type_share": TYPE_SHARE_SQL,
        "top_countries": TOP_COUNTRIES_SQL,
        "additions_per_year": ADDITIONS_PER_YEAR_SQL,
        "rating_share": RATING_SHARE_SQL,
        "top_directors": TOP_DIRECTORS_SQL,
        "additions_per_month": ADDITIONS_PER_MONTH_SQL,
        "duration_distribution": DURATION_DISTRIBUTION_SQL,
        "age_by_type": AGE_BY_TYPE_SQL,
        "top_release_years": TOP_RELEASE_YEARS_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "yoy_growth": YOY_GROWTH_SQL,
        "top_genres": TOP_GENRES_SQL,
        "report_kpi_summary": REPORT_KPI_SUMMARY_SQL,
        "report_content_type": REPORT_CONTENT_TYPE_SQL,
        "report_content_per_year": REPORT_CONTENT_PER_YEAR_SQL,
        "report_ratings": REPORT_RATINGS_SQL,
        "report_top_directors": REPORT_TOP_DIRECTORS_SQL,
        "dashboard_kpis": DASHBOARD_KPIS_SQL,
        "dashboard_content_type": DASHBOARD_CONTENT_TYPE_SQL,
        "dashboard_top_countries": DASHBOARD_TOP_COUNTRIES_SQL,
        "dashboard_per_year": DASHBOARD_PER_YEAR_SQL,
        "dashboard_ratings": DASHBOARD_RATINGS_SQL,
        "dashboard_top_genres": DASHBOARD_TOP_GENRES_SQL,
        "dashboard_top_directors": DASHBOARD_TOP_DIRECTORS_SQL,
        "profile_shape": PROFILE_SHAPE_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "profile_missing": PROFILE_MISSING_SQL,
        "profile_distinct": PROFILE_DISTINCT_SQL,
        "profile_duplicates": PROFILE_DUPLICATES_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "value_counts": VALUE_COUNTS_SQL,
        "release_year_range": RELEASE_YEAR_RANGE_SQL,
        "profile_by_feed_file": PROFILE_BY_FEED_FILE_SQL,
        "cleaning_audit": CLEANING_AUDIT_SQL,
        "cleaning_summary": CLEANING_SUMMARY_SQL,
        "conflicting_show_ids": CONFLICTING_SHOW_IDS_SQL,
        "etl_load_catalog": ETL_LOAD_CATALOG_SQL,
        "analysis_report": ANALYSIS_REPORT_SQL,
        "dashboard_datasets": DASHBOARD_DATASETS_SQL,
        "full_catalog_run": FULL_CATALOG_RUN_SQL,
        "incremental_catalog_load": CLEAN_CATALOG_SQL,
        "stream_catalog_load": CLEAN_CATALOG_SQL,
        "stream_summary_by_year": SUMMARY_BY_YEAR_SQL,
        "catalog_file_contribution": CATALOG_FILE_CONTRIBUTION_SQL,
        "partner_overlap": PARTNER_OVERLAP_SQL,
    }
