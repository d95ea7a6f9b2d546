"""Headline figures as they stood at earlier dates, from what each delivery changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import ratio_half_up
from marquee.plans import catalog as cat
from marquee.sources.feeds import TITLE_POSITION

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def catalog_changes(raw: DataFrame) -> DataFrame:
    """Titles that enter (``n`` = 1) or leave (-1) the catalog by the end of each month of delivery.

    At any date the catalog holds the first row of each ``show_id``, by delivery position, among those
    delivered by then. A month sends one row per id at most, so a hot id is no larger than the
    number of months.
    """
    values = ["type", "country", "director", "rating", "release_year"]
    rows = cat.prepare_rows(raw, [*TITLE_POSITION, "delivered_at"]).select(
        "show_id", F.last_day("delivered_at").alias("report_date"), F.struct(*TITLE_POSITION, *values).alias("row"))
    first = rows.groupBy("show_id", "report_date").agg(F.min("row").alias("row"))
    in_order = Window.partitionBy("show_id").orderBy("report_date")
    kept = first.withColumn("kept", F.min("row").over(in_order.rowsBetween(*_SO_FAR)))
    before = kept.withColumn("before", F.lag("kept").over(in_order)).where("NOT kept <=> before")
    moves = F.array(F.struct(F.lit(1).alias("n"), F.col("kept").alias("row")), F.struct(F.lit(-1).alias("n"), F.col("before").alias("row")))
    return before.select("report_date", F.explode(moves).alias("move")).where("move.row IS NOT NULL").select(
        "report_date", "move.n", *[F.col("move.row")[v].alias(v) for v in values])


def kpi_by_report_date(raw: DataFrame) -> DataFrame:
    """The headline figures at the end of every month in which rows were delivered.

    Ages are counted to the year of the report. All figures come from running sums of what
    changed, so the work doesn't grow with titles times months.
    """
    dates = raw.select(F.last_day("delivered_at").alias("report_date")).distinct()
    changes = catalog_changes(raw)

    def moved(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    totals = changes.groupBy("report_date").agg(
        F.sum("n").alias("total_titles"), moved(F.col("type") == cat.MOVIE).alias("total_movies"), moved(F.col("type") == cat.TV_SHOW).alias("total_tv_shows"))

    # A value counts from the month when its first title comes to the month when the last one goes.
    texts = {"country": "unique_countries", "director": "unique_directors", "rating": "unique_ratings"}
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for c, name in texts.items()]))
    by_value = changes.select("report_date", "n", pairs.alias("pair")).groupBy("pair", "report_date").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("pair").orderBy("report_date")
    held = by_value.withColumn("held", (F.sum("n").over(in_order.rowsBetween(*_SO_FAR)) > 0).cast("int"))
    steps = held.withColumn("step", F.col("held") - F.coalesce(F.lag("held").over(in_order), F.lit(0)))
    distinct = steps.groupBy("report_date").agg(*[
        F.sum(F.when(F.col("pair.name") == name, F.col("step")).otherwise(0)).alias(name) for name in texts.values()])

    counted = ["total_titles", "total_movies", "total_tv_shows", *texts.values()]
    by_date = Window.orderBy("report_date").rowsBetween(*_SO_FAR)  # one row per month
    figures = dates.join(totals, "report_date", "left").join(distinct, "report_date", "left").select(
        "report_date", *[F.sum(F.coalesce(c, F.lit(0))).over(by_date).cast("bigint").alias(c) for c in counted])

    # Titles per release year at every report date: a small table of years by months.
    years = changes.where("release_year IS NOT NULL").groupBy("release_year", "report_date").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("release_year").orderBy("report_date")
    years = years.select("release_year", F.sum("n").over(in_order.rowsBetween(*_SO_FAR)).alias("n"), F.col("report_date").alias("since"),
                         F.lead("report_date").over(in_order).alias("until"))
    all_dates = dates.agg(F.collect_set("report_date")).scalar()
    held = years.where("n > 0").withColumn("dates", all_dates).select("release_year", "n", F.explode(F.filter(
        "dates", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))).alias("report_date"))
    age = F.greatest(F.year("report_date") - F.col("release_year"), F.lit(0))
    ages = held.groupBy("report_date").agg(
        F.min("release_year").alias("oldest_release_year"), F.max("release_year").alias("newest_release_year"),
        ratio_half_up(F.sum(age * F.col("n")), F.sum("n"), 1).alias("avg_content_age"))
    return figures.join(ages, "report_date", "left").select(
        "report_date", *counted, "oldest_release_year", "newest_release_year", "avg_content_age").orderBy("report_date")
