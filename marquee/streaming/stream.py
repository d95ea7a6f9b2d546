"""Delivered title rows as a stream: the catalog kept current, and files that fail to arrive.

The catalog stream cleans rows one by one and appends them through Spark's own file sink, which with the
stream's checkpoint takes every row exactly once across stops and restarts. The catalog is the first
row per ``show_id`` of what has been appended, so files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.plans import catalog as cat
from marquee.sources.storage import path_exists
from marquee.streaming.incremental import catalog_of, cleaned_rows


def land_deliveries(raw: DataFrame, landing: str, steps: int = 5) -> None:
    """Write delivered rows into a landing folder for streams, in ``steps`` parts by time of arrival.

    Backfills a stream from a stored table. A part holds whole delivery times and lands after the
    one before it, so a stream reads rows in about the order of their delivery. Parts that have
    landed are left as they are.
    """
    files = raw.groupBy("feed_file").agg(F.min("delivered_at").alias("at"))
    part = F.ntile(steps).over(Window.orderBy("at"))  # one row per file
    borders = [r.upto for r in files.select("at", part.alias("part")).groupBy("part").agg(F.max("at").alias("upto")).orderBy("upto").collect()]
    for number, (after, upto) in enumerate(zip([None, *borders], [*borders[:-1], None])):
        rows = raw if after is None else raw.where(F.col("delivered_at") > F.lit(after))
        rows = rows if upto is None else rows.where(F.col("delivered_at") <= F.lit(upto))
        if not path_exists(raw.sparkSession, f"{landing}/part-{number}"):
            rows.write.mode("overwrite").parquet(f"{landing}/part-{number}")


def _landed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing}/*")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_catalog_stream(spark: SparkSession, landing: str, schema: T.StructType, rows_root: str, checkpoint: str,
                         as_of_year: int = cat.DEFAULT_AS_OF_YEAR, files_per_batch: int = 8,
                         available_now: bool = True) -> StreamingQuery:
    """Append the cleaned rows of all Parquet files below the folders of ``landing`` to ``rows_root``.

    ``available_now`` processes what has landed and stops; otherwise the query keeps running.
    """
    writer = (cleaned_rows(_landed(spark, landing, schema, files_per_batch), as_of_year).writeStream.format("parquet")
              .option("path", rows_root).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_catalog_stream(spark: SparkSession, landing: str, schema: T.StructType, rows_root: str, checkpoint: str,
                       as_of_year: int = cat.DEFAULT_AS_OF_YEAR, files_per_batch: int = 8) -> DataFrame:
    """Process everything that has landed, then return the catalog."""
    _finish(start_catalog_stream(spark, landing, schema, rows_root, checkpoint, as_of_year, files_per_batch))
    return catalog_of(spark.read.parquet(rows_root))


# Deliveries are numbered within a series, from 00000 on without gaps.
NUMBERED_FILE = r"^delivery_([0-9]{3})_([0-9]{5})\.xlsx\z"
GRACE = "INTERVAL 7 DAYS"


def overdue_deliveries(arrivals: DataFrame) -> DataFrame:
    """Numbered files that weren't there when due: ``feed_file``, ``due_at`` and ``arrived_at``.

    ``arrivals`` has ``feed_file`` with its ``first`` and ``last`` delivery time, in one or more rows. A file
    is due :data:`GRACE` after the first arrival of any higher number of its series, and overdue once
    anything was delivered later than that. ``arrived_at`` is NULL while the file is missing. A
    series has at most 100,000 numbers, so each fits in one task.
    """
    now = arrivals.agg(F.max("last")).scalar()
    files = arrivals.groupBy("feed_file").agg(F.min("first").alias("arrived_at")).where(F.col("feed_file").rlike(NUMBERED_FILE))
    series, number = (F.regexp_extract("feed_file", NUMBERED_FILE, i) for i in (1, 2))
    up = Window.partitionBy("series").orderBy("number")
    down = Window.partitionBy("series").orderBy(F.desc("number"))
    placed = files.select(series.alias("series"), number.cast("int").alias("number"), "arrived_at").select(
        "*", (F.coalesce(F.lag("number").over(up), F.lit(-1)) + 1).alias("gap"),
        F.min("arrived_at").over(down.rowsBetween(Window.unboundedPreceding, -1)).alias("higher"),
        F.min("arrived_at").over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("here"))
    missing = placed.where("gap < number").select(
        "series", F.explode(F.sequence("gap", F.col("number") - 1)).alias("number"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.col("here").alias("higher"))
    name = F.concat(F.lit("delivery_"), "series", F.lit("_"), F.lpad(F.col("number").cast("string"), 5, "0"), F.lit(".xlsx"))
    due = placed.select("series", "number", "arrived_at", "higher").unionByName(missing).select(
        name.alias("feed_file"), (F.col("higher") + F.expr(GRACE)).alias("due_at"), "arrived_at")
    return due.where((F.col("due_at") < now) & (F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))))


def run_delivery_watch(spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_batch: int = 8) -> DataFrame:
    """Watch what has landed for files that are overdue; return all alerts with the arrival of files that came after all.

    Each batch notes which files it brought under ``root/arrivals`` and writes new alerts to
    ``root/alerts``, for others to act on while the stream runs. A batch that is repeated after a stop
    replaces its own notes and alerts, so none is lost or raised twice.
    """
    def noted(part: str, before: int, columns: str) -> DataFrame:
        if not path_exists(spark, f"{root}/{part}"):
            return spark.createDataFrame([], f"{columns}, batch int")
        return spark.read.schema(f"{columns}, batch int").parquet(f"{root}/{part}").where(F.col("batch") < before)

    def arrivals(before: int) -> DataFrame:
        return noted("arrivals", before, "feed_file string, first timestamp_ntz, last timestamp_ntz")

    def watch(rows: DataFrame, batch: int) -> None:
        files = rows.groupBy("feed_file").agg(F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last"))
        files.coalesce(1).write.mode("overwrite").parquet(f"{root}/arrivals/batch={batch}")
        raised = noted("alerts", batch, "feed_file string, due_at timestamp_ntz")
        new = overdue_deliveries(arrivals(batch + 1)).select("feed_file", "due_at").join(raised, "feed_file", "left_anti")
        new.coalesce(1).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch}")

    rows = _landed(spark, landing, schema, files_per_batch).select("feed_file", "delivered_at")
    _finish(rows.writeStream.foreachBatch(watch).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    return overdue_deliveries(arrivals(2 ** 31 - 1))
