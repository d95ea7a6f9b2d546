"""Apply delivery files to a stored catalog one file at a time, in arrival order.

The cleaned rows of all applied files stay in one table, each with its file's number in order of
arrival. The catalog is a view of it: the first row per ``show_id`` by delivery position. So a file that
arrives late but sorts earlier replaces stored titles without any row being rewritten, and the catalog
as it stood after each file can still be read.

``rows/run=<n>``       cleaned rows with their ``batch``, staged by the run that began with file ``n``
``applied/batch=<k>``  names file ``k``, its run and a digest of what it held; its rows count from here on.
                       A run with many files records several in a folder, each with its own ``number``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import keep_first
from marquee.plans import catalog as cat
from marquee.sources.feeds import TITLE_POSITION
from marquee.sources.storage import path_exists

APPLIED_SCHEMA = "run int, feed_file string, digest string, number int, batch int"
RECORD_FOLDERS = 32  # a run writes no more, as each takes time to write and at every read


def cleaned_rows(raw: DataFrame, as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Row-level cleaning of delivered rows (no dedup): positions plus the 17 catalog columns."""
    return cat.derive_columns(cat.prepare_rows(raw, TITLE_POSITION), as_of_year).select(
        *TITLE_POSITION, *cat.CATALOG_COLUMNS)


def catalog_of(rows: DataFrame) -> DataFrame:
    """The catalog that cleaned rows with positions make up: the first one of each ``show_id``."""
    return keep_first(rows, ["show_id"], TITLE_POSITION).select(*cat.CATALOG_COLUMNS)


def delivery_files(raw: DataFrame) -> dict[str, str]:
    """Delivery files in arrival order (delivered_at, then name), each with a digest of its rows.

    One small row per file reaches the driver. The digest does not depend on the order of the rows.
    """
    digest = F.concat_ws("-", F.count("*"), F.bit_xor(F.xxhash64(*raw.columns)))
    files = (raw.groupBy("feed_file").agg(F.min("delivered_at").alias("delivered_at"), digest.alias("digest"))
                .orderBy("delivered_at", "feed_file"))
    return {r.feed_file: r.digest for r in files.collect()}


class DeliveredCatalog:
    """The files applied so far under ``root``, and the catalog they make up."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def applied(self) -> DataFrame:
        """``batch``, ``run``, ``feed_file`` and ``digest`` of every applied file."""
        if path_exists(self.spark, f"{self.root}/applied"):
            records = self.spark.read.schema(APPLIED_SCHEMA).parquet(f"{self.root}/applied")
        else:
            records = self.spark.createDataFrame([], APPLIED_SCHEMA)
        # A record without a number is alone in its folder.
        return records.select("run", "feed_file", "digest", F.coalesce("number", "batch").alias("batch"))

    def rows(self) -> DataFrame:
        """The cleaned rows of all applied files, with their ``batch``."""
        if not path_exists(self.spark, f"{self.root}/rows"):
            raise ValueError(f"no delivery file has been applied under {self.root}")
        # What an interrupted run staged but never applied stays out.
        return self.spark.read.parquet(f"{self.root}/rows").join(self.applied().select("run", "batch"), ["run", "batch"], "left_semi")

    def catalog(self, upto: int | None = None) -> DataFrame:
        """One row per ``show_id`` with the 17 catalog columns; with ``upto``, as it stood after that batch."""
        rows = self.rows()
        return catalog_of(rows if upto is None else rows.where(F.col("batch") <= upto))

    def changes(self) -> DataFrame:
        """Per applied file: the ids it ``inserted``, and those whose row it ``replaced``.

        Only the first row that a file has of each id takes part, so a hot id costs no more than one
        narrow row per file.
        """
        first = self.rows().groupBy("show_id", "batch").agg(F.min(F.struct(*TITLE_POSITION)).alias("first"))
        earlier = Window.partitionBy("show_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        kept = first.withColumn("kept", F.min("first").over(earlier))
        counts = kept.groupBy("batch").agg(F.count_if(F.col("kept").isNull()).alias("inserted"),
                                           F.count_if(F.col("first") < F.col("kept")).alias("replaced"))
        return self.applied().join(counts, "batch", "left").na.fill(0).select("batch", "feed_file", "inserted", "replaced")

    def apply(self, raw: DataFrame, as_of_year: int = cat.DEFAULT_AS_OF_YEAR) -> DeliveredCatalog:
        """Apply each delivery file of ``raw`` that wasn't yet, in arrival order.

        All new files are cleaned and staged in one go, and then recorded in one go, so the number of
        Spark jobs doesn't grow with the number of files. A file counts from its record on: whichever
        records a stopped run leaves, the catalog equals a full clean of the files that have one, and
        the next run applies the others. A file that has other rows now than when it was applied is an error.
        """
        done = {r.feed_file: r for r in self.applied().collect()}
        files = delivery_files(raw)
        changed = sorted(f for f, digest in files.items() if f in done and done[f].digest != digest)
        if changed:
            raise ValueError(f"delivery files changed after they were applied: {changed}; load them into a new state folder")
        run = max((r.batch for r in done.values()), default=-1) + 1
        pending = {f: run + i for i, f in enumerate(f for f in files if f not in done)}
        if not pending:
            return self
        share = -(-len(pending) // RECORD_FOLDERS)
        records = self.spark.createDataFrame([(run, f, files[f], n, n - (n - run) % share) for f, n in pending.items()], APPLIED_SCHEMA)
        # Every task writes the rows it has; a shuffle by file would put a large one into one task.
        (cleaned_rows(raw, as_of_year).join(F.broadcast(records.select("feed_file", F.col("number").alias("batch"))), "feed_file")
            .write.mode("overwrite").parquet(f"{self.root}/rows/run={run}"))
        records.coalesce(1).write.mode("append").partitionBy("batch").parquet(f"{self.root}/applied")
        return self
