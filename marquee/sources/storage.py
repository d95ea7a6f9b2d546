"""Stored tables, dataset bundles and CSV export.

Tables are Parquet folders under one root, each also registered as an external table in the
session catalog so that SQL can name it. Every write replaces the earlier version. Writing a
table and reading it back also cuts the lineage of later plans.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Jobs of one application may store tables at the same time; names change hands one at a time.
_CATALOG_LOCK = threading.Lock()

# Table property that marks the names this library registered; any other table is left alone.
_OWN_TABLE = "marquee.stored"


class TableNameTaken(ValueError):
    """The session catalog has a table of that name that this library did not store."""


def run_concurrently(actions: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions from a few threads, so their jobs share the cluster.

    Small jobs (a summary table, a report dataset) each leave most executors idle; submitted
    together, the scheduler overlaps them. The first failure is raised after all have finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


def warehouse_root(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def run_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run under ``name`` in the warehouse.

    Runs never share a folder, so one cannot replace files that another still reads.
    """
    return warehouse_root(spark, f"{name}/run-{uuid.uuid4().hex}")


def use_checkpoints(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate data, made ready for ``checkpoint()``.

    It is the session's ``spark.checkpoint.dir``. Where that is unset, a local session uses a folder in
    its warehouse, which a later run finds again; on a cluster, the setting is needed.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            folder = warehouse_root(spark, "marquee_checkpoints")
        context.setCheckpointDir(folder)
    return folder


def checkpoint_root(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` under the shared folder for intermediate data."""
    base = spark.conf.get("spark.checkpoint.dir", None) or use_checkpoints(spark)
    return f"{base.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet dataset; errors other than a missing or empty path are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


class TableStore:
    """Named Parquet tables under ``root``, registered as external tables when ``register``.

    Tables are registered in ``database`` when given (it must exist), else in the session's
    current database.
    """

    def __init__(self, spark: SparkSession, root: str, register: bool = True,
                 database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self.database = database

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _full_name(self, name: str) -> str:
        # In full, so that a temporary view of the same name isn't meant.
        return f"spark_catalog.{self.database or self.spark.catalog.currentDatabase()}.{name}"

    def check_names(self, names: Iterable[str]) -> None:
        """Raise :class:`TableNameTaken` if a table that isn't this library's has one of ``names``."""
        if not self.register:
            return
        for full in map(self._full_name, names):
            if self.spark.catalog.tableExists(full):
                properties = self.spark.sql(f"SHOW TBLPROPERTIES {full}").collect()
                if _OWN_TABLE not in {r.key for r in properties}:
                    raise TableNameTaken(f"{full} was not stored by this library; drop or rename it, or store the tables in another database")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table.

        The name in the session catalog moves to the new files once they are complete. A table or view
        of someone else that has the name stays as it is, and :class:`TableNameTaken` is raised before anything is written.
        """
        self.check_names([name])
        df.write.mode("overwrite").parquet(self.path(name))
        if self.register:
            full = self._full_name(name)
            with _CATALOG_LOCK:
                self.check_names([name])
                self.spark.sql(f"DROP TABLE IF EXISTS {full}")
                self.spark.catalog.createTable(full, self.path(name), "parquet")
                self.spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{_OWN_TABLE}' = 'true')")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def sql(self, query: str, names: Iterable[str]) -> DataFrame:
        """Run ``query`` over the stored tables among ``names``; errors reach the caller.

        The tables are views of a session of their own, so queries over different stores can run at
        the same time, and views of the caller's session are neither seen nor replaced.
        """
        own = self.spark.newSession()
        for name in names:
            if self.exists(name):
                own.read.parquet(self.path(name)).createOrReplaceTempView(name)
        return own.sql(query)

    def row_counts(self, names: Sequence[str], name_col: str = "table_name",
                   count_col: str = "row_count") -> DataFrame:
        """One row per stored table with its row count, read back from storage."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias(count_col))
                 .select(F.lit(n).alias(name_col), count_col) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def write_datasets(datasets: Mapping[str, DataFrame], root: str, fmt: str = "parquet",
                   name_col: str = "dataset", count_col: str = "row_count") -> DataFrame:
    """Write each named result to ``root/<name>`` (replacing it) and list the row counts read back."""
    spark = next(iter(datasets.values())).sparkSession
    store = TableStore(spark, root, register=False)

    def writer(name: str, df: DataFrame) -> Callable[[], None]:
        def write() -> None:
            w = df.write.mode("overwrite").format(fmt)
            if fmt == "csv":
                w = w.options(**CSV_OPTIONS)
            w.save(store.path(name))
        return write

    run_concurrently([writer(n, df) for n, df in datasets.items()])
    parts = [_read_dataset(spark, store.path(n), fmt).agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(n).alias(name_col), count_col) for n in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_dataset(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path)
    return spark.read.format(fmt).load(path)


# CSV dialect for exports: RFC 4180 quoting with doubled quotes, no trimming, ISO dates.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_ordered_csv(df: DataFrame, folder: str, order: Sequence[Column],
                      columns: Sequence[str]) -> None:
    """Write ``columns`` of ``df`` as one CSV folder whose part files, in part order, follow ``order``.

    The global sort range-partitions the rows, so part ``i`` holds the ``i``-th key range; the
    sort keys need not be written. With no ``order``, ``df`` must already be sorted.
    """
    ordered = df.orderBy(*order) if order else df
    ordered.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv_in_written_order(spark: SparkSession, folder: str, schema: T.StructType,
                              position_name: str = "export_pos") -> DataFrame:
    """Read a CSV folder written by :func:`write_ordered_csv` with each row's 1-based position.

    Multi-line CSV files are not split, so a file's rows are contiguous in one task and
    ``monotonically_increasing_id`` numbers them in file order. Per-file offsets come from a
    small table with one row per part file, whose size is bounded by the writer's task count.
    """
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
                 .csv(folder)
                 .withColumn("__id", F.monotonically_increasing_id())
                 .withColumn("__part", F.regexp_extract(F.col("_metadata.file_name"),
                                                        r"part-([0-9]+)", 1).cast("bigint")))
    files = rows.groupBy("__part").agg(F.min("__id").alias("__first"),
                                       F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = rows.join(F.broadcast(files.select("__part", "__first", "__offset")), "__part")
    pos = (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("bigint")
    return out.select(pos.alias(position_name), *schema.fieldNames())
