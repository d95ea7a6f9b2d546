"""Parallel ingest of a folder of ``.xlsx`` workbooks.

Spark lists the files (``binaryFile``) and spreads them over tasks; each task decodes its files
with the standard library (``zipfile`` and streaming ``iterparse``) inside ``mapInPandas``. A file
is the unit of work because a zip archive cannot be split. Only the first sheet (in workbook
order) is read; its first row names the columns.

Cell rules: shared and inline strings are kept exactly; an absent cell is NULL; a number cell
gives its decimal text without a trailing ``.0``; a date-formatted number cell gives
``yyyy-MM-dd`` counted from 1899-12-30, or from 1904-01-01 for workbooks in the 1904 date system.
A file that cannot be opened or parsed yields no rows and one quarantine record with its path.
"""

from __future__ import annotations

import datetime as dt
import io
import math
from decimal import Decimal
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SHARED_STRINGS_TYPE = ("http://schemas.openxmlformats.org/officeDocument/2006/relationships/"
                       "sharedStrings")
STYLES_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles"

# Built-in number formats that display dates: 14-22 and 45-47, plus the East Asian date formats
# 27-36 and 50-58.
BUILTIN_DATE_FORMATS = frozenset([*range(14, 23), 45, 46, 47, *range(27, 37), *range(50, 59)])
# Day zero of serial dates in the 1900 and 1904 date systems.
EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)

_DATE_TOKEN = re.compile(r"[ymdhs]", re.IGNORECASE)
_FORMAT_NOISE = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
_CELL_REF = re.compile(r"([A-Z]+)")
_INT_TEXT = re.compile(r"^[+-]?[0-9]+$")

FILES_PER_TASK = 8


class WorkbookError(ValueError):
    """The workbook cannot be read."""


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    m = _CELL_REF.match(ref)
    if not m:
        raise WorkbookError(f"bad cell reference {ref!r}")
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    cleaned = _FORMAT_NOISE.sub("", code)
    return cleaned.lower() != "general" and bool(_DATE_TOKEN.search(cleaned))


def _rich_text(elem: ET.Element) -> str:
    """Text of a shared or inline string: all runs, without phonetic guides."""
    direct = elem.find(f"{MAIN_NS}t")
    if direct is not None:
        return direct.text or ""
    return "".join((r.findtext(f"{MAIN_NS}t") or "") for r in elem.findall(f"{MAIN_NS}r"))


def _number_text(v: str) -> str:
    if _INT_TEXT.match(v):
        return str(int(v))
    f = float(v)
    if math.isfinite(f) and f.is_integer():
        return str(int(f))
    return format(Decimal(repr(f)), "f") if math.isfinite(f) else repr(f)


class _Workbook:
    """The parts of one archive needed to read its first sheet."""

    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
        except (zipfile.BadZipFile, ValueError, OSError) as exc:
            raise WorkbookError(f"not a readable zip archive: {exc}") from exc
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find(f"{MAIN_NS}workbookPr")
        self.epoch = (EPOCH_1904 if pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
                      else EPOCH_1900)
        rels = self._rels("xl/_rels/workbook.xml.rels")
        sheet = wb.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
        if sheet is None:
            raise WorkbookError("workbook has no sheets")
        self.sheet_path = self._resolve(rels[sheet.get(f"{DOC_REL_NS}id")][0])
        by_type = {t: target for target, t in rels.values()}
        self.shared = self._shared_strings(by_type.get(SHARED_STRINGS_TYPE))
        self.date_styles = self._date_styles(by_type.get(STYLES_TYPE))

    def _rels(self, path: str) -> dict[str, tuple[str, str]]:
        root = ET.fromstring(self.zip.read(path))
        return {r.get("Id"): (r.get("Target"), r.get("Type"))
                for r in root.findall(f"{PKG_REL_NS}Relationship")}

    @staticmethod
    def _resolve(target: str) -> str:
        if target.startswith("/"):
            return target.lstrip("/")
        return posixpath.normpath(posixpath.join("xl", target))

    def _shared_strings(self, target: str | None) -> list[str]:
        path = self._resolve(target) if target else "xl/sharedStrings.xml"
        if path not in self.zip.namelist():
            return []
        out = []
        with self.zip.open(path) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag == f"{MAIN_NS}si":
                    out.append(_rich_text(elem))
                    elem.clear()
        return out

    def _date_styles(self, target: str | None) -> set[int]:
        path = self._resolve(target) if target else "xl/styles.xml"
        if path not in self.zip.namelist():
            return set()
        root = ET.fromstring(self.zip.read(path))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in root.iter(f"{MAIN_NS}numFmt")}
        xfs = root.find(f"{MAIN_NS}cellXfs")
        dates = set()
        for i, xf in enumerate(xfs.findall(f"{MAIN_NS}xf") if xfs is not None else []):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                dates.add(i)
        return dates

    def _cell_value(self, c: ET.Element) -> tuple[str | None, bool]:
        """The cell's text and whether it is a date-formatted number."""
        t = c.get("t", "n")
        if t == "inlineStr":
            is_ = c.find(f"{MAIN_NS}is")
            return (_rich_text(is_) if is_ is not None else None), False
        v = c.findtext(f"{MAIN_NS}v")
        if v is None:
            return None, False
        if t == "s":
            return self.shared[int(v)], False
        if t == "b":
            return ("TRUE" if v.strip() in ("1", "true") else "FALSE"), False
        if t in ("str", "e", "d"):
            return v, False
        if int(c.get("s", "0")) in self.date_styles:
            serial = float(v)
            return (self.epoch + dt.timedelta(days=math.floor(serial))).isoformat(), True
        return _number_text(v), False

    def rows(self) -> Iterator[tuple[int, dict[str, str | None]]]:
        """(sheet row number, {header: text}) for each row after the header with a value."""
        header: dict[int, str] = {}
        next_row = 1
        with self.zip.open(self.sheet_path) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{MAIN_NS}row":
                    continue
                number = int(elem.get("r", next_row))
                next_row = number + 1
                values: dict[int, str | None] = {}
                next_col = 0
                for c in elem.findall(f"{MAIN_NS}c"):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    values[col] = self._cell_value(c)[0]
                elem.clear()
                if number == 1:
                    header = {i: v for i, v in values.items() if v is not None}
                    continue
                named = {header[i]: v for i, v in values.items() if i in header and v is not None}
                if named:
                    yield number, named


def iter_workbook_rows(content: bytes, columns: Sequence[str], int_columns: frozenset[str]
                       ) -> Iterator[tuple]:
    """Data rows of a workbook's first sheet as tuples ``(sheet_row, *columns)``, streamed.

    The archive's checksums are verified before any row is produced, so a truncated or corrupt
    file fails up front. Raises :class:`WorkbookError` for a file that cannot be read.
    """
    try:
        book = _Workbook(content)
        bad = book.zip.testzip()
        if bad is not None:
            raise WorkbookError(f"corrupt member {bad}")
        for number, named in book.rows():
            vals = []
            for c in columns:
                v = named.get(c)
                if c in int_columns and v is not None:
                    v = int(v) if _INT_TEXT.match(v.strip()) else None
                    v = v if v is not None and -2 ** 31 <= v < 2 ** 31 else None
                vals.append(v)
            yield (number, *vals)
    except WorkbookError:
        raise
    except Exception as exc:  # any parse failure quarantines the file
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc


def decode_workbook(content: bytes, columns: Sequence[str], int_columns: frozenset[str]
                    ) -> list[tuple]:
    """All data rows of a workbook's first sheet; see :func:`iter_workbook_rows`."""
    return list(iter_workbook_rows(content, columns, int_columns))


def decoded_schema(columns: Sequence[str], int_columns: frozenset[str]) -> T.StructType:
    return T.StructType([
        T.StructField("source_path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        *[T.StructField(c, T.IntegerType() if c in int_columns else T.StringType())
          for c in columns],
        T.StructField("error", T.StringType()),
    ])


# Rows per emitted Arrow frame: bounds a task's memory however large one workbook is.
ROWS_PER_CHUNK = 20_000


def _decoder(columns: list[str], int_columns: frozenset[str]):
    names = ["source_path", "sheet_row", *columns, "error"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        out["sheet_row"] = out["sheet_row"].astype("Int64")
        for c in int_columns:
            out[c] = out[c].astype("Int32")
        return out

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                chunk: list[tuple] = []
                try:
                    for row in iter_workbook_rows(content, columns, int_columns):
                        chunk.append((path, *row, None))
                        if len(chunk) >= ROWS_PER_CHUNK:
                            yield frame(chunk)
                            chunk = []
                except WorkbookError as exc:
                    # Rows already emitted for this file are dropped by decoded_rows.
                    chunk = [(path, None, *([None] * len(columns)), str(exc))]
                if chunk:
                    yield frame(chunk)

    return decode


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.xlsx`` files under ``folder`` (recursively); a missing folder raises."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
                 .option("recursiveFileLookup", "true").load(folder))


def restore_files(files: DataFrame, folder: str) -> None:
    """Write archived files (``path``, ``content``) back as files below ``folder``, in parallel.

    ``folder`` may be on any store that executors share and Arrow can write to, such as HDFS or S3.
    """
    def save(rows: Iterator[Row]) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        for row in rows:
            path = posixpath.join(root, row.path)
            store.create_dir(posixpath.dirname(path))
            with store.open_output_stream(path) as out:
                out.write(row.content)

    files.select("path", "content").foreachPartition(save)


def decode_workbooks(files: DataFrame, columns: Sequence[str],
                     int_columns: Sequence[str] = ()) -> DataFrame:
    """Decode a listing of workbooks (``path``, ``content``) into sheet rows plus quarantine rows.

    Rows with a NULL ``error`` are data rows; a row with an ``error`` is a quarantined file.
    A ``binaryFile`` scan already gives each task its own files. A listing with fewer
    partitions than the cluster has cores is spread by path, a few files per task. Arrow
    batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ints = frozenset(int_columns)
    listing = files.select("path", "content")
    spark = files.sparkSession
    have = listing.rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    if have < cores:
        # An under-partitioned listing (one Parquet row group, say) would decode in few tasks:
        # use every core, and more tasks when there are more than a few files per core.
        n_files = listing.count()
        want = min(n_files, max(cores, math.ceil(n_files / FILES_PER_TASK)))
        if want > have:
            listing = listing.repartition(want, "path")
    return listing.mapInPandas(_decoder(list(columns), ints), decoded_schema(columns, ints))


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of the files that decoded completely.

    A file that failed after some of its rows were emitted has a quarantine row; an anti join on
    the quarantined paths drops its rows. The quarantine list has one row per failed file, so
    adaptive execution broadcasts it when it is small and shuffles it otherwise.
    """
    failed = decoded.where(F.col("error").isNotNull()).select(F.col("source_path").alias("__bad"))
    rows = decoded.where(F.col("error").isNull()).drop("error")
    return rows.join(failed, rows["source_path"] == failed["__bad"], "left_anti")


def quarantined_files(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select(F.col("source_path").alias("path"), "error")
