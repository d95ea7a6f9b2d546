"""Workbook decoding on small archives built here, including odd and broken ones."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

import pytest

from marquee.plans import jobs
from marquee.plans.loads import workbook_catalog
from marquee.sources.feeds import RAW_CATALOG_COLUMNS
from marquee.sources.workbooks import (WorkbookError, decode_workbook, decode_workbooks,
                                       decoded_rows, quarantined_files)

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><t xml:space=\"preserve\">{p}</t></r>" for p in v)
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    if kind == "customdate":
        return f'<c r="{ref}" s="2"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def make_workbook(rows: list[tuple[int, list]], shared: list[str], date1904: bool = False,
                  titles_first_in_files: bool = True) -> bytes:
    """An .xlsx whose first sheet (in workbook order) holds ``rows``; a Notes sheet follows."""
    letters = "ABCDEFGHIJKL"
    body = "".join(
        f'<row r="{n}">' + "".join(_cell(f"{letters[i]}{n}", v) for i, v in enumerate(cells)) + "</row>"
        for n, cells in rows)
    titles_xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{body}</sheetData></worksheet>'
    notes_xml = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData><row r="1">'
                 f'<c r="A1" t="inlineStr"><is><t>not titles</t></is></c></row></sheetData></worksheet>')
    titles_part, notes_part = (("sheet1.xml", "sheet2.xml") if titles_first_in_files
                               else ("sheet2.xml", "sheet1.xml"))
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook {NS} {R_NS}>{pr}<sheets><sheet name="Titles" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/{titles_part}"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/{notes_part}"/>'
                   f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
                   f'<Relationship Id="rId4" Type="{REL}/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="d/m/yyyy;@"/>'
                   '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/>'
                   '<xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
        z.writestr(f"xl/worksheets/{titles_part}", titles_xml)
        z.writestr(f"xl/worksheets/{notes_part}", notes_xml)
    return buf.getvalue()


HEADER = [("s", i) for i in range(12)]
SHARED = list(RAW_CATALOG_COLUMNS) + ["Movie", "TV Show", "  padded  "]
MOVIE, SHOW, PADDED = ("s", 12), ("s", 13), ("s", 14)


def sample_rows():
    return [
        (1, HEADER),
        (2, [("inline", "s1"), MOVIE, ("inline", "First"), PADDED, None, ("inline", "India"),
             ("date", "44464"), ("n", "2020"), ("inline", "PG"), ("inline", "90 min"),
             ("inline", "Dramas"), ("rich", ["Two ", "runs"])]),
        (4, [("inline", "s2"), SHOW, ("n", "1984"), None, None, None, ("inline", " March 1, 2020"),
             ("n", "2019.0"), None, ("n", "95.5"), None, None]),
        (5, [None] * 12),
        (7, [("inline", "s3"), MOVIE, None, None, None, None, ("customdate", "44000.75"),
             ("inline", "2018"), None, None, None, None]),
    ]


def test_decode_first_sheet_cells():
    rows = decode_workbook(make_workbook(sample_rows(), SHARED), RAW_CATALOG_COLUMNS,
                           frozenset(["release_year"]))
    by_row = {r[0]: dict(zip(RAW_CATALOG_COLUMNS, r[1:])) for r in rows}
    assert sorted(by_row) == [2, 4, 7]
    r2, r4, r7 = by_row[2], by_row[4], by_row[7]
    assert r2["type"] == "Movie" and r2["director"] == "  padded  " and r2["cast"] is None
    assert r2["DateAdded"] == "2021-09-25" and r2["release_year"] == 2020
    assert r2["description"] == "Two runs"
    assert r4["title"] == "1984" and r4["duration"] == "95.5" and r4["release_year"] == 2019
    assert r4["DateAdded"] == " March 1, 2020"
    assert r7["DateAdded"] == "2020-06-18" and r7["release_year"] == 2018


def test_decode_1904_dates_and_sheet_order():
    book = make_workbook(sample_rows(), SHARED, date1904=True, titles_first_in_files=False)
    rows = decode_workbook(book, RAW_CATALOG_COLUMNS, frozenset(["release_year"]))
    by_row = {r[0]: dict(zip(RAW_CATALOG_COLUMNS, r[1:])) for r in rows}
    # Serial 44464 counted from 1904-01-01.
    assert by_row[2]["DateAdded"] == "2025-09-26"
    assert by_row[2]["show_id"] == "s1"


def test_truncated_file_raises():
    book = make_workbook(sample_rows(), SHARED)
    with pytest.raises(WorkbookError):
        decode_workbook(book[: len(book) // 2], RAW_CATALOG_COLUMNS, frozenset(["release_year"]))


def test_parallel_decode_and_quarantine(spark):
    good = make_workbook(sample_rows(), SHARED)
    other = make_workbook([(1, HEADER), (2, [("inline", "s1"), SHOW] + [None] * 10)], SHARED)
    files = spark.createDataFrame(
        [("in/a.xlsx", good), ("in/b.xlsx", good[:500]), ("in/c.xlsx", other)],
        "path string, content binary")
    decoded = decode_workbooks(files, RAW_CATALOG_COLUMNS, ["release_year"]).cache()
    rows = decoded_rows(decoded)
    assert rows.columns == ["source_path", "sheet_row", *RAW_CATALOG_COLUMNS]
    assert sorted((r.source_path, r.sheet_row) for r in rows.collect()) == [
        ("in/a.xlsx", 2), ("in/a.xlsx", 4), ("in/a.xlsx", 7), ("in/c.xlsx", 2)]
    assert [r.path for r in quarantined_files(decoded).collect()] == ["in/b.xlsx"]
    # The earlier file's row of s1 is kept; the later workbook repeats the id.
    catalog = {r.show_id: r for r in workbook_catalog(rows, 2025).collect()}
    assert set(catalog) == {"s1", "s2", "s3"}
    assert catalog["s1"].type == "Movie" and catalog["s1"].date_added.isoformat() == "2021-09-25"
    assert catalog["s2"].date_added.isoformat() == "2020-03-01"


def test_folder_load_sets_broken_files_aside(spark, scratch_dir):
    """Made-up files: a good one, one cut short, and one with a year beyond any calendar."""
    good = make_workbook(sample_rows(), SHARED)
    huge = make_workbook([(1, HEADER), (2, [("inline", "s9"), SHOW] + [None] * 5 + [("n", "99999999999")] + [None] * 4)], SHARED)
    folder = Path(scratch_dir, "in", "2021")
    folder.mkdir(parents=True)
    for name, content in (("a.xlsx", good), ("b.xlsx", good[:500]), ("c.xlsx", huge)):
        (folder / name).write_bytes(content)
    root = f"{scratch_dir}/tables"
    for _ in range(2):  # a second load leaves the same tables
        counts = {r.table_name: r.row_count for r in jobs.load_workbook_folder(spark, f"{scratch_dir}/in", root=root).collect()}
        assert len(counts) == 8 and (counts["titles"], counts["movies"], counts["tv_shows"]) == (4, 2, 2)
    years = {r.show_id: r.release_year for r in spark.read.parquet(f"{root}/titles").collect()}
    assert years == {"s1": 2020, "s2": 2019, "s3": 2018, "s9": None}
    assert [r.path[-6:] for r in spark.read.parquet(f"{root}/workbook_quarantine").collect()] == ["b.xlsx"]


def test_archived_workbooks_load_as_files(spark, scratch_dir):
    files = [("2021/a.xlsx", make_workbook(sample_rows(), SHARED)), ("2021/b/cut.xlsx", b"made-up broken file")]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch_dir}/workbook_files.parquet")
    counts = dict(tuple(r) for r in jobs.load_archived_workbooks(spark, scratch_dir, root=f"{scratch_dir}/tables").collect())
    assert counts["titles"] == 3 and len(counts) == 8
    assert [r.path[-7:] for r in spark.read.parquet(f"{scratch_dir}/tables/workbook_quarantine").collect()] == ["cut.xlsx"[1:]]


def test_missing_folder_raises(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from marquee.sources.workbooks import read_workbook_folder
    with pytest.raises(AnalysisException):
        read_workbook_folder(spark, f"{scratch_dir}/no-such-folder").count()


def test_file_failing_midway_contributes_no_rows(spark, monkeypatch):
    """A sheet that breaks after some rows were emitted is quarantined and all its rows dropped."""
    from marquee.sources import workbooks

    good = make_workbook(sample_rows(), SHARED)
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename == "xl/worksheets/sheet1.xml":
                # Made-up damage for the test: the sheet ends inside an unclosed row.
                data = data.replace(b"</sheetData></worksheet>", b'<row r="9"><c r="A9">')
            dst.writestr(item, data)
    monkeypatch.setattr(workbooks, "ROWS_PER_CHUNK", 1)
    files = spark.createDataFrame([("in/broken.xlsx", buf.getvalue()), ("in/ok.xlsx", good)],
                                  "path string, content binary")
    decoded = decode_workbooks(files, RAW_CATALOG_COLUMNS, ["release_year"]).cache()
    assert decoded.where("source_path = 'in/broken.xlsx' AND error IS NULL").count() > 0
    assert {r.source_path for r in decoded_rows(decoded).collect()} == {"in/ok.xlsx"}
    assert [r.path for r in quarantined_files(decoded).collect()] == ["in/broken.xlsx"]
