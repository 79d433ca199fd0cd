"""Mapping sheets read from .xlsx workbooks built in the test."""

import datetime as dt
import zipfile
from io import BytesIO

import pytest

from tillroll.plans import ingest
from tillroll.sources import workbooks as wb
from tillroll.sources.lookups import SheetLayoutError

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx(rows, shared=()):
    """A minimal workbook; rows = [[(ref, kind, value), ...], ...]."""
    def cell(ref, kind, value):
        if kind == "s":
            return f'<c r="{ref}" t="s"><v>{value}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    sheet_rows = "".join(
        f'<row r="{i + 1}">' + "".join(cell(*c) for c in row) + "</row>" for i, row in enumerate(rows))
    buf = BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>')
    return buf.getvalue()


def listing(spark, files):
    rows = [(p, dt.datetime(2026, 1, 4), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_group_sheet(spark):
    shared = ["PAGE_NAME", "Simple group", "Coffee", "Beverage", "Pastries", "Bakery"]
    book = xlsx([
        [("B1", "s", 0), ("C1", "s", 1)],                       # blank first header cell: the index
        [("A2", "n", 0), ("B2", "s", 2), ("C2", "s", 3)],
        [("A3", "n", 1), ("B3", "inline", " Pastries "), ("C3", "s", 5)],
        [("A4", "n", 2), ("C4", "inline", "Unassigned")],         # blank key cell
        [("A5", "n", 3), ("B5", "s", 2), ("C5", "s", 5)],         # duplicate key
    ], shared)
    out = wb.group_lookup_from_workbooks(listing(spark, [("file:/lookups/groups.xlsx", book)]))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("Coffee", "Beverage"), (" Pastries ", "Bakery"), (None, "Unassigned"), ("Coffee", "Bakery")], key=str)


def test_wrong_width_fails(spark):
    book = xlsx([[("B1", "inline", "PAGE_NAME"), ("C1", "inline", "Simple group"), ("D1", "inline", "extra")],
                 [("A2", "n", 0), ("B2", "inline", "Coffee"), ("C2", "inline", "Beverage"), ("D2", "inline", "x")]])
    with pytest.raises(Exception):
        wb.group_lookup_from_workbooks(listing(spark, [("file:/lookups/g.xlsx", book)])).collect()


def test_center_sheet(spark):
    head = [("B1", "inline", "RC_NAME"), ("C1", "inline", "Simple revcent")] + [
        (f"{c}1", "inline", f"col{c}") for c in "DEFGHI"]
    book = xlsx([head, [("A2", "n", 0), ("B2", "inline", "Dine In"), ("C2", "inline", "On premise"),
                        ("E2", "inline", "note")]])
    out = wb.center_lookup_from_workbooks(listing(spark, [("file:/lookups/c.xlsx", book)]))
    assert [tuple(r) for r in out.collect()] == [("Dine In", "On premise")]


def group_book(*names):
    """A group sheet that maps each name to itself."""
    head = [("B1", "inline", "PAGE_NAME"), ("C1", "inline", "Simple group")]
    return xlsx([head, *[[(f"A{i}", "n", i), (f"B{i}", "inline", n), (f"C{i}", "inline", n)] for i, n in enumerate(names, 2)]])


def write_books(folder, books):
    for place, book in books.items():
        (folder / place).parent.mkdir(parents=True, exist_ok=True)
        (folder / place).write_bytes(book)


def test_lookups_of_all_branches(spark, tmp_path):
    """Made-up names: text stays as it is, empty text is null."""
    head = [("B1", "inline", "RC_NAME")] + [(f"{c}1", "inline", c) for c in "CDEFGHI"]
    write_books(tmp_path / "in", {
        "Branch=Old Town/group_lookup.xlsx": group_book(" Té ", "", "N/A", "two_x000A_lines"),
        "Branch=B/group_lookup.xlsx": group_book(),
        "Branch=B/center_lookup.xlsx": xlsx([head, [("A2", "n", 0), ("B2", "inline", "Bar")], [("A3", "n", 1), ("I3", "inline", "x")]])})
    found = ingest.lookup_workbooks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    groups = [("Old Town", i, n, n) for i, n in enumerate([" Té ", None, "N/A", "two\nlines"])]
    assert {tuple(r) for r in found.collect()} == {
        *[(b, "group", i, n, s) for b, i, n, s in groups], ("B", "center", 0, "Bar", None), ("B", "center", 1, None, None)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/group_lookup").collect()} == set(groups)
    assert spark.read.parquet(f"{tmp_path}/out/center_lookup").count() == 2


def test_all_bad_workbooks_are_named(spark, tmp_path):
    """Deliberately broken files: the lookups of the run before stay."""
    folder, out = tmp_path / "in", str(tmp_path / "out")
    write_books(folder, {"Branch=A/group_lookup.xlsx": group_book("Tea")})
    ingest.lookup_workbooks(spark, str(folder), out)
    write_books(folder, {
        "Branch=A/group_lookup.xlsx": group_book("Coffee"), "Branch=B/group_lookup.xlsx": b"no archive",
        "Branch=C/center_lookup.xlsx": group_book("Coffee"), "Branch=D/prices.xlsx": group_book("Coffee"),
        "Branch=E/group_lookup.xlsx": group_book("Coffee")[:300]})
    with pytest.raises(SheetLayoutError, match="4 workbooks") as error:
        ingest.lookup_workbooks(spark, str(folder), out)
    assert all(f"Branch={b}/" in str(error.value) for b in "BCDE") and "Branch=A/" not in str(error.value)
    assert spark.read.parquet(f"{out}/bad_workbooks").count() == 4
    assert [r.PAGE_NAME for r in spark.read.parquet(f"{out}/group_lookup").collect()] == ["Tea"]
