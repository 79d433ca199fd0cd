"""Mapping sheets read from spreadsheet workbooks (.xlsx), on the executors.

The group and center lookups are maintained as workbooks. An .xlsx file is a
zip archive of XML parts: ``xl/workbook.xml`` lists the sheets,
``xl/_rels/workbook.xml.rels`` maps each to its part, the sheet part holds
the cells and ``xl/sharedStrings.xml`` the shared texts. Only the first sheet
is read. Each row becomes (path, row_number, cells), cells as text in column
order with blank cells null; numbers keep their stored text. The first row
is the header; the first column is the unnamed index, dropped when the
lookup is bound by position (``sources.lookups``).

Workbooks arrive through a binary file listing (``binaryFile``), one file per
input row; each is small, a few hundred rows.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Data columns after the unnamed index, for each kind of mapping sheet; the first two are the mapping.
SHEET_COLUMNS = {"group": 2, "center": 8}
MAPPING_SCHEMA = "path string, sheet string, row_no bigint, name string, simple_name string, problem string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, AttributeError, TypeError, ValueError,
              RuntimeError, EOFError)

ROWS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """The element's text; characters that XML can't hold are written as ``_xHHHH_``."""
    text = "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), text)


def first_sheet_rows(data: bytes):
    """(row_number, [cell text or None, ...]) for the first sheet of a workbook."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", NS) if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else "xl/" + target
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    ws = ET.fromstring(z.read(part))
    for row in ws.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", NS)
                val = _text(is_) if is_ is not None else None
            elif kind == "b" and v is not None:
                val = "TRUE" if v.text == "1" else "FALSE"
            else:
                val = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        yield int(row.get("r")), [cells.get(i) for i in range(width)]


def _rows(batches):
    schema = pa.schema([("path", pa.string()), ("row_number", pa.int64()), ("cells", pa.list_(pa.string()))])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        out = {"path": [], "row_number": [], "cells": []}
        for i, path in enumerate(paths):
            for num, cells in first_sheet_rows(contents[i].as_py()):
                out["path"].append(path)
                out["row_number"].append(num)
                out["cells"].append(cells)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def sheet_rows(listing: DataFrame) -> DataFrame:
    """Rows of the first sheet of every workbook in a binary file listing."""
    return listing.select("path", "content").mapInArrow(_rows, ROWS_SCHEMA)


def lookup_from_workbooks(listing: DataFrame, names: list[str], data_columns: int) -> DataFrame:
    """A lookup bound by position: drop the index column, name the first
    ``len(names)`` of ``data_columns`` columns; other widths fail the job."""
    rows = sheet_rows(listing)
    first = rows.groupBy("path").agg(F.min("row_number").alias("_h"))
    header = (rows.join(first, "path").where(F.col("row_number") == F.col("_h"))
              .select("path", F.size("cells").alias("_w"), "_h"))
    width_ok = F.when(F.col("_w") - 1 == data_columns, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit(f"expected an index column and {data_columns} data columns in "), F.col("path"))))
    data = rows.join(F.broadcast(header.withColumn("_ok", width_ok)), "path").where(
        F.col("row_number") > F.col("_h"))
    cols = [F.when(F.col("_ok"), F.try_element_at("cells", F.lit(i + 2))).alias(n) for i, n in enumerate(names)]
    return data.select(*cols)


def group_lookup_from_workbooks(listing: DataFrame) -> DataFrame:
    return lookup_from_workbooks(listing, ["PAGE_NAME", "Simple_group"], 2).select("PAGE_NAME", "Simple_group")


def center_lookup_from_workbooks(listing: DataFrame) -> DataFrame:
    return lookup_from_workbooks(listing, ["RC_NAME", "Simple_revcent"], 8).select("RC_NAME", "Simple_revcent")


def _mapping(sheet: str | None, data: bytes) -> tuple[list[tuple], str | None]:
    """The (row_no, name, simple_name) rows of one workbook, or what is wrong with it."""
    if sheet is None:
        return [], "its name says neither group nor center"
    try:
        rows = {number: cells for number, cells in first_sheet_rows(data)}
    except UNREADABLE as exc:
        return [], f"cannot be read: {type(exc).__name__}"
    width = max((i for cells in rows.values() for i, cell in enumerate(cells) if cell), default=0)
    if width != SHEET_COLUMNS[sheet]:
        return [], f"has {width} columns after the index, not {SHEET_COLUMNS[sheet]}"
    both = lambda cells: [cell or None for cell in [*cells, None, None, None][1:3]]
    return [(number - 2, *both(cells)) for number, cells in rows.items() if number > 1], None


def _mapping_rows(batches):
    for batch in batches:
        out = []
        for path, content in zip(batch.column("path"), batch.column("content")):
            path = path.as_py()
            kind = re.search("group|center", path.rsplit("/", 1)[-1].lower())
            sheet = kind and kind.group(0)
            rows, problem = _mapping(sheet, content.as_py())
            out += [(path, sheet, *row, None) for row in rows] if problem is None else [(path, sheet, None, None, None, problem)]
        names = ["path", "sheet", "row_no", "name", "simple_name", "problem"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def mapping_rows(listing: DataFrame) -> DataFrame:
    """The mapping of every group or center workbook (told by its file name), row by row.

    Row 1 is the header. Blank cells and empty texts are null; all other text stays as it is. A workbook
    that can't be read or has another number of columns gives one row that names its ``problem``.
    """
    return listing.select("path", "content").mapInArrow(_mapping_rows, MAPPING_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The binary file listing of all workbooks below a folder."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(folder))
