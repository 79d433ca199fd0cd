"""Landed dBase files read in ranges of records, as a Spark data source.

``spark.read.format("pos_dbf").load(landing)`` lists the landing folder and plans its
partitions before any record is read: small files share a partition, and a large one is cut
into ranges of whole records. So a file of any size is read by several tasks, and a task
holds one chunk of records at a time. (The binary file source reads files whole, up to 2 GiB.)

Files are picked by their paths alone, ``Branch=<label>/upload_date=../period=../<STEM><MMYY>.DBF``:

* ``table``: only files of this POS table;
* ``branch``: only this branch's folder is listed;
* ``month``: an ``MMYY`` code; only that month's files are opened.

``splitBytes`` sets the size of a partition (128 MiB). Rows have the columns of
``dbf.landing_schema()`` and ``_problem``: a file cut short, or with a value that can't be read,
has a row that says so. Its other ranges may have been decoded by then, so use
``complete_files`` to leave out such files as a whole. Paths are URIs of the file systems
that pyarrow knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillroll.functions.columns import month_code_to_period
from tillroll.schemas import DBF_REQUIRED, STEM_TABLES
from tillroll.sources import dbf

SPLIT_BYTES = 128 * 1024 * 1024
PROBLEM = "_problem"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


@dataclass(frozen=True)
class Range:
    """Records ``first`` to ``end`` of a file; ``end`` is None for all that its header declares."""

    path: str
    size: int
    first: int = 0
    end: int | None = None


@dataclass
class Ranges(InputPartition):
    ranges: list[Range]


class PosDbfSource(DataSource):
    """Landed dBase files by ranges of records."""

    @classmethod
    def name(cls) -> str:
        return "pos_dbf"

    def schema(self) -> T.StructType:
        return T.StructType([*dbf.landing_schema().fields, T.StructField(PROBLEM, T.StringType())])

    def reader(self, schema: T.StructType) -> "PosDbfReader":
        return PosDbfReader(dict(self.options))


class PosDbfReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        options = {k.lower(): v for k, v in options.items()}
        self.root = options["path"].rstrip("/")
        self.table, self.branch, self.month = (options.get(k) for k in ("table", "branch", "month"))
        self.split = int(options.get("splitbytes", SPLIT_BYTES))

    def files(self) -> list[Range]:
        """The landed files that the options ask for; only their names and sizes are looked at."""
        system, root = file_system(self.root)
        folder = root if self.branch is None else f"{root}/Branch={self.branch}"
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        kept = []
        for info in found:
            name = re.search(dbf.FILE_RE, info.path)
            table = name and STEM_TABLES.get(name[1].upper())
            if info.type != fs.FileType.File or not table or self.table not in (None, table):
                continue
            period = re.search(dbf.PATH_PARTS["period"], info.path)
            month = name[2] or (period and f"{period[1][5:7]}{period[1][2:4]}")
            if self.month in (None, month):
                kept.append(Range(info.path, info.size))
        return sorted(kept, key=lambda f: f.path)

    def partitions(self) -> list[Ranges]:
        system, _ = file_system(self.root)
        parts, small, held = [], [], 0
        for file in self.files():
            if file.size > self.split:
                parts += [Ranges([r]) for r in self._cut(system, file)]
                continue
            if small and held + file.size > self.split:
                parts.append(Ranges(small))
                small, held = [], 0
            small.append(file)
            held += file.size
        return parts + [Ranges(small)]

    def _cut(self, system: fs.FileSystem, file: Range) -> list[Range]:
        """Ranges of whole records of about the split size; one range for a file without a usable header."""
        with system.open_input_file(file.path) as f:
            try:
                records, _, width, _, _ = dbf.parse_header(f.read_at(32, 0))
            except dbf.DbfLayoutError:
                return [file]
        if not records or not width:
            return [file]
        step = max(1, self.split // width)
        return [Range(file.path, file.size, at, min(at + step, records)) for at in range(0, records, step)]

    def read(self, partition: Ranges):
        system, root = file_system(self.root)
        prefix = self.root[:-len(root)]
        for part in partition.ranges:
            landed = {name: re.search(pattern, part.path) for name, pattern in dbf.PATH_PARTS.items()}
            head = {name: found and found[1] for name, found in landed.items()}
            for name in ("upload_date", "period"):
                head[name] = head[name] and dt.date.fromisoformat(head[name])
            head |= {"path": prefix + part.path, "table": STEM_TABLES[re.search(dbf.FILE_RE, part.path)[1].upper()]}
            try:
                with system.open_input_file(part.path) as f:
                    for recno, columns, extra in _decode_range(f, part, head["table"]):
                        yield _batch(head, len(recno), columns | {"_recno": pa.array(recno), "_extra": extra})
            except (pa.ArrowException, ValueError) as bad:
                yield _batch(head, 1, {PROBLEM: pa.array([str(bad)])})


def _decode_range(f, part: Range, table: str):
    _, header_length, *_ = dbf.parse_header(f.read_at(32, 0))
    records, _, width, code_page, fields = dbf.parse_header(f.read_at(header_length, 0))
    if header_length < 33 or part.size < header_length + records * width:
        raise dbf.DbfLayoutError("file holds fewer records than its header declares")
    wanted = [(n, dbf._arrow_type(t)) for n, t in DBF_REQUIRED[table]]
    encoding = dbf.LATIN1 if table in dbf.LATIN1_TABLES else dbf.CODE_PAGES.get(code_page, dbf.LATIN1)
    end = records if part.end is None else part.end
    for start in range(part.first, end if width else 0, dbf.CHUNK):
        count = min(dbf.CHUNK, end - start)
        block = np.frombuffer(f.read_at(count * width, header_length + start * width), dtype=np.uint8).reshape(count, width)
        yield dbf.decode_block(block, start, fields, wanted, encoding)


ARROW_SCHEMA = pa.schema([
    *(pa.field(f.name, pa.map_(pa.string(), pa.string()) if f.name == "_extra" else dbf._arrow_type(f.dataType))
      for f in dbf.landing_schema().fields), pa.field(PROBLEM, pa.string())])


def _batch(head: dict, rows: int, columns: dict) -> pa.RecordBatch:
    """A batch in the source's schema: constants of the file, decoded columns, null elsewhere."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.repeat(pa.scalar(head.get(f.name), f.type), rows)
         for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


def read_dbf_files(spark: SparkSession, landing: str, **options: str) -> DataFrame:
    """Landed records with their ``_problem`` rows; options as in the module's description."""
    spark.dataSource.register(PosDbfSource)
    return spark.read.format("pos_dbf").options(**options).load(landing)


def complete_files(decoded: DataFrame) -> DataFrame:
    """Records of the files that could be decoded in full. Reads ``decoded`` twice; store it first if it is large."""
    bad = decoded.where(F.col(PROBLEM).isNotNull()).select("path").distinct()
    return decoded.where(F.col(PROBLEM).isNull()).drop(PROBLEM).join(bad, "path", "left_anti")


def read_branch_month(spark: SparkSession, landing: str, branch: str, month_code: str,
                      table: str = "bill_lines") -> DataFrame:
    """One branch's records of one month, straight from the landed files of that branch and month.

    Of several uploads, the newest one whose file can be decoded in full counts. Nothing is
    returned if there is none.
    """
    month_code_to_period(month_code)
    found = read_dbf_files(spark, landing, branch=branch, month=month_code, table=table)
    rows = complete_files(found)
    newest = rows.agg(F.max("upload_date").alias("upload_date"))
    return dbf.table_rows(rows.join(newest, "upload_date", "left_semi"), table)
