"""CSV report files and dated snapshots.

Reports go out as CSV a spreadsheet or dashboard opens directly: a header
row, quotes doubled inside quoted values, leading and trailing spaces kept,
null as an empty field and empty text as ``""``. Branch stays a column inside
every file; the per-branch folders use a separate ``report_branch`` partition
column.

Summaries are small per branch, so each branch's summary is one file with
rows in ascending key order. Detail reports may be large for a busy branch,
so their rows are spread over several part files in the branch's folder.

A dated snapshot lives in ``<root>/run_date=<YYYY-MM-DD>/`` and is written
with a plain overwrite of that folder: a rerun on the same day replaces the
whole snapshot -- also branches whose new result is empty -- and other days
stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRANCH_PART = "report_branch"
EMPTY_SENTINEL = "__tillroll_empty_text__"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_SENTINEL,
    "mode": "FAILFAST",
}


def run_date_str(run_date) -> str:
    if isinstance(run_date, (dt.date, dt.datetime)):
        return run_date.isoformat()[:10]
    return dt.date.fromisoformat(str(run_date)).isoformat()


def snapshot_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date_str(run_date)}"


def write_csv(df: DataFrame, path: str, by_branch: bool = True, sort_keys=None, one_file: bool = True) -> None:
    """Write ``df`` as CSV under ``path`` (replacing it), one folder per branch.

    ``one_file`` gives one file per branch with rows in ``sort_keys`` order
    (for summaries); otherwise a busy branch gets several files, each written by a
    task of bounded size (for detail listings).
    """
    if not by_branch:
        out = df.coalesce(1) if one_file else df
        if sort_keys:
            out = out.sortWithinPartitions(*sort_keys)
        out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        return
    d = df.repartition("Branch") if one_file else df.hint("rebalance", "Branch")
    d = d.withColumn(BRANCH_PART, F.col("Branch")).sortWithinPartitions(BRANCH_PART, *(sort_keys or []))
    w = d.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(BRANCH_PART)
    w.csv(path)


# A CSV record: up to the next line break outside quotes.
RECORD = r'(?:[^"\n]+|"[^"]*")++'


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line, text): every record of every CSV file below ``path``, numbered
    from 0 within its file (each summary file is read as one value). A quoted value
    may hold line breaks."""
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").text(path, wholetext=True)
             .select(F.input_file_name().alias("file"), "value"))
    return files.select("file", F.posexplode(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0))).alias("line", "text"))


def read_csv_with_line_numbers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read report files back with ``line``: the 1-based data-row position in
    its file. Columns bind by the header's names."""
    lines = _text_lines(spark, path)
    header = lines.where(F.col("line") == 0).select("file", F.col("text").alias("_h"))
    data = lines.where(F.col("line") > 0).join(header, "file")
    names = [f.name for f in schema.fields]
    width = header.agg(F.max(F.size(F.split("_h", ",")))).first()[0] or 1
    # parse each line as strings in the file's own column order, then bind by name
    raw = data.withColumn("_v", F.from_csv("text", ", ".join(f"`_c{i}` STRING" for i in range(width)),
                                           {**READ_OPTIONS, "mode": "PERMISSIVE"}))
    raw = raw.withColumn("_hv", F.from_csv("_h", ", ".join(f"`_c{i}` STRING" for i in range(width)),
                                           {**READ_OPTIONS, "mode": "PERMISSIVE"}))
    vals = F.array(*[F.col(f"_v._c{i}") for i in range(width)])
    hdr = F.array(*[F.col(f"_hv._c{i}") for i in range(width)])
    out = raw.select("line", vals.alias("_vals"), hdr.alias("_hdr"))
    return out.select(F.col("line").cast("bigint").alias("line"),
                      *[_bind(n, t).alias(n) for n, t in zip(names, [f.dataType for f in schema.fields])])


def _bind(name: str, dtype: T.DataType, required: bool = True):
    pos = F.array_position(F.col("_hdr"), name)
    v = F.when(pos > 0, F.element_at(F.col("_vals"), pos.cast("int")))
    if required:
        v = F.when(pos > 0, v).otherwise(F.raise_error(F.lit(f"CSV header lacks column {name}")))
    return cast_text(v, dtype)


def cast_text(v, dtype: T.DataType):
    """Convert CSV text to ``dtype``: empty-text marker back to "", blanks to
    null for typed columns, integer keys written as ``7.0`` to 7."""
    if isinstance(dtype, T.StringType):
        return F.when(v == F.lit(EMPTY_SENTINEL), F.lit("")).otherwise(v)
    v = F.when((v == F.lit(EMPTY_SENTINEL)) | (F.trim(v) == ""), F.lit(None)).otherwise(v)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return v.cast("decimal(38,10)").cast(dtype)
    return v.cast(dtype)


def write_snapshot(df: DataFrame, root: str, run_date, fmt: str = "parquet") -> str:
    """Write ``df`` as the ``run_date`` snapshot under ``root``, replacing it."""
    path = snapshot_path(root, run_date)
    w = df.write.mode("overwrite")
    if fmt == "csv":
        write_csv(df, path)
    else:
        w.parquet(path)
    return path


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All snapshots under ``root`` with their ``run_date``."""
    full = T.StructType(schema.fields + [T.StructField("run_date", T.DateType())])
    d = spark.read.schema(full).option("basePath", root).parquet(root)
    return d.select("run_date", *schema.fieldNames())


def export_raw_csv(df: DataFrame, path: str, group_cols, order_cols) -> None:
    """One CSV file per ``group_cols`` value with a leading unnamed 0-based row
    index, every row written once, under ``path`` (replaced).

    Rows are clustered by copies of the group columns (the folder names), so
    the numbering window's sort also gives the writer its partition order and
    the data is sorted once.
    """
    parts = [f"export_{c.lower()}" for c in group_cols]
    d = df.select("*", *[F.col(c).alias(p) for p, c in zip(parts, group_cols)])
    w = Window.partitionBy(*parts).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    d = d.repartition(*parts).withColumn("_idx", F.row_number().over(w) - 1)
    d = d.select(F.col("_idx").alias(""), *df.columns, *parts)
    d.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(*parts).csv(path)
