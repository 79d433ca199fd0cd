"""Ingest jobs: landed dBase files and mapping sheets into tables.

The landing listing may be the binary file source over the landing folder
(``sources.dbf.read_landing``) or a staged copy of it with the same columns
(``pos_files``). Decoding happens on the executors, one file per task input
row; files that cannot be decoded in full are reported, not guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import DBF_REQUIRED
from tillroll.session import work_dir
from tillroll.sources import dbf, dbf_files, workbooks
from tillroll.sources.lookups import SheetLayoutError, read_center_lookup, read_group_lookup
from tillroll.sources.tables import read_table


def decoded_columns(table: str) -> list[str]:
    return ["path", "Branch", "period", "upload_date", "_recno", *[n for n, _ in DBF_REQUIRED[table]]]


def dbf_ingest(listing: DataFrame) -> dict[str, DataFrame]:
    """Every POS table decoded from the listing (fields beyond the required
    ones are kept in ``_extra``)."""
    return dbf.decode_all(listing)


def store_landing(spark: SparkSession, listing: DataFrame, target: str) -> DataFrame:
    """Decode all seven tables in one pass into ``<target>/decoded/table=<name>``.

    Files that cannot be decoded in full are left out and listed in
    ``<target>/undecodable_files``. Fields beyond the required ones are kept in
    ``_extra``. Read a table from the result with ``dbf.table_rows``.
    """
    decoded = f"{target.rstrip('/')}/decoded"
    dbf.decode_landing(listing).write.mode("overwrite").partitionBy("table").parquet(decoded)
    dbf.undecodable_files(listing).write.mode("overwrite").parquet(f"{target.rstrip('/')}/undecodable_files")
    return spark.read.schema(dbf.landing_schema()).parquet(decoded)


def store_landing_files(spark: SparkSession, landing: str, target: str,
                        split_bytes: int = dbf_files.SPLIT_BYTES) -> DataFrame:
    """Like ``store_landing``, straight from the landing folder and for files of any size.

    Large files are decoded by several tasks. One that turns out unreadable in any of its
    ranges is left out whole and listed in ``<target>/undecodable_files`` with the reason.
    """
    decoded, bad = f"{target.rstrip('/')}/decoded", f"{target.rstrip('/')}/undecodable_files"
    found = dbf_files.read_dbf_files(spark, landing, splitBytes=str(split_bytes))
    found.write.mode("overwrite").partitionBy("table").parquet(decoded)
    stored = spark.read.schema(found.schema).parquet(decoded)
    (stored.where(F.col(dbf_files.PROBLEM).isNotNull()).groupBy("path", "table")
     .agg(F.min(dbf_files.PROBLEM).alias("problem")).write.mode("overwrite").parquet(bad))
    return dbf_files.complete_files(stored)


def lookup_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every branch's mapping workbooks (``<folder>/Branch=<label>/...xlsx``) as lookup tables.

    Writes ``<out>/group_lookup`` and ``<out>/center_lookup`` and returns the rows of both. If a workbook
    can't be read or has a wrong number of columns, the lookups stay as they were: all such workbooks are
    listed in ``<out>/bad_workbooks``, and an error names them (the first twenty, if there are more).
    """
    out = out.rstrip("/")
    found = workbooks.mapping_rows(workbooks.read_workbooks(spark, folder))
    found.write.mode("overwrite").parquet(f"{out}/workbook_rows")
    found = spark.read.schema(found.schema).parquet(f"{out}/workbook_rows")
    found.where("problem is not null").select("path", "problem").write.mode("overwrite").parquet(f"{out}/bad_workbooks")
    bad = spark.read.parquet(f"{out}/bad_workbooks")
    if count := bad.count():
        named = "; ".join(f"{r.path} {r.problem}" for r in bad.orderBy("path").limit(20).collect())
        raise SheetLayoutError(f"{count} workbooks are wrong: {named}")
    rows = found.select(F.regexp_extract("path", dbf.PATH_PARTS["Branch"], 1).alias("Branch"), "sheet", "row_no", "name", "simple_name")
    for sheet, names in (("group", ["PAGE_NAME", "Simple_group"]), ("center", ["RC_NAME", "Simple_revcent"])):
        (rows.where(F.col("sheet") == sheet).select("Branch", "row_no", "name", "simple_name").toDF("Branch", "row_no", *names)
         .write.mode("overwrite").parquet(f"{out}/{sheet}_lookup"))
    return rows


def listing_of(spark, root: str) -> DataFrame:
    """The staged landing listing under ``root`` (``pos_files``)."""
    return read_table(spark, root, "pos_files")


def dbf_ingest_job(spark, root: str, out: str | None = None) -> DataFrame:
    """Store every landed table; returns the item-line (SDET) records."""
    stored = store_landing(spark, listing_of(spark, root), out or work_dir(spark, "dbf_ingest"))
    return dbf.table_rows(stored, "bill_lines").select(*decoded_columns("bill_lines"))


def dbf_ingest_latin1_job(spark, root: str, out: str | None = None) -> DataFrame:
    """Store every landed table, menus and pages read as ISO-8859-1; returns the menu item records."""
    stored = store_landing(spark, listing_of(spark, root), out or work_dir(spark, "dbf_ingest_latin1"))
    return dbf.table_rows(stored, "menu_items").select(*decoded_columns("menu_items"))


def landing_file_inventory_job(spark, root: str) -> DataFrame:
    return dbf.landing_file_inventory(listing_of(spark, root))


def lookup_ingest_job(spark, root: str) -> DataFrame:
    """The group lookup loaded by position (the center lookup loads alike)."""
    read_center_lookup(spark, root)
    return read_group_lookup(spark, root)


LOOKUP_INGEST_SQL = "SELECT PAGE_NAME, simple_group AS Simple_group FROM group_lookup"

