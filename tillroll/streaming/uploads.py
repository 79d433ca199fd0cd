"""Results kept current while uploads stream in.

Uploads arrive as files (one or several per upload of a branch's month, in any
order). A newer upload of a (Branch, period) supersedes everything an older one
contributed, and an older upload arriving late contributes nothing.

Each job keeps its newest rows -- whole ones, or partial sums per upload -- in a
``VersionedTable``, and a result table besides. Every micro-batch adds what it has
to its own branches' months, drops what a newer upload supersedes, and computes the
result anew for these months only. Both tables are complete after every micro-batch,
and a replayed one neither loses nor doubles anything.

``upload_summary`` instead counts every upload (none supersedes another); it
is a stateful streaming aggregation whose state lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import or_zero, sum0
from tillroll.operators.latest import latest_upload
from tillroll.plans.reports import item_sales_group_from_items
from tillroll.schemas import ITEM_SALES_GROUP, SCOPE, STAGED_SCHEMAS
from tillroll.sinks.versions import VersionedTable


# Parts that the stored tables cut each month's branches into; a micro-batch rewrites the parts it touches.
# A stream must keep the number that it began with.
BUCKETS = 16


def upload_stream(spark: SparkSession, folder: str, table: str, max_files: int = 1) -> DataFrame:
    """Upload files of one staged table (Parquet) as a stream."""
    return (spark.readStream.schema(STAGED_SCHEMAS[table]).option("maxFilesPerTrigger", str(max_files))
            .parquet(folder))


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def add_uploads(table: VersionedTable, rows: DataFrame, version: int | None = None,
                add_up: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Add upload rows to a table kept at the newest upload of every (Branch, period).

    Rows of a newer upload replace those of an older one; rows of the same upload join
    them; rows of an older one change nothing. ``add_up`` combines partial sums.
    """
    return table.change(rows, lambda stored: add_up(latest_upload(stored.unionByName(rows.select(*stored.columns)))), version)


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


# ---------------------------------------------------------------- daily receipts

DAILY_SUMS = _schema(Branch="string", period="date", upload_date="date", DATE="date", bills="long",
                     received="decimal(38,2)", taxes="decimal(38,2)")
DAILY_SALES = _schema(Branch="string", DATE="date", bills="long", received="decimal(38,2)", taxes="decimal(38,2)")


def daily_contributions(bills: DataFrame) -> DataFrame:
    """Partial sums of one batch of bills per (Branch, period, upload, DATE).

    Bills without a date are kept apart: they show that an upload was there even
    if it has no dated bill, so that it still supersedes older ones.
    """
    return bills.groupBy(*SCOPE, "upload_date", "DATE").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("RECEIVED").alias("received"), F.sum("TAXES").alias("taxes"))


def _daily_tables(spark: SparkSession, state: str, buckets: int = BUCKETS) -> tuple[VersionedTable, VersionedTable]:
    return (VersionedTable(spark, f"{state.rstrip('/')}/sums", DAILY_SUMS, ("period",), buckets),
            VersionedTable(spark, f"{state.rstrip('/')}/result", DAILY_SALES, (), buckets))


def start_daily_sales(spark: SparkSession, uploads: str, state: str, checkpoint: str,
                      max_files: int = 1, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep daily receipts per branch under ``state`` current as bills arrive."""
    sums, result = _daily_tables(spark, state, buckets)

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SCOPE, "upload_date", "DATE").agg(*[F.sum(c).alias(c) for c in ("bills", "received", "taxes")])

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = daily_contributions(batch).persist()
        add_uploads(sums, new, batch_id, add_up)
        # A day may have bills in two months, so a branch's days are added up over all its months.
        touched = sums.with_bucket(new).select("_bucket").distinct()
        days = sums.with_bucket(sums.read().where(F.col("DATE").isNotNull())).join(touched, "_bucket", "left_semi")
        result.change(new, lambda _: days.groupBy("Branch", "DATE").agg(
            F.sum("bills").alias("bills"), sum0("received").alias("received"), sum0("taxes").alias("taxes")), batch_id)
        new.unpersist()

    return _run(upload_stream(spark, uploads, "bills", max_files), apply, checkpoint, available_now)


def daily_sales_result(spark: SparkSession, state: str) -> DataFrame:
    """The stored daily receipts, as of the last micro-batch."""
    return _daily_tables(spark, state)[1].read()


# ---------------------------------------------------------------- ISG master

ITEM_SUMS = _schema(Branch="string", period="date", upload_date="date", REF_NO="long",
                    _raw="decimal(38,2)", _vat="decimal(38,2)", _net="decimal(38,2)")


def item_contributions(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*SCOPE, "upload_date", "REF_NO").agg(
        F.sum("RAW_PRICE").alias("_raw"), F.sum("VAT_ADJ").alias("_vat"),
        F.sum(F.col("RAW_PRICE") - F.col("VAT_ADJ")).alias("_net"))


def _master_tables(spark: SparkSession, state: str, buckets: int = BUCKETS) -> tuple[VersionedTable, VersionedTable]:
    return (VersionedTable(spark, f"{state.rstrip('/')}/sums", ITEM_SUMS, ("period",), buckets),
            VersionedTable(spark, f"{state.rstrip('/')}/master", ITEM_SALES_GROUP, ("period",), buckets))


def _refresh_master(sums: VersionedTable, master: VersionedTable, months: DataFrame, menu: DataFrame, pages: DataFrame,
                    version: int | None = None) -> None:
    """Compute the stored master anew for the (Branch, period) of ``months``, with all that shares their partitions."""
    touched = sums.with_bucket(months).select(*sums.keys).distinct()
    own = lambda rows: sums.with_bucket(rows).join(touched, sums.keys, "left_semi").drop("_bucket")
    report = item_sales_group_from_items(own(sums.read()), latest_upload(own(menu)), latest_upload(own(pages)))
    master.change(months, lambda _: report, version)


def start_isg_master(spark: SparkSession, uploads: str, state: str, checkpoint: str,
                     dimensions: Callable[[], tuple[DataFrame, DataFrame]],
                     max_files: int = 1, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the all-branch ITEM_SALES_GROUP under ``state`` current as item lines arrive.

    ``dimensions`` returns the menus and pages (all uploads) as they are when it is called.
    Months whose menus alone have changed are computed anew by ``refresh_isg_master``.
    """
    sums, master = _master_tables(spark, state, buckets)

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SCOPE, "upload_date", "REF_NO").agg(*[F.sum(c).alias(c) for c in ("_raw", "_vat", "_net")])

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = item_contributions(batch).persist()
        add_uploads(sums, new, batch_id, add_up)
        _refresh_master(sums, master, new, *dimensions(), batch_id)
        new.unpersist()

    return _run(upload_stream(spark, uploads, "bill_lines", max_files), apply, checkpoint, available_now)


def refresh_isg_master(spark: SparkSession, state: str, months: DataFrame, menu: DataFrame, pages: DataFrame,
                       buckets: int = BUCKETS) -> None:
    """Bring the master up to date for (Branch, period) pairs whose menus or pages have changed.

    Only while the stream is stopped: the next micro-batch overwrites what this stores under the same version.
    """
    sums, master = _master_tables(spark, state, buckets)
    _refresh_master(sums, master, months, menu, pages, master.last_version())


def isg_master_result(spark: SparkSession, state: str) -> DataFrame:
    """The stored master, as of the last micro-batch."""
    return _master_tables(spark, state)[1].read()


# ---------------------------------------------------------------- upload summary

def start_upload_summary(spark: SparkSession, line_uploads: str, bill_uploads: str, result: str,
                         checkpoint: str, max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Counts and totals of every upload, kept in the stream's state."""
    lines = upload_stream(spark, line_uploads, "bill_lines", max_files).select(
        *SCOPE, "upload_date", F.lit(1).cast("bigint").alias("_l"), F.lit(0).cast("bigint").alias("_b"),
        F.col("RAW_PRICE").alias("_raw"), F.lit(None).cast("decimal(18,2)").alias("_rec"))
    bills = upload_stream(spark, bill_uploads, "bills", max_files).select(
        *SCOPE, "upload_date", F.lit(0).cast("bigint").alias("_l"), F.lit(1).cast("bigint").alias("_b"),
        F.lit(None).cast("decimal(18,2)").alias("_raw"), F.col("RECEIVED").alias("_rec"))
    agg = (lines.unionByName(bills).groupBy(*SCOPE, "upload_date")
           .agg(F.sum("_l").alias("line_rows"), F.sum("_b").alias("bill_rows"),
                F.sum("_raw").alias("_raw"), F.sum("_rec").alias("_rec")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(*SCOPE)
        out = batch.select("Branch", "period", "upload_date", "line_rows", "bill_rows",
                           or_zero("_raw").alias("raw_total"), or_zero("_rec").alias("received_total"),
                           (F.col("upload_date") == F.max("upload_date").over(w)).alias("is_latest"))
        out.write.mode("overwrite").parquet(result)

    w = (agg.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- fact tables

def fact_table(spark: SparkSession, fact: str, table: str, buckets: int = BUCKETS) -> VersionedTable:
    return VersionedTable(spark, fact, STAGED_SCHEMAS[table], ("period",), buckets)


def start_fact_upsert(spark: SparkSession, uploads: str, table: str, fact: str, checkpoint: str,
                      max_files: int = 1, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep a staged fact table (``bills`` or ``bill_lines``) at the newest
    upload of every branch-month as upload files arrive in any order."""
    stored = fact_table(spark, fact, table, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_uploads(stored, batch, batch_id)

    return _run(upload_stream(spark, uploads, table, max_files), apply, checkpoint, available_now)


def read_fact(spark: SparkSession, fact: str, table: str) -> DataFrame:
    return fact_table(spark, fact, table).read()
