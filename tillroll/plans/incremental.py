"""A weekly run that only does the new work.

Files land once a week, under their upload date. A run decodes that date's files, renews the
reports of the branch-months that they touch, and leaves all other rows of the masters alone.
Everything a later run needs is kept below one folder:

* ``decoded/run=<date>``: the run's decoded records; ``inventory/run=<date>``: its files,
  written last, so that it says whether the run's files are decoded;
* ``undecodable_files/run=<date>``: files left out since they can't be decoded in full;
* ``masters/<REPORT>``: all branches' rows, with the date of the run that last computed them.

A stopped or repeated run ends in the same state as one that went through. Runs go in date
order: a file that lands under a date whose run is over has to land again under a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.publishing import decoded_inventory, newest_readable_uploads, run_concurrently, staged_from_decoded
from tillroll.plans.reports import all_reports
from tillroll.schemas import ITEM_SALES_GROUP, POS_TABLES, SCOPE
from tillroll.session import work_dir
from tillroll.sinks.slices import table_exists
from tillroll.sinks.versions import VersionedTable
from tillroll.sources import dbf
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import PosTables, read_table

LINE_TABLES = ("bill_lines", "menu_items", "menu_pages")
BILL_TABLES = ("bills", "rev_centers")
# The tables whose files make a report's branch-month change.
REPORT_TABLES = {"GROUP_SALES": LINE_TABLES, "ITEM_SALES_GROUP": LINE_TABLES, "SUMIF_GRP": LINE_TABLES,
                 "RC_SALES": BILL_TABLES, "ITEM_SALES_RC": BILL_TABLES, "SUMIF_RC": BILL_TABLES}
COMPUTED_ON = "computed_on"


def upload_date_of(path: str = "path"):
    """The upload date in a landed file's path, as text."""
    return F.regexp_extract(path, dbf.PATH_PARTS["upload_date"], 1)


def decode_run(spark: SparkSession, listing: DataFrame, state: str, run: str) -> None:
    """Decode the files of one upload date, unless that has been done."""
    inventory = f"{state}/inventory/run={run}"
    if table_exists(spark, inventory):
        return
    files, target = listing.where(upload_date_of() == run), f"{state}/decoded/run={run}"
    dbf.decode_landing(files).write.mode("overwrite").partitionBy("table").parquet(target)
    decoded = spark.read.schema(dbf.landing_schema()).parquet(target)
    decoded_inventory(dbf.landing_file_inventory(files), decoded).write.mode("overwrite").parquet(inventory)


def weekly_run(spark: SparkSession, listing: DataFrame, group_map: DataFrame, center_map: DataFrame, state: str,
               run: str, buckets: int = 16) -> dict[str, DataFrame]:
    """The run of one upload date (``YYYY-MM-DD``); returns the six masters after it.

    Of ``listing``, only files of that date are decoded. Spark's binary source reads every file that it
    lists, so from a landing folder list the date's own (``<landing>/Branch=*/upload_date=<run>``).
    """
    decode_run(spark, listing, state, run)
    inventory = spark.read.parquet(f"{state}/inventory").where(F.col("run") <= F.lit(run).cast("date"))
    own = inventory.where(F.col("run") == F.lit(run).cast("date"))
    own.where("not complete").drop("run").write.mode("overwrite").parquet(f"{state}/undecodable_files/run={run}")
    newest, arrived = newest_readable_uploads(inventory), newest_readable_uploads(own)
    touched = {tables: arrived.where(F.col("table").isin(*tables)).select(*SCOPE).distinct() for tables in (LINE_TABLES, BILL_TABLES)}
    decoded = spark.read.schema(T.StructType([*dbf.landing_schema().fields, T.StructField("run", T.DateType())])).parquet(f"{state}/decoded")

    def rows(name: str) -> DataFrame:
        """A table's newest readable upload of the touched months; only the runs that brought them are read."""
        months = touched[LINE_TABLES if name in LINE_TABLES else BILL_TABLES]
        wanted = newest.where(F.col("table") == name).join(months, [*SCOPE], "left_semi").select(*SCOPE, F.col("upload_date").alias("run"))
        found = decoded.where(F.col("table") == name).join(wanted, [*SCOPE, "run"], "left_semi")
        return staged_from_decoded(name, dbf.table_rows(found, name))

    found = all_reports(PosTables(**{name: rows(name) for name in POS_TABLES}), group_map, center_map)
    found = {name: report.withColumn(COMPUTED_ON, F.lit(run).cast("date")) for name, report in found.items()}
    masters = {name: VersionedTable(spark, f"{state}/masters/{name}", report.schema, by=("period",), buckets=buckets)
               for name, report in found.items()}

    def renew(name: str) -> None:
        months = touched[REPORT_TABLES[name]]
        masters[name].change(months, lambda present: present.join(months, [*SCOPE], "left_anti").unionByName(found[name]),
                             version=int(run.replace("-", "")))

    run_concurrently(renew, list(masters))
    return {name: master.read() for name, master in masters.items()}


def incremental_weekly_runs(spark: SparkSession, listing: DataFrame, group_map: DataFrame, center_map: DataFrame,
                            state: str, buckets: int = 16) -> DataFrame:
    """One run for every upload date of the listing, in order; returns the ITEM_SALES_GROUP master after the last.

    Dates whose runs are over cost next to nothing, so the whole landing area can be listed each time.
    """
    state = state.rstrip("/")
    runs = sorted(r[0] for r in listing.select(upload_date_of()).distinct().collect() if r[0])
    masters = {"ITEM_SALES_GROUP": spark.createDataFrame(
        [], T.StructType([*ITEM_SALES_GROUP.fields, T.StructField(COMPUTED_ON, T.DateType())]))}
    for run in runs:
        masters = weekly_run(spark, listing, group_map, center_map, state, run, buckets)
    return masters["ITEM_SALES_GROUP"]


def incremental_weekly_run_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return incremental_weekly_runs(spark, read_table(spark, root, "pos_files"), read_group_lookup(spark, root),
                                   read_center_lookup(spark, root), state or work_dir(spark, "incremental_weekly_run"))
