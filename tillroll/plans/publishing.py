"""Publishing: the weekly run and its outputs.

Layout of a run's outputs under ``out`` (every folder replaced on a rerun of
the same run date, other dates untouched)::

    raw/<table>/run_date=<d>/export_branch=../export_period=../export_upload_date=../part.csv
    reports/<REPORT>/run_date=<d>/report_branch=<label>/part.csv
    masters/<REPORT>_Master/run_date=<d>/part.csv       (only when the gate is open)
    checks/missing_branches/run_date=<d>/                (expected branch-months with no data)
    checks/undecodable_files/run_date=<d>/               (landed files not decoded in full)

``reports_from_staged_tables`` runs the six reports from decoded tables;
``landing_to_reports`` first decodes the landed dBase files. Both compute
every branch and period in one plan; Branch is a key column, never a loop.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.quality import LINE_COLUMNS, completeness_gate
from tillroll.plans import reports as plans
from tillroll.plans.reports import ITEM_SALES_RC_SQL, all_reports
from tillroll.schemas import REPORT_KEYS, REPORT_SCHEMAS, STAGED_SCHEMAS
from tillroll.session import work_dir
from tillroll.sinks.csv_reports import (export_raw_csv, read_csv_with_line_numbers, run_date_str,
                                        snapshot_path, write_csv)
from tillroll.sources import dbf
from tillroll.sources.csv_files import read_csv_by_header
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import PosTables, read_table

log = logging.getLogger(__name__)

LINE_ORDER = ["BILL_NO", "ORD_TIME", "REF_NO", "QUANTY", "RAW_PRICE", "VAT_ADJ", "PRICE_PAID", "ORD_DATE"]


def report_path(out: str, name: str, run_date) -> str:
    return snapshot_path(f"{out.rstrip('/')}/reports/{name}", run_date)


def master_path(out: str, name: str, run_date) -> str:
    return snapshot_path(f"{out.rstrip('/')}/masters/{name}_Master", run_date)


def publish_reports(reports: dict[str, DataFrame], out: str, run_date) -> dict[str, str]:
    """Write each report as CSV per branch under the run date."""
    paths = {name: report_path(out, name, run_date) for name in reports}

    def write(name):
        keys = REPORT_KEYS[name]
        write_csv(reports[name], paths[name], by_branch=True, sort_keys=list(keys) if keys else None,
                  one_file=keys is not None)

    # the six writes are independent jobs; submitting them together keeps the
    # executors busy while each small job waits on its own stages
    run_concurrently(write, list(reports))
    return paths


def publish_masters(reports: dict[str, DataFrame], gate: DataFrame, out: str, run_date,
                    names=None) -> bool:
    """Write all-branch masters, but only when no expected branch-month is missing.

    The missing list is written to ``checks/missing_branches`` either way. A master that
    an earlier run of the same date published is then replaced by one without rows.
    """
    missing_path = snapshot_path(f"{out.rstrip('/')}/checks/missing_branches", run_date)
    gate.write.mode("overwrite").parquet(missing_path)
    missing = gate.sparkSession.read.parquet(missing_path)
    if not missing.isEmpty():
        sample = [tuple(r) for r in missing.limit(10).collect()]
        log.warning("masters not published: %d expected branch-months missing, e.g. %s",
                    missing.count(), sample)
        for name in names or reports:
            if text_files_exist(gate.sparkSession, master_path(out, name, run_date)):
                _write_master(reports[name].limit(0), out, name, run_date)
        return False
    for name in names or reports:
        keys = REPORT_KEYS[name]
        df = reports[name]
        if keys:
            df = df.repartitionByRange("Branch", *keys).sortWithinPartitions("Branch", *keys)
        _write_master(df, out, name, run_date)
    return True


def _write_master(df: DataFrame, out: str, name: str, run_date) -> None:
    df.write.mode("overwrite").options(header="true", escape='"', quote='"', ignoreLeadingWhiteSpace="false",
                                       ignoreTrailingWhiteSpace="false").csv(master_path(out, name, run_date))


def text_files_exist(spark: SparkSession, path: str) -> bool:
    """Whether a run has written text files to the folder."""
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def reports_from_tables(spark: SparkSession, pos: PosTables, group_map: DataFrame, center_map: DataFrame,
                        roster: DataFrame, out: str, run_date, masters=("ITEM_SALES_GROUP",)) -> dict:
    """The six reports from POS tables (all uploads), published under ``out``."""
    reports = all_reports(pos, group_map, center_map)
    publish_reports(reports, out, run_date)
    gate = completeness_gate(roster, pos)
    published = publish_masters(reports, gate, out, run_date, names=list(masters)) if masters else False
    return {"reports": reports, "masters_published": published}


# ---------------------------------------------------------------- staged tables

def reports_from_staged_tables(spark: SparkSession, root: str, out: str, run_date) -> DataFrame:
    """Six reports for every branch and period, written per branch under ``run_date``."""
    pos = PosTables.read(spark, root)
    reports = all_reports(pos, read_group_lookup(spark, root), read_center_lookup(spark, root))
    publish_reports(reports, out, run_date)
    return reports["ITEM_SALES_GROUP"]


def default_run_date() -> dt.date:
    return dt.date.today()


def reports_from_staged_tables_job(spark, root, out=None, run_date=None):
    out = out or work_dir(spark, "reports_from_staged_tables")
    return reports_from_staged_tables(spark, root, out, run_date or default_run_date())


def publish_report(spark: SparkSession, name: str, report: DataFrame, out: str | None, run_date) -> DataFrame:
    """Write one report per branch under the run date; returns the rows written, computed once."""
    out, run_date = out or work_dir(spark, name.lower()), run_date or default_run_date()
    path = snapshot_path(f"{out.rstrip('/')}/staged_reports/{name}", run_date)
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(report.schema).parquet(path)
    publish_reports({name: stored}, out, run_date)
    return stored


def group_sales_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "GROUP_SALES", plans.group_sales_job(spark, root), out, run_date)


def rc_sales_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "RC_SALES", plans.rc_sales_job(spark, root), out, run_date)


def item_sales_group_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "ITEM_SALES_GROUP", plans.item_sales_group_job(spark, root), out, run_date)


def item_sales_rc_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "ITEM_SALES_RC", plans.item_sales_rc_job(spark, root), out, run_date)


def sumif_rc_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "SUMIF_RC", plans.sumif_rc_job(spark, root), out, run_date)


def sumif_grp_job(spark, root, out=None, run_date=None):
    return publish_report(spark, "SUMIF_GRP", plans.sumif_grp_job(spark, root), out, run_date)


def isg_master(spark: SparkSession, root: str, out: str, run_date) -> DataFrame:
    """All-branch ITEM_SALES_GROUP; written as ISG_Master only when every
    expected branch reported. Returns the master's rows either way."""
    pos = PosTables.read(spark, root)
    reports = all_reports(pos, read_group_lookup(spark, root), read_center_lookup(spark, root))
    gate = completeness_gate(read_table(spark, root, "branch_roster"), pos)
    publish_masters({"ITEM_SALES_GROUP": reports["ITEM_SALES_GROUP"]}, gate, out, run_date)
    return reports["ITEM_SALES_GROUP"]


def isg_master_job(spark, root, out=None, run_date=None):
    return isg_master(spark, root, out or work_dir(spark, "isg_master"), run_date or default_run_date())


MASTER_OF = {"GROUP_SALES": "group sales", "RC_SALES": "center sales", "ITEM_SALES_RC": "center summary",
             "SUMIF_RC": "simple center sums", "SUMIF_GRP": "simple group sums"}


def report_masters(spark: SparkSession, root: str, out: str, run_date) -> DataFrame:
    """Masters of the five other reports, behind the same completeness gate.

    Returns one row per (master, Branch, period) with the rows it holds and
    whether the masters were published.
    """
    pos = PosTables.read(spark, root)
    computed = all_reports(pos, read_group_lookup(spark, root), read_center_lookup(spark, root))
    reports = {}
    for name in MASTER_OF:  # Stored first: the masters and their row counts both come from the stored rows.
        path = snapshot_path(f"{out.rstrip('/')}/staged_reports/{name}", run_date)
        computed[name].write.mode("overwrite").parquet(path)
        reports[name] = spark.read.schema(computed[name].schema).parquet(path)
    gate = completeness_gate(read_table(spark, root, "branch_roster"), pos)
    published = publish_masters(reports, gate, out, run_date, names=list(MASTER_OF))
    parts = [reports[n].groupBy("Branch", "period").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(f"{n}_Master").alias("master"), "Branch", "period", "rows") for n in MASTER_OF]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary.withColumn("published", F.lit(published))


def report_masters_job(spark, root, out=None, run_date=None):
    return report_masters(spark, root, out or work_dir(spark, "report_masters"), run_date or default_run_date())


# ---------------------------------------------------------------- CSV outputs read back

def report_csv_sink(spark: SparkSession, root: str, out: str, run_date) -> DataFrame:
    """Write the six reports per branch as CSV and read ITEM_SALES_RC back with
    each row's 1-based line number in its file."""
    pos = PosTables.read(spark, root)
    reports = all_reports(pos, read_group_lookup(spark, root), read_center_lookup(spark, root))
    paths = publish_reports(reports, out, run_date)
    return read_csv_with_line_numbers(spark, paths["ITEM_SALES_RC"], REPORT_SCHEMAS["ITEM_SALES_RC"])


def report_csv_sink_job(spark, root, out=None, run_date=None):
    return report_csv_sink(spark, root, out or work_dir(spark, "report_csv_sink"), run_date or default_run_date())


def export_tables_raw(tables: dict[str, DataFrame], out: str, run_date, order=None) -> dict[str, str]:
    """Each table as CSV, one file per (Branch, period, upload_date), with a
    leading unnamed row index, under ``raw/<table>/run_date=<d>``."""
    paths = {name: snapshot_path(f"{out.rstrip('/')}/raw/{name}", run_date) for name in tables}

    def export(name):
        df = tables[name]
        cols = (order or {}).get(name) or [c for c in df.columns if c not in ("Branch", "period", "upload_date")]
        export_raw_csv(df, paths[name], ["Branch", "period", "upload_date"], cols)

    run_concurrently(export, list(tables))
    return paths


def run_concurrently(fn, items) -> None:
    """Run independent write jobs together (Spark schedules them side by side)."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        list(pool.map(fn, items))


def raw_csv_export(spark: SparkSession, root: str, out: str, run_date) -> DataFrame:
    """Export all seven staged tables raw and read the item lines back."""
    tables = {n: read_table(spark, root, n) for n in STAGED_SCHEMAS}
    paths = export_tables_raw(tables, out, run_date, order={"bill_lines": LINE_ORDER})
    schema = STAGED_SCHEMAS["bill_lines"]
    back = read_csv_by_header(spark, paths["bill_lines"], schema, index_name="row_no")
    return back.select("row_no", *LINE_COLUMNS)


def raw_csv_export_job(spark, root, out=None, run_date=None):
    return raw_csv_export(spark, root, out or work_dir(spark, "raw_csv_export"), run_date or default_run_date())


# ---------------------------------------------------------------- from the landing area

def staged_from_decoded(name: str, decoded: DataFrame) -> DataFrame:
    """A decoded table in the staged layout: optional fields come from the
    file's extra fields when present, else null."""
    cols = []
    for f in STAGED_SCHEMAS[name].fields:
        if f.name in decoded.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            cols.append(F.when(F.col("_extra")[f.name] != "", F.col("_extra")[f.name])
                        .cast(f.dataType).alias(f.name))
    return decoded.select(*cols)


def flatten_extra(decoded: DataFrame, keys=None) -> DataFrame:
    """Decoded rows with every extra field as its own text column (raw export).

    ``keys`` are the extra field names (file-layout metadata, a handful per
    table); they are looked up when not given."""
    if keys is None:
        keys = sorted(r[0] for r in decoded.select(F.explode(F.map_keys("_extra"))).distinct().collect())
    return decoded.select(*[c for c in decoded.columns if c != "_extra"],
                          *[F.col("_extra")[k].alias(k) for k in keys])


def extra_field_names(staged: DataFrame) -> dict[str, list[str]]:
    """Extra field names per table of a staged single-pass decode, in one job."""
    found = staged.select("table", F.explode(F.map_keys("_extra")).alias("k")).distinct().collect()
    out: dict[str, list[str]] = {}
    for r in found:
        out.setdefault(r["table"], []).append(r["k"])
    return {t: sorted(v) for t, v in out.items()}


def newest_readable_uploads(inventory: DataFrame) -> DataFrame:
    """(table, Branch, period, upload_date) from a landing inventory: the newest
    upload whose file of that table decodes in full -- also when that file
    holds no records, so an emptied table is not replaced by an older upload's
    rows."""
    inv = inventory.where(F.col("complete"))
    names = F.create_map(*[x for k, v in dbf.POS_FILE_STEMS.items() for x in (F.lit(v), F.lit(k))])
    return (inv.select(names[F.col("table")].alias("table"), "Branch", "period", "upload_date")
            .groupBy("table", "Branch", "period").agg(F.max("upload_date").alias("upload_date")))


def decoded_inventory(inventory: DataFrame, decoded: DataFrame) -> DataFrame:
    """The inventory with ``complete`` false also for files that hold all their records but gave none.

    The decoder leaves out a file with a value it can't read. Such a file must neither hide an
    older upload that can be read nor go unreported.
    """
    paths = decoded.select("path").distinct().withColumn("_decoded", F.lit(True))
    no_records = F.col("declared_records") == F.col("deleted_records")
    return (inventory.join(paths, "path", "left")
            .withColumn("complete", F.col("complete") & (no_records | F.col("_decoded").isNotNull())).drop("_decoded"))


def landing_to_reports(spark: SparkSession, listing: DataFrame, group_map: DataFrame, center_map: DataFrame,
                       roster: DataFrame, out: str, run_date) -> DataFrame:
    """The weekly run from landed dBase files to published reports and master.

    1. inventory the landing listing and report files that cannot be decoded;
    2. decode the seven tables on the executors and stage them as Parquet;
    3. export every decoded table raw as CSV per branch, month and upload;
    4. run the six reports on the newest upload of each branch-month and write
       them per branch;
    5. publish the all-branch master only when the roster's expected
       branch-months all sent data.
    Returns the ITEM_SALES_GROUP rows.
    """
    d = run_date_str(run_date)
    root = out.rstrip("/")
    # the landed bytes are read twice: once for the file inventory, once to
    # decode all seven tables together
    inventory_path = f"{root}/checks/landing_inventory/run_date={d}"
    dbf.landing_file_inventory(listing).write.mode("overwrite").parquet(inventory_path)
    staged_root = f"{root}/staged/run_date={d}"
    dbf.decode_landing(listing).write.mode("overwrite").partitionBy("table").parquet(staged_root)
    staged = spark.read.schema(dbf.landing_schema()).parquet(staged_root)
    inventory = decoded_inventory(spark.read.parquet(inventory_path), staged)
    inventory.where(~F.col("complete")).write.mode("overwrite").parquet(
        f"{root}/checks/undecodable_files/run_date={d}")
    back = {n: dbf.table_rows(staged, n) for n in dbf.POS_FILE_STEMS}
    extras = extra_field_names(staged)
    export_tables_raw({n: flatten_extra(df, extras.get(n, [])).drop("path") for n, df in back.items()}, root,
                      run_date, order={n: ["_recno"] for n in back})
    readable = newest_readable_uploads(inventory)
    pos = PosTables(**{n: staged_from_decoded(n, df).join(readable.where(F.col("table") == n).drop("table"),
                                                          ["Branch", "period", "upload_date"], "left_semi")
                       for n, df in back.items()})
    result = reports_from_tables(spark, pos, group_map, center_map, roster, root, run_date)
    return result["reports"]["ITEM_SALES_GROUP"]


def landing_to_reports_job(spark, root, out=None, run_date=None):
    out = out or work_dir(spark, "landing_to_reports")
    return landing_to_reports(spark, read_table(spark, root, "pos_files"), read_group_lookup(spark, root),
                              read_center_lookup(spark, root), read_table(spark, root, "branch_roster"),
                              out, run_date or default_run_date())


# ---------------------------------------------------------------- reference SQL (DuckDB)

RAW_CSV_EXPORT_SQL = """
SELECT row_number() OVER (PARTITION BY Branch, period, upload_date ORDER BY BILL_NO NULLS FIRST,
         ORD_TIME NULLS FIRST, REF_NO NULLS FIRST, QUANTY NULLS FIRST, RAW_PRICE NULLS FIRST,
         VAT_ADJ NULLS FIRST, PRICE_PAID NULLS FIRST, ORD_DATE NULLS FIRST) - 1 AS row_no,
       Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME, RAW_PRICE, VAT_ADJ
FROM bill_lines
"""

REPORT_CSV_SINK_SQL = """
SELECT row_number() OVER (PARTITION BY Branch ORDER BY period, REV_CENTER, RC_NAME) AS line, *
FROM (""" + ITEM_SALES_RC_SQL + """) isr
"""


# ---------------------------------------------------------------- from converted CSV tables

def read_converted_tables(spark: SparkSession, paths: dict[str, str]) -> PosTables:
    """The seven POS tables from converted CSV files (``paths``: table -> folder),
    bound by header name; a leading unnamed index column is ignored."""
    return PosTables(**{n: read_csv_by_header(spark, paths[n], schema) for n, schema in STAGED_SCHEMAS.items()})


def pipeline_from_csv(spark: SparkSession, paths: dict[str, str], group_map: DataFrame, center_map: DataFrame,
                      out: str, run_date) -> dict[str, DataFrame]:
    """The six reports from converted CSV tables instead of Parquet, published under ``out``.

    The CSV text is parsed once and stored as typed tables, which all reports read.
    Returns each report as it was written, so that nothing is computed twice.
    """
    tables = dict(read_converted_tables(spark, paths).items())
    stored = {name: snapshot_path(f"{out.rstrip('/')}/staged/{name}", run_date) for name in tables}
    run_concurrently(lambda name: tables[name].write.mode("overwrite").parquet(stored[name]), list(tables))
    pos = PosTables(**{name: spark.read.schema(table.schema).parquet(stored[name]) for name, table in tables.items()})
    reports = all_reports(pos, group_map, center_map)
    return {name: publish_report(spark, name, report, out, run_date) for name, report in reports.items()}


def merge_report_files(spark: SparkSession, reports: str, name: str, out: str, run_date) -> DataFrame:
    """Stack the report files of all branches below ``reports`` into one master, and store it under the run date.

    Columns are bound by their header names; a column that a file lacks is null in its rows.
    A rerun of the same date replaces the master. Returns the stored rows.
    """
    schema = REPORT_SCHEMAS[name]
    path = snapshot_path(f"{out.rstrip('/')}/merged_masters/{name}_Master", run_date)
    read_csv_by_header(spark, reports, schema, allow_missing=True).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
