"""Menu history, current-state upserts and upload bookkeeping.

* ``menu_change_history``: validity ranges of every (name, group, price)
  combination of a branch's items, as islands of consecutive branch periods.
* ``current_menu`` / ``merge_current_menu``: one current row per branch item;
  the merge is associative, commutative and idempotent, so snapshots may be
  merged in any order, or twice, with the same final state.
* ``item_price_changes``: month-to-month list-price changes.
* ``upload_summary``: one row per landed upload, marking the one reports use.
* ``apply_upload``: keep a fact table at the newest upload of every month.

Windows here run per branch item or per branch over its months -- groups
bounded by the number of periods, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import or_zero, ratio
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import SCOPE, STAGED_SCHEMAS
from tillroll.session import work_dir
from tillroll.sinks.slices import read_slices, replace_slices
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.tables import read_latest, read_table

ENTRY = ["Branch", "REF_NO", "DESCRIPT", "PAGE_NUM", "PRICE"]


def menu_change_history(menu: DataFrame) -> DataFrame:
    """Validity ranges of each branch menu entry over the branch's periods."""
    m = menu.where(F.col("REF_NO").isNotNull())
    branch_periods = menu.select("Branch", "period").distinct()
    idx = branch_periods.withColumn(
        "_i", F.dense_rank().over(Window.partitionBy("Branch").orderBy("period")))
    last = branch_periods.groupBy("Branch").agg(F.max("period").alias("_last"))
    e = m.select(*ENTRY, "period").distinct().join(idx, ["Branch", "period"])
    island = F.col("_i") - F.row_number().over(Window.partitionBy(*ENTRY).orderBy("_i"))
    runs = (e.withColumn("_island", island).groupBy(*ENTRY, "_island")
            .agg(F.min("period").alias("valid_from"), F.max("period").alias("valid_to")))
    return (runs.join(last, "Branch")
            .select(*ENTRY, "valid_from", "valid_to", (F.col("valid_to") == F.col("_last")).alias("is_current")))


def current_menu(menu: DataFrame) -> DataFrame:
    """One row per (Branch, REF_NO): span of periods and the latest attributes.

    The newest upload of the last period decides, then the greatest values, so the
    result does not depend on the order of rows or merges. ``last_upload`` keeps its date.
    """
    return _seen_items(menu).where(F.col("REF_NO").isNotNull())


def _seen_items(menu: DataFrame) -> DataFrame:
    """``current_menu`` with a row per branch for entries without a number: they have no item, but a period."""
    return _newest_items(menu.select("*", F.col("period").alias("first_period"), F.col("period").alias("last_period"),
                                  F.col("upload_date").alias("last_upload")))


def _newest_items(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("last_period", "last_upload", "DESCRIPT", "PAGE_NUM", "PRICE"))
    per = rows.drop("active").groupBy("Branch", "REF_NO").agg(F.min("first_period").alias("first_period"), newest.alias("_a"))
    return _with_active(per.select("Branch", "REF_NO", "_a.DESCRIPT", "_a.PAGE_NUM", "_a.PRICE",
                                   "first_period", "_a.last_period", "_a.last_upload"))


def _with_active(items: DataFrame) -> DataFrame:
    w = Window.partitionBy("Branch")
    return items.withColumn("active", F.col("last_period") == F.max("last_period").over(w))


def merge_current_menu(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one or more menu snapshots into a current-menu table."""
    incoming = current_menu(snapshot).drop("active")
    return _newest_items(current.drop("active").unionByName(incoming))


def merge_current_menu_table(spark: SparkSession, path: str, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the current-menu table stored at ``path``; only its branches' buckets are rewritten."""
    incoming = _seen_items(snapshot)
    stored = VersionedTable(spark, path, incoming.schema)
    stored.change(snapshot, lambda present: _newest_items(present.unionByName(incoming)))
    return stored.read().where(F.col("REF_NO").isNotNull())


def store_menu_snapshot(spark: SparkSession, snapshots_path: str, snapshot: DataFrame) -> None:
    """Keep menu snapshots by (Branch, period); re-storing one replaces it."""
    replace_slices(spark, snapshots_path, snapshot, newer_only=True)


def menu_history_table(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """History recomputed from the stored snapshots (idempotent per period)."""
    return menu_change_history(read_slices(spark, snapshots_path))


def item_price_steps(menu: DataFrame) -> DataFrame:
    """Each branch item's consecutive priced periods between which its one list price changed."""
    per = (menu.where(F.col("REF_NO").isNotNull()).groupBy("Branch", "REF_NO", "period")
           .agg(F.count_distinct("PRICE").alias("_k"), F.max("PRICE").alias("new_price"))
           .where(F.col("_k") == 1))
    w = Window.partitionBy("Branch", "REF_NO").orderBy("period")
    s = per.withColumns({"old_price": F.lag("new_price").over(w), "prev_period": F.lag("period").over(w)})
    return (s.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .select("Branch", "REF_NO", "prev_period", "period", "old_price", "new_price"))


def item_price_changes(menu: DataFrame) -> DataFrame:
    """List-price changes of each branch item between consecutive priced periods."""
    return item_price_steps(menu).select(
        "Branch", "REF_NO", "period", "old_price", "new_price",
        ratio(F.col("new_price") - F.col("old_price"), "old_price").alias("change"))


def upload_summary(all_lines: DataFrame, all_bills: DataFrame) -> DataFrame:
    """Row counts and totals per landed upload, marking the newest per month."""
    la = all_lines.groupBy(*SCOPE, "upload_date").agg(F.count(F.lit(1)).alias("line_rows"),
                                                      F.sum("RAW_PRICE").alias("_raw"))
    ba = all_bills.groupBy(*SCOPE, "upload_date").agg(F.count(F.lit(1)).alias("bill_rows"),
                                                      F.sum("RECEIVED").alias("_rec"))
    j = la.join(ba, [*SCOPE, "upload_date"], "full")
    w = Window.partitionBy(*SCOPE)
    return j.select(
        "Branch", "period", "upload_date",
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.coalesce("bill_rows", F.lit(0)).cast("bigint").alias("bill_rows"),
        or_zero("_raw").alias("raw_total"), or_zero("_rec").alias("received_total"),
        (F.col("upload_date") == F.max("upload_date").over(w)).alias("is_latest"))


def apply_upload(spark: SparkSession, fact_path: str, upload_rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Apply uploads to a fact table kept at the newest upload of every month.

    A slice is replaced when the upload is at least as new as the stored one;
    an older upload arriving late changes nothing.
    """
    return replace_slices(spark, fact_path, upload_rows, buckets=buckets, newer_only=True)


def read_fact(spark: SparkSession, fact_path: str, table: str) -> DataFrame:
    return read_slices(spark, fact_path, STAGED_SCHEMAS[table])


# ---------------------------------------------------------------- jobs over staged tables

def menu_change_history_job(spark, root, out=None):
    """Merge the menu snapshots into the stored ones and rewrite the history table from them."""
    out = out or work_dir(spark, "menu_change_history")
    store_menu_snapshot(spark, f"{out}/snapshots", read_table(spark, root, "menu_items"))
    history = menu_change_history(read_slices(spark, f"{out}/snapshots", STAGED_SCHEMAS["menu_items"]))
    history.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


def current_menu_upsert_job(spark, root, out=None):
    """Merge each month's menu snapshot in turn into the stored current menu."""
    path = f"{out or work_dir(spark, 'current_menu_upsert')}/current_menu"
    menu = read_latest(spark, root).menu_items
    stored = current_menu(menu.limit(0))
    for (period,) in sorted(menu.select("period").where("period is not null").distinct().collect()):
        stored = merge_current_menu_table(spark, path, menu.where(F.col("period") == period))
    return stored.drop("last_upload")


def item_price_changes_job(spark, root):
    return item_price_changes(read_latest(spark, root).menu_items)


def upload_summary_job(spark, root):
    return upload_summary(read_table(spark, root, "bill_lines"), read_table(spark, root, "bills"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MENU_CHANGE_HISTORY_SQL = LATEST_TABLES_SQL + """,
bp AS (SELECT DISTINCT Branch, period FROM m),
idx AS (SELECT Branch, period, dense_rank() OVER (PARTITION BY Branch ORDER BY period) AS i FROM bp),
lastp AS (SELECT Branch, max(period) AS lp FROM bp GROUP BY Branch),
e AS (SELECT DISTINCT m.Branch, m.REF_NO, m.DESCRIPT, m.PAGE_NUM, m.PRICE, m.period FROM m WHERE REF_NO IS NOT NULL),
ei AS (SELECT e.*, idx.i, idx.i - row_number() OVER (PARTITION BY e.Branch, e.REF_NO, e.DESCRIPT, e.PAGE_NUM, e.PRICE
                                                     ORDER BY idx.i) AS isl
       FROM e JOIN idx ON idx.Branch = e.Branch AND idx.period = e.period),
r AS (SELECT Branch, REF_NO, DESCRIPT, PAGE_NUM, PRICE, min(period) AS valid_from, max(period) AS valid_to
      FROM ei GROUP BY Branch, REF_NO, DESCRIPT, PAGE_NUM, PRICE, isl)
SELECT r.*, r.valid_to = lastp.lp AS is_current FROM r JOIN lastp USING (Branch)
"""

ITEM_PRICE_CHANGES_SQL = LATEST_TABLES_SQL + """,
p AS (SELECT Branch, REF_NO, period, max(PRICE) AS new_price FROM m WHERE REF_NO IS NOT NULL
      GROUP BY ALL HAVING count(DISTINCT PRICE) = 1),
q AS (SELECT *, lag(new_price) OVER (PARTITION BY Branch, REF_NO ORDER BY period) AS old_price FROM p)
SELECT Branch, REF_NO, period, old_price, new_price,
       CASE WHEN old_price <> 0 THEN CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS change
FROM q WHERE old_price IS NOT NULL AND old_price <> new_price
"""

UPLOAD_SUMMARY_SQL = """
WITH la AS (SELECT Branch, period, upload_date, count(*) AS line_rows, sum(RAW_PRICE) AS raw FROM bill_lines GROUP BY ALL),
ba AS (SELECT Branch, period, upload_date, count(*) AS bill_rows, sum(RECEIVED) AS rec FROM bills GROUP BY ALL),
j AS (SELECT coalesce(la.Branch, ba.Branch) AS Branch, coalesce(la.period, ba.period) AS period,
             coalesce(la.upload_date, ba.upload_date) AS upload_date,
             coalesce(line_rows, 0) AS line_rows, coalesce(bill_rows, 0) AS bill_rows,
             CAST(coalesce(raw, 0) AS DECIMAL(38,2)) AS raw_total, CAST(coalesce(rec, 0) AS DECIMAL(38,2)) AS received_total
      FROM la FULL OUTER JOIN ba ON la.Branch = ba.Branch AND la.period = ba.period AND la.upload_date = ba.upload_date)
SELECT *, upload_date = max(upload_date) OVER (PARTITION BY Branch, period) AS is_latest FROM j
"""

BILLS_FACT_UPSERT_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, upload_date, BILL_NO, DATE, PAY_TYPE, REV_CENTER, RECEIVED, TAXES, CASHIER FROM b
"""
