"""The current menu, merged one month at a time, with a log of what each merge changed.

Under ``out``: ``snapshots`` (the newest upload of every branch's month), ``menu`` (one row
per branch item: the entry last seen) and ``log`` (one row per merged branch-month, with the
upload it came from). The log is the record of progress. A month is due if the log lacks its
newest upload; then it and all later months of the branch are merged, in order, starting from
the menu as it was before. So a late, repeated or interrupted merge leaves menu and log as if
each snapshot had been merged once, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.latest import latest_upload
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import MONEY, SCOPE, STAGED_SCHEMAS
from tillroll.session import checkpoint_dir, work_dir
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.tables import read_table

ENTRY = ["DESCRIPT", "PAGE_NUM", "PRICE"]
COUNTS = ["inserted", "updated", "unchanged", "absent"]
MENU = T.StructType([T.StructField("Branch", T.StringType()), T.StructField("REF_NO", T.LongType()),
                     T.StructField("DESCRIPT", T.StringType()), T.StructField("PAGE_NUM", T.LongType()),
                     T.StructField("PRICE", MONEY)])
LOG = T.StructType([T.StructField("Branch", T.StringType()), T.StructField("period", T.DateType()),
                    T.StructField("upload_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in (*COUNTS, "items")]])


class MenuMerge:
    """The three stored tables, and the steps of a merge."""

    def __init__(self, spark: SparkSession, out: str):
        out = out.rstrip("/")
        checkpoint_dir(spark)
        self.snapshots = VersionedTable(spark, f"{out}/snapshots", STAGED_SCHEMAS["menu_items"], by=("period",))
        self.menu = VersionedTable(spark, f"{out}/menu", MENU)
        self.log = VersionedTable(spark, f"{out}/log", LOG)

    def store(self, rows: DataFrame) -> None:
        """Keep the newest upload of every branch's month. An upload that comes again, always as a whole, replaces itself."""
        again = rows.select(*SCOPE, "upload_date").distinct()
        self.snapshots.change(rows, lambda stored: latest_upload(
            stored.join(again, again.columns, "left_anti").unionByName(rows.select(*stored.columns))))

    def due(self) -> DataFrame:
        """Branches with something to merge, and the month to start from."""
        merged = self.log.read().select(*SCOPE, "upload_date")
        return (self.snapshots.read().select(*merged.columns).distinct().join(merged, merged.columns, "left_anti")
                .groupBy("Branch").agg(F.min("period").alias("start")))

    def rewind(self, due: DataFrame) -> None:
        """Take back what was merged from the starting months on: first its log, then its items."""
        others = lambda rows: rows.join(due, "Branch", "left_anti")
        self.log.change(due, lambda log: others(log).unionByName(
            log.join(due, "Branch").where(F.col("period") < F.col("start")).drop("start")))
        before = self.snapshots.read().join(due, "Branch").where(F.col("period") < F.col("start"))
        seen = _items(before, "period").groupBy("Branch", "REF_NO").agg(F.max_by("entry", "period").alias("entry"))
        self.menu.change(due, lambda menu: others(menu).unionByName(seen.select("Branch", "REF_NO", "entry.*")))

    def merge_month(self, due: DataFrame, period) -> None:
        """Merge one month's snapshots of all branches that are due: first the items, then the log."""
        snapshot = self.snapshots.read().where(F.col("period") == F.lit(period)).join(
            due.where(F.col("start") <= F.lit(period)), "Branch", "left_semi")
        months = snapshot.groupBy(*SCOPE).agg(F.max("upload_date").alias("upload_date")).checkpoint()
        stored = self.menu.read().join(months, "Branch", "left_semi").select("Branch", "REF_NO", F.struct(*ENTRY).alias("old"))
        merged = _items(snapshot).withColumnRenamed("entry", "new").join(stored, ["Branch", "REF_NO"], "full").checkpoint()
        self.menu.change(months, lambda menu: menu.join(months, "Branch", "left_anti").unionByName(
            merged.select("Branch", "REF_NO", F.coalesce("new", "old").alias("entry")).select("Branch", "REF_NO", "entry.*")))
        new, old = F.col("new"), F.col("old")
        kinds = {"inserted": old.isNull(), "absent": new.isNull(), "unchanged": new.isNotNull() & new.eqNullSafe(old),
                 "updated": new.isNotNull() & old.isNotNull() & ~new.eqNullSafe(old)}
        counts = merged.groupBy("Branch").agg(*[F.count_if(kinds[c]).alias(c) for c in COUNTS], F.count(F.lit(1)).alias("items"))
        entries = months.join(counts, "Branch", "left").na.fill(0, [*COUNTS, "items"])
        self.log.change(months, lambda log: log.unionByName(entries.select(*LOG.fieldNames())))


def _items(menu: DataFrame, *keys: str) -> DataFrame:
    """One ``entry`` per branch item: the smallest of its rows, nulls first."""
    return menu.where(F.col("REF_NO").isNotNull()).groupBy("Branch", "REF_NO", *keys).agg(F.min(F.struct(*ENTRY)).alias("entry"))


def merge_menus(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Merge menu uploads (any number of months and branches, in any order) into the tables under ``out``.

    The loop is over months only; each merges all branches at once. Returns the whole log.
    """
    merge = MenuMerge(spark, out)
    merge.store(rows)
    due = merge.due().checkpoint()
    if not due.isEmpty():
        merge.rewind(due)
        months = merge.snapshots.read().join(due, "Branch").where(F.col("period") >= F.col("start")).select("period").distinct()
        for (period,) in sorted(months.collect()):
            merge.merge_month(due, period)
    return merge.log.read()


def current_menu_merge_order_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What merging each branch's menus in the order of their months inserted, changed and left."""
    log = merge_menus(spark, read_table(spark, root, "menu_items"), out or work_dir(spark, "current_menu_merge_order"))
    return log.select(*SCOPE, *COUNTS, "items")


# The same log from each item's entry in the month before that it was seen, as DuckDB SQL.
CURRENT_MENU_MERGE_ORDER_SQL = LATEST_TABLES_SQL + """,
e AS (SELECT Branch, period, REF_NO, DESCRIPT, PAGE_NUM, PRICE FROM m WHERE REF_NO IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY Branch, period, REF_NO
                                 ORDER BY DESCRIPT NULLS FIRST, PAGE_NUM NULLS FIRST, PRICE NULLS FIRST) = 1),
c AS (SELECT *, row_number() OVER w AS seen, (DESCRIPT, PAGE_NUM, PRICE) IS NOT DISTINCT FROM
             (lag(DESCRIPT) OVER w, lag(PAGE_NUM) OVER w, lag(PRICE) OVER w) AS same
      FROM e WINDOW w AS (PARTITION BY Branch, REF_NO ORDER BY period)),
k AS (SELECT Branch, period, count(*) FILTER (seen = 1) AS inserted, count(*) FILTER (seen > 1 AND NOT same) AS updated,
             count(*) FILTER (seen > 1 AND same) AS unchanged FROM c GROUP BY ALL),
a AS (SELECT Branch, period, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged,
             CAST(sum(coalesce(inserted, 0)) OVER (PARTITION BY Branch ORDER BY period) AS BIGINT) AS items
      FROM (SELECT DISTINCT Branch, period FROM m) LEFT JOIN k USING (Branch, period))
SELECT Branch, period, inserted, updated, unchanged, items - inserted - updated - unchanged AS absent, items FROM a
"""
