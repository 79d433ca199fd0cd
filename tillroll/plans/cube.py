"""Sales totals for every level that a dashboard drills through.

Chain, brand and branch, each with and without a split by month and by simple group. A bill
with items of several groups counts in each of them but once in their total, so its distinct
count can't be added up over groups. It can over branches and months, which never share a
bill. So lines are reduced once, to one small row per branch, month and group that also says
how many bills are counted there first; every total is a sum of those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import sum0
from tillroll.operators.joins import scoped_join, shared_join
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import SCOPE
from tillroll.sources.lookups import read_group_lookup
from tillroll.sources.tables import PosTables, read_latest, read_table

LEVELS = ("chain", "brand", "branch")


def items_by_simple_group(items: DataFrame, menu: DataFrame, pages: DataFrame, group_map: DataFrame) -> DataFrame:
    """The simple groups that each (Branch, period, REF_NO) reaches and how often (``times``); null if it reaches none."""
    found = scoped_join(items.select(*SCOPE, "REF_NO").distinct(), menu, "REF_NO", take=["PAGE_NUM"])
    found = shared_join(scoped_join(found, pages, "PAGE_NUM", take=["PAGE_NAME"]), group_map, "PAGE_NAME", take=["Simple_group"])
    return found.groupBy(*SCOPE, "REF_NO", "Simple_group").agg(F.count(F.lit(1)).alias("times"))


def sales_cube(pos: PosTables, group_map: DataFrame, roster: DataFrame) -> DataFrame:
    """Lines, bills and net sales of twelve kinds of totals, from tables cut to the newest uploads.

    Lines join once, with the groups of their item; duplicate menu rows multiply them as in the
    simple-group report. Branches that the roster lacks have a null brand. Lines are then shuffled
    once by bill, both for the sums of each bill and to find its first group.
    """
    groups = items_by_simple_group(pos.bill_lines, pos.menu_items, pos.menu_pages, group_map)
    per_bill = (scoped_join(pos.bill_lines, groups, "REF_NO", take=["Simple_group", "times"])
                .repartition(*SCOPE, "BILL_NO").groupBy(*SCOPE, "BILL_NO", "Simple_group")
                .agg(F.sum("times").alias("lines"), F.sum((F.col("RAW_PRICE") - F.col("VAT_ADJ")) * F.col("times")).alias("net")))
    place = F.row_number().over(Window.partitionBy(*SCOPE, "BILL_NO").orderBy("Simple_group"))
    base = (per_bill.withColumn("first", (place == 1) & F.col("BILL_NO").isNotNull())
            .groupBy(*SCOPE, "Simple_group")
            .agg(F.sum("lines").alias("lines"), F.count("BILL_NO").alias("bills"), F.count_if("first").alias("first_bills"),
                 F.sum("net").alias("net")))
    base = base.join(roster.select("Branch", "brand"), "Branch", "left")
    kinds = [F.struct(F.lit(level).alias("level"), F.lit(by_period).alias("by_period"), F.lit(by_group).alias("by_group"))
             for level in LEVELS for by_period in (False, True) for by_group in (False, True)]
    rows = base.withColumn("kind", F.explode(F.array(*kinds))).select("*", "kind.*")
    keys = ["level", F.when(F.col("level") != "chain", F.col("brand")).alias("brand"),
            F.when(F.col("level") == "branch", F.col("Branch")).alias("Branch"),
            "by_period", F.when(F.col("by_period"), F.col("period")).alias("period"),
            "by_group", F.when(F.col("by_group"), F.col("Simple_group")).alias("Simple_group")]
    return rows.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("by_group"), F.col("bills")).otherwise(F.col("first_bills"))).alias("bills"),
        sum0("net").alias("net_sales"))


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_cube(read_latest(spark, root), read_group_lookup(spark, root), read_table(spark, root, "branch_roster"))


SALES_CUBE_SQL = LATEST_TABLES_SQL + """,
x AS (SELECT l.Branch, l.period, l.BILL_NO, l.RAW_PRICE - l.VAT_ADJ AS net, gl.Simple_group, r.brand
      FROM l LEFT JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
      LEFT JOIN pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM IS NOT DISTINCT FROM m.PAGE_NUM
      LEFT JOIN gl ON gl.PAGE_NAME IS NOT DISTINCT FROM pg.PAGE_NAME
      LEFT JOIN branch_roster r ON r.Branch = l.Branch),
k AS (SELECT * FROM (VALUES ('chain'), ('brand'), ('branch')) a(level), (VALUES (false), (true)) b(by_period), (VALUES (false), (true)) c(by_group))
SELECT level, CASE WHEN level <> 'chain' THEN brand END AS brand, CASE WHEN level = 'branch' THEN Branch END AS Branch,
       by_period, CASE WHEN by_period THEN period END AS period, by_group, CASE WHEN by_group THEN Simple_group END AS Simple_group,
       count(*) AS lines, count(DISTINCT CASE WHEN BILL_NO IS NOT NULL THEN (x.Branch, x.period, BILL_NO) END) AS bills,
       CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS net_sales
FROM x, k GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
