"""What sells through which channel: item lines by menu group and revenue center.

Lines don't carry their revenue center, their bill does. A bill paid in parts has several
rows, which must not multiply its lines; so each bill first gets its one center, or none if
its rows disagree. Lines are added up per item and center before they meet the menu.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import sum0
from tillroll.operators.joins import scoped_join
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import SCOPE
from tillroll.sources.tables import PosTables, read_latest


def group_channel_sales(pos: PosTables) -> DataFrame:
    """Lines and net sales per menu group and revenue center, from tables cut to the newest uploads."""
    centers = (pos.bills.groupBy(*SCOPE, "BILL_NO").agg(F.min("REV_CENTER").alias("REV_CENTER"), F.max("REV_CENTER").alias("other"))
               .where(F.col("BILL_NO").isNotNull() & (F.col("REV_CENTER") == F.col("other"))).drop("other"))
    per_item = pos.bill_lines.join(centers, [*SCOPE, "BILL_NO"], "left").groupBy(*SCOPE, "REF_NO", "REV_CENTER").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("RAW_PRICE") - F.col("VAT_ADJ")).alias("_net"))
    named = scoped_join(per_item, pos.menu_items, "REF_NO", take=["PAGE_NUM"])
    named = scoped_join(named, pos.menu_pages, "PAGE_NUM", take=["PAGE_NAME"])
    named = scoped_join(named, pos.rev_centers, "REV_CENTER", take=["RC_NAME"])
    return named.groupBy(*SCOPE, F.col("PAGE_NUM").alias("Group_Number"), F.col("PAGE_NAME").alias("Group"),
                         "REV_CENTER", "RC_NAME").agg(F.sum("_lines").alias("lines"), sum0("_net").alias("Total"))


def group_channel_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return group_channel_sales(read_latest(spark, root))


GROUP_CHANNEL_SALES_SQL = LATEST_TABLES_SQL + """,
c AS (SELECT Branch, period, BILL_NO, min(REV_CENTER) AS REV_CENTER FROM b WHERE BILL_NO IS NOT NULL
      GROUP BY ALL HAVING count(DISTINCT REV_CENTER) = 1)
SELECT l.Branch, l.period, m.PAGE_NUM AS Group_Number, pg.PAGE_NAME AS "Group", c.REV_CENTER, rc.RC_NAME,
       count(*) AS lines, CAST(coalesce(sum(l.RAW_PRICE - l.VAT_ADJ), 0) AS DECIMAL(38,2)) AS Total
FROM l LEFT JOIN c ON c.Branch = l.Branch AND c.period = l.period AND c.BILL_NO = l.BILL_NO
LEFT JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
LEFT JOIN pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM IS NOT DISTINCT FROM m.PAGE_NUM
LEFT JOIN rc ON rc.Branch = l.Branch AND rc.period = l.period AND rc.REV_CENTER IS NOT DISTINCT FROM c.REV_CENTER
GROUP BY ALL
"""
