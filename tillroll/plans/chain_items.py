"""One item table for the whole chain: branch items that share a name, whatever its case and spacing.

Item numbers mean something only within their branch, so the name is what branches have in
common. The mapping table says under which chain item each branch's number was sold, month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.session import work_dir
from tillroll.sources.tables import read_latest

# White space in any script, no-break spaces included.
SPACES = r"[\t-\r\x{85}\p{Z}]+"


def canonical_name(name: Column) -> Column:
    """Lower case, no white space at the ends, single spaces inside; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(name), SPACES, " "))
    return F.when(plain != "", plain)


def item_names(menu: DataFrame) -> DataFrame:
    """Menu rows (newest uploads) that have a number and a name, with their ``item_name``."""
    named = menu.withColumn("item_name", canonical_name(F.col("DESCRIPT")))
    return named.where(F.col("REF_NO").isNotNull() & F.col("item_name").isNotNull())


def chain_item_master(named: DataFrame) -> DataFrame:
    """One row per item name: branches, branch items and spellings that use it, its months and latest prices.

    Rows are first reduced to one per name, branch item, spelling and month, so that names
    which every branch sells don't carry all their rows into the distinct counts.
    """
    entries = named.groupBy("item_name", "Branch", "REF_NO", "DESCRIPT", "period").agg(
        F.min("PRICE").alias("low"), F.max("PRICE").alias("high"))
    prices = (entries.groupBy("item_name", "period").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .groupBy("item_name").agg(F.min("period").alias("first_period"), F.max(F.struct("period", "low", "high")).alias("last")))
    counts = entries.groupBy("item_name").agg(
        F.count_distinct("Branch").alias("branches"), F.count_distinct("Branch", "REF_NO").alias("branch_items"),
        F.count_distinct("DESCRIPT").alias("spellings"))
    return counts.join(prices, "item_name").select(
        "item_name", "branches", "branch_items", "spellings", "first_period", F.col("last.period").alias("last_period"),
        F.col("last.low").alias("min_price"), F.col("last.high").alias("max_price"))


def chain_item_master_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the item table, and the table that maps every branch's numbers to it; returns the item table."""
    out = out or work_dir(spark, "chain_item_master")
    named = item_names(read_latest(spark, root).menu_items)
    (named.select("Branch", "period", "REF_NO", "item_name").distinct()
     .write.mode("overwrite").parquet(f"{out}/item_names"))
    master = chain_item_master(named)
    master.write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.schema(master.schema).parquet(f"{out}/items")


CHAIN_ITEM_MASTER_SQL = LATEST_TABLES_SQL + r""",
n AS (SELECT *, trim(regexp_replace(lower(DESCRIPT), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS item_name
      FROM m WHERE REF_NO IS NOT NULL),
lastp AS (SELECT item_name, max(period) AS lp FROM n GROUP BY ALL)
SELECT item_name, count(DISTINCT Branch) AS branches, count(DISTINCT (Branch, REF_NO)) AS branch_items,
       count(DISTINCT DESCRIPT) AS spellings, min(period) AS first_period, max(period) AS last_period,
       min(PRICE) FILTER (period = lp) AS min_price, max(PRICE) FILTER (period = lp) AS max_price
FROM n JOIN lastp USING (item_name) WHERE item_name <> '' GROUP BY ALL
"""
