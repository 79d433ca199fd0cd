"""What menu price changes did to an item's sales.

An item's units before and after a change are set against all units that the branch sold in
the same month, so that a longer or busier month alone shows no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import or_zero, ratio
from tillroll.operators.latest import cut_aggregate, latest_upload
from tillroll.plans.history import item_price_steps
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import SCOPE
from tillroll.sources.tables import read_table

CHANGE = ["Branch", "REF_NO", "prev_period", "period", "old_price", "new_price"]


def price_change_effect(all_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, net sales and share of the branch's units in the months before and after each price change.

    ``all_lines`` holds all uploads, ``menu`` the newest ones. Lines are added up per item
    before anything is joined, and both months of a change are looked up in one join.
    """
    items = cut_aggregate(all_lines, ["REF_NO"], [F.sum("QUANTY").alias("units"),
                                                  F.sum(F.col("RAW_PRICE") - F.col("VAT_ADJ")).alias("net")])
    branch = items.groupBy(*SCOPE).agg(F.sum("units").alias("all_units"))
    months = F.explode(F.array(F.struct(F.col("prev_period").alias("month"), F.lit("before").alias("side")),
                               F.struct(F.col("period").alias("month"), F.lit("after").alias("side"))))
    sides = item_price_steps(menu).select(*CHANGE, months.alias("at")).select(*CHANGE, "at.*")
    sold = (sides.join(items.withColumnRenamed("period", "month"), ["Branch", "REF_NO", "month"], "left")
            .join(branch.withColumnRenamed("period", "month"), ["Branch", "month"], "left"))

    def at(side: str, value: str):
        return F.max(F.when(F.col("side") == side, F.col(value)))

    found = sold.groupBy(*CHANGE).agg(*[at(side, value).alias(f"{value}_{side}") for value in ("units", "net", "all_units")
                                        for side in ("before", "after")])
    return found.select(
        *CHANGE, *[or_zero(f"{value}_{side}").alias(f"{value}_{side}") for value in ("units", "net") for side in ("before", "after")],
        *[ratio(or_zero(f"units_{side}"), f"all_units_{side}").alias(f"share_{side}") for side in ("before", "after")])


def price_change_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_effect(read_table(spark, root, "bill_lines"), latest_upload(read_table(spark, root, "menu_items")))


PRICE_CHANGE_EFFECT_SQL = LATEST_TABLES_SQL + """,
p AS (SELECT Branch, REF_NO, period, max(PRICE) AS new_price FROM m WHERE REF_NO IS NOT NULL
      GROUP BY ALL HAVING count(DISTINCT PRICE) = 1),
q AS (SELECT *, lag(new_price) OVER w AS old_price, lag(period) OVER w AS prev_period FROM p
      WINDOW w AS (PARTITION BY Branch, REF_NO ORDER BY period)),
s AS (SELECT Branch, period, REF_NO, coalesce(sum(QUANTY), 0) AS units, coalesce(sum(RAW_PRICE - VAT_ADJ), 0) AS net FROM l GROUP BY ALL),
t AS (SELECT Branch, period, sum(QUANTY) AS units FROM l GROUP BY ALL)
SELECT q.Branch, q.REF_NO, q.prev_period, q.period, q.old_price, q.new_price,
       coalesce(s0.units, 0) AS units_before, coalesce(s1.units, 0) AS units_after,
       coalesce(s0.net, 0) AS net_before, coalesce(s1.net, 0) AS net_after,
       CASE WHEN t0.units <> 0 THEN coalesce(s0.units, 0)::DOUBLE / t0.units::DOUBLE END AS share_before,
       CASE WHEN t1.units <> 0 THEN coalesce(s1.units, 0)::DOUBLE / t1.units::DOUBLE END AS share_after
FROM q LEFT JOIN s s0 ON s0.Branch = q.Branch AND s0.period = q.prev_period AND s0.REF_NO = q.REF_NO
LEFT JOIN s s1 ON s1.Branch = q.Branch AND s1.period = q.period AND s1.REF_NO = q.REF_NO
LEFT JOIN t t0 ON t0.Branch = q.Branch AND t0.period = q.prev_period
LEFT JOIN t t1 ON t1.Branch = q.Branch AND t1.period = q.period
WHERE old_price IS NOT NULL AND old_price <> new_price
"""
