"""Gaps in each branch's bill numbering, and what was still sold under the missing numbers.

A branch's POS numbers its bills in a row, so a missing number is a bill that was
deleted, or one whose lines arrived without it. Bills and lines are first brought together
by number and reduced to one row each (before the shuffle there is little to reduce, and it
would take memory for all numbers that a task reads), and then sorted together once, over all tasks: each number looks back to
the last bill before it, which gives the gaps and, for a line's number, the gap it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import or_zero
from tillroll.operators.ordinal import carry_forward
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.sources.tables import read_latest


def missing_bill_numbers(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per branch and unbroken run of missing numbers, from tables cut to the newest uploads.

    ``date_before`` and ``date_after`` are the dates of the bills around the gap;
    ``with_lines`` counts its numbers that item lines still use, ``raw_total`` their amount.
    """
    billed = bills.select("Branch", "BILL_NO", F.lit(True).alias("billed"), "DATE", F.lit(None).cast("decimal(18,2)").alias("RAW_PRICE"))
    sold = lines.select("Branch", "BILL_NO", F.lit(False).alias("billed"), F.lit(None).cast("date").alias("DATE"), "RAW_PRICE")
    numbers = billed.unionByName(sold).where(F.col("BILL_NO").isNotNull()).repartition("Branch", "BILL_NO").groupBy("Branch", "BILL_NO").agg(
        F.bool_or("billed").alias("billed"), F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"),
        F.sum("RAW_PRICE").alias("raw"))
    bill = F.when(F.col("billed"), F.struct("BILL_NO", "last_date"))
    placed = carry_forward(numbers, ["Branch"], ["BILL_NO"], bill, "below").where("below is not null").select(
        "*", (F.col("below.BILL_NO") + 1).alias("first_missing"))
    gaps = placed.where(F.col("billed") & (F.col("BILL_NO") > F.col("first_missing"))).select(
        "Branch", "first_missing", (F.col("BILL_NO") - 1).alias("last_missing"),
        (F.col("BILL_NO") - F.col("first_missing")).alias("missing"),
        F.col("below.last_date").alias("date_before"), F.col("first_date").alias("date_after"))
    held = placed.where(~F.col("billed")).groupBy("Branch", "first_missing").agg(
        F.count(F.lit(1)).alias("with_lines"), F.sum("raw").alias("raw_total"))
    return gaps.join(held, ["Branch", "first_missing"], "left").select(
        *gaps.columns, F.coalesce("with_lines", F.lit(0)).cast("bigint").alias("with_lines"), or_zero("raw_total").alias("raw_total"))


def missing_bill_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the bill numbers of every branch, all months together."""
    pos = read_latest(spark, root)
    return missing_bill_numbers(pos.bill_lines, pos.bills)


# Gaps by neighbouring numbers, as DuckDB SQL.
MISSING_BILL_NUMBERS_SQL = LATEST_TABLES_SQL + """,
n AS (SELECT Branch, BILL_NO, min(DATE) AS lo, max(DATE) AS hi FROM b WHERE BILL_NO IS NOT NULL GROUP BY ALL),
g AS (SELECT Branch, lag(BILL_NO) OVER w + 1 AS first_missing, BILL_NO - 1 AS last_missing,
             lag(hi) OVER w AS date_before, lo AS date_after
      FROM n WINDOW w AS (PARTITION BY Branch ORDER BY BILL_NO))
SELECT g.Branch, first_missing, last_missing, last_missing - first_missing + 1 AS missing, date_before, date_after,
       count(DISTINCT l.BILL_NO) AS with_lines, CAST(coalesce(sum(l.RAW_PRICE), 0) AS DECIMAL(38,2)) AS raw_total
FROM g LEFT JOIN l ON l.Branch = g.Branch AND l.BILL_NO BETWEEN first_missing AND last_missing
WHERE first_missing <= last_missing
GROUP BY ALL
"""
