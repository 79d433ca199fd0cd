"""Line listings: one branch's month, numbered rows, first rows, past runs.

* ``monthly_file_scan``: one branch's item lines for one month, named by
  branch label and ``MMYY`` month code; the filters reach the Parquet scan.
* ``row_ordinal``: the 0-based row index of the exported files, per
  (Branch, period), in a total order of the line's values.
* ``preview_head``: the first n lines of every branch-month.
* ``isg_as_of``: ITEM_SALES_GROUP exactly as a run on a past date saw it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_code_to_period
from tillroll.operators.latest import latest_upload
from tillroll.operators.ordinal import first_rows, number_rows
from tillroll.plans.quality import LINE_COLUMNS
from tillroll.plans.reports import item_sales_group
from tillroll.sources.tables import read_latest, read_table

# Total order of an item line within its branch-month, as the index uses it.
LINE_ORDER = ["BILL_NO", "ORD_TIME", "REF_NO", "QUANTY", "RAW_PRICE", "VAT_ADJ", "PRICE_PAID", "ORD_DATE"]


def monthly_file_scan(lines: DataFrame, branch: str, month_code: str) -> DataFrame:
    """Newest upload of one branch's month, from all uploads of ``lines``."""
    period = month_code_to_period(month_code)
    one = lines.where((F.col("Branch") == F.lit(branch)) & (F.col("period") == period))
    return latest_upload(one).select(*LINE_COLUMNS)


def row_ordinal(lines: DataFrame) -> DataFrame:
    """``row_no``: 0-based position of each line within its (Branch, period)."""
    return number_rows(lines.select(*LINE_COLUMNS), ["Branch", "period"], LINE_ORDER)


def preview_head(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every (Branch, period) in index order."""
    return first_rows(lines.select(*LINE_COLUMNS), ["Branch", "period"], LINE_ORDER, n)


def isg_as_of(spark, root: str, run_date) -> DataFrame:
    """ITEM_SALES_GROUP from the uploads landed on or before ``run_date``."""
    p = read_latest(spark, root, as_of=run_date)
    return item_sales_group(p.bill_lines, p.menu_items, p.menu_pages)


def monthly_file_scan_job(spark, root, branch: str | None = None, month_code: str | None = None):
    """Defaults: the first branch label and the newest month in the data."""
    lines = read_table(spark, root, "bill_lines")
    if branch is None or month_code is None:
        first = lines.agg(F.min("Branch").alias("b"), F.max("period").alias("p")).first()
        branch = branch if branch is not None else first["b"]
        month_code = month_code if month_code is not None else first["p"].strftime("%m%y")
    return monthly_file_scan(lines, branch, month_code)


def row_ordinal_job(spark, root):
    return row_ordinal(read_latest(spark, root).bill_lines)


def preview_head_job(spark, root):
    return preview_head(read_latest(spark, root).bill_lines, 5)


def isg_as_of_job(spark, root, run_date=None):
    """Default run date: the second-newest upload date, i.e. the previous weekly run."""
    if run_date is None:
        ups = (read_table(spark, root, "bill_lines").select("upload_date").distinct()
               .orderBy(F.col("upload_date").desc()).limit(2).collect())
        run_date = ups[-1]["upload_date"]
    return isg_as_of(spark, root, run_date)


ROW_ORDINAL_SQL = """
WITH l AS (SELECT * FROM bill_lines QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period))
SELECT row_number() OVER (PARTITION BY Branch, period ORDER BY BILL_NO NULLS FIRST, ORD_TIME NULLS FIRST,
         REF_NO NULLS FIRST, QUANTY NULLS FIRST, RAW_PRICE NULLS FIRST, VAT_ADJ NULLS FIRST,
         PRICE_PAID NULLS FIRST, ORD_DATE NULLS FIRST) - 1 AS row_no,
       Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME, RAW_PRICE, VAT_ADJ
FROM l
"""

PREVIEW_HEAD_SQL = """
WITH l AS (SELECT * FROM bill_lines QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
r AS (SELECT *, row_number() OVER (PARTITION BY Branch, period ORDER BY BILL_NO NULLS FIRST, ORD_TIME NULLS FIRST,
         REF_NO NULLS FIRST, QUANTY NULLS FIRST, RAW_PRICE NULLS FIRST, VAT_ADJ NULLS FIRST,
         PRICE_PAID NULLS FIRST, ORD_DATE NULLS FIRST) AS rn FROM l)
SELECT Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME, RAW_PRICE, VAT_ADJ
FROM r WHERE rn <= 5
"""

MONTHLY_FILE_SCAN_DEFAULT_SQL = """
WITH pick AS (SELECT min(Branch) AS b, max(period) AS p FROM bill_lines),
one AS (SELECT l.* FROM bill_lines l, pick WHERE l.Branch = pick.b AND l.period = pick.p)
SELECT Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME, RAW_PRICE, VAT_ADJ
FROM one WHERE upload_date = (SELECT max(upload_date) FROM one)
"""

ISG_AS_OF_DEFAULT_SQL = """
WITH d AS (SELECT upload_date AS d FROM (SELECT DISTINCT upload_date FROM bill_lines) ORDER BY d DESC LIMIT 1 OFFSET 1),
cut_l AS (SELECT x.* FROM bill_lines x, d WHERE x.upload_date <= d.d
          QUALIFY x.upload_date = max(x.upload_date) OVER (PARTITION BY x.Branch, x.period)),
cut_m AS (SELECT x.* FROM menu_items x, d WHERE x.upload_date <= d.d
          QUALIFY x.upload_date = max(x.upload_date) OVER (PARTITION BY x.Branch, x.period)),
cut_p AS (SELECT x.* FROM menu_pages x, d WHERE x.upload_date <= d.d
          QUALIFY x.upload_date = max(x.upload_date) OVER (PARTITION BY x.Branch, x.period))
SELECT l.Branch, l.period, m.PAGE_NUM AS Group_Number, pg.PAGE_NAME AS "Group",
       CAST(coalesce(sum(l.RAW_PRICE), 0) AS DECIMAL(38,2)) AS Sales,
       CAST(coalesce(sum(l.VAT_ADJ), 0) AS DECIMAL(38,2)) AS Taxes,
       CAST(coalesce(sum(l.RAW_PRICE - l.VAT_ADJ), 0) AS DECIMAL(38,2)) AS Total
FROM cut_l l
JOIN cut_m m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
JOIN cut_p pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM = m.PAGE_NUM
WHERE pg.PAGE_NAME IS NOT NULL
GROUP BY ALL
"""
