"""The six sales reports.

GROUP_SALES and RC_SALES are line- and bill-level listings; ITEM_SALES_GROUP,
ITEM_SALES_RC, SUMIF_RC and SUMIF_GRP are summaries. All of them take POS
tables already cut to the newest upload per (Branch, period) and key every
join and group on Branch and period.

The summaries aggregate before they join: lines are first summed per
(Branch, period, item) and bills per (Branch, period, center), with map-side
partial aggregation, so the joins to the menu and center dimensions see one
row per item or center instead of every line, and a hot item (one item is
about a tenth of all lines) is reduced before any shuffle. Sums distribute
over the join's multiplicities, so duplicate dimension rows still multiply
exactly as a line-level join would.

Rules (kept deliberately):
* a null business key matches a null key (null-safe joins);
* summaries drop rows whose group keys are null;
* sums skip nulls and are 0 when nothing is summed;
* group ``Total`` adds line differences, so a line with one null operand adds
  to Sales or Taxes but not to Total; center ``Total`` adds the two sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, sum0, total
from tillroll.operators.joins import scoped_join, shared_join
from tillroll.operators.latest import latest_upload
from tillroll.schemas import SCOPE, TOTAL
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import PosTables, read_latest


# ---------------------------------------------------------------- listings

def group_sales(lines: DataFrame, menu: DataFrame, pages: DataFrame, vat: str = "subtract") -> DataFrame:
    """Line-level net sales with item name and menu group (GROUP_SALES)."""
    j = scoped_join(lines, menu, "REF_NO", take=["DESCRIPT", "PAGE_NUM"])
    j = scoped_join(j, pages, "PAGE_NUM", take=["PAGE_NAME"])
    return j.select("Branch", "period", "ORD_DATE", "REF_NO", "DESCRIPT", "PAGE_NUM", "PAGE_NAME",
                    line_amount(mode=vat).alias("SALES_VAT"))


def group_sales_vat_added(lines: DataFrame, menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Prototype variant of GROUP_SALES that adds the VAT adjustment."""
    return group_sales(lines, menu, pages, vat="add")


def rc_sales(bills: DataFrame, centers: DataFrame, with_taxes: bool = True) -> DataFrame:
    """Bill-level amounts with revenue-center name (RC_SALES)."""
    j = scoped_join(bills, centers, "REV_CENTER", take=["RC_NAME"])
    cols = ["Branch", "period", "DATE", "BILL_NO", "REV_CENTER", "RC_NAME",
            total("RECEIVED").alias("RECEIVED")]
    if with_taxes:
        cols.append(total("TAXES").alias("TAXES"))
    return j.select(*cols)


def rc_sales_no_taxes(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Prototype bill listing without the tax column."""
    return rc_sales(bills, centers, with_taxes=False)


# ---------------------------------------------------------------- summaries

def lines_per_item(lines: DataFrame, by_upload: bool = False) -> DataFrame:
    """Partial sums of lines per (Branch, period, REF_NO); null REF_NO kept.

    With ``by_upload`` the sums are kept per upload as well, so the newest-
    upload cut can be applied to the aggregated rows (``latest_items``)."""
    keys = [*SCOPE, "upload_date", "REF_NO"] if by_upload else [*SCOPE, "REF_NO"]
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("RAW_PRICE").alias("_raw"),
        F.sum("VAT_ADJ").alias("_vat"),
        F.sum(F.col("RAW_PRICE") - F.col("VAT_ADJ")).alias("_net"))


def latest_items(all_lines: DataFrame) -> DataFrame:
    """Per-item sums of the newest upload of every (Branch, period).

    Aggregating before the cut means raw lines are shuffled once, partially
    aggregated; the cut then joins one row per upload and item.
    """
    return latest_upload(lines_per_item(all_lines, by_upload=True), reference=all_lines).drop("upload_date")


def bills_per_center(bills: DataFrame, by_upload: bool = False) -> DataFrame:
    keys = [*SCOPE, "upload_date", "REV_CENTER"] if by_upload else [*SCOPE, "REV_CENTER"]
    return (bills.where(F.col("REV_CENTER").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("RECEIVED").alias("_s"), F.sum("TAXES").alias("_t")))


def latest_centers(all_bills: DataFrame) -> DataFrame:
    """Per-center sums of the newest upload of every (Branch, period)."""
    return latest_upload(bills_per_center(all_bills, by_upload=True), reference=all_bills).drop("upload_date")


def item_sales_group(lines: DataFrame, menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Sales, tax and net total per menu group (ITEM_SALES_GROUP)."""
    return item_sales_group_from_items(lines_per_item(lines), menu, pages)


def item_sales_group_from_items(per_item: DataFrame, menu: DataFrame, pages: DataFrame, scope=SCOPE) -> DataFrame:
    """ITEM_SALES_GROUP from per-(Branch, period, REF_NO) partial sums
    (``_raw``, ``_vat``, ``_net``), e.g. kept incrementally by a stream.

    A wider ``scope`` keeps several reports of a month apart."""
    j = scoped_join(per_item, menu, "REF_NO", take=["PAGE_NUM"], scope=scope, how="inner")
    j = scoped_join(j.where(F.col("PAGE_NUM").isNotNull()), pages, "PAGE_NUM", take=["PAGE_NAME"],
                    scope=scope, how="inner", null_safe=False)
    return (j.where(F.col("PAGE_NAME").isNotNull())
            .groupBy(*scope, F.col("PAGE_NUM").alias("Group_Number"),
                     F.col("PAGE_NAME").alias("Group"))
            .agg(sum0("_raw").alias("Sales"), sum0("_vat").alias("Taxes"), sum0("_net").alias("Total")))


def item_sales_rc(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Bill counts, sales, tax, total and average bill per center (ITEM_SALES_RC)."""
    return item_sales_rc_from_centers(bills_per_center(bills), centers)


def item_sales_rc_from_centers(per_center: DataFrame, centers: DataFrame) -> DataFrame:
    """ITEM_SALES_RC from per-(Branch, period, REV_CENTER) partial sums."""
    j = scoped_join(per_center, centers, "REV_CENTER", take=["RC_NAME"], how="inner", null_safe=False)
    g = (j.where(F.col("RC_NAME").isNotNull())
         .groupBy("Branch", "period", "REV_CENTER", "RC_NAME")
         .agg(F.sum("_n").alias("Trans"), sum0("_s").alias("Sales"), sum0("_t").alias("Taxes")))
    return g.select(
        "Branch", "period", "REV_CENTER", "RC_NAME", "Trans", F.col("Trans").alias("Cust"),
        "Sales", "Taxes", (F.col("Sales") + F.col("Taxes")).cast(TOTAL).alias("Total"),
        (F.col("Sales").cast("double") / F.col("Trans")).alias("Trans_Average"),
        (F.col("Sales").cast("double") / F.col("Trans")).alias("Customer_Average"))


def sumif_rc(center_report: DataFrame, center_map: DataFrame) -> DataFrame:
    """Total per simple revenue center (SUMIF_RC), from ITEM_SALES_RC rows."""
    j = shared_join(center_report.select("Branch", "period", "RC_NAME", "Total"), center_map,
                    "RC_NAME", take=["Simple_revcent"])
    return (j.where(F.col("Simple_revcent").isNotNull())
            .groupBy("Branch", "period", "Simple_revcent")
            .agg(sum0("Total").alias("Total")))


def sumif_grp(lines: DataFrame, menu: DataFrame, pages: DataFrame, group_map: DataFrame) -> DataFrame:
    """Net sales per simple group (SUMIF_GRP).

    Equivalent to joining GROUP_SALES rows to the group lookup and summing
    SALES_VAT, computed on per-item and then per-page-name partial sums.
    """
    return sumif_grp_from_items(lines_per_item(lines), menu, pages, group_map)


def sumif_grp_from_items(per_item: DataFrame, menu: DataFrame, pages: DataFrame, group_map: DataFrame) -> DataFrame:
    """SUMIF_GRP from per-(Branch, period, REF_NO) partial sums (``_net``)."""
    j = scoped_join(per_item, menu, "REF_NO", take=["PAGE_NUM"])
    j = scoped_join(j, pages, "PAGE_NUM", take=["PAGE_NAME"])
    per_name = j.groupBy(*SCOPE, "PAGE_NAME").agg(F.sum("_net").alias("_net"))
    m = shared_join(per_name, group_map, "PAGE_NAME", take=["Simple_group"])
    return (m.where(F.col("Simple_group").isNotNull())
            .groupBy("Branch", "period", "Simple_group")
            .agg(sum0("_net").alias("SALES_VAT")))


# ---------------------------------------------------------------- bundle

def all_reports(pos: PosTables, group_map: DataFrame, center_map: DataFrame) -> dict[str, DataFrame]:
    """The six reports over every branch and period of ``pos`` (all uploads).

    Listings read the newest upload's rows; summaries aggregate all uploads
    per item or center first and cut the aggregated rows.
    """
    latest = pos.latest()
    items = latest_items(pos.bill_lines)
    rc_summary = item_sales_rc_from_centers(latest_centers(pos.bills), latest.rev_centers)
    return {
        "GROUP_SALES": group_sales(latest.bill_lines, latest.menu_items, latest.menu_pages),
        "RC_SALES": rc_sales(latest.bills, latest.rev_centers),
        "ITEM_SALES_GROUP": item_sales_group_from_items(items, latest.menu_items, latest.menu_pages),
        "ITEM_SALES_RC": rc_summary,
        "SUMIF_RC": sumif_rc(rc_summary, center_map),
        "SUMIF_GRP": sumif_grp_from_items(items, latest.menu_items, latest.menu_pages, group_map),
    }


# ---------------------------------------------------------------- jobs over staged tables

def group_sales_job(spark, root: str) -> DataFrame:
    p = read_latest(spark, root)
    return group_sales(p.bill_lines, p.menu_items, p.menu_pages)


def group_sales_vat_added_job(spark, root: str) -> DataFrame:
    p = read_latest(spark, root)
    return group_sales_vat_added(p.bill_lines, p.menu_items, p.menu_pages)


def rc_sales_job(spark, root: str) -> DataFrame:
    p = read_latest(spark, root)
    return rc_sales(p.bills, p.rev_centers)


def rc_sales_no_taxes_job(spark, root: str) -> DataFrame:
    p = read_latest(spark, root)
    return rc_sales_no_taxes(p.bills, p.rev_centers)


def item_sales_group_job(spark, root: str) -> DataFrame:
    pos = PosTables.read(spark, root)
    lat = pos.latest()
    return item_sales_group_from_items(latest_items(pos.bill_lines), lat.menu_items, lat.menu_pages)


def item_sales_rc_job(spark, root: str) -> DataFrame:
    pos = PosTables.read(spark, root)
    return item_sales_rc_from_centers(latest_centers(pos.bills), pos.latest().rev_centers)


def sumif_rc_job(spark, root: str) -> DataFrame:
    pos = PosTables.read(spark, root)
    rc = item_sales_rc_from_centers(latest_centers(pos.bills), pos.latest().rev_centers)
    return sumif_rc(rc, read_center_lookup(spark, root))


def sumif_grp_job(spark, root: str) -> DataFrame:
    pos = PosTables.read(spark, root)
    lat = pos.latest()
    return sumif_grp_from_items(latest_items(pos.bill_lines), lat.menu_items, lat.menu_pages,
                                read_group_lookup(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Newest upload of every (Branch, period), per POS table, as DuckDB CTEs.
LATEST_TABLES_SQL = """
WITH
l AS (SELECT * FROM bill_lines QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
b AS (SELECT * FROM bills QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
m AS (SELECT * FROM menu_items QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
pg AS (SELECT * FROM menu_pages QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
pt AS (SELECT * FROM page_types QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
rc AS (SELECT * FROM rev_centers QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
pm AS (SELECT * FROM pay_methods QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)),
gl AS (SELECT PAGE_NAME, simple_group AS Simple_group FROM group_lookup),
cl AS (SELECT RC_NAME, simple_revcent AS Simple_revcent FROM center_lookup),
gs AS (
  SELECT l.Branch, l.period, l.ORD_DATE, l.REF_NO, m.DESCRIPT, m.PAGE_NUM, pg.PAGE_NAME,
         CAST(l.RAW_PRICE - l.VAT_ADJ AS DECIMAL(38,2)) AS SALES_VAT, l.RAW_PRICE, l.VAT_ADJ
  FROM l
  LEFT JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
  LEFT JOIN pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM IS NOT DISTINCT FROM m.PAGE_NUM),
rcs AS (
  SELECT b.Branch, b.period, b.DATE, b.BILL_NO, b.REV_CENTER, rc.RC_NAME,
         CAST(b.RECEIVED AS DECIMAL(38,2)) AS RECEIVED, CAST(b.TAXES AS DECIMAL(38,2)) AS TAXES
  FROM b LEFT JOIN rc ON rc.Branch = b.Branch AND rc.period = b.period
                     AND rc.REV_CENTER IS NOT DISTINCT FROM b.REV_CENTER),
isr AS (
  SELECT Branch, period, REV_CENTER, RC_NAME, count(*) AS Trans, count(*) AS Cust,
         CAST(coalesce(sum(RECEIVED), 0) AS DECIMAL(38,2)) AS Sales,
         CAST(coalesce(sum(TAXES), 0) AS DECIMAL(38,2)) AS Taxes
  FROM rcs WHERE REV_CENTER IS NOT NULL AND RC_NAME IS NOT NULL
  GROUP BY Branch, period, REV_CENTER, RC_NAME)
"""

GROUP_SALES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, ORD_DATE, REF_NO, DESCRIPT, PAGE_NUM, PAGE_NAME, SALES_VAT FROM gs
"""

GROUP_SALES_VAT_ADDED_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, ORD_DATE, REF_NO, DESCRIPT, PAGE_NUM, PAGE_NAME,
       CAST(RAW_PRICE + VAT_ADJ AS DECIMAL(38,2)) AS SALES_VAT FROM gs
"""

RC_SALES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, DATE, BILL_NO, REV_CENTER, RC_NAME, RECEIVED, TAXES FROM rcs
"""

RC_SALES_NO_TAXES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, DATE, BILL_NO, REV_CENTER, RC_NAME, RECEIVED FROM rcs
"""

ITEM_SALES_GROUP_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, PAGE_NUM AS Group_Number, PAGE_NAME AS "Group",
       CAST(coalesce(sum(RAW_PRICE), 0) AS DECIMAL(38,2)) AS Sales,
       CAST(coalesce(sum(VAT_ADJ), 0) AS DECIMAL(38,2)) AS Taxes,
       CAST(coalesce(sum(RAW_PRICE - VAT_ADJ), 0) AS DECIMAL(38,2)) AS Total
FROM gs WHERE PAGE_NUM IS NOT NULL AND PAGE_NAME IS NOT NULL
GROUP BY Branch, period, PAGE_NUM, PAGE_NAME
"""

ITEM_SALES_RC_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, REV_CENTER, RC_NAME, Trans, Cust, Sales, Taxes,
       CAST(Sales + Taxes AS DECIMAL(38,2)) AS Total,
       CAST(Sales AS DOUBLE) / Trans AS Trans_Average, CAST(Sales AS DOUBLE) / Cust AS Customer_Average
FROM isr
"""

SUMIF_RC_SQL = LATEST_TABLES_SQL + """
SELECT isr.Branch, isr.period, cl.Simple_revcent,
       CAST(coalesce(sum(isr.Sales + isr.Taxes), 0) AS DECIMAL(38,2)) AS Total
FROM isr LEFT JOIN cl ON cl.RC_NAME IS NOT DISTINCT FROM isr.RC_NAME
WHERE cl.Simple_revcent IS NOT NULL
GROUP BY isr.Branch, isr.period, cl.Simple_revcent
"""

SUMIF_GRP_SQL = LATEST_TABLES_SQL + """
SELECT gs.Branch, gs.period, gl.Simple_group,
       CAST(coalesce(sum(gs.SALES_VAT), 0) AS DECIMAL(38,2)) AS SALES_VAT
FROM gs LEFT JOIN gl ON gl.PAGE_NAME IS NOT DISTINCT FROM gs.PAGE_NAME
WHERE gl.Simple_group IS NOT NULL
GROUP BY gs.Branch, gs.period, gl.Simple_group
"""
