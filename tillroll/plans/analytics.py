"""Sales analytics over the newest uploads: time series, shares, rankings,
baskets and menu performance.

Every job aggregates first (with map-side partial aggregation) and only then
joins or applies a window, so windows run over small per-branch or
per-branch-month series -- days, weeks, menu groups, centers -- never over raw
lines. Where a ranking spans all branches of a month (their number grows with
the data), it uses the distributed numbering of ``operators.ordinal`` instead
of a single-task window.

A line's net amount is RAW_PRICE minus VAT_ADJ, counting 0 when either is
null (the reports' ``Total`` instead skips such lines; the result is the same
sum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import net_amount, ratio, sum0, total
from tillroll.operators.joins import scoped_join
from tillroll.operators.latest import cut_aggregate, latest_upload
from tillroll.operators.ordinal import number_rows
from tillroll.plans.reports import (LATEST_TABLES_SQL, item_sales_group_from_items, latest_items,
                                    sumif_grp_from_items)
from tillroll.schemas import SCOPE, TOTAL
from tillroll.sources.lookups import read_group_lookup
from tillroll.sources.tables import PosTables

TIME_RE = r"^([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}$"


# Every function below takes POS tables with all their uploads. Line and bill
# tables are aggregated per upload first and cut to the newest upload with
# ``cut_aggregate``; dimension tables are cut with ``latest_upload``.

def _count():
    return F.count(F.lit(1))


# ---------------------------------------------------------------- bills

def cashier_sales(bills: DataFrame) -> DataFrame:
    """Bills, amounts received and average bill per cashier."""
    g = cut_aggregate(bills, ["CASHIER"], [_count().alias("bills"), sum0("RECEIVED").alias("received")])
    return g.select("Branch", "period", "CASHIER", "bills", "received",
                    (F.col("received").cast("double") / F.col("bills")).alias("avg_bill"))


def daily_branch_sales(bills: DataFrame) -> DataFrame:
    """Bills, receipts and taxes per branch and calendar day (all periods)."""
    g = cut_aggregate(bills, ["DATE"], [_count().alias("_n"), F.sum("RECEIVED").alias("_r"), F.sum("TAXES").alias("_t")],
                      where=F.col("DATE").isNotNull())
    return (g.groupBy("Branch", "DATE")
            .agg(F.sum("_n").alias("bills"), sum0("_r").alias("received"), sum0("_t").alias("taxes")))


def settlement_method_sales(bills: DataFrame, methods: DataFrame) -> DataFrame:
    """Bills and receipts per settlement method, nulls as their own groups."""
    per = cut_aggregate(bills, ["PAY_TYPE"], [_count().alias("_n"), F.sum("RECEIVED").alias("_r")])
    j = scoped_join(per, latest_upload(methods), "PAY_TYPE", right_key="TPAGO_NO", take=["TPAGO_NAME"])
    return (j.groupBy("Branch", "period", "PAY_TYPE", "TPAGO_NAME")
            .agg(F.sum("_n").alias("bills"), sum0("_r").alias("received")))


def channel_mix_share(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Share of bills and receipts per revenue-center name in each branch-month."""
    per = cut_aggregate(bills, ["REV_CENTER"], [_count().alias("_n"), F.sum("RECEIVED").alias("_r")])
    j = scoped_join(per, latest_upload(centers), "REV_CENTER", take=["RC_NAME"])
    g = j.groupBy("Branch", "period", "RC_NAME").agg(F.sum("_n").alias("bills"), sum0("_r").alias("received"))
    w = Window.partitionBy(*SCOPE)
    return g.select("Branch", "period", "RC_NAME", "bills", "received",
                    (F.col("bills") / F.sum("bills").over(w)).alias("bill_share"),
                    ratio("received", F.sum("received").over(w)).alias("received_share"))


def daily_sales_anomalies(bills: DataFrame, lookback: int = 28, min_days: int = 14,
                          threshold: float = 3.0) -> DataFrame:
    """Branch days whose receipts are more than ``threshold`` sd from the trailing mean."""
    per = cut_aggregate(bills, ["DATE"], [F.sum("RECEIVED").alias("_t")], where=F.col("DATE").isNotNull())
    daily = per.groupBy("Branch", "DATE").agg(F.sum("_t").alias("_t"))
    days = (daily.groupBy("Branch").agg(F.min("DATE").alias("_a"), F.max("DATE").alias("_b"))
            .select("Branch", F.explode(F.sequence("_a", "_b")).alias("DATE")))
    series = (days.join(daily, ["Branch", "DATE"], "left")
              .select("Branch", "DATE", F.coalesce("_t", F.lit(0)).cast(TOTAL).alias("day_total")))
    w = Window.partitionBy("Branch").orderBy("DATE").rowsBetween(-lookback, -1)
    x = F.col("day_total").cast("double")
    s = series.select("Branch", "DATE", "day_total", F.count(F.lit(1)).over(w).alias("_k"),
                      F.avg(x).over(w).alias("mean"), F.stddev_pop(x).over(w).alias("sd"))
    dev = F.col("day_total").cast("double") - F.col("mean")
    return (s.where((F.col("_k") >= min_days) & (F.col("sd") > 0) & (F.abs(dev) > threshold * F.col("sd")))
            .select("Branch", "DATE", "day_total", "mean", "sd", (dev / F.col("sd")).alias("z")))


# ---------------------------------------------------------------- lines

def _week():
    return F.date_trunc("week", F.col("ORD_DATE")).cast("date")


def weekly_branch_sales(lines: DataFrame) -> DataFrame:
    """Net sales, lines and units per branch and Monday-started week."""
    per = cut_aggregate(lines, [_week().alias("week_start")],
                        [_count().alias("_n"), F.sum("QUANTY").alias("_q"), F.sum(net_amount()).alias("_s")],
                        where=F.col("ORD_DATE").isNotNull())
    return (per.groupBy("Branch", "week_start")
            .agg(F.sum("_n").alias("lines"), total(F.sum("_q")).alias("units"), sum0("_s").alias("net_sales")))


def branch_month_net(lines: DataFrame) -> DataFrame:
    return cut_aggregate(lines, [], [sum0(net_amount()).alias("net_sales")])


def monthly_branch_growth(lines: DataFrame) -> DataFrame:
    """Net sales per branch-month with growth over the calendar month before."""
    cur = branch_month_net(lines)
    prev = cur.select(F.col("Branch").alias("_b"), F.add_months("period", 1).alias("_p"),
                      F.col("net_sales").alias("prev_net_sales"))
    j = cur.join(prev, (cur["Branch"] == prev["_b"]) & (cur["period"] == prev["_p"]), "left")
    return j.select("Branch", "period", "net_sales", "prev_net_sales",
                    ratio(F.col("net_sales") - F.col("prev_net_sales"), "prev_net_sales").alias("growth"))


def rolling_7day_sales(lines: DataFrame) -> DataFrame:
    """Daily net sales per branch, gaps filled with 0, with a trailing 7-day total."""
    per = cut_aggregate(lines, [F.col("ORD_DATE").alias("day")], [F.sum(net_amount()).alias("_s")],
                        where=F.col("ORD_DATE").isNotNull())
    daily = per.groupBy("Branch", "day").agg(F.sum("_s").alias("_s"))
    days = (daily.groupBy("Branch").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
            .select("Branch", F.explode(F.sequence("_a", "_b")).alias("day")))
    s = (days.join(daily, ["Branch", "day"], "left")
         .select("Branch", "day", F.coalesce("_s", F.lit(0)).cast(TOTAL).alias("day_sales")))
    w = Window.partitionBy("Branch").orderBy("day").rowsBetween(-6, 0)
    return s.select("Branch", "day", "day_sales", total(F.sum("day_sales").over(w)).alias("rolling_7d"))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Lines and net sales by ISO weekday and hour of entry, per branch."""
    ok = F.col("ORD_DATE").isNotNull() & F.coalesce(F.col("ORD_TIME").rlike(TIME_RE), F.lit(False))
    weekday = (F.weekday("ORD_DATE") + 1).cast("int")
    hour = F.substring("ORD_TIME", 1, 2).cast("int")
    per = cut_aggregate(lines, [weekday.alias("weekday"), hour.alias("hour")],
                        [_count().alias("_n"), F.sum(net_amount()).alias("_s")], where=ok)
    return (per.groupBy("Branch", "weekday", "hour")
            .agg(F.sum("_n").alias("lines"), sum0("_s").alias("net_sales")))


def item_daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, units and net sales per branch, day and item."""
    per = cut_aggregate(lines, ["ORD_DATE", "REF_NO"],
                        [_count().alias("_n"), F.sum("QUANTY").alias("_q"), F.sum(net_amount()).alias("_s")],
                        where=F.col("ORD_DATE").isNotNull() & F.col("REF_NO").isNotNull())
    return (per.groupBy("Branch", "ORD_DATE", "REF_NO")
            .agg(F.sum("_n").alias("lines"), sum0("_q").alias("units"), sum0("_s").alias("net_sales")))


def page_type_sales(lines: DataFrame, menu: DataFrame, pages: DataFrame, types: DataFrame) -> DataFrame:
    """Net sales per group type (PAGE_DESC), null as its own group."""
    per = cut_aggregate(lines, ["REF_NO"], [_count().alias("_n"), F.sum(net_amount()).alias("_s")])
    j = scoped_join(per, latest_upload(menu), "REF_NO", take=["PAGE_NUM"])
    j = scoped_join(j, latest_upload(pages), "PAGE_NUM", take=["PAGE_TYPE"])
    j = scoped_join(j, latest_upload(types), "PAGE_TYPE", take=["PAGE_DESC"])
    return (j.groupBy("Branch", "period", "PAGE_DESC")
            .agg(F.sum("_n").alias("lines"), sum0("_s").alias("net_sales")))


def item_month_sales(lines: DataFrame) -> DataFrame:
    return cut_aggregate(lines, ["REF_NO"], [sum0(net_amount()).alias("net_sales"), _count().alias("lines")],
                         where=F.col("REF_NO").isNotNull())


def top_items_per_branch(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling items by net sales per branch-month."""
    per = item_month_sales(lines)
    w = Window.partitionBy(*SCOPE).orderBy(F.col("net_sales").desc(), F.col("REF_NO").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("Branch", "period", F.col("rank").cast("int"), "REF_NO", "net_sales", "lines")


def branch_ranking(lines: DataFrame) -> DataFrame:
    """Branches ranked by net sales each month, with their share of the chain.

    rank = 1 + branches with strictly greater sales: the first position of the
    branch's sales value in the month's descending order. Positions come from
    the distributed numbering, so a month with millions of branches is still
    spread over many tasks.
    """
    per = branch_month_net(lines)
    pos = number_rows(per, ["period"], [F.col("net_sales").desc(), F.col("Branch").asc()], name="_pos")
    first = pos.groupBy("period", "net_sales").agg((F.min("_pos") + 1).alias("_rank"))
    totals = per.groupBy("period").agg(F.sum("net_sales").alias("_tot"))
    j = pos.join(first, ["period", "net_sales"]).join(totals, "period")
    return j.select("period", "Branch", "net_sales", F.col("_rank").cast("int").alias("rank"),
                    ratio("net_sales", "_tot").alias("share"))


def group_share_within_branch(lines: DataFrame, menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Each menu group's share of its branch-month net total."""
    g = item_sales_group_from_items(latest_items(lines), latest_upload(menu), latest_upload(pages))
    w = Window.partitionBy(*SCOPE)
    return g.select("Branch", "period", "Group_Number", "Group", "Total",
                    ratio("Total", F.sum("Total").over(w)).alias("share"))


def simple_group_branch_pivot(lines: DataFrame, menu: DataFrame, pages: DataFrame,
                              group_map: DataFrame) -> DataFrame:
    """Per (period, simple group): every branch's net sales side by side.

    The map holds one entry per branch with sales in the group, so a row grows
    with the number of branches; ``sumif_grp`` gives the same figures in long
    form for very large chains.
    """
    g = sumif_grp_from_items(latest_items(lines), latest_upload(menu), latest_upload(pages), group_map)
    return (g.groupBy("period", "Simple_group")
            .agg(F.map_from_entries(F.collect_list(F.struct("Branch", "SALES_VAT"))).alias("by_branch"),
                 sum0("SALES_VAT").alias("all_branches")))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of bills by count of item lines, per branch-month."""
    per_bill = cut_aggregate(lines, ["BILL_NO"], [_count().alias("lines_per_bill")], where=F.col("BILL_NO").isNotNull())
    return per_bill.groupBy(*SCOPE, "lines_per_bill").agg(_count().alias("bills"))


def refund_summary(lines: DataFrame) -> DataFrame:
    """Refund lines (negative quantity or price) and their share of gross sales."""
    is_refund = F.coalesce((F.col("QUANTY") < 0) | (F.col("RAW_PRICE") < 0), F.lit(False))
    g = cut_aggregate(lines, [], [
        F.sum(is_refund.cast("bigint")).alias("refund_lines"),
        sum0(F.when(is_refund, F.col("RAW_PRICE"))).alias("refund_amount"),
        sum0(F.when(F.col("RAW_PRICE") > 0, F.col("RAW_PRICE"))).alias("gross_amount")])
    return g.select("Branch", "period", "refund_lines", "refund_amount", "gross_amount",
                    ratio(-F.col("refund_amount"), "gross_amount").alias("refund_rate"))


def discount_summary(lines: DataFrame) -> DataFrame:
    """Discounted lines (paid below the gross price) and the discount given."""
    disc = F.coalesce(F.col("PRICE_PAID") < F.col("RAW_PRICE"), F.lit(False))
    return cut_aggregate(lines, [], [
        _count().alias("lines"), F.sum(disc.cast("bigint")).alias("discounted_lines"),
        sum0(F.when(disc, F.col("RAW_PRICE") - F.col("PRICE_PAID"))).alias("discount")])


def cross_branch_item_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """One item compared across branches by its exact menu name."""
    per = cut_aggregate(lines, ["REF_NO"], [_count().alias("_n"), F.sum(net_amount()).alias("_s")])
    j = scoped_join(per, latest_upload(menu), "REF_NO", take=["DESCRIPT"], how="inner")
    j = j.where(F.col("DESCRIPT").isNotNull() & (F.col("DESCRIPT") != ""))
    per_branch = j.groupBy("period", "DESCRIPT", "Branch").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return per_branch.groupBy("period", "DESCRIPT").agg(
        _count().alias("branches"), F.sum("_n").alias("lines"), sum0("_s").alias("net_sales"))


def unsold_menu_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Menu items with no line at all in the branch's month."""
    items = latest_upload(menu).where(F.col("REF_NO").isNotNull()).select(*SCOPE, "REF_NO").distinct()
    sold = cut_aggregate(lines, ["REF_NO"], [_count().alias("_n")], where=F.col("REF_NO").isNotNull())
    return items.join(sold.select(*SCOPE, "REF_NO"), [*SCOPE, "REF_NO"], "left_anti")


def _pair_counts(bill_items: DataFrame, keep: DataFrame) -> DataFrame:
    """pair_bills per (Branch, ref_a < ref_b), pairs formed only from each
    bill's items that appear in ``keep`` (Branch, REF_NO)."""
    kept = bill_items.join(keep, ["Branch", "REF_NO"], "left_semi")
    bills = (kept.groupBy(*SCOPE, "BILL_NO").agg(F.array_sort(F.collect_list("REF_NO")).alias("items"))
             .where(F.size("items") >= 2))
    pairs = F.flatten(F.transform(
        "items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items") - i - 1),
                                          lambda b: F.struct(a.alias("ref_a"), b.alias("ref_b")))))
    return (bills.select("Branch", F.explode(pairs).alias("p"))
            .groupBy("Branch", F.col("p.ref_a").alias("ref_a"), F.col("p.ref_b").alias("ref_b"))
            .agg(_count().alias("pair_bills")))


def _best(pc: DataFrame, top: int) -> DataFrame:
    w = Window.partitionBy("Branch").orderBy(F.col("pair_bills").desc(), "ref_a", "ref_b")
    return pc.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top).drop("_rn")


def item_pair_affinity(lines: DataFrame, top: int = 20, candidates: int = 32) -> DataFrame:
    """Item pairs most often on the same bill, per branch, with confidence and lift.

    Exact, without forming every pair of every bill: pairs are first counted
    among each branch's ``candidates`` items sold on most bills; the ``top``-th
    best count found there, T, is a lower bound for the true ``top``-th best.
    A pair on T or more bills needs both its items on T or more bills, so the
    final count forms pairs only among items sold on at least T bills (for a
    branch with fewer than ``top`` candidate pairs, T = 1 and every item
    stays). Each bill's items are its distinct non-null REF_NO.
    """
    bill_items = cut_aggregate(lines, ["BILL_NO", "REF_NO"], [_count().alias("_n")],
                               where=F.col("BILL_NO").isNotNull()).drop("_n")
    all_bills = cut_aggregate(lines, ["BILL_NO"], [_count().alias("_n")], where=F.col("BILL_NO").isNotNull())
    totals = all_bills.groupBy("Branch").agg(_count().alias("_bills"))
    items = bill_items.where(F.col("REF_NO").isNotNull())
    item_bills = items.groupBy("Branch", "REF_NO").agg(_count().alias("_ib"))
    wi = Window.partitionBy("Branch").orderBy(F.col("_ib").desc(), "REF_NO")
    cand = item_bills.withColumn("_r", F.row_number().over(wi)).where(F.col("_r") <= candidates)
    first = _best(_pair_counts(items, cand.select("Branch", "REF_NO")), top)
    bound = (first.groupBy("Branch").agg(F.min("pair_bills").alias("_t"), _count().alias("_k"))
             .select("Branch", F.when(F.col("_k") >= top, F.col("_t")).otherwise(F.lit(1)).alias("_t")))
    keep = (item_bills.join(bound, "Branch", "left")
            .where(F.col("_ib") >= F.coalesce(F.col("_t"), F.lit(1))).select("Branch", "REF_NO"))
    best = _best(_pair_counts(items, keep), top)
    ia = item_bills.select("Branch", F.col("REF_NO").alias("ref_a"), F.col("_ib").alias("_ia"))
    ib = item_bills.select("Branch", F.col("REF_NO").alias("ref_b"), F.col("_ib").alias("_ibb"))
    j = best.join(ia, ["Branch", "ref_a"]).join(ib, ["Branch", "ref_b"]).join(totals, "Branch")
    conf = F.col("pair_bills") / F.col("_ia")
    return j.select("Branch", "ref_a", "ref_b", "pair_bills", conf.alias("confidence"),
                    (conf / (F.col("_ibb") / F.col("_bills"))).alias("lift"))


def weekly_sales_forecast(lines: DataFrame, horizon: int = 4) -> DataFrame:
    """Next ``horizon`` weeks of net sales per branch from a linear weekly trend.

    Only weeks lying wholly inside the branch's observed date range are fitted
    (the first and last weeks are usually partial). The trend is an ordinary
    least-squares line through (week number, net sales); with fewer than two
    complete weeks the forecast is their mean.
    """
    weekly = weekly_branch_sales(lines)
    span = (cut_aggregate(lines, [], [F.min("ORD_DATE").alias("_a"), F.max("ORD_DATE").alias("_b")])
            .groupBy("Branch").agg(F.min("_a").alias("_a"), F.max("_b").alias("_b")))
    wk = weekly.join(span, "Branch")
    full = wk.where((F.col("week_start") >= F.col("_a")) & (F.date_add("week_start", 6) <= F.col("_b")))
    x = (F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("double")
    y = F.col("net_sales").cast("double")
    fit = full.groupBy("Branch").agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("_mean"), _count().alias("fitted_weeks"), F.max("week_start").alias("last_week"))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    f = fit.select("*", h)
    week_start = F.date_add("last_week", F.col("horizon") * 7)
    xf = (F.datediff(week_start, F.lit("1970-01-05").cast("date")) / 7).cast("double")
    fc = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * xf).otherwise(F.col("_mean"))
    return f.select("Branch", week_start.alias("week_start"), F.col("horizon").cast("int"),
                    fc.alias("forecast_net_sales"), "slope", "fitted_weeks")


# ---------------------------------------------------------------- jobs over staged tables

def _pos(spark, root):
    return PosTables.read(spark, root)


def cashier_sales_job(spark, root):
    return cashier_sales(_pos(spark, root).bills)


def daily_branch_sales_job(spark, root):
    return daily_branch_sales(_pos(spark, root).bills)


def settlement_method_sales_job(spark, root):
    p = _pos(spark, root)
    return settlement_method_sales(p.bills, p.pay_methods)


def channel_mix_share_job(spark, root):
    p = _pos(spark, root)
    return channel_mix_share(p.bills, p.rev_centers)


def daily_sales_anomalies_job(spark, root):
    return daily_sales_anomalies(_pos(spark, root).bills)


def weekly_branch_sales_job(spark, root):
    return weekly_branch_sales(_pos(spark, root).bill_lines)


def monthly_branch_growth_job(spark, root):
    return monthly_branch_growth(_pos(spark, root).bill_lines)


def rolling_7day_sales_job(spark, root):
    return rolling_7day_sales(_pos(spark, root).bill_lines)


def hourly_sales_profile_job(spark, root):
    return hourly_sales_profile(_pos(spark, root).bill_lines)


def item_daily_sales_job(spark, root):
    return item_daily_sales(_pos(spark, root).bill_lines)


def page_type_sales_job(spark, root):
    p = _pos(spark, root)
    return page_type_sales(p.bill_lines, p.menu_items, p.menu_pages, p.page_types)


def top_items_per_branch_job(spark, root):
    return top_items_per_branch(_pos(spark, root).bill_lines)


def branch_ranking_job(spark, root):
    return branch_ranking(_pos(spark, root).bill_lines)


def group_share_within_branch_job(spark, root):
    p = _pos(spark, root)
    return group_share_within_branch(p.bill_lines, p.menu_items, p.menu_pages)


def simple_group_branch_pivot_job(spark, root):
    p = _pos(spark, root)
    return simple_group_branch_pivot(p.bill_lines, p.menu_items, p.menu_pages, read_group_lookup(spark, root))


def basket_size_distribution_job(spark, root):
    return basket_size_distribution(_pos(spark, root).bill_lines)


def refund_summary_job(spark, root):
    return refund_summary(_pos(spark, root).bill_lines)


def discount_summary_job(spark, root):
    return discount_summary(_pos(spark, root).bill_lines)


def cross_branch_item_sales_job(spark, root):
    p = _pos(spark, root)
    return cross_branch_item_sales(p.bill_lines, p.menu_items)


def unsold_menu_items_job(spark, root):
    p = _pos(spark, root)
    return unsold_menu_items(p.bill_lines, p.menu_items)


def item_pair_affinity_job(spark, root):
    return item_pair_affinity(_pos(spark, root).bill_lines)


def weekly_sales_forecast_job(spark, root):
    return weekly_sales_forecast(_pos(spark, root).bill_lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NET = "CAST(coalesce(RAW_PRICE - VAT_ADJ, 0) AS DECIMAL(38,2))"

CASHIER_SALES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, CASHIER, count(*) AS bills, CAST(coalesce(sum(RECEIVED), 0) AS DECIMAL(38,2)) AS received,
       CAST(coalesce(sum(RECEIVED), 0) AS DOUBLE) / count(*) AS avg_bill
FROM b GROUP BY Branch, period, CASHIER
"""

DAILY_BRANCH_SALES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, DATE, count(*) AS bills, CAST(coalesce(sum(RECEIVED), 0) AS DECIMAL(38,2)) AS received,
       CAST(coalesce(sum(TAXES), 0) AS DECIMAL(38,2)) AS taxes
FROM b WHERE DATE IS NOT NULL GROUP BY Branch, DATE
"""

SETTLEMENT_METHOD_SALES_SQL = LATEST_TABLES_SQL + """
SELECT b.Branch, b.period, b.PAY_TYPE, pm.TPAGO_NAME, count(*) AS bills,
       CAST(coalesce(sum(b.RECEIVED), 0) AS DECIMAL(38,2)) AS received
FROM b LEFT JOIN pm ON pm.Branch = b.Branch AND pm.period = b.period AND pm.TPAGO_NO IS NOT DISTINCT FROM b.PAY_TYPE
GROUP BY ALL
"""

CHANNEL_MIX_SHARE_SQL = LATEST_TABLES_SQL + """,
g AS (SELECT Branch, period, RC_NAME, count(*) AS bills,
             CAST(coalesce(sum(RECEIVED), 0) AS DECIMAL(38,2)) AS received FROM rcs GROUP BY ALL)
SELECT Branch, period, RC_NAME, bills, received,
       bills / sum(bills) OVER (PARTITION BY Branch, period) AS bill_share,
       CASE WHEN sum(received) OVER (PARTITION BY Branch, period) <> 0
            THEN CAST(received AS DOUBLE) / CAST(sum(received) OVER (PARTITION BY Branch, period) AS DOUBLE) END
         AS received_share
FROM g
"""

WEEKLY_BRANCH_SALES_SQL = LATEST_TABLES_SQL + f"""
SELECT Branch, CAST(date_trunc('week', ORD_DATE) AS DATE) AS week_start, count(*) AS lines,
       CAST(sum(QUANTY) AS DECIMAL(38,2)) AS units, CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales
FROM l WHERE ORD_DATE IS NOT NULL GROUP BY ALL
"""

MONTHLY_BRANCH_GROWTH_SQL = LATEST_TABLES_SQL + f""",
n AS (SELECT Branch, period, CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales FROM l GROUP BY ALL)
SELECT c.Branch, c.period, c.net_sales, p.net_sales AS prev_net_sales,
       CASE WHEN p.net_sales <> 0 THEN CAST(c.net_sales - p.net_sales AS DOUBLE) / CAST(p.net_sales AS DOUBLE) END
         AS growth
FROM n c LEFT JOIN n p ON p.Branch = c.Branch AND p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
"""

ROLLING_7DAY_SALES_SQL = LATEST_TABLES_SQL + f""",
d AS (SELECT Branch, ORD_DATE AS day, sum({_NET}) AS s FROM l WHERE ORD_DATE IS NOT NULL GROUP BY ALL),
r AS (SELECT Branch, min(day) AS a, max(day) AS z FROM d GROUP BY Branch),
days AS (SELECT Branch, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
s AS (SELECT days.Branch, days.day, CAST(coalesce(d.s, 0) AS DECIMAL(38,2)) AS day_sales
      FROM days LEFT JOIN d ON d.Branch = days.Branch AND d.day = days.day)
SELECT s1.Branch, s1.day, s1.day_sales,
       (SELECT CAST(sum(s2.day_sales) AS DECIMAL(38,2)) FROM s s2 WHERE s2.Branch = s1.Branch
          AND s2.day BETWEEN s1.day - 6 AND s1.day) AS rolling_7d
FROM s s1
"""

HOURLY_SALES_PROFILE_SQL = LATEST_TABLES_SQL + f"""
SELECT Branch, CAST(isodow(ORD_DATE) AS INTEGER) AS weekday, CAST(substr(ORD_TIME, 1, 2) AS INTEGER) AS hour,
       count(*) AS lines, CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales
FROM l WHERE ORD_DATE IS NOT NULL AND regexp_matches(ORD_TIME, '^([01][0-9]|2[0-3]):[0-9]{{2}}:[0-9]{{2}}$')
GROUP BY ALL
"""

ITEM_DAILY_SALES_SQL = LATEST_TABLES_SQL + f"""
SELECT Branch, ORD_DATE, REF_NO, count(*) AS lines, CAST(coalesce(sum(QUANTY), 0) AS DECIMAL(38,2)) AS units,
       CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales
FROM l WHERE ORD_DATE IS NOT NULL AND REF_NO IS NOT NULL GROUP BY ALL
"""

PAGE_TYPE_SALES_SQL = LATEST_TABLES_SQL + f"""
SELECT l.Branch, l.period, pt.PAGE_DESC, count(*) AS lines,
       CAST(coalesce(sum(CAST(coalesce(l.RAW_PRICE - l.VAT_ADJ, 0) AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS net_sales
FROM l
LEFT JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
LEFT JOIN pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM IS NOT DISTINCT FROM m.PAGE_NUM
LEFT JOIN pt ON pt.Branch = l.Branch AND pt.period = l.period AND pt.PAGE_TYPE IS NOT DISTINCT FROM pg.PAGE_TYPE
GROUP BY ALL
"""

TOP_ITEMS_PER_BRANCH_SQL = LATEST_TABLES_SQL + f""",
i AS (SELECT Branch, period, REF_NO, CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales, count(*) AS lines
      FROM l WHERE REF_NO IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Branch, period ORDER BY net_sales DESC, REF_NO) AS rk FROM i)
SELECT Branch, period, CAST(rk AS INTEGER) AS rank, REF_NO, net_sales, lines FROM r WHERE rk <= 10
"""

BRANCH_RANKING_SQL = LATEST_TABLES_SQL + f""",
n AS (SELECT Branch, period, CAST(sum({_NET}) AS DECIMAL(38,2)) AS net_sales FROM l GROUP BY ALL)
SELECT period, Branch, net_sales,
       CAST(rank() OVER (PARTITION BY period ORDER BY net_sales DESC) AS INTEGER) AS rank,
       CASE WHEN sum(net_sales) OVER (PARTITION BY period) <> 0
            THEN CAST(net_sales AS DOUBLE) / CAST(sum(net_sales) OVER (PARTITION BY period) AS DOUBLE) END AS share
FROM n
"""

GROUP_SHARE_WITHIN_BRANCH_SQL = LATEST_TABLES_SQL + """,
g AS (SELECT Branch, period, PAGE_NUM AS Group_Number, PAGE_NAME AS "Group",
             CAST(coalesce(sum(RAW_PRICE - VAT_ADJ), 0) AS DECIMAL(38,2)) AS Total
      FROM gs WHERE PAGE_NUM IS NOT NULL AND PAGE_NAME IS NOT NULL GROUP BY ALL)
SELECT Branch, period, Group_Number, "Group", Total,
       CASE WHEN sum(Total) OVER (PARTITION BY Branch, period) <> 0
            THEN CAST(Total AS DOUBLE) / CAST(sum(Total) OVER (PARTITION BY Branch, period) AS DOUBLE) END AS share
FROM g
"""

SIMPLE_GROUP_BRANCH_PIVOT_SQL = LATEST_TABLES_SQL + """,
s AS (SELECT gs.Branch, gs.period, gl.Simple_group,
             CAST(coalesce(sum(gs.SALES_VAT), 0) AS DECIMAL(38,2)) AS SALES_VAT
      FROM gs LEFT JOIN gl ON gl.PAGE_NAME IS NOT DISTINCT FROM gs.PAGE_NAME
      WHERE gl.Simple_group IS NOT NULL GROUP BY ALL)
SELECT period, Simple_group, map_from_entries(list(struct_pack(k := Branch, v := SALES_VAT))) AS by_branch,
       CAST(sum(SALES_VAT) AS DECIMAL(38,2)) AS all_branches
FROM s GROUP BY ALL
"""

BASKET_SIZE_DISTRIBUTION_SQL = LATEST_TABLES_SQL + """,
x AS (SELECT Branch, period, BILL_NO, count(*) AS lines_per_bill FROM l WHERE BILL_NO IS NOT NULL GROUP BY ALL)
SELECT Branch, period, lines_per_bill, count(*) AS bills FROM x GROUP BY ALL
"""

REFUND_SUMMARY_SQL = LATEST_TABLES_SQL + """,
x AS (SELECT Branch, period,
        count(*) FILTER (WHERE QUANTY < 0 OR RAW_PRICE < 0) AS refund_lines,
        CAST(coalesce(sum(RAW_PRICE) FILTER (WHERE QUANTY < 0 OR RAW_PRICE < 0), 0) AS DECIMAL(38,2)) AS refund_amount,
        CAST(coalesce(sum(RAW_PRICE) FILTER (WHERE RAW_PRICE > 0), 0) AS DECIMAL(38,2)) AS gross_amount
      FROM l GROUP BY ALL)
SELECT Branch, period, refund_lines, refund_amount, gross_amount,
       CASE WHEN gross_amount <> 0 THEN -CAST(refund_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE) END AS refund_rate
FROM x
"""

DISCOUNT_SUMMARY_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, count(*) AS lines,
       count(*) FILTER (WHERE PRICE_PAID < RAW_PRICE) AS discounted_lines,
       CAST(coalesce(sum(RAW_PRICE - PRICE_PAID) FILTER (WHERE PRICE_PAID < RAW_PRICE), 0) AS DECIMAL(38,2)) AS discount
FROM l GROUP BY ALL
"""

CROSS_BRANCH_ITEM_SALES_SQL = LATEST_TABLES_SQL + f"""
SELECT l.period, m.DESCRIPT, count(DISTINCT l.Branch) AS branches, count(*) AS lines,
       CAST(sum(CAST(coalesce(l.RAW_PRICE - l.VAT_ADJ, 0) AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS net_sales
FROM l JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
WHERE m.DESCRIPT IS NOT NULL AND m.DESCRIPT <> ''
GROUP BY ALL
"""

UNSOLD_MENU_ITEMS_SQL = LATEST_TABLES_SQL + """
SELECT DISTINCT Branch, period, REF_NO FROM m
WHERE REF_NO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l WHERE l.Branch = m.Branch AND l.period = m.period
                                         AND l.REF_NO = m.REF_NO)
"""

ITEM_PAIR_AFFINITY_SQL = LATEST_TABLES_SQL + """,
bi AS (SELECT DISTINCT Branch, period, BILL_NO, REF_NO FROM l WHERE BILL_NO IS NOT NULL AND REF_NO IS NOT NULL),
bt AS (SELECT Branch, count(*) AS bills_total FROM (SELECT DISTINCT Branch, period, BILL_NO FROM l
        WHERE BILL_NO IS NOT NULL) GROUP BY Branch),
ib AS (SELECT Branch, REF_NO, count(*) AS item_bills FROM bi GROUP BY ALL),
pc AS (SELECT a.Branch, a.REF_NO AS ref_a, b.REF_NO AS ref_b, count(*) AS pair_bills
       FROM bi a JOIN bi b ON a.Branch = b.Branch AND a.period = b.period AND a.BILL_NO = b.BILL_NO
        AND a.REF_NO < b.REF_NO GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Branch ORDER BY pair_bills DESC, ref_a, ref_b) AS rn FROM pc)
SELECT r.Branch, r.ref_a, r.ref_b, r.pair_bills,
       r.pair_bills / ia.item_bills AS confidence,
       (r.pair_bills / ia.item_bills) / (ibb.item_bills / bt.bills_total) AS lift
FROM r JOIN ib ia ON ia.Branch = r.Branch AND ia.REF_NO = r.ref_a
JOIN ib ibb ON ibb.Branch = r.Branch AND ibb.REF_NO = r.ref_b
JOIN bt ON bt.Branch = r.Branch
WHERE rn <= 20
"""

DAILY_SALES_ANOMALIES_SQL = LATEST_TABLES_SQL + """,
d AS (SELECT Branch, DATE, sum(RECEIVED) AS t FROM b WHERE DATE IS NOT NULL GROUP BY ALL),
r AS (SELECT Branch, min(DATE) AS a, max(DATE) AS z FROM d GROUP BY Branch),
days AS (SELECT Branch, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS DATE FROM r),
s AS (SELECT days.Branch, days.DATE, CAST(coalesce(d.t, 0) AS DECIMAL(38,2)) AS day_total
      FROM days LEFT JOIN d ON d.Branch = days.Branch AND d.DATE = days.DATE),
w AS (SELECT s1.Branch, s1.DATE, s1.day_total, count(s2.DATE) AS k, avg(CAST(s2.day_total AS DOUBLE)) AS mean,
             stddev_pop(CAST(s2.day_total AS DOUBLE)) AS sd
      FROM s s1 LEFT JOIN s s2 ON s2.Branch = s1.Branch AND s2.DATE BETWEEN s1.DATE - 28 AND s1.DATE - 1
      GROUP BY s1.Branch, s1.DATE, s1.day_total)
SELECT Branch, DATE, day_total, mean, sd, (CAST(day_total AS DOUBLE) - mean) / sd AS z
FROM w WHERE k >= 14 AND sd > 0 AND abs(CAST(day_total AS DOUBLE) - mean) > 3 * sd
"""
