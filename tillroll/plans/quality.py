"""Data-quality checks on the POS tables.

Reports are only as good as the exports they read: lines without an item,
items missing from the branch's menu, bills that appear in one upload and not
the next, dimension keys listed twice (which multiply sales rows in every
report). These jobs find and count such rows so a run can be trusted, flagged
or stopped, and split item lines into clean and quarantined rows.

Every check is an aggregate or an existence join against a distinct key set;
none collects rows to the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import in_month, total
from tillroll.operators.joins import key_set, scoped_join, shared_join
from tillroll.operators.latest import cut_aggregate, latest_upload
from tillroll.plans.reports import LATEST_TABLES_SQL
from tillroll.schemas import DIMENSION_KEYS, POS_TABLES, SCOPE
from tillroll.session import work_dir
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import PosTables, read_latest, read_table

log = logging.getLogger(__name__)

LINE_COLUMNS = ["Branch", "period", "upload_date", "BILL_NO", "REF_NO", "QUANTY", "PRICE_PAID",
                "ORD_DATE", "ORD_TIME", "RAW_PRICE", "VAT_ADJ"]

# Item-line rules, in reporting order.
LINE_RULES = ["null_ref_no", "null_raw_price", "null_vat_adj", "null_ord_date",
              "date_outside_period", "unknown_item", "unknown_bill", "tax_exceeds_price"]
# Largest share of a branch's monthly lines that may break a rule before the run is flagged.
RULE_LIMITS = {rule: 0.05 for rule in LINE_RULES}


# ---------------------------------------------------------------- line rules

def flag_lines(lines: DataFrame, menu: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines with one boolean column per rule (``_r_<rule>``)."""
    items = key_set(menu, "REF_NO", keep_null=False).withColumn("_item", F.lit(True))
    bill_keys = key_set(bills, "BILL_NO", keep_null=False).withColumn("_bill", F.lit(True))
    j = (lines.join(items, [*SCOPE, "REF_NO"], "left")
         .join(bill_keys, [*SCOPE, "BILL_NO"], "left"))
    raw, vat, d = F.col("RAW_PRICE"), F.col("VAT_ADJ"), F.col("ORD_DATE")
    flags = {
        "null_ref_no": F.col("REF_NO").isNull(),
        "null_raw_price": raw.isNull(),
        "null_vat_adj": vat.isNull(),
        "null_ord_date": d.isNull(),
        "date_outside_period": d.isNotNull() & ~in_month("ORD_DATE", "period"),
        "unknown_item": F.col("REF_NO").isNotNull() & F.col("_item").isNull(),
        "unknown_bill": F.col("_bill").isNull(),
        "tax_exceeds_price": raw.isNotNull() & vat.isNotNull() & (F.abs(vat) > F.abs(raw)),
    }
    return j.select(*LINE_COLUMNS, *[flags[r].alias("_r_" + r) for r in LINE_RULES])


def validate_bill_lines(lines: DataFrame, menu: DataFrame, bills: DataFrame) -> DataFrame:
    """Violations per (Branch, period) and rule, zero counts included."""
    f = flag_lines(lines, menu, bills)
    agg = f.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col("_r_" + r).cast("bigint")).alias(r) for r in LINE_RULES])
    long = agg.unpivot(["Branch", "period", "lines"], LINE_RULES, "rule", "violations")
    return long.select("Branch", "period", "rule", F.col("violations").cast("bigint"), "lines")


def rule_breaches(validation: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Rows of ``validate_bill_lines`` whose violation share exceeds its limit.

    ``limits`` maps a rule to the largest allowed share of lines (0 to 1).
    """
    lim = F.create_map(*[x for r, v in limits.items() for x in (F.lit(r), F.lit(float(v)))])
    share = F.col("violations") / F.col("lines")
    return (validation.withColumn("limit", lim[F.col("rule")])
            .where(F.col("limit").isNotNull() & (share > F.col("limit"))))


def enforce_rule_limits(validation: DataFrame, limits: dict[str, float], fail: bool = True) -> DataFrame:
    """Raise when a rule exceeds its limit (``fail``) or return the breaches."""
    breaches = rule_breaches(validation, limits)
    if fail and not breaches.isEmpty():
        sample = breaches.limit(5).collect()
        raise ValueError(f"data rules exceeded their limits, e.g. {sample}")
    return breaches


def quarantine_lines(lines: DataFrame, menu: DataFrame, bills: DataFrame) -> DataFrame:
    """Every line with ``reasons``: names of the rules it breaks, in rule order."""
    f = flag_lines(lines, menu, bills)
    reasons = F.filter(F.array(*[F.when(F.col("_r_" + r), F.lit(r)) for r in LINE_RULES]),
                       lambda x: x.isNotNull())
    return f.select(*LINE_COLUMNS, reasons.alias("reasons"))


def quarantined_lines(lines: DataFrame, menu: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines breaking at least one rule, with their reasons."""
    q = quarantine_lines(lines, menu, bills)
    return q.where(F.size("reasons") > 0)


def write_quarantine_split(lines: DataFrame, menu: DataFrame, bills: DataFrame, target: str) -> dict:
    """Write clean and quarantined lines in one pass.

    Rows land in ``<target>/status=clean`` and ``<target>/status=quarantined``;
    together they hold every input line exactly once.
    """
    q = quarantine_lines(lines, menu, bills).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean")))
    q.write.mode("overwrite").partitionBy("status").parquet(target)
    return {"clean": f"{target}/status=clean", "quarantined": f"{target}/status=quarantined"}


# ---------------------------------------------------------------- reconciliation and orphans

def bill_reconciliation(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Bill received amount against the sum of its item lines (all uploads in;
    each side aggregated per upload and cut to the newest)."""
    la = cut_aggregate(lines, ["BILL_NO"], [F.count(F.lit(1)).alias("line_count"),
                                            F.sum("PRICE_PAID").alias("line_total")],
                       where=F.col("BILL_NO").isNotNull())
    ba = cut_aggregate(bills, ["BILL_NO"], [F.count(F.lit(1)).alias("bill_rows"),
                                            F.sum("RECEIVED").alias("received")],
                       where=F.col("BILL_NO").isNotNull())
    j = la.join(ba, [*SCOPE, "BILL_NO"], "full")
    lt = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)")
    return j.select(
        "Branch", "period", "BILL_NO",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("bill_rows", F.lit(0)).cast("bigint").alias("bill_rows"),
        lt.alias("line_total"), total("received").alias("received"),
        (F.col("received") - lt).cast("decimal(38,2)").alias("difference"))


def orphan_item_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Item numbers sold but missing from the branch's menu (all uploads in)."""
    per = cut_aggregate(lines, ["REF_NO"], [F.count(F.lit(1)).alias("lines"), F.sum("RAW_PRICE").alias("_raw")])
    orphans = scoped_join(per, latest_upload(menu), "REF_NO", how="left_anti")
    return orphans.select("Branch", "period", "REF_NO", "lines", sum0_col("_raw").alias("raw_total"))


def orphan_center_bills(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Center numbers used on bills but missing from the branch's center list
    (all uploads in)."""
    per = cut_aggregate(bills, ["REV_CENTER"], [F.count(F.lit(1)).alias("bills"), F.sum("RECEIVED").alias("_rec")])
    orphans = scoped_join(per, latest_upload(centers), "REV_CENTER", how="left_anti")
    return orphans.select("Branch", "period", "REV_CENTER", "bills", sum0_col("_rec").alias("received"))


def orphan_page_types(pages: DataFrame, types: DataFrame) -> DataFrame:
    """Menu pages whose group type has no entry in the branch's type list."""
    orphans = scoped_join(pages, types, "PAGE_TYPE", how="left_anti")
    return orphans.select("Branch", "period", "PAGE_NUM", "PAGE_NAME", "PAGE_TYPE")


def sum0_col(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")


def duplicate_dimension_keys(pos: PosTables) -> DataFrame:
    """Dimension keys occurring more than once in a branch's month."""
    parts = []
    for table, key in DIMENSION_KEYS.items():
        d = getattr(pos, table)
        parts.append(d.groupBy(*SCOPE, key).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") >= 2)
                     .select(F.lit(table).alias("table"), "Branch", "period",
                             F.col(key).cast("bigint").alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def unmapped_page_names(lines: DataFrame, menu: DataFrame, pages: DataFrame, group_map: DataFrame) -> DataFrame:
    """Menu group names the shared group lookup does not map, with their lines."""
    names = pages.where(F.col("PAGE_NAME").isNotNull()).select(*SCOPE, "PAGE_NAME").distinct()
    unmapped = shared_join(names, group_map, "PAGE_NAME", how="left_anti")
    per_item = lines.groupBy(*SCOPE, "REF_NO").agg(F.count(F.lit(1)).alias("_n"))
    j = scoped_join(per_item, menu, "REF_NO", take=["PAGE_NUM"], how="inner")
    j = scoped_join(j, pages, "PAGE_NUM", take=["PAGE_NAME"], how="inner")
    per_name = (j.where(F.col("PAGE_NAME").isNotNull())
                .groupBy(*SCOPE, "PAGE_NAME").agg(F.sum("_n").alias("_lines")))
    out = unmapped.join(per_name, [*SCOPE, "PAGE_NAME"], "left")
    return out.select("Branch", "period", "PAGE_NAME",
                      F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"))


def unmapped_center_names(bills: DataFrame, centers: DataFrame, center_map: DataFrame) -> DataFrame:
    """Center names the shared center lookup does not map, with their bills."""
    names = centers.where(F.col("RC_NAME").isNotNull()).select(*SCOPE, "RC_NAME").distinct()
    unmapped = shared_join(names, center_map, "RC_NAME", how="left_anti")
    per_center = bills.groupBy(*SCOPE, "REV_CENTER").agg(F.count(F.lit(1)).alias("_n"))
    j = scoped_join(per_center, centers, "REV_CENTER", take=["RC_NAME"], how="inner")
    per_name = (j.where(F.col("RC_NAME").isNotNull())
                .groupBy(*SCOPE, "RC_NAME").agg(F.sum("_n").alias("_bills")))
    out = unmapped.join(per_name, [*SCOPE, "RC_NAME"], "left")
    return out.select("Branch", "period", "RC_NAME",
                      F.coalesce("_bills", F.lit(0)).cast("bigint").alias("bills"))


# ---------------------------------------------------------------- upload-to-upload changes

LINE_TUPLE = ["REF_NO", "QUANTY", "PRICE_PAID", "ORD_DATE", "ORD_TIME", "RAW_PRICE", "VAT_ADJ"]


def last_two_uploads(df: DataFrame) -> DataFrame:
    """(Branch, period, prev_upload, latest_upload) for months with 2+ uploads."""
    ups = df.select(*SCOPE, "upload_date").distinct()
    per = ups.groupBy(*SCOPE).agg(F.max("upload_date").alias("latest_upload"),
                                  F.count(F.lit(1)).alias("_n"))
    prev = (ups.join(per, list(SCOPE))
            .where(F.col("upload_date") < F.col("latest_upload"))
            .groupBy(*SCOPE).agg(F.max("upload_date").alias("prev_upload")))
    return prev.join(per.select(*SCOPE, "latest_upload"), list(SCOPE))


def restated_lines(lines: DataFrame) -> DataFrame:
    """Bills whose line multiset changed between the last two uploads of a month."""
    two = last_two_uploads(lines)
    roles = two.select(*SCOPE, F.col("latest_upload").alias("upload_date"),
                       F.lit(True).alias("_latest")).unionByName(
        two.select(*SCOPE, F.col("prev_upload").alias("upload_date"), F.lit(False).alias("_latest")))
    l = lines.where(F.col("BILL_NO").isNotNull()).join(roles, [*SCOPE, "upload_date"])
    per_tuple = l.groupBy(*SCOPE, "BILL_NO", *LINE_TUPLE).agg(
        F.sum(F.when(F.col("_latest"), 0).otherwise(1)).alias("_p"),
        F.sum(F.when(F.col("_latest"), 1).otherwise(0)).alias("_l"))
    per_bill = per_tuple.groupBy(*SCOPE, "BILL_NO").agg(
        F.max((F.col("_p") != F.col("_l")).cast("int")).alias("_diff"),
        F.sum("_p").alias("prev_lines"), F.sum("_l").alias("latest_lines"),
        F.sum(F.col("RAW_PRICE") * F.col("_p")).alias("_pr"),
        F.sum(F.col("RAW_PRICE") * F.col("_l")).alias("_lr"))
    out = per_bill.where(F.col("_diff") == 1).join(two, list(SCOPE))
    status = (F.when(F.col("prev_lines") == 0, F.lit("added"))
              .when(F.col("latest_lines") == 0, F.lit("removed")).otherwise(F.lit("changed")))
    return out.select("Branch", "period", "BILL_NO", "prev_upload", "latest_upload", status.alias("status"),
                      F.col("prev_lines").cast("bigint"), F.col("latest_lines").cast("bigint"),
                      sum0_col("_pr").alias("prev_raw"), sum0_col("_lr").alias("latest_raw"))


def late_entered_lines(lines: DataFrame) -> DataFrame:
    """Lines whose entry date falls outside the month of their file (all
    uploads in: the few such lines are found first, then cut)."""
    d, p = F.col("ORD_DATE"), F.col("period")
    days = F.when(d > F.last_day(p), F.datediff(d, F.last_day(p))).otherwise(F.datediff(d, p))
    late = lines.where(d.isNotNull() & ~in_month("ORD_DATE", "period"))
    return (latest_upload(late, reference=lines)
            .select("Branch", "period", "BILL_NO", "REF_NO", "ORD_DATE", "RAW_PRICE",
                    days.cast("int").alias("days_outside")))


def double_posted_lines(all_lines: DataFrame) -> DataFrame:
    """Lines recorded more than once, identically, in the same upload.

    Nearly all lines differ, so counting them before the shuffle would only fill the
    scanning tasks' memory.
    """
    return (all_lines.repartition(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_posted_bills(all_bills: DataFrame) -> DataFrame:
    """Bills missing from an earlier upload of their month although dated before it."""
    b = all_bills.where(F.col("BILL_NO").isNotNull())
    per_upload = b.groupBy(*SCOPE, "BILL_NO", "upload_date").agg(F.min("DATE").alias("_d"))
    first = (per_upload.groupBy(*SCOPE, "BILL_NO")
             .agg(F.min("upload_date").alias("first_seen"),
                  F.min_by("_d", "upload_date").alias("DATE"))
             .where(F.col("DATE").isNotNull()))
    uploads = all_bills.select(*SCOPE, F.col("upload_date").alias("missed_upload")).distinct()
    j = first.join(uploads, list(SCOPE))
    return (j.where((F.col("missed_upload") < F.col("first_seen")) & (F.col("missed_upload") > F.col("DATE")))
            .select("Branch", "period", "BILL_NO", "DATE", "missed_upload", "first_seen"))


# ---------------------------------------------------------------- completeness

def present_branch_periods(pos: PosTables) -> DataFrame:
    parts = [getattr(pos, n).select(*SCOPE).distinct() for n in POS_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def completeness_gate(roster: DataFrame, pos: PosTables) -> DataFrame:
    """Expected (Branch, period) pairs for which no POS table has any row.

    Periods are those found in the POS tables; a roster branch is expected in
    a period it was open during. The roster is expanded into its open months
    (bounded by the closing month or the newest month in the data) and matched to the
    data periods by equality, so no pairwise comparison is needed.
    """
    present = present_branch_periods(pos)
    periods = present.select("period").distinct()
    start = F.trunc("opened_on", "month")
    newest = F.lit(periods.agg(F.max("period")).first()[0]).cast("date")
    end = F.trunc(F.coalesce(F.col("closed_on"), newest), "month")
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    expected = (roster.select("Branch", F.explode(months).alias("period"))
                .join(periods, "period", "left_semi"))
    return expected.join(present, ["Branch", "period"], "left_anti").select("Branch", "period")


# ---------------------------------------------------------------- jobs over staged tables

def _lat(spark, root):
    return read_latest(spark, root)


def validate_bill_lines_job(spark, root, limits=None, fail=False, out=None):
    """Count violations and store them with those over their limit, which flag the run or, with ``fail``, end it."""
    p = _lat(spark, root)
    out = out or work_dir(spark, "validate_bill_lines")
    counts = validate_bill_lines(p.bill_lines, p.menu_items, p.bills)
    counts.write.mode("overwrite").parquet(f"{out}/violations")
    counts = spark.read.schema(counts.schema).parquet(f"{out}/violations")
    breaches = enforce_rule_limits(counts, RULE_LIMITS if limits is None else limits, fail)
    breaches.write.mode("overwrite").parquet(f"{out}/breaches")
    flagged = spark.read.schema(breaches.schema).parquet(f"{out}/breaches").count()
    if flagged:
        log.warning("%d data rules over their limit, see %s/breaches", flagged, out)
    return counts


def bill_line_quarantine_job(spark, root, out=None):
    """Store clean and quarantined lines apart; returns the quarantined ones."""
    p = _lat(spark, root)
    out = out or work_dir(spark, "bill_line_quarantine")
    write_quarantine_split(p.bill_lines, p.menu_items, p.bills, out)
    schema = quarantined_lines(p.bill_lines, p.menu_items, p.bills).schema.add("status", "string")
    return spark.read.schema(schema).parquet(out).where("status = 'quarantined'").drop("status")


def bill_reconciliation_job(spark, root):
    p = PosTables.read(spark, root)
    return bill_reconciliation(p.bill_lines, p.bills)


def orphan_item_lines_job(spark, root):
    p = PosTables.read(spark, root)
    return orphan_item_lines(p.bill_lines, p.menu_items)


def orphan_center_bills_job(spark, root):
    p = PosTables.read(spark, root)
    return orphan_center_bills(p.bills, p.rev_centers)


def orphan_page_types_job(spark, root):
    p = _lat(spark, root)
    return orphan_page_types(p.menu_pages, p.page_types)


def duplicate_dimension_keys_job(spark, root):
    return duplicate_dimension_keys(_lat(spark, root))


def unmapped_page_names_job(spark, root):
    p = _lat(spark, root)
    return unmapped_page_names(p.bill_lines, p.menu_items, p.menu_pages, read_group_lookup(spark, root))


def unmapped_center_names_job(spark, root):
    p = _lat(spark, root)
    return unmapped_center_names(p.bills, p.rev_centers, read_center_lookup(spark, root))


def restated_lines_job(spark, root):
    return restated_lines(read_table(spark, root, "bill_lines"))


def late_entered_lines_job(spark, root):
    return late_entered_lines(read_table(spark, root, "bill_lines"))


def double_posted_lines_job(spark, root):
    return double_posted_lines(read_table(spark, root, "bill_lines"))


def late_posted_bills_job(spark, root):
    return late_posted_bills(read_table(spark, root, "bills"))


def completeness_gate_job(spark, root):
    return completeness_gate(read_table(spark, root, "branch_roster"), PosTables.read(spark, root))


def latest_upload_per_period_job(spark, root, out=None):
    """Store all seven tables cut to their newest uploads; returns the item lines."""
    out = out or work_dir(spark, "latest_upload_per_period")
    tables = dict(_lat(spark, root).items())
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return spark.read.schema(tables["bill_lines"].schema).parquet(f"{out}/bill_lines.parquet").select(*LINE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_BILL_LINES_SQL = LATEST_TABLES_SQL + """,
f AS (
  SELECT l.Branch, l.period,
    (l.REF_NO IS NULL)::INT AS null_ref_no, (l.RAW_PRICE IS NULL)::INT AS null_raw_price,
    (l.VAT_ADJ IS NULL)::INT AS null_vat_adj, (l.ORD_DATE IS NULL)::INT AS null_ord_date,
    (l.ORD_DATE IS NOT NULL AND NOT (l.ORD_DATE >= l.period AND l.ORD_DATE <= last_day(l.period)))::INT
      AS date_outside_period,
    (l.REF_NO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.Branch = l.Branch AND m.period = l.period
      AND m.REF_NO = l.REF_NO))::INT AS unknown_item,
    (NOT EXISTS (SELECT 1 FROM b WHERE b.Branch = l.Branch AND b.period = l.period
      AND b.BILL_NO = l.BILL_NO))::INT AS unknown_bill,
    (l.RAW_PRICE IS NOT NULL AND l.VAT_ADJ IS NOT NULL AND abs(l.VAT_ADJ) > abs(l.RAW_PRICE))::INT
      AS tax_exceeds_price
  FROM l),
a AS (SELECT Branch, period, count(*) AS lines, sum(null_ref_no) AS null_ref_no,
        sum(null_raw_price) AS null_raw_price, sum(null_vat_adj) AS null_vat_adj,
        sum(null_ord_date) AS null_ord_date, sum(date_outside_period) AS date_outside_period,
        sum(unknown_item) AS unknown_item, sum(unknown_bill) AS unknown_bill,
        sum(tax_exceeds_price) AS tax_exceeds_price
      FROM f GROUP BY Branch, period)
SELECT Branch, period, rule, CAST(violations AS BIGINT) AS violations, lines FROM a
UNPIVOT (violations FOR rule IN (null_ref_no, null_raw_price, null_vat_adj, null_ord_date,
         date_outside_period, unknown_item, unknown_bill, tax_exceeds_price))
"""

BILL_RECONCILIATION_SQL = LATEST_TABLES_SQL + """,
la AS (SELECT Branch, period, BILL_NO, count(*) AS line_count, sum(PRICE_PAID) AS line_total
       FROM l WHERE BILL_NO IS NOT NULL GROUP BY ALL),
ba AS (SELECT Branch, period, BILL_NO, count(*) AS bill_rows, sum(RECEIVED) AS received
       FROM b WHERE BILL_NO IS NOT NULL GROUP BY ALL)
SELECT coalesce(la.Branch, ba.Branch) AS Branch, coalesce(la.period, ba.period) AS period,
       coalesce(la.BILL_NO, ba.BILL_NO) AS BILL_NO, coalesce(la.line_count, 0) AS line_count,
       coalesce(ba.bill_rows, 0) AS bill_rows,
       CAST(coalesce(la.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(ba.received AS DECIMAL(38,2)) AS received,
       CAST(ba.received - coalesce(la.line_total, 0) AS DECIMAL(38,2)) AS difference
FROM la FULL OUTER JOIN ba ON la.Branch = ba.Branch AND la.period = ba.period AND la.BILL_NO = ba.BILL_NO
"""

ORPHAN_ITEM_LINES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, REF_NO, count(*) AS lines,
       CAST(coalesce(sum(RAW_PRICE), 0) AS DECIMAL(38,2)) AS raw_total
FROM l WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.Branch = l.Branch AND m.period = l.period
                         AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO)
GROUP BY Branch, period, REF_NO
"""

ORPHAN_CENTER_BILLS_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, REV_CENTER, count(*) AS bills,
       CAST(coalesce(sum(RECEIVED), 0) AS DECIMAL(38,2)) AS received
FROM b WHERE NOT EXISTS (SELECT 1 FROM rc WHERE rc.Branch = b.Branch AND rc.period = b.period
                         AND rc.REV_CENTER IS NOT DISTINCT FROM b.REV_CENTER)
GROUP BY Branch, period, REV_CENTER
"""

ORPHAN_PAGE_TYPES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, PAGE_NUM, PAGE_NAME, PAGE_TYPE FROM pg
WHERE NOT EXISTS (SELECT 1 FROM pt WHERE pt.Branch = pg.Branch AND pt.period = pg.period
                  AND pt.PAGE_TYPE IS NOT DISTINCT FROM pg.PAGE_TYPE)
"""

DUPLICATE_DIMENSION_KEYS_SQL = LATEST_TABLES_SQL + """
SELECT 'menu_items' AS "table", Branch, period, REF_NO AS key_value, count(*) AS rows FROM m GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'menu_pages', Branch, period, PAGE_NUM, count(*) FROM pg GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'page_types', Branch, period, PAGE_TYPE, count(*) FROM pt GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'rev_centers', Branch, period, REV_CENTER, count(*) FROM rc GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'pay_methods', Branch, period, TPAGO_NO, count(*) FROM pm GROUP BY ALL HAVING count(*) >= 2
"""

UNMAPPED_PAGE_NAMES_SQL = LATEST_TABLES_SQL + """,
names AS (SELECT DISTINCT Branch, period, PAGE_NAME FROM pg
          WHERE PAGE_NAME IS NOT NULL AND PAGE_NAME NOT IN (SELECT PAGE_NAME FROM gl WHERE PAGE_NAME IS NOT NULL)),
paths AS (SELECT l.Branch, l.period, pg.PAGE_NAME FROM l
          JOIN m ON m.Branch = l.Branch AND m.period = l.period AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
          JOIN pg ON pg.Branch = l.Branch AND pg.period = l.period AND pg.PAGE_NUM IS NOT DISTINCT FROM m.PAGE_NUM)
SELECT n.Branch, n.period, n.PAGE_NAME,
       (SELECT count(*) FROM paths p WHERE p.Branch = n.Branch AND p.period = n.period
          AND p.PAGE_NAME = n.PAGE_NAME) AS lines
FROM names n
"""

UNMAPPED_CENTER_NAMES_SQL = LATEST_TABLES_SQL + """,
names AS (SELECT DISTINCT Branch, period, RC_NAME FROM rc
          WHERE RC_NAME IS NOT NULL AND RC_NAME NOT IN (SELECT RC_NAME FROM cl WHERE RC_NAME IS NOT NULL)),
paths AS (SELECT b.Branch, b.period, rc.RC_NAME FROM b
          JOIN rc ON rc.Branch = b.Branch AND rc.period = b.period AND rc.REV_CENTER IS NOT DISTINCT FROM b.REV_CENTER)
SELECT n.Branch, n.period, n.RC_NAME,
       (SELECT count(*) FROM paths p WHERE p.Branch = n.Branch AND p.period = n.period
          AND p.RC_NAME = n.RC_NAME) AS bills
FROM names n
"""

LATE_ENTERED_LINES_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, BILL_NO, REF_NO, ORD_DATE, RAW_PRICE,
       CAST(CASE WHEN ORD_DATE > last_day(period) THEN ORD_DATE - last_day(period)
                 ELSE ORD_DATE - period END AS INTEGER) AS days_outside
FROM l WHERE ORD_DATE IS NOT NULL AND NOT (ORD_DATE >= period AND ORD_DATE <= last_day(period))
"""

DOUBLE_POSTED_LINES_SQL = """
SELECT Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME,
       RAW_PRICE, VAT_ADJ, count(*) AS copies
FROM bill_lines GROUP BY ALL HAVING count(*) >= 2
"""

RESTATED_LINES_SQL = """
WITH ups AS (SELECT DISTINCT Branch, period, upload_date FROM bill_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY Branch, period ORDER BY upload_date DESC) AS rn FROM ups),
two AS (SELECT Branch, period, max(upload_date) FILTER (WHERE rn = 1) AS latest_upload,
               max(upload_date) FILTER (WHERE rn = 2) AS prev_upload
        FROM r GROUP BY Branch, period HAVING count(*) >= 2),
t AS (SELECT l.Branch, l.period, l.BILL_NO, l.REF_NO, l.QUANTY, l.PRICE_PAID, l.ORD_DATE, l.ORD_TIME,
             l.RAW_PRICE, l.VAT_ADJ,
             sum(CASE WHEN l.upload_date = two.prev_upload THEN 1 ELSE 0 END) AS p,
             sum(CASE WHEN l.upload_date = two.latest_upload THEN 1 ELSE 0 END) AS n
      FROM bill_lines l JOIN two ON l.Branch = two.Branch AND l.period = two.period
       AND l.upload_date IN (two.prev_upload, two.latest_upload)
      WHERE l.BILL_NO IS NOT NULL GROUP BY ALL),
bb AS (SELECT Branch, period, BILL_NO, max(CASE WHEN p <> n THEN 1 ELSE 0 END) AS diff,
              sum(p) AS prev_lines, sum(n) AS latest_lines,
              sum(RAW_PRICE * p) AS pr, sum(RAW_PRICE * n) AS lr
       FROM t GROUP BY Branch, period, BILL_NO)
SELECT bb.Branch, bb.period, bb.BILL_NO, two.prev_upload, two.latest_upload,
       CASE WHEN prev_lines = 0 THEN 'added' WHEN latest_lines = 0 THEN 'removed' ELSE 'changed' END AS status,
       CAST(prev_lines AS BIGINT) AS prev_lines, CAST(latest_lines AS BIGINT) AS latest_lines,
       CAST(coalesce(pr, 0) AS DECIMAL(38,2)) AS prev_raw, CAST(coalesce(lr, 0) AS DECIMAL(38,2)) AS latest_raw
FROM bb JOIN two ON bb.Branch = two.Branch AND bb.period = two.period WHERE diff = 1
"""

LATE_POSTED_BILLS_SQL = """
WITH pu AS (SELECT Branch, period, BILL_NO, upload_date, min(DATE) AS d FROM bills
            WHERE BILL_NO IS NOT NULL GROUP BY ALL),
f AS (SELECT Branch, period, BILL_NO, min(upload_date) AS first_seen, arg_min(d, upload_date) AS DATE
      FROM pu GROUP BY ALL),
u AS (SELECT DISTINCT Branch, period, upload_date AS missed_upload FROM bills)
SELECT f.Branch, f.period, f.BILL_NO, f.DATE, u.missed_upload, f.first_seen
FROM f JOIN u ON f.Branch = u.Branch AND f.period = u.period
WHERE f.DATE IS NOT NULL AND u.missed_upload < f.first_seen AND u.missed_upload > f.DATE
"""

COMPLETENESS_GATE_SQL = """
WITH present AS (
  SELECT DISTINCT Branch, period FROM bill_lines UNION SELECT DISTINCT Branch, period FROM bills
  UNION SELECT DISTINCT Branch, period FROM menu_items UNION SELECT DISTINCT Branch, period FROM menu_pages
  UNION SELECT DISTINCT Branch, period FROM page_types UNION SELECT DISTINCT Branch, period FROM rev_centers
  UNION SELECT DISTINCT Branch, period FROM pay_methods),
periods AS (SELECT DISTINCT period FROM present)
SELECT r.Branch, p.period FROM branch_roster r, periods p
WHERE r.opened_on <= last_day(p.period) AND (r.closed_on IS NULL OR r.closed_on >= p.period)
  AND NOT EXISTS (SELECT 1 FROM present x WHERE x.Branch = r.Branch AND x.period = p.period)
"""

LATEST_UPLOAD_PER_PERIOD_SQL = LATEST_TABLES_SQL + """
SELECT Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME,
       RAW_PRICE, VAT_ADJ FROM l
"""

BILL_LINE_QUARANTINE_SQL = LATEST_TABLES_SQL + """,
f AS (
  SELECT l.*, list_filter([
    CASE WHEN l.REF_NO IS NULL THEN 'null_ref_no' END,
    CASE WHEN l.RAW_PRICE IS NULL THEN 'null_raw_price' END,
    CASE WHEN l.VAT_ADJ IS NULL THEN 'null_vat_adj' END,
    CASE WHEN l.ORD_DATE IS NULL THEN 'null_ord_date' END,
    CASE WHEN l.ORD_DATE IS NOT NULL AND NOT (l.ORD_DATE >= l.period AND l.ORD_DATE <= last_day(l.period))
         THEN 'date_outside_period' END,
    CASE WHEN l.REF_NO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.Branch = l.Branch
         AND m.period = l.period AND m.REF_NO = l.REF_NO) THEN 'unknown_item' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.Branch = l.Branch AND b.period = l.period
         AND b.BILL_NO = l.BILL_NO) THEN 'unknown_bill' END,
    CASE WHEN l.RAW_PRICE IS NOT NULL AND l.VAT_ADJ IS NOT NULL AND abs(l.VAT_ADJ) > abs(l.RAW_PRICE)
         THEN 'tax_exceeds_price' END], lambda x: x IS NOT NULL) AS reasons
  FROM l)
SELECT Branch, period, upload_date, BILL_NO, REF_NO, QUANTY, PRICE_PAID, ORD_DATE, ORD_TIME,
       RAW_PRICE, VAT_ADJ, reasons FROM f WHERE len(reasons) > 0
"""
