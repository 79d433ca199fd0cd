"""Hand-sized tables pinning the join, null and duplicate rules with exact results,
plus properties of the reports and checks on their physical plans."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_upload
from tillroll.plans import reports as r
from tillroll.schemas import STAGED_SCHEMAS
from tillroll.sources.lookups import center_lookup, group_lookup
from tillroll.sources.tables import PosTables

P = dt.date(2025, 11, 1)
U = dt.date(2025, 12, 7)
OLD = dt.date(2025, 11, 16)


def staged(spark, table, rows):
    schema = STAGED_SCHEMAS[table]
    full = []
    for row in rows:
        d = dict(zip(schema.fieldNames(), [None] * len(schema.fields)))
        d.update(row)
        if d["period"] is None:
            d["period"] = P
        if d["upload_date"] is None:
            d["upload_date"] = U
        full.append(tuple(d[n] for n in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def pos(spark):
    lines = staged(spark, "bill_lines", [
        dict(Branch="A", REF_NO=10, RAW_PRICE=D("100.00"), VAT_ADJ=D("12.00")),
        dict(Branch="A", REF_NO=11, RAW_PRICE=D("50.00"), VAT_ADJ=None),
        dict(Branch="A", REF_NO=10, RAW_PRICE=D("-20.00"), VAT_ADJ=D("-2.40")),
        dict(Branch="A", REF_NO=99, RAW_PRICE=D("30.00"), VAT_ADJ=D("3.00")),
        dict(Branch="A", REF_NO=12, RAW_PRICE=None, VAT_ADJ=None),
        dict(Branch="B", REF_NO=10, RAW_PRICE=D("200.00"), VAT_ADJ=D("24.00")),
        # an older upload of A's month: must be ignored entirely
        dict(Branch="A", REF_NO=10, RAW_PRICE=D("999.00"), VAT_ADJ=D("1.00"), upload_date=OLD),
    ])
    bills = staged(spark, "bills", [
        dict(Branch="A", REV_CENTER=1, RECEIVED=D("150.00"), TAXES=D("12.00")),
        dict(Branch="A", REV_CENTER=1, RECEIVED=D("10.00"), TAXES=D("0.60")),
        dict(Branch="A", REV_CENTER=2, RECEIVED=None, TAXES=None),
        dict(Branch="A", REV_CENTER=9, RECEIVED=D("40.00"), TAXES=D("4.00")),
        dict(Branch="B", REV_CENTER=1, RECEIVED=D("200.00"), TAXES=D("24.00")),
    ])
    menu = staged(spark, "menu_items", [
        dict(Branch="A", REF_NO=10, PAGE_NUM=1), dict(Branch="A", REF_NO=11, PAGE_NUM=1),
        dict(Branch="A", REF_NO=12, PAGE_NUM=2), dict(Branch="B", REF_NO=10, PAGE_NUM=1)])
    pages = staged(spark, "menu_pages", [
        dict(Branch="A", PAGE_NUM=1, PAGE_NAME="Pastries"), dict(Branch="A", PAGE_NUM=2, PAGE_NAME="Drinks"),
        dict(Branch="B", PAGE_NUM=1, PAGE_NAME="Coffee"), dict(Branch="B", PAGE_NUM=1, PAGE_NAME="Coffee Promo")])
    centers = staged(spark, "rev_centers", [
        dict(Branch="A", REV_CENTER=1, RC_NAME="Dine In"), dict(Branch="A", REV_CENTER=2, RC_NAME="Take Out"),
        dict(Branch="B", REV_CENTER=1, RC_NAME="Delivery App")])
    return PosTables(bill_lines=lines, bills=bills, menu_items=menu, menu_pages=pages,
                     page_types=staged(spark, "page_types", []), rev_centers=centers,
                     pay_methods=staged(spark, "pay_methods", []))


@pytest.fixture(scope="module")
def maps(spark):
    g = spark.createDataFrame([(0, "Pastries", "Bakery"), (1, "Drinks", "Beverage"), (2, "Coffee", "Beverage"),
                               (3, None, "Unassigned")], "row_index long, PAGE_NAME string, simple_group string")
    c = spark.createDataFrame([(0, "Dine In", "On premise", *[None] * 6), (1, "Delivery App", "Off premise", *[None] * 6)],
                              "i long, RC_NAME string, s string, a string, b string, c string, d string, e string, f string")
    return group_lookup(g), center_lookup(c)


def rows(df, cols):
    return sorted(tuple(x[c] for c in cols) for x in df.collect())


def test_exact_reports(pos, maps):
    rep = r.all_reports(pos, *maps)
    assert rep["GROUP_SALES"].count() == 7
    gs = {(x.Branch, x.REF_NO): x.SALES_VAT for x in rep["GROUP_SALES"].collect() if x.REF_NO == 99}
    assert gs == {("A", 99): D("27.00")}
    assert rep["RC_SALES"].count() == 5
    assert rows(rep["ITEM_SALES_GROUP"], ["Branch", "Group_Number", "Group", "Sales", "Taxes", "Total"]) == [
        ("A", 1, "Pastries", D("130.00"), D("9.60"), D("70.40")),
        ("A", 2, "Drinks", D("0.00"), D("0.00"), D("0.00")),
        ("B", 1, "Coffee", D("200.00"), D("24.00"), D("176.00")),
        ("B", 1, "Coffee Promo", D("200.00"), D("24.00"), D("176.00"))]
    assert rows(rep["ITEM_SALES_RC"], ["Branch", "REV_CENTER", "RC_NAME", "Trans", "Cust", "Sales", "Taxes",
                                       "Total", "Trans_Average"]) == [
        ("A", 1, "Dine In", 2, 2, D("160.00"), D("12.60"), D("172.60"), 80.0),
        ("A", 2, "Take Out", 1, 1, D("0.00"), D("0.00"), D("0.00"), 0.0),
        ("B", 1, "Delivery App", 1, 1, D("200.00"), D("24.00"), D("224.00"), 200.0)]
    assert rows(rep["SUMIF_RC"], ["Branch", "Simple_revcent", "Total"]) == [
        ("A", "On premise", D("172.60")), ("B", "Off premise", D("224.00"))]
    assert rows(rep["SUMIF_GRP"], ["Branch", "Simple_group", "SALES_VAT"]) == [
        ("A", "Bakery", D("70.40")), ("A", "Beverage", D("0.00")), ("A", "Unassigned", D("27.00")),
        ("B", "Beverage", D("176.00"))]


def test_vat_added_variant(pos):
    lat = pos.latest()
    v = r.group_sales_vat_added(lat.bill_lines, lat.menu_items, lat.menu_pages)
    got = {x.REF_NO: x.SALES_VAT for x in v.where("Branch = 'A' and REF_NO in (10, 99)").collect()}
    assert D("33.00") == got[99]


def test_branch_union_property(spark, sf001):
    pos = PosTables.read(spark, sf001)
    whole = r.item_sales_group_job(spark, sf001)
    branches = [x[0] for x in pos.bill_lines.select("Branch").distinct().collect()]
    parts = None
    for b in branches:
        one = PosTables(**{n: df.where(F.col("Branch") == b) for n, df in pos.items()})
        lat = one.latest()
        res = r.item_sales_group(lat.bill_lines, lat.menu_items, lat.menu_pages)
        parts = res if parts is None else parts.unionByName(res)
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_partitioning_does_not_change_results(spark, odd):
    base = {tuple(x) for x in r.sumif_grp_job(spark, odd).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = {tuple(x) for x in r.sumif_grp_job(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == one


@pytest.mark.parametrize("job", [r.group_sales_job, r.rc_sales_job, r.item_sales_group_job, r.item_sales_rc_job,
                                 r.sumif_rc_job, r.sumif_grp_job])
def test_report_plans_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_newest_upload_cut(spark, pos):
    cut = latest_upload(pos.bill_lines)
    assert cut.where(F.col("upload_date") == OLD).count() == 0
    assert cut.count() == 6
    assert latest_upload(pos.bill_lines, as_of=OLD).count() == 1


def test_filtered_rows_never_promote_an_older_upload(spark, maps):
    # newest upload of C's month has only a bill without a center; the older one had a center
    bills = staged(spark, "bills", [
        dict(Branch="C", REV_CENTER=None, RECEIVED=D("5.00"), TAXES=D("0.50")),
        dict(Branch="C", REV_CENTER=1, RECEIVED=D("70.00"), TAXES=D("7.00"), upload_date=OLD)])
    centers = staged(spark, "rev_centers", [dict(Branch="C", REV_CENTER=1, RC_NAME="Dine In")])
    rc = r.item_sales_rc_from_centers(r.latest_centers(bills), latest_upload(centers))
    assert rc.count() == 0
    lines = staged(spark, "bill_lines", [
        dict(Branch="C", REF_NO=None, RAW_PRICE=D("1.00"), VAT_ADJ=D("0.10"), ORD_DATE=dt.date(2025, 11, 3)),
        dict(Branch="C", REF_NO=7, RAW_PRICE=D("9.00"), VAT_ADJ=D("0.90"), ORD_DATE=dt.date(2025, 11, 3),
             upload_date=OLD)])
    from tillroll.plans import analytics as a
    assert a.top_items_per_branch(lines).count() == 0
    assert [x.lines for x in a.item_daily_sales(lines).collect()] == []
