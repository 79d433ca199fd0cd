import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import history as h
from tillroll.plans import listings as ls
from tillroll.plans import sketches as sk
from tillroll.sources.tables import read_latest, read_table

from .oracle import assert_same, duck_rows

CASES = [
    (h.menu_change_history_job, h.MENU_CHANGE_HISTORY_SQL),
    (h.item_price_changes_job, h.ITEM_PRICE_CHANGES_SQL),
    (h.upload_summary_job, h.UPLOAD_SUMMARY_SQL),
    (ls.row_ordinal_job, ls.ROW_ORDINAL_SQL),
    (ls.preview_head_job, ls.PREVIEW_HEAD_SQL),
    (ls.monthly_file_scan_job, ls.MONTHLY_FILE_SCAN_DEFAULT_SQL),
    (ls.isg_as_of_job, ls.ISG_AS_OF_DEFAULT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_row_ordinal_spreads_over_many_partitions(spark, odd):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        out = ls.row_ordinal_job(spark, odd)
        assert_same(out, odd, ls.ROW_ORDINAL_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_monthly_file_scan_by_code(spark, sf001):
    lines = read_table(spark, sf001, "bill_lines")
    b = lines.agg(F.min("Branch")).first()[0]
    out = ls.monthly_file_scan(lines, b, "0925")
    rows = out.collect()
    assert rows and all(r.Branch == b and str(r.period) == "2025-09-01" for r in rows)
    assert len({r.upload_date for r in rows}) == 1
    assert ls.monthly_file_scan(lines, "no such branch", "0925").count() == 0
    with pytest.raises(ValueError):
        ls.monthly_file_scan(lines, b, "1325")


def test_current_menu_matches_spans_and_attributes(spark, odd):
    menu = read_latest(spark, odd).menu_items
    cur = {(r.Branch, r.REF_NO): r for r in h.current_menu(menu).collect()}
    cols, rows = duck_rows(odd, """
        WITH m AS (SELECT * FROM menu_items QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period))
        SELECT Branch, REF_NO, min(period), max(period) FROM m WHERE REF_NO IS NOT NULL GROUP BY ALL""")
    assert len(cur) == len(rows)
    lastp = {r.Branch: r.p for r in menu.groupBy("Branch").agg(F.max("period").alias("p")).collect()}
    snap = {}
    for r in menu.where(F.col("REF_NO").isNotNull()).collect():
        snap.setdefault((r.Branch, r.REF_NO, r.period), set()).add((r.DESCRIPT, r.PAGE_NUM, r.PRICE))
    for b, ref, lo, hi in rows:
        c = cur[(b, ref)]
        assert (c.first_period, c.last_period) == (lo, hi)
        assert (c.DESCRIPT, c.PAGE_NUM, c.PRICE) in snap[(b, ref, hi)]
        assert c.active == (hi == lastp[b])


def test_current_menu_merge_any_order_and_twice(spark, sf001):
    menu = read_latest(spark, sf001).menu_items
    periods = sorted(r[0] for r in menu.select("period").distinct().collect())
    batch = {tuple(r[:2]) + tuple(r[5:]) for r in h.current_menu(menu).collect()}
    state = h.current_menu(menu.where(F.col("period") == periods[-1]))
    for p in reversed(periods[:-1]):
        state = h.merge_current_menu(state, menu.where(F.col("period") == p))
    state = h.merge_current_menu(state, menu.where(F.col("period") == periods[0]))
    merged = {tuple(r[:2]) + tuple(r[5:]) for r in state.collect()}
    assert merged == batch


def test_apply_upload_keeps_newest(spark, sf001, tmp_path):
    bills = read_table(spark, sf001, "bills")
    ups = sorted(r[0] for r in bills.select("upload_date").distinct().collect())
    path = str(tmp_path / "bills_fact")
    # newest first, then older ones arriving late, then a replay of the newest
    for u in [ups[-1]] + ups[:-1] + [ups[-1]]:
        h.apply_upload(spark, path, bills.where(F.col("upload_date") == u), buckets=4)
    got = h.read_fact(spark, path, "bills")
    assert_same(got.select(*h.STAGED_SCHEMAS["bills"].fieldNames()), sf001, h.BILLS_FACT_UPSERT_SQL)


def _exact(root, sql):
    return {tuple(r[:-1]): r[-1] for r in duck_rows(root, sql)[1]}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct(spark, request, which):
    root = request.getfixturevalue(which)
    lat = "WITH l AS (SELECT * FROM bill_lines QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period)) "
    exact = _exact(root, lat + "SELECT Branch, period, REF_NO, count(DISTINCT BILL_NO) FROM l WHERE REF_NO IS NOT NULL GROUP BY ALL")
    got = {(r.Branch, r.period, r.REF_NO): r.bills for r in sk.approx_bills_per_item_job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == v) if v < 100 else abs(got[k] - v) <= 0.05 * v
    exact = _exact(root, lat + "SELECT Branch, period, count(DISTINCT REF_NO) FROM l GROUP BY ALL")
    got = {(r.Branch, r.period): r.items for r in sk.approx_distinct_items_per_branch_job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    b = read_latest(spark, root).bills
    vals = {}
    for r in b.where(F.col("RECEIVED").isNotNull()).select("Branch", "period", "RECEIVED").collect():
        vals.setdefault((r.Branch, r.period), []).append(r.RECEIVED)
    got = {(r.Branch, r.period): r for r in sk.approx_bill_value_quantiles_job(spark, root).collect()}
    assert set(got) == set(vals)
    for k, v in vals.items():
        v.sort()
        n = len(v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = getattr(got[k], name)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_audit_sample_reproducible_and_sized(spark, odd):
    lines = read_latest(spark, odd).bill_lines
    a = sk.audit_line_sample(lines, 0.01, seed=5)
    b = sk.audit_line_sample(lines.repartition(7), 0.01, seed=5)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(lines.select(*a.columns)).isEmpty()
    n = {tuple(r[:2]): r[2] for r in lines.groupBy("Branch", "period").count().collect()}
    k = {tuple(r[:2]): r[2] for r in a.groupBy("Branch", "period").count().collect()}
    p = 0.01
    for key, cnt in n.items():
        assert abs(k.get(key, 0) - cnt * p) <= 3 * (cnt * p * (1 - p)) ** 0.5 + 1


@pytest.mark.parametrize("fraction,seed", [(0.01, 1), (0.01, 3), (0.3, 4), (0, 1), (1, 1)])
def test_audit_sample_takes_the_fraction_of_every_month(spark, sf001, fraction, seed):
    lines = read_table(spark, sf001, "bill_lines")
    got = sk.audit_line_sample(lines, fraction, seed)
    newest = read_latest(spark, sf001).bill_lines
    assert got.exceptAll(newest.select(*got.columns)).isEmpty()
    sizes = {tuple(r[:2]): r[2] for r in newest.groupBy("Branch", "period").count().collect()}
    drawn = {tuple(r[:2]): r[2] for r in got.groupBy("Branch", "period").count().collect()}
    for key, n in sizes.items():
        assert abs(drawn.get(key, 0) - fraction * n) <= 0.5 + 1e-6


def test_menu_history_table_merge_is_idempotent(spark, sf001, tmp_path):
    menu = read_table(spark, sf001, "menu_items")
    store = str(tmp_path / "menu_snapshots")
    periods = sorted(r[0] for r in menu.select("period").distinct().collect())
    for p in periods + [periods[1]]:
        h.store_menu_snapshot(spark, store, menu.where(F.col("period") == p))
    got = h.menu_history_table(spark, store)
    want = h.menu_change_history_job(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_current_menu_table_merge(spark, sf001, tmp_path):
    menu = read_latest(spark, sf001).menu_items
    path = str(tmp_path / "current_menu")
    periods = sorted(r[0] for r in menu.select("period").distinct().collect())
    for p in reversed(periods):
        h.merge_current_menu_table(spark, path, menu.where(F.col("period") == p))
    stored = h.merge_current_menu_table(spark, path, menu.where(F.col("period") == periods[-1]))
    got = {(r.Branch, r.REF_NO, r.first_period, r.last_period, r.active) for r in stored.collect()}
    want = {(r.Branch, r.REF_NO, r.first_period, r.last_period, r.active)
            for r in h.current_menu(menu).collect()}
    assert got == want


def test_month_without_item_numbers_is_a_menu_month(spark, tmp_path):
    """A made-up branch whose latest menu has no numbers: none of its items is active, merged or not."""
    row = lambda month, ref: ("A", dt.date(2025, month, 1), dt.date(2025, 12, 7), ref, "Soup", 1, None)
    menu = spark.createDataFrame([row(10, 5), row(11, 5), row(12, None)], h.STAGED_SCHEMAS["menu_items"])
    assert [(r.REF_NO, r.active) for r in h.current_menu(menu).collect()] == [(5, False)]
    for month in (12, 10, 11):
        stored = h.merge_current_menu_table(spark, str(tmp_path / "menu"), menu.where(F.month("period") == month))
    assert [(r.REF_NO, r.active) for r in stored.collect()] == [(5, False)]
