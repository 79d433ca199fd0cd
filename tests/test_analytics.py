import pytest

from tillroll.plans import analytics as a

from .oracle import assert_same

CASES = [
    (a.cashier_sales_job, a.CASHIER_SALES_SQL),
    (a.daily_branch_sales_job, a.DAILY_BRANCH_SALES_SQL),
    (a.settlement_method_sales_job, a.SETTLEMENT_METHOD_SALES_SQL),
    (a.channel_mix_share_job, a.CHANNEL_MIX_SHARE_SQL),
    (a.weekly_branch_sales_job, a.WEEKLY_BRANCH_SALES_SQL),
    (a.monthly_branch_growth_job, a.MONTHLY_BRANCH_GROWTH_SQL),
    (a.rolling_7day_sales_job, a.ROLLING_7DAY_SALES_SQL),
    (a.hourly_sales_profile_job, a.HOURLY_SALES_PROFILE_SQL),
    (a.item_daily_sales_job, a.ITEM_DAILY_SALES_SQL),
    (a.page_type_sales_job, a.PAGE_TYPE_SALES_SQL),
    (a.top_items_per_branch_job, a.TOP_ITEMS_PER_BRANCH_SQL),
    (a.branch_ranking_job, a.BRANCH_RANKING_SQL),
    (a.group_share_within_branch_job, a.GROUP_SHARE_WITHIN_BRANCH_SQL),
    (a.simple_group_branch_pivot_job, a.SIMPLE_GROUP_BRANCH_PIVOT_SQL),
    (a.basket_size_distribution_job, a.BASKET_SIZE_DISTRIBUTION_SQL),
    (a.refund_summary_job, a.REFUND_SUMMARY_SQL),
    (a.discount_summary_job, a.DISCOUNT_SUMMARY_SQL),
    (a.cross_branch_item_sales_job, a.CROSS_BRANCH_ITEM_SALES_SQL),
    (a.unsold_menu_items_job, a.UNSOLD_MENU_ITEMS_SQL),
    (a.item_pair_affinity_job, a.ITEM_PAIR_AFFINITY_SQL),
    (a.daily_sales_anomalies_job, a.DAILY_SALES_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analytics_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_forecast_shape(spark, sf001):
    f = a.weekly_sales_forecast_job(spark, sf001)
    rows = f.collect()
    branches = {r.Branch for r in rows}
    assert len(rows) == 4 * len(branches) and len(branches) > 0
    assert all(r.forecast_net_sales is not None for r in rows)
    assert {r.horizon for r in rows} == {1, 2, 3, 4}


def test_forecast_matches_brute_force_fit(spark, odd):
    import datetime as dt

    import numpy as np

    from .oracle import duck_rows
    _, weeks = duck_rows(odd, a.WEEKLY_BRANCH_SALES_SQL)
    _, spans = duck_rows(odd, """
        WITH l AS (SELECT * FROM bill_lines QUALIFY upload_date = max(upload_date) OVER (PARTITION BY Branch, period))
        SELECT Branch, min(ORD_DATE), max(ORD_DATE) FROM l GROUP BY Branch""")
    span = {b: (lo, hi) for b, lo, hi in spans}
    got = {(r.Branch, r.horizon): r.forecast_net_sales for r in a.weekly_sales_forecast_job(spark, odd).collect()}
    epoch = dt.date(1970, 1, 5)
    for b, (lo, hi) in span.items():
        full = [(w, float(s)) for br, w, _, _, s in weeks
                if br == b and w >= lo and w + dt.timedelta(days=6) <= hi]
        full.sort()
        x = np.array([(w - epoch).days / 7 for w, _ in full])
        y = np.array([s for _, s in full])
        slope, intercept = np.polyfit(x, y, 1)
        for h in range(1, 5):
            xf = x[-1] + h
            assert abs(got[(b, h)] - (intercept + slope * xf)) <= 1e-6 * max(1.0, abs(intercept + slope * xf))


@pytest.mark.parametrize("candidates", [1, 3, 1000])
def test_pair_affinity_exact_for_any_candidate_count(spark, odd, candidates):
    from tillroll.sources.tables import read_table
    lines = read_table(spark, odd, "bill_lines")
    assert_same(a.item_pair_affinity(lines, candidates=candidates), odd, a.ITEM_PAIR_AFFINITY_SQL)
