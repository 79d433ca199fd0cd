import pytest

from tillroll.plans import reports as r

from .oracle import assert_same

CASES = [
    (r.group_sales_job, r.GROUP_SALES_SQL),
    (r.group_sales_vat_added_job, r.GROUP_SALES_VAT_ADDED_SQL),
    (r.rc_sales_job, r.RC_SALES_SQL),
    (r.rc_sales_no_taxes_job, r.RC_SALES_NO_TAXES_SQL),
    (r.item_sales_group_job, r.ITEM_SALES_GROUP_SQL),
    (r.item_sales_rc_job, r.ITEM_SALES_RC_SQL),
    (r.sumif_rc_job, r.SUMIF_RC_SQL),
    (r.sumif_grp_job, r.SUMIF_GRP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    n = assert_same(job(spark, root), root, sql)
    assert n > 0
