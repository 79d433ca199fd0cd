"""Dashboard totals, report reconciliation and effects of price changes against SQL."""

import pytest

from tests.oracle import assert_same
from tillroll.plans import cube, price_effect


@pytest.mark.parametrize("job,sql", [
    (price_effect.price_change_effect_job, price_effect.PRICE_CHANGE_EFFECT_SQL),
    (cube.sales_cube_job, cube.SALES_CUBE_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0
