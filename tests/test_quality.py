import pytest

from tillroll.plans import quality as q

from .oracle import assert_same

CASES = [
    (q.validate_bill_lines_job, q.VALIDATE_BILL_LINES_SQL),
    (q.bill_line_quarantine_job, q.BILL_LINE_QUARANTINE_SQL),
    (q.bill_reconciliation_job, q.BILL_RECONCILIATION_SQL),
    (q.orphan_item_lines_job, q.ORPHAN_ITEM_LINES_SQL),
    (q.orphan_center_bills_job, q.ORPHAN_CENTER_BILLS_SQL),
    (q.orphan_page_types_job, q.ORPHAN_PAGE_TYPES_SQL),
    (q.duplicate_dimension_keys_job, q.DUPLICATE_DIMENSION_KEYS_SQL),
    (q.unmapped_page_names_job, q.UNMAPPED_PAGE_NAMES_SQL),
    (q.unmapped_center_names_job, q.UNMAPPED_CENTER_NAMES_SQL),
    (q.restated_lines_job, q.RESTATED_LINES_SQL),
    (q.late_entered_lines_job, q.LATE_ENTERED_LINES_SQL),
    (q.double_posted_lines_job, q.DOUBLE_POSTED_LINES_SQL),
    (q.late_posted_bills_job, q.LATE_POSTED_BILLS_SQL),
    (q.completeness_gate_job, q.COMPLETENESS_GATE_SQL),
    (q.latest_upload_per_period_job, q.LATEST_UPLOAD_PER_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_rule_limits(spark, odd):
    v = q.validate_bill_lines_job(spark, odd)
    assert q.enforce_rule_limits(v, {"null_ref_no": 1.0}, fail=True).isEmpty()
    with pytest.raises(ValueError):
        q.enforce_rule_limits(v, {"null_ref_no": 0.0}, fail=True)


def test_quarantine_split_is_whole(spark, odd, tmp_path):
    from tillroll.sources.tables import read_latest
    p = read_latest(spark, odd)
    out = q.write_quarantine_split(p.bill_lines, p.menu_items, p.bills, str(tmp_path / "split"))
    clean = spark.read.parquet(out["clean"])
    bad = spark.read.parquet(out["quarantined"])
    assert clean.count() + bad.count() == p.bill_lines.count()
    cols = q.LINE_COLUMNS
    both = clean.select(*cols).unionByName(bad.select(*cols))
    assert both.exceptAll(p.bill_lines.select(*cols)).isEmpty()
    assert p.bill_lines.select(*cols).exceptAll(both).isEmpty()
