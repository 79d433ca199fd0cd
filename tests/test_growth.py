"""How the jobs spread large tables over tasks: nothing is shuffled, sorted or held that needn't be."""

import pytest

from tillroll.operators.latest import latest_upload
from tillroll.plans.cube import sales_cube
from tillroll.plans.numbering import missing_bill_numbers
from tillroll.plans.quality import double_posted_lines
from tillroll.plans.publishing import export_tables_raw, pipeline_from_csv
from tillroll.plans.retention import clean_superseded_uploads
from tillroll.schemas import POS_TABLES, STAGED_SCHEMAS
from tillroll.sinks.csv_reports import write_csv
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.tables import PosTables
from tillroll.streaming.uploads import add_uploads, fact_table


@pytest.fixture
def as_if_large(spark):
    """The planner treats every table as too large to broadcast unless told otherwise."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.fixture
def pos(spark, tmp_path):
    """One stored row in each table: text "a", number 1, the same day."""
    values = {"string": "'a'", "date": "DATE'2025-01-01'"}
    for name in POS_TABLES:
        row = [f"CAST({values.get(f.dataType.typeName(), '1')} AS {f.dataType.simpleString()}) AS {f.name}" for f in STAGED_SCHEMAS[name]]
        spark.range(1).selectExpr(*row).write.parquet(f"{tmp_path}/{name}.parquet")
    return PosTables.read(spark, str(tmp_path))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_upload_cut_keeps_rows_in_place(pos, as_if_large):
    found = plan(latest_upload(pos.bill_lines))
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_stored_table_is_read_in_place(spark, pos, as_if_large, tmp_path):
    bills = pos.bills
    table = VersionedTable(spark, f"{tmp_path}/t", bills.schema, by=("period",), buckets=2)
    table.change(bills, lambda _: bills)
    assert "SortMergeJoin" not in plan(table.read()) and table.read().count() == bills.count()


def test_upload_is_added_without_moving_stored_rows_for_joins(spark, pos, as_if_large, tmp_path, monkeypatch):
    """A fact table's rows are shuffled to be written, not to find the months that an upload replaces."""
    table = fact_table(spark, f"{tmp_path}/t", "bills", buckets=2)
    add_uploads(table, pos.bills)
    write, seen = VersionedTable._write, []
    monkeypatch.setattr(VersionedTable, "_write", lambda self, rows, markers: seen.append(plan(rows)) or write(self, rows, markers))
    add_uploads(table, pos.bills)
    assert len(seen) == 1 and "SortMergeJoin" not in seen[0] and table.read().count() == 2


def test_cleanup_rewrites_rows_once(spark, tmp_path, monkeypatch):
    rows = spark.sql("SELECT 'a' AS Branch, DATE'2025-01-01' AS period, date_add(DATE'2025-01-05', 7 * id) AS upload_date, id AS BILL_NO "
                     "FROM (SELECT CAST(id AS INT) AS id FROM range(4))")
    table = VersionedTable(spark, f"{tmp_path}/t", rows.schema, by=("period",), buckets=2)
    table.change(rows, lambda _: rows)
    change, calls = VersionedTable.change, []
    monkeypatch.setattr(VersionedTable, "change", lambda self, *args: calls.append(1) or change(self, *args))
    clean_superseded_uploads({"bills": table}, f"{tmp_path}/log")
    assert len(calls) == 1
    for left in (table.read(), table.rows_in_storage()):
        assert sorted(r.BILL_NO for r in left.collect()) == [2, 3]
    # What a repeated change would start from is gone, so it changes nothing; the next one works.
    assert not table.change(rows, lambda stored: stored, table.last_version())
    assert table.change(rows, lambda stored: stored.where("BILL_NO = 3")) and [r.BILL_NO for r in table.read().collect()] == [3]


def aggregates_after_shuffle(found: str, function: str) -> bool:
    """Whether the lowest aggregate that starts with the function has a shuffle right below it."""
    lines = found.splitlines()
    first = max(i for i, line in enumerate(lines) if "HashAggregate(" in line and f"partial_{function}" in line)
    return "Exchange hashpartitioning" in lines[first + 1] or "Exchange hashpartitioning" in lines[first + 2]


def test_double_postings_are_counted_after_the_shuffle(pos):
    assert aggregates_after_shuffle(plan(double_posted_lines(pos.bill_lines)), "count(")


def test_bills_are_summed_after_the_shuffle(spark, pos):
    groups = spark.range(1).selectExpr("'a' AS PAGE_NAME", "'b' AS Simple_group")
    roster = spark.range(1).selectExpr("'a' AS Branch", "'c' AS brand")
    assert aggregates_after_shuffle(plan(sales_cube(pos, groups, roster)), "sum(times")


def test_bill_numbers_are_reduced_after_the_shuffle(pos, monkeypatch):
    seen = []
    monkeypatch.setattr("tillroll.plans.numbering.carry_forward",
                        lambda df, *args: seen.append(plan(df)) or df.selectExpr("*", "struct(BILL_NO, last_date) AS below"))
    missing_bill_numbers(pos.bill_lines, pos.bills)
    assert aggregates_after_shuffle(seen[0], "sum(RAW_PRICE")


def test_busy_branch_gets_several_files(spark, tmp_path):
    """A detail listing of one branch and day is written by several tasks."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("'a' AS Branch", "DATE'2025-01-01' AS period", "DATE'2025-01-02' AS ORD_DATE", "id", "uuid() AS note")
        write_csv(rows, f"{tmp_path}/r", one_file=False)
    finally:
        spark.conf.set(name, before)
    assert len(list(tmp_path.glob("r/report_branch=a/*.csv"))) > 1
    assert spark.read.option("header", True).csv(f"{tmp_path}/r").count() == 200_000


def test_reports_from_csv_parse_the_text_once(spark, pos, tmp_path):
    """The reports read typed tables that are stored first, not the CSV files."""
    paths = export_tables_raw(dict(pos.items()), str(tmp_path), "2025-01-12")
    groups = spark.range(1).selectExpr("'a' AS PAGE_NAME", "'b' AS Simple_group")
    centers = spark.range(1).selectExpr("'a' AS RC_NAME", "'b' AS Simple_revcent")
    reports = pipeline_from_csv(spark, paths, groups, centers, str(tmp_path), "2025-01-12")
    stored = spark.read.parquet(f"{tmp_path}/staged/bill_lines/run_date=2025-01-12")
    assert stored.select(*pos.bill_lines.columns).collect() == pos.bill_lines.collect()
    assert reports["ITEM_SALES_GROUP"].count() == 1
