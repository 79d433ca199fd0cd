"""Uploads that reach the streams in several files, out of order and more than once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same
from tillroll.operators.latest import latest_upload
from tillroll.plans import analytics, history, publishing, reports
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.tables import read_table
from tillroll.streaming import uploads


def test_streams_add_up_all_files_of_an_upload(spark, sf001, tmp_path):
    bills, folder = read_table(spark, sf001, "bills"), str(tmp_path / "uploads")
    dates = sorted(r[0] for r in bills.select("upload_date").distinct().collect())
    for u in [dates[-1], *dates[:-1]]:
        bills.where(F.col("upload_date") == F.lit(u)).repartition(2).write.mode("append").parquet(folder)
    uploads.start_fact_upsert(spark, folder, "bills", str(tmp_path / "fact"), str(tmp_path / "c1"), 3).awaitTermination()
    assert_same(uploads.read_fact(spark, str(tmp_path / "fact"), "bills"), sf001, history.BILLS_FACT_UPSERT_SQL)
    uploads.start_daily_sales(spark, folder, str(tmp_path / "days"), str(tmp_path / "c2"), 3).awaitTermination()
    assert_same(uploads.daily_sales_result(spark, str(tmp_path / "days")), sf001, analytics.DAILY_BRANCH_SALES_SQL)


def test_master_is_whole_after_every_batch(spark, sf001, tmp_path):
    """Newest uploads first, then older ones, with a restart; after each run the master equals the batch report."""
    lines, menu, pages = (read_table(spark, sf001, t) for t in ("bill_lines", "menu_items", "menu_pages"))
    folder, state = str(tmp_path / "uploads"), str(tmp_path / "state")
    dates = sorted(r[0] for r in lines.select("upload_date").distinct().collect())
    landed = []
    for wave in (dates[-2:], dates[:1], dates[1:-2]):
        landed += wave
        lines.where(F.col("upload_date").isin(wave)).repartition(2).write.mode("append").parquet(folder)
        uploads.start_isg_master(spark, folder, state, str(tmp_path / "c"), lambda: (menu, pages), 10).awaitTermination()
        expected = reports.item_sales_group(latest_upload(lines.where(F.col("upload_date").isin(landed))),
                                            latest_upload(menu), latest_upload(pages))
        found = uploads.isg_master_result(spark, state)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(*found.columns).collect()))


def test_stopped_change_loses_nothing_and_old_uploads_leave(spark, tmp_path):
    """A made-up table: a change that fails, its repetition, a partition that becomes empty, and what is left on disk."""
    schema = T.StructType.fromDDL("Branch string, period date, upload_date date, n long")
    table = VersionedTable(spark, str(tmp_path / "t"), schema, by=("period",), buckets=1)
    day = dt.date(2025, 12, 1)
    rows = lambda upload, ns: spark.createDataFrame([("A", day, dt.date(2025, 12, upload), n) for n in ns], schema)
    stored = lambda: sorted(r.n for r in table.read().collect())
    uploads.add_uploads(table, rows(7, [1, 2]), 0)
    with pytest.raises(Exception, match="made to fail"):
        table.change(rows(8, [0]), lambda old: old.withColumn("n", F.raise_error(F.lit("made to fail")).cast("long")), 1)
    assert stored() == [1, 2]
    for _ in range(2):
        uploads.add_uploads(table, rows(8, [3]), 1)
        assert stored() == [3]
    uploads.add_uploads(table, rows(7, [9]), 2)
    uploads.add_uploads(table, rows(8, [4]), 3)
    assert stored() == [3, 4]
    assert {r.n for r in spark.read.parquet(table.path).collect()} == {None, 3, 4}
    table.change(rows(8, [0]), lambda old: old.where("false"))
    assert stored() == [] and table.last_version() == 4


def test_replayed_batch_replaces_its_own_rows(spark, sf001, tmp_path):
    bills, path = read_table(spark, sf001, "bills"), str(tmp_path / "fact")
    parts = [bills.where(F.pmod(F.xxhash64("BILL_NO"), F.lit(3)) == i) for i in range(3)]
    for batch, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (0, parts[0])]:
        uploads.add_uploads(uploads.fact_table(spark, path, "bills"), part, batch)
    assert_same(uploads.read_fact(spark, path, "bills"), sf001, history.BILLS_FACT_UPSERT_SQL)


def test_closed_gate_empties_the_master_of_the_same_date(spark, tmp_path):
    report = spark.createDataFrame(
        [("A", dt.date(2025, 12, 1), 1, "Drinks")], "Branch string, period date, Group_Number long, `Group` string")
    gate, out = spark.createDataFrame([("B", None)], "Branch string, period date"), str(tmp_path)
    read = lambda: spark.read.option("header", True).csv(publishing.master_path(out, "ITEM_SALES_GROUP", "2026-01-11"))
    assert publishing.publish_masters({"ITEM_SALES_GROUP": report}, gate.where("false"), out, "2026-01-11")
    assert read().count() == 1
    assert not publishing.publish_masters({"ITEM_SALES_GROUP": report}, gate, out, "2026-01-11")
    assert spark.read.text(publishing.master_path(out, "ITEM_SALES_GROUP", "2026-01-11")).where("value like '%Drinks%'").isEmpty()
