"""Jobs write the tables and reports that they promise, and a rerun replaces them."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import history, ingest, quality, reports
from tillroll.schemas import POS_TABLES
from tillroll.sources import dbf
from tillroll.sources.tables import read_latest


def same(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_clean_and_quarantined_lines_are_all_lines(spark, sf001, tmp_path):
    bad = quality.bill_line_quarantine_job(spark, sf001, str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert same(read_latest(spark, sf001).bill_lines, stored)
    assert bad.count() == stored.where(F.size("reasons") > 0).count() > 0


def test_rules_over_their_limit_are_stored(spark, sf001, tmp_path):
    quality.validate_bill_lines_job(spark, sf001, {"null_ref_no": 0.0}, out=str(tmp_path))
    assert {r.rule for r in spark.read.parquet(str(tmp_path / "breaches")).collect()} == {"null_ref_no"}


def test_every_table_is_cut_to_its_newest_uploads(spark, sf001, tmp_path):
    quality.latest_upload_per_period_job(spark, sf001, str(tmp_path))
    for name, table in read_latest(spark, sf001).items():
        assert same(table, spark.read.parquet(str(tmp_path / f"{name}.parquet"))), name


def test_every_landed_table_is_stored(spark, sf001, tmp_path):
    ingest.dbf_ingest_job(spark, sf001, str(tmp_path))
    stored = spark.read.schema(dbf.landing_schema()).parquet(str(tmp_path / "decoded"))
    assert {r[0] for r in stored.select("table").distinct().collect()} == set(POS_TABLES)
    assert spark.read.parquet(str(tmp_path / "undecodable_files")).count() > 0


def test_a_late_older_upload_leaves_the_newer_price(spark):
    day = dt.date
    new, old = (spark.createDataFrame(
        [("A", day(2025, 7, 1), upload, 7, "Soup", 1, price)],
        "Branch string, period date, upload_date date, REF_NO long, DESCRIPT string, PAGE_NUM long, PRICE double")
        for upload, price in ((day(2025, 8, 2), 2.0), (day(2025, 7, 15), 1.0)))
    for first, then in ((new, old), (old, new)):
        assert history.merge_current_menu(history.current_menu(first), then).first().PRICE == 2.0


def test_menu_jobs_keep_their_tables_when_run_again(spark, sf001, tmp_path):
    menu = read_latest(spark, sf001).menu_items
    for _ in range(2):
        current = history.current_menu_upsert_job(spark, sf001, str(tmp_path))
        changes = history.menu_change_history_job(spark, sf001, str(tmp_path))
    assert same(current, history.current_menu(menu))
    assert same(changes, history.menu_change_history(menu))
