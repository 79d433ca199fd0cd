import glob
import os

from pyspark.sql import functions as F

from tillroll.plans import publishing as pub
from tillroll.plans import reports as r
from tillroll.sources.tables import read_table

from .oracle import assert_same, duck_rows

RUN = "2026-01-11"


def test_report_csv_sink_round_trip_and_order(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    back = pub.report_csv_sink(spark, odd, out, RUN)
    assert_same(back.drop("line"), odd, r.ITEM_SALES_RC_SQL)
    rows = back.collect()
    by_branch = {}
    for x in rows:
        by_branch.setdefault(x.Branch, []).append(x)
    for b, xs in by_branch.items():
        xs.sort(key=lambda x: x.line)
        assert [x.line for x in xs] == list(range(1, len(xs) + 1))
        keys = [(x.period, x.REV_CENTER, x.RC_NAME) for x in xs]
        assert keys == sorted(keys)
    files = glob.glob(f"{out}/reports/ITEM_SALES_RC/run_date={RUN}/report_branch=*/*.csv")
    assert len(files) == len(by_branch)


def test_raw_export_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    back = pub.raw_csv_export(spark, odd, out, RUN)
    cols = [c for c in back.columns if c != "row_no"]
    orig = read_table(spark, odd, "bill_lines").select(*cols)
    assert back.select(*cols).exceptAll(orig).isEmpty() and orig.exceptAll(back.select(*cols)).isEmpty()
    per = back.groupBy("Branch", "period", "upload_date").agg(
        F.min("row_no").alias("lo"), F.max("row_no").alias("hi"), F.count("*").alias("n"),
        F.countDistinct("row_no").alias("d")).collect()
    assert all(p.lo == 0 and p.hi == p.n - 1 and p.d == p.n for p in per)
    files = glob.glob(f"{out}/raw/bill_lines/run_date={RUN}/*/*/*/*.csv")
    assert len(files) == len(per)
    # rerun of the same run date replaces the folder
    pub.raw_csv_export(spark, odd, out, RUN)
    assert len(glob.glob(f"{out}/raw/bill_lines/run_date={RUN}/*/*/*/*.csv")) == len(per)


def test_isg_master_gate(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    rows = pub.isg_master(spark, sf001, out, RUN)
    assert_same(rows, sf001, r.ITEM_SALES_GROUP_SQL)
    missing = spark.read.parquet(f"{out}/checks/missing_branches/run_date={RUN}")
    _, expected = duck_rows(sf001, __import__("tillroll.plans.quality", fromlist=["x"]).COMPLETENESS_GATE_SQL)
    assert missing.count() == len(expected)
    assert os.path.exists(pub.master_path(out, "ITEM_SALES_GROUP", RUN)) == (len(expected) == 0)


def test_masters_published_when_complete(spark, sf001, tmp_path):
    from tillroll.plans.quality import completeness_gate
    from tillroll.sources.tables import PosTables
    pos = PosTables.read(spark, sf001)
    present = pos.bill_lines.select("Branch").distinct()
    roster = (read_table(spark, sf001, "branch_roster").join(present, "Branch", "left_semi")
              .withColumn("opened_on", F.lit("2030-01-01").cast("date")))
    gate = completeness_gate(roster, pos)
    assert gate.isEmpty()
    out = str(tmp_path / "out")
    isg = r.item_sales_group_job(spark, sf001)
    assert pub.publish_masters({"ITEM_SALES_GROUP": isg}, gate, out, RUN)
    back = spark.read.option("header", True).csv(pub.master_path(out, "ITEM_SALES_GROUP", RUN))
    assert back.count() == isg.count()


def test_report_masters_summary(spark, sf001, tmp_path):
    s = pub.report_masters(spark, sf001, str(tmp_path / "o"), RUN)
    got = {r.master for r in s.collect()}
    assert got == {f"{n}_Master" for n in pub.MASTER_OF}
