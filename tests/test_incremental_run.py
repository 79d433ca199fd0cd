"""Weekly runs that carry the masters forward, against one run over all files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.plans import incremental, publishing
from tillroll.sources import dbf
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import read_table

FIGURES = ["Branch", "period", "Group_Number", "Group", "Sales", "Taxes", "Total"]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def landing(spark, odd):
    return read_table(spark, odd, "pos_files"), read_group_lookup(spark, odd), read_center_lookup(spark, odd)


def test_equals_one_run_over_all_files(spark, odd, landing, tmp_path, monkeypatch):
    """Also after a stop between two masters, and without decoding any file again."""
    state = str(tmp_path / "state")
    change = incremental.VersionedTable.change

    def stopping(self, *args, **kwargs):
        if self.path.endswith("ITEM_SALES_GROUP") and kwargs["version"] > 20260000:
            raise KeyboardInterrupt
        return change(self, *args, **kwargs)

    monkeypatch.setattr(incremental.VersionedTable, "change", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.incremental_weekly_runs(spark, *landing, state, 2)
    monkeypatch.setattr(incremental.VersionedTable, "change", change)
    master = incremental.incremental_weekly_runs(spark, *landing, state, 2)
    whole = publishing.landing_to_reports_job(spark, odd, str(tmp_path / "whole"))
    expected = rows_of(whole.select(*FIGURES))
    assert expected and rows_of(master.select(*FIGURES)) == expected

    inventory = spark.read.parquet(f"{state}/inventory")
    last = {(r.Branch, r.period): r.d for r in inventory.where(F.col("complete") & F.col("table").isin("SDET", "MENU", "PAGES"))
            .groupBy("Branch", "period").agg(F.max("upload_date").alias("d")).collect()}
    assert all(r.computed_on == last[r.Branch, r.period] for r in master.collect())
    assert inventory.count() == landing[0].count()
    bad = {r.path for r in spark.read.parquet(f"{state}/undecodable_files").collect()}
    assert bad == {r.path for r in dbf.undecodable_files(landing[0]).collect()} and bad

    def no_decoding(*_):
        raise AssertionError("decoded again")

    before = rows_of(master)
    monkeypatch.setattr(dbf, "decode_landing", no_decoding)
    assert rows_of(incremental.incremental_weekly_runs(spark, *landing, state, 2)) == before


def test_no_files(spark, landing, tmp_path):
    files, groups, centers = landing
    assert incremental.incremental_weekly_runs(spark, files.limit(0), groups, centers, str(tmp_path)).isEmpty()
