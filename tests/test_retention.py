"""Removing long-superseded uploads from stored tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_upload
from tillroll.plans.retention import clean_superseded_uploads
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.tables import read_table


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def stored(spark, odd, tmp_path):
    """Two tables with all their uploads, and what should be left of them."""
    tables, left = {}, {}
    for name in ("bills", "menu_pages"):
        rows = read_table(spark, odd, name)
        # One more upload of every month, older than all others, so that some have at least three.
        rows = rows.unionByName(rows.withColumn("upload_date", F.lit("2020-01-01").cast("date")))
        tables[name] = VersionedTable(spark, f"{tmp_path}/{name}", rows.schema, by=("period",), buckets=2)
        tables[name].change(rows, lambda _: rows)
        uploads = {}
        for r in rows.select("Branch", "period", "upload_date").distinct().collect():
            uploads.setdefault((r.Branch, r.period), []).append(r.upload_date)
        left[name] = Counter({r: n for r, n in rows_of(rows.select("Branch", "period", "upload_date", "*")).items()
                              if r[2] in sorted(uploads[r[:2]])[-2:]})
        assert sum(left[name].values()) < rows.count()
    return tables, left


def check(tables, left):
    for name, table in tables.items():
        for rows in (table.read(), table.rows_in_storage().distinct()):
            assert set(rows_of(rows.select("Branch", "period", "upload_date", "*"))) == set(left[name])
        assert rows_of(table.read().select("Branch", "period", "upload_date", "*")) == left[name]


def test_cleanup(stored, tmp_path):
    tables, left = stored
    newest = rows_of(latest_upload(tables["bills"].read()))
    log = clean_superseded_uploads(tables, f"{tmp_path}/log")
    check(tables, left)
    assert rows_of(latest_upload(tables["bills"].read())) == newest
    assert log.where("kept").groupBy("table").agg(F.sum("rows")).collect() and log.where("not kept").count()
    versions = {n: t.last_version() for n, t in tables.items()}
    assert clean_superseded_uploads(tables, f"{tmp_path}/log").where("not kept").isEmpty()
    assert versions == {n: t.last_version() for n, t in tables.items()}


def test_stop_midway(stored, tmp_path, monkeypatch):
    """A stop after the first rewrite loses nothing, and the next cleanup frees the rest."""
    tables, left = stored
    change, calls = VersionedTable.change, []

    def stopping(self, *args):
        if calls:
            raise KeyboardInterrupt
        calls.append(1)
        return change(self, *args)

    monkeypatch.setattr(VersionedTable, "change", stopping)
    with pytest.raises(KeyboardInterrupt):
        clean_superseded_uploads(tables, f"{tmp_path}/log")
    monkeypatch.setattr(VersionedTable, "change", change)
    clean_superseded_uploads(tables, f"{tmp_path}/log")
    check(tables, left)
