"""Landed files read in ranges of records: equal to the whole-file decoder, files picked by path, huge files."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from tests.test_dbf import make_dbf
from tillroll.plans import ingest
from tillroll.sources import dbf, dbf_files

LINE_FIELDS = [("BILL_NO", "N", 10, 0), ("REF_NO", "N", 8, 0), ("RAW_PRICE", "N", 12, 2), ("NOTE", "C", 7, 0)]


def land(root, branch, upload, name, content, period="2025-11-01"):
    folder = root / f"Branch={branch}" / f"upload_date={upload}" / f"period={period}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)
    return f"file:{folder / name}"


@pytest.fixture(scope="module")
def landing(tmp_path_factory, spark, sf001):
    """The landed files of the small tables, laid out as they arrive."""
    root = tmp_path_factory.mktemp("landing")
    for r in spark.read.parquet(f"{sf001}/pos_files.parquet").collect():
        target = root / r.path.split("/pos/", 1)[1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r.content)
    return root


def rows(df):
    return sorted(map(str, df.withColumn("_extra", F.to_json("_extra")).collect()))


@pytest.mark.parametrize("split", [10_000, 128 * 1024 * 1024])
def test_ranges_equal_whole_files(spark, landing, split):
    whole = dbf.decode_landing(dbf.read_landing(spark, str(landing)))
    ranged = dbf_files.read_dbf_files(spark, str(landing), splitBytes=str(split))
    complete = dbf_files.complete_files(ranged).select(*whole.columns)
    found = rows(complete.withColumn("path", F.regexp_replace("path", "^(file:)?", "file:")))
    assert found == rows(whole) and found
    bad = {os.path.basename(r.path) for r in dbf.undecodable_files(dbf.read_landing(spark, str(landing))).collect()}
    assert {os.path.basename(r.path) for r in ranged.where("_problem is not null").collect()} == bad


def test_one_bad_value_leaves_out_every_range(spark, tmp_path):
    """A made-up file whose last record holds a number that isn't one."""
    records = [(str(i), "7", "1.00", "x") for i in range(500)] + [("1", "7", "1.x0", "x")]
    land(tmp_path, "A", "2025-12-07", "SDET1125.DBF", make_dbf(LINE_FIELDS, records))
    land(tmp_path, "B", "2025-12-07", "SDET1125.DBF", make_dbf(LINE_FIELDS, records[:-1]))
    stored = ingest.store_landing_files(spark, str(tmp_path), str(tmp_path / "out"), split_bytes=2_000)
    assert [tuple(r) for r in stored.groupBy("Branch").count().collect()] == [("B", 500)]
    bad = spark.read.parquet(str(tmp_path / "out" / "undecodable_files")).collect()
    assert len(bad) == 1 and "Branch=A" in bad[0].path


def test_month_opens_only_its_own_files(spark, tmp_path):
    good = make_dbf(LINE_FIELDS, [("1", "7", "1.00", "x")])
    better = make_dbf(LINE_FIELDS, [("1", "7", "1.00", "x"), ("2", "7", "3.00", "y")])
    land(tmp_path, "A b", "2025-11-30", "SDET1125.DBF", good)
    newest = land(tmp_path, "A b", "2025-12-07", "SDET1125.DBF", better)
    cut_short = land(tmp_path, "A b", "2025-12-14", "SDET1125.DBF", better[:-20])
    for place in (("A b", "2025-12-07", "SDET1225.DBF", good, "2025-12-01"), ("A b", "2025-12-07", "SLS1125.DBF", good),
                  ("A bc", "2025-12-07", "SDET1125.DBF", good)):
        os.chmod(land(tmp_path, *place).removeprefix("file:"), 0)
    reader = dbf_files.PosDbfReader({"path": f"file:{tmp_path}", "branch": "A b", "month": "1125", "table": "bill_lines"})
    picked = [f"file:{f.path}" for f in reader.files()]
    assert len(picked) == 3 and {newest, cut_short} < set(picked)
    found = dbf_files.read_branch_month(spark, f"file:{tmp_path}", "A b", "1125")
    assert sorted((r.path, r.BILL_NO) for r in found.collect()) == [(newest, 1), (newest, 2)]
    assert dbf_files.read_branch_month(spark, f"file:{tmp_path}", "none", "1125").collect() == []


def test_file_over_two_gib_has_several_partitions(tmp_path):
    """A sparse file: blank records up to its last one, which lies beyond 2 GiB."""
    one = make_dbf(LINE_FIELDS, [("42", "7", "1.50", "last")], end_marker=False)
    width = 1 + sum(f[2] for f in LINE_FIELDS)
    header, last = bytearray(one[:-width]), one[-width:]
    records = 2**31 // width + 1_000
    struct.pack_into("<I", header, 4, records)
    path = land(tmp_path, "A", "2025-12-07", "SDET1125.DBF", bytes(header)).removeprefix("file:")
    with open(path, "r+b") as f:
        f.seek(len(header) + (records - 1) * width)
        f.write(last)
    assert os.path.getsize(path) > 2**31
    reader = dbf_files.PosDbfReader({"path": str(tmp_path), "splitBytes": str(64 * 1024 * 1024)})
    parts = reader.partitions()[:-1]
    ranges = [r for p in parts for r in p.ranges]
    assert len(parts) > 30 and ranges[0].first == 0 and ranges[-1].end == records
    assert all(a.end == b.first for a, b in zip(ranges, ranges[1:]))
    tail = dbf_files.Ranges([dbf_files.Range(path, ranges[-1].size, records - 5, records)])
    (batch,) = reader.read(tail)
    assert batch.column("BILL_NO").to_pylist()[-1] == 42 and batch.column("_recno").to_pylist()[-1] == records - 1
