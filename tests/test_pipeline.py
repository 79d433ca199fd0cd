"""The weekly run from landed dBase files, checked against a brute-force
computation on an independent reader of the same files."""

import glob
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillroll.plans import publishing as pub
from tillroll.sources.lookups import read_center_lookup, read_group_lookup
from tillroll.sources.tables import read_table

from .test_dbf import independent_decode

RUN = "2026-01-11"


def brute_force_isg(root):
    tables = defaultdict(list)
    want = {"SDET": ["REF_NO", "RAW_PRICE", "VAT_ADJ"], "MENU": ["REF_NO", "PAGE_NUM"],
            "PAGES": ["PAGE_NUM", "PAGE_NAME"]}
    for r in pq.read_table(f"{root}/pos_files.parquet").to_pylist():
        name = r["path"].rsplit("/", 1)[1].split(".")[0].rstrip("0123456789").upper()
        if name not in want:
            continue
        parts = dict(p.split("=", 1) for p in r["path"].split("/") if "=" in p)
        key = (parts["Branch"], parts["period"])
        if name == "PAGES":
            recs = _pages(r["content"])
        else:
            recs = [t[1:] for t in independent_decode(r["content"], want[name])]
        tables[name].append((key, parts["upload_date"], recs, _complete(r["content"])))
    newest = {}
    for name, items in tables.items():
        for key, up, recs, ok in items:
            if ok:
                newest[(name, key)] = max(newest.get((name, key), ""), up)
    rows = {}
    for name, items in tables.items():
        for key, up, recs, ok in items:
            if ok and newest[(name, key)] == up:
                rows.setdefault((name, key), []).extend(recs)
    out = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0)])
    for (name, key), lines in rows.items():
        if name != "SDET":
            continue
        menu = rows.get(("MENU", key), [])
        pages = rows.get(("PAGES", key), [])
        for ref, raw, vat in lines:
            for mref, page in menu:
                if mref != ref:
                    continue
                for pnum, pname in pages:
                    if page is None or pnum != page or pname is None:
                        continue
                    acc = out[(key[0], key[1], page, pname)]
                    acc[0] += raw or 0
                    acc[1] += vat or 0
                    if raw is not None and vat is not None:
                        acc[2] += raw - vat
    return {k: tuple(v) for k, v in out.items()}


def _complete(buf):
    import struct
    if len(buf) < 32:
        return False
    nrec, hlen, rlen = struct.unpack("<IHH", buf[4:12])
    return len(buf) >= hlen + nrec * rlen


def _pages(buf):
    import struct
    nrec, hlen, rlen = struct.unpack("<IHH", buf[4:12])
    fields, pos, off = {}, 32, 1
    while buf[pos] != 0x0D:
        fields[buf[pos:pos + 11].split(b"\0")[0].decode()] = (off, buf[pos + 16])
        off += buf[pos + 16]
        pos += 32
    out = []
    for i in range(nrec):
        rec = buf[hlen + i * rlen: hlen + (i + 1) * rlen]
        if rec[:1] == b"*":
            continue
        o, ln = fields["PAGE_NUM"]
        num = rec[o:o + ln].decode("latin-1").strip()
        o, ln = fields["PAGE_NAME"]
        name = rec[o:o + ln].decode("latin-1").rstrip(" ")
        out.append((int(num) if num else None, name))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landing_to_reports(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "out")
    isg = pub.landing_to_reports(spark, read_table(spark, root, "pos_files"), read_group_lookup(spark, root),
                                 read_center_lookup(spark, root), read_table(spark, root, "branch_roster"),
                                 out, RUN)
    got = {(r.Branch, str(r.period), r.Group_Number, r.Group): (r.Sales, r.Taxes, r.Total) for r in isg.collect()}
    assert got == brute_force_isg(root) and got
    for name in ("GROUP_SALES", "RC_SALES", "ITEM_SALES_GROUP", "ITEM_SALES_RC", "SUMIF_RC", "SUMIF_GRP"):
        assert glob.glob(f"{out}/reports/{name}/run_date={RUN}/report_branch=*/*.csv"), name
    for table in ("bill_lines", "bills", "menu_items", "menu_pages", "page_types", "rev_centers", "pay_methods"):
        assert glob.glob(f"{out}/raw/{table}/run_date={RUN}/*/*/*/*.csv"), table
    if which == "odd":
        headers = {open(f, encoding="utf-8").readline().strip()
                   for f in glob.glob(f"{out}/raw/bill_lines/run_date={RUN}/*/*/*/*.csv")}
        assert any(h.endswith(",DISC_CODE") for h in headers)
    bad = spark.read.parquet(f"{out}/checks/undecodable_files/run_date={RUN}").collect()
    assert all(not b.complete for b in bad)
    missing = spark.read.parquet(f"{out}/checks/missing_branches/run_date={RUN}").count()
    assert os.path.exists(pub.master_path(out, "ITEM_SALES_GROUP", RUN)) == (missing == 0)


def test_landing_folder_equals_listing_table(spark, sf001, tmp_path):
    from tillroll.sources import dbf
    landing = tmp_path / "landing"
    for r in pq.read_table(f"{sf001}/pos_files.parquet").to_pylist():
        target = landing / r["path"].split("/landing/pos/", 1)[1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r["content"])
    args = (read_group_lookup(spark, sf001), read_center_lookup(spark, sf001), read_table(spark, sf001, "branch_roster"))
    from_files = pub.landing_to_reports(spark, dbf.read_landing(spark, str(landing)), *args,
                                        str(tmp_path / "a"), RUN)
    from_table = pub.landing_to_reports(spark, read_table(spark, sf001, "pos_files"), *args,
                                        str(tmp_path / "b"), RUN)
    assert from_files.exceptAll(from_table).isEmpty() and from_table.exceptAll(from_files).isEmpty()
    assert from_files.count() > 0
