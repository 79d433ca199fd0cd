"""dBase decoding: a file spelled out byte by byte, odd layouts, and the
landed listings compared with an independent record-by-record reader."""

import datetime as dt
import struct
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillroll.plans import ingest
from tillroll.sources import dbf
from tillroll.sources.lookups import SheetLayoutError, center_lookup, group_lookup


def make_dbf(fields, records, code_page=0x03, deleted=(), end_marker=True, declared=None):
    """A dBase III file: fields = [(name, type, length, decimals)], records = tuples of str."""
    rlen = 1 + sum(f[2] for f in fields)
    hlen = 32 + 32 * len(fields) + 1
    n = len(records) if declared is None else declared
    head = bytearray(32)
    head[0] = 3
    struct.pack_into("<IHH", head, 4, n, hlen, rlen)
    head[29] = code_page
    desc = b""
    for name, typ, length, dec in fields:
        d = bytearray(32)
        d[:len(name)] = name.encode("ascii")
        d[11] = ord(typ)
        d[16] = length
        d[17] = dec
        desc += bytes(d)
    body = b""
    for i, rec in enumerate(records):
        body += b"*" if i in deleted else b" "
        for (name, typ, length, dec), val in zip(fields, rec):
            raw = val if isinstance(val, bytes) else val.encode("latin-1")
            raw = raw.rjust(length) if typ == "N" else raw.ljust(length)
            body += raw[:length]
    return bytes(head) + desc + b"\r" + body + (b"\x1a" if end_marker else b"")


def test_header_spelled_out():
    # one N(4,0) field "A", one record "  12"
    raw = bytes([3, 126, 1, 1, 1, 0, 0, 0, 65, 0, 5, 0] + [0] * 17 + [0x03, 0, 0]
                + [65] + [0] * 10 + [ord("N")] + [0] * 4 + [4, 0] + [0] * 14
                + [0x0D] + list(b"   12") + [0x1A])
    nrec, hlen, rlen, cp, fields = dbf.parse_header(raw)
    assert (nrec, hlen, rlen, cp) == (1, 65, 5, 3)
    assert fields == [("A", "N", 1, 4, 0)]
    out = list(dbf.decode_records(raw, [("A", dbf.pa.int64())]))
    assert out[0][1]["A"].to_pylist() == [12]


def _listing(spark, files):
    rows = [(p, dt.datetime(2026, 1, 4), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_odd_layouts_and_values(spark):
    sdet_a = make_dbf(
        [("BILL_NO", "N", 10, 0), ("REF_NO", "N", 8, 0), ("QUANTY", "N", 10, 2), ("PRICE_PAID", "N", 12, 2),
         ("ORD_DATE", "D", 8, 0), ("RAW_PRICE", "N", 12, 2), ("VAT_ADJ", "N", 12, 2)],
        [("1", "1001", "1.00", "95.00", "20251101", "95.00", "10.18"),
         ("2", "", "-1.00", "-5.50", "", "-5.50", ""),
         ("3", "7", "2.00", "1.00", "20251102", "1.00", "0.10")],
        deleted={2})
    # other branch: other field order, an extra field, no VAT_ADJ field
    sdet_b = make_dbf(
        [("REF_NO", "N", 8, 0), ("DISC_CODE", "C", 6, 0), ("BILL_NO", "N", 10, 0), ("ORD_DATE", "D", 8, 0),
         ("QUANTY", "N", 10, 2), ("RAW_PRICE", "N", 12, 2), ("PRICE_PAID", "N", 12, 2)],
        [("5", "EMP", "9", "20251130", "3.00", "30.00", "27.00")])
    # fictitious item names for the test, one with a Latin-1 byte
    menu = make_dbf([("REF_NO", "N", 8, 0), ("DESCRIPT", "C", 20, 0), ("PAGE_NUM", "N", 4, 0)],
                    [("1001", b"  Jalape\xf1o", "3"), ("1002", "", "")], code_page=0)
    # made up for the test: a file cut short (5 records declared, 2 present) and a 2-byte non-file
    cut = make_dbf([("BILL_NO", "N", 10, 0)], [("1",), ("2",)], declared=5)
    empty = make_dbf([("BILL_NO", "N", 10, 0)], [])
    base = "file:/landing/Branch={b}/upload_date=2025-12-07/period=2025-11-01/{f}"
    lst = _listing(spark, [
        (base.format(b="A", f="SDET1125.DBF"), sdet_a), (base.format(b="B", f="SDET1125.DBF"), sdet_b),
        (base.format(b="A", f="MENU.DBF"), menu), (base.format(b="A", f="SLS1125.DBF"), cut),
        (base.format(b="B", f="SLS1125.DBF"), empty), (base.format(b="C", f="SDET1125.DBF"), b"\x03\x00")])
    lines = {(r.Branch, r._recno): r for r in dbf.decode_table(lst, "bill_lines").collect()}
    assert set(lines) == {("A", 0), ("A", 1), ("B", 0)}
    a1 = lines[("A", 1)]
    assert a1.REF_NO is None and a1.ORD_DATE is None and a1.VAT_ADJ is None
    assert a1.QUANTY == Decimal("-1.00") and a1.RAW_PRICE == Decimal("-5.50")
    b0 = lines[("B", 0)]
    assert b0.BILL_NO == 9 and b0.VAT_ADJ is None and b0._extra == {"DISC_CODE": "EMP"}
    assert b0.ORD_DATE == dt.date(2025, 11, 30) and b0.period == dt.date(2025, 11, 1)
    m = {r.REF_NO: r for r in dbf.decode_table(lst, "menu_items").collect()}
    assert m[1001].DESCRIPT == "  Jalapeño" and m[1002].DESCRIPT == "" and m[1002].PAGE_NUM is None
    assert dbf.decode_table(lst, "bills").count() == 0
    inv = {r.path.split("/")[-1] + r.Branch: r for r in dbf.landing_file_inventory(lst).collect()}
    assert inv["SLS1125.DBFA"].complete is False and inv["SLS1125.DBFB"].complete is True
    assert inv["SDET1125.DBFA"].deleted_records == 1 and inv["SDET1125.DBFA"].table == "SDET"
    assert inv["SDET1125.DBFC"].complete is False
    assert inv["SDET1125.DBFB"].fields[:2] == ["REF_NO", "DISC_CODE"]
    bad = {r.path for r in dbf.undecodable_files(lst).collect()}
    assert len(bad) == 2


def independent_decode(buf, want):
    """Independent record-by-record reader used only to check the decoder."""
    nrec, hlen, rlen = struct.unpack("<IHH", buf[4:12])
    if len(buf) < hlen + nrec * rlen:
        return []
    fields, pos, off = {}, 32, 1
    while buf[pos] != 0x0D:
        name = buf[pos:pos + 11].split(b"\0")[0].decode().upper()
        fields[name] = (chr(buf[pos + 11]), off, buf[pos + 16], buf[pos + 17])
        off += buf[pos + 16]
        pos += 32
    out = []
    for i in range(nrec):
        rec = buf[hlen + i * rlen: hlen + (i + 1) * rlen]
        if rec[:1] == b"*":
            continue
        row = [i]
        for n in want:
            if n not in fields:
                row.append(None)
                continue
            t, o, ln, dec = fields[n]
            txt = rec[o:o + ln].decode("latin-1").strip()
            if not txt:
                row.append(None)
            elif t == "D":
                row.append(dt.date(int(txt[:4]), int(txt[4:6]), int(txt[6:])))
            elif dec:
                row.append(Decimal(txt).quantize(Decimal("0.01")))
            else:
                row.append(int(txt))
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landed_sdet_matches_independent_reader(spark, request, which):
    root = request.getfixturevalue(which)
    want = ["BILL_NO", "REF_NO", "QUANTY", "PRICE_PAID", "ORD_DATE", "RAW_PRICE", "VAT_ADJ"]
    expected = set()
    for r in pq.read_table(f"{root}/pos_files.parquet").to_pylist():
        if "/SDET" in r["path"]:
            expected |= {(r["path"],) + t for t in independent_decode(r["content"], want)}
    got = {tuple(r) for r in ingest.dbf_ingest_job(spark, root).select("path", "_recno", *want).collect()}
    assert got == expected and got


def test_latin1_menu(spark, odd):
    rows = ingest.dbf_ingest_latin1_job(spark, odd).collect()
    assert rows and any("é" in (r.DESCRIPT or "") for r in rows)
    assert ingest.dbf_ingest_latin1_job(spark, odd).columns == [
        "path", "Branch", "period", "upload_date", "_recno", "REF_NO", "DESCRIPT", "PAGE_NUM"]


def test_lookups_bind_by_position(spark, odd):
    gl = ingest.lookup_ingest_job(spark, odd)
    assert gl.columns == ["PAGE_NAME", "Simple_group"]
    sheet = spark.createDataFrame([(0, "a", "b", "c")], "i long, x string, y string, z string")
    with pytest.raises(SheetLayoutError):
        group_lookup(sheet)
    with pytest.raises(SheetLayoutError):
        center_lookup(sheet)
    ok = spark.createDataFrame([(0, " Dine", "On", *[None] * 6)],
                               "i long, a string, b string, c string, d string, e string, f string, g string, h string")
    assert [tuple(r) for r in center_lookup(ok).collect()] == [(" Dine", "On")]


@pytest.mark.parametrize("table", ["bill_lines", "bills", "menu_items", "menu_pages", "page_types",
                                   "rev_centers", "pay_methods"])
def test_single_pass_decode_equals_per_table_decode(spark, odd, table):
    listing = ingest.listing_of(spark, odd)
    one = dbf.table_rows(dbf.decode_landing(listing), table)
    per = dbf.decode_table(listing, table)
    cols = [c for c in per.columns if c != "_extra"]
    assert one.select(*cols).exceptAll(per.select(*cols)).isEmpty()
    assert per.select(*cols).exceptAll(one.select(*cols)).isEmpty()


def test_overflow_marks_and_late_bad_values(spark):
    """Asterisks read as null; a value that can't be read after the first chunk keeps the whole file out (made up)."""
    fields = [("BILL_NO", "N", 6, 0), ("REF_NO", "N", 6, 0), ("RAW_PRICE", "N", 8, 2)]
    good = make_dbf(fields, [("1", "2", "3.50"), ("2", "******", "********")])
    bad = make_dbf(fields, [("1", "2", "3.50")] * 66_000 + [("1", "2", "3.x0")])
    folder = "file:/landing/pos/Branch=B{}/upload_date=2026-01-04/period=2025-12-01/SDET1225.DBF"
    listing = _listing(spark, [(folder.format(1), good), (folder.format(2), bad)])
    rows = dbf.decode_table(listing, "bill_lines").select("Branch", "BILL_NO", "REF_NO", "RAW_PRICE").collect()
    assert sorted(map(tuple, rows)) == [("B1", 1, 2, Decimal("3.50")), ("B1", 2, None, None)]
    assert [r.path for r in dbf.undecodable_files(listing).collect()] == [folder.format(2)]
    assert dbf.table_rows(dbf.decode_landing(listing), "bill_lines").count() == 2
