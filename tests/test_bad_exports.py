"""What one bad export or an odd name must not do to a run."""

import datetime as dt

from tests.test_dbf import _listing, make_dbf
from tests.test_dbf_files import LINE_FIELDS
from tillroll.plans import publishing
from tillroll.schemas import REPORT_SCHEMAS
from tillroll.sinks.csv_reports import read_csv_with_line_numbers, write_csv
from tillroll.sources import dbf


def test_newest_upload_that_decodes_counts(spark):
    """Made-up uploads: the newest holds an amount that isn't a number, the one before is empty or fine."""
    path = "file:/landing/Branch={}/upload_date=2025-12-{}/period=2025-11-01/SDET1125.DBF".format
    good = make_dbf(LINE_FIELDS, [("1", "7", "1.00", "x")])
    bad = make_dbf(LINE_FIELDS, [("1", "7", "1.x0", "x")])
    listing = _listing(spark, [(path("A", "07"), good), (path("A", "14"), bad), (path("B", "07"), good),
                               (path("B", "14"), make_dbf(LINE_FIELDS, [])), (path("C", "14"), bad)])
    inventory = publishing.decoded_inventory(dbf.landing_file_inventory(listing), dbf.decode_landing(listing))
    found = {r.Branch: r.upload_date.day for r in publishing.newest_readable_uploads(inventory).collect()}
    assert found == {"A": 7, "B": 14}
    assert {r.path for r in inventory.where("not complete").collect()} == {path("A", "14"), path("C", "14")}


def test_names_with_line_breaks_come_back(spark, tmp_path):
    """Made-up center names with line breaks, quotes, commas and spaces."""
    names = ["Dining\nRoom", 'A "quoted"\n\nname, with comma', " spaced ", "", "plain"]
    schema = REPORT_SCHEMAS["ITEM_SALES_RC"]
    rows = [tuple({"Branch": "A", "period": dt.date(2025, 11, 1), "REV_CENTER": i, "RC_NAME": name}.get(f.name) for f in schema)
            for i, name in enumerate(names)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "r"), sort_keys=["REV_CENTER"])
    found = read_csv_with_line_numbers(spark, str(tmp_path / "r"), schema).orderBy("line").collect()
    assert [(r.line, r.REV_CENTER, r.RC_NAME) for r in found] == [(i + 1, i, name) for i, name in enumerate(names)]
