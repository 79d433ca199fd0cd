"""Backfilled weekly runs, missing bill numbers, the chain's item table and channel sales against SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.operators.ordinal import carry_forward
from tillroll.plans import backfill, chain_items, channels, numbering
from tillroll.schemas import STAGED_SCHEMAS


@pytest.mark.parametrize("job,sql", [
    (numbering.missing_bill_numbers_job, numbering.MISSING_BILL_NUMBERS_SQL),
    (chain_items.chain_item_master_job, chain_items.CHAIN_ITEM_MASTER_SQL),
    (channels.group_channel_sales_job, channels.GROUP_CHANNEL_SALES_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    rows = assert_same(job(spark, root), root, sql)
    assert rows or which == "sf001"  # The smallest tables have no gap in their bill numbers.


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill(spark, request, which, tmp_path):
    """Changes and every run's stored report equal SQL; a repeated backfill replaces both."""
    root = request.getfixturevalue(which)
    for _ in range(2):
        changes = backfill.weekly_run_backfill_job(spark, root, str(tmp_path))
    assert assert_same(changes, root, backfill.WEEKLY_RUN_BACKFILL_SQL) > 0
    stored = spark.read.parquet(f"{tmp_path}/ITEM_SALES_GROUP")
    columns = [c for c in stored.columns if c != "run_date"]
    quoted = ", ".join(f'"{c}"' for c in columns)
    assert_same(stored.select("run_date", *columns), root, backfill.WEEKLY_REPORTS_SQL + f"SELECT run_date, {quoted} FROM rep")
    totals = changes.agg(F.sum(F.coalesce("Total", F.lit(0)) - F.coalesce("prev_Total", F.lit(0)))).first()[0]
    last = stored.where(F.col("run_date") == stored.agg(F.max("run_date")).first()[0]).agg(F.sum("Total")).first()[0]
    assert totals == last


def test_values_are_carried_over_partitions(spark):
    """Groups that span many range partitions, stretches without a value, one group without any."""
    rows = [(g, i, i if g == "a" and i % 50 == 3 or g == "b" and i == 0 else None) for g in "abc" for i in range(400)]
    table = spark.createDataFrame(rows, "g string, i long, v long").repartition(7)
    found = carry_forward(table, ["g"], ["i"], F.col("v"), "before")
    expected = {(g, i): max([j for h, j, v in rows if h == g and j < i and v is not None], default=None) for g, i, _ in rows}
    assert {(r.g, r.i): r.before for r in found.collect()} == expected


def test_numbers_around_a_gap(spark):
    """Made-up bills 1, 2, 5 (twice) and 9, and lines under 3, 4, 4, 8 and 12."""
    day = lambda n: dt.date(2025, 11, n)
    bills = spark.createDataFrame([("A", no, day(d) if d else None) for no, d in
                                   [(1, 1), (2, 3), (2, 2), (5, 6), (5, 5), (9, None), (None, 9)]], "Branch string, BILL_NO long, DATE date")
    lines = spark.createDataFrame([("A", no, Decimal("1.50")) for no in (3, 4, 4, 8, 12, None, 2)] + [("B", 3, None)],
                                  "Branch string, BILL_NO long, RAW_PRICE decimal(18,2)")
    found = sorted(map(tuple, numbering.missing_bill_numbers(lines, bills).collect()))
    assert found == [("A", 3, 4, 2, day(3), day(5), 2, Decimal("4.50")), ("A", 6, 8, 3, day(6), None, 1, Decimal("1.50"))]


def test_names_differ_only_in_case_and_spacing(spark):
    """Made-up names with no-break spaces, accents and odd white space."""
    names = ["Café  con Leche", " CAFÉ CON\tLECHE ", "cafe con leche", "   ", "", None]
    rows = [("AB"[i % 2], dt.date(2025, 11, 1), dt.date(2025, 12, 7), i, name, 1, Decimal(i)) for i, name in enumerate(names)]
    menu = spark.createDataFrame(rows, STAGED_SCHEMAS["menu_items"])
    found = {r.item_name: r for r in chain_items.chain_item_master(chain_items.item_names(menu)).collect()}
    assert set(found) == {"café con leche", "cafe con leche"}
    one = found["café con leche"]
    assert (one.branches, one.branch_items, one.spellings, one.min_price, one.max_price) == (2, 2, 2, 0, 1)
