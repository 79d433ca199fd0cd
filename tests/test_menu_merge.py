"""Menu merges in any order, repeated and stopped half way: the same log and table as in order."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.plans import history, menu_merge
from tillroll.sources.tables import read_latest, read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_equals_sql(spark, request, which):
    root = request.getfixturevalue(which)
    found = menu_merge.current_menu_merge_order_job(spark, root)
    assert assert_same(found, root, menu_merge.CURRENT_MENU_MERGE_ORDER_SQL) > 0
    last = {r.Branch: r["items"] for r in found.groupBy("Branch").agg(F.max_by("items", "period").alias("items")).collect()}
    items = history.current_menu(read_latest(spark, root).menu_items).groupBy("Branch").count().collect()
    assert last == {r.Branch: r["count"] for r in items}


def test_late_repeated_and_stopped_merges(spark, odd, tmp_path, monkeypatch):
    menu, out = read_table(spark, odd, "menu_items"), str(tmp_path)
    months = sorted(r[0] for r in menu.select("period").distinct().collect())
    uploads = sorted(r[0] for r in menu.select("upload_date").distinct().collect())
    menu_merge.merge_menus(spark, menu.where(F.col("period") == months[-1]), out)
    menu_merge.merge_menus(spark, menu.where(F.col("upload_date") > uploads[len(uploads) // 2]), out)

    # A run that stops after a month's items are stored, before its log is.
    real, calls = menu_merge.VersionedTable.change, []

    def stops(self, *args, **kwargs):
        calls.append(self.path)
        if len(calls) == 5:
            raise RuntimeError("stopped for the test")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(menu_merge.VersionedTable, "change", stops)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        menu_merge.merge_menus(spark, menu, out)
    assert calls[-1].endswith("log") and calls[-2].endswith("menu")
    monkeypatch.setattr(menu_merge.VersionedTable, "change", real)

    log = menu_merge.merge_menus(spark, menu.where(F.col("upload_date") == uploads[0]), out)
    assert_same(log.drop("upload_date").select("Branch", "period", *menu_merge.COUNTS, "items"), odd,
                menu_merge.CURRENT_MENU_MERGE_ORDER_SQL)
    in_order = str(tmp_path / "in-order")
    menu_merge.merge_menus(spark, menu, in_order)
    stored = lambda path: sorted(map(str, menu_merge.MenuMerge(spark, path).menu.read().collect()))
    assert stored(out) == stored(in_order)
