"""The landing stream: each file once over restarts, and files retired only after their rows are stored."""

import pytest

from tests.test_dbf import make_dbf
from tests.test_dbf_files import LINE_FIELDS, land
from tillroll.streaming import ingest


def files_below(folder):
    return sorted(p.name for p in folder.rglob("*") if p.is_file() and not p.name.endswith(".crc"))


@pytest.mark.parametrize("retire", ["off", "archive", "delete"])
def test_files_are_read_once_and_retired(spark, tmp_path, retire):
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    one = lambda n: make_dbf(LINE_FIELDS, [(str(n), "7", "1.00", "made up")])
    places = [str(tmp_path / "staged"), str(tmp_path / "checkpoint")]
    run = lambda: ingest.run_landing_ingest(spark, str(landing), *places, retire, str(archive), max_files=2)
    stored = lambda: sorted((r.Branch, r.BILL_NO) for r in ingest.read_staged(spark, places[0], "bill_lines").collect())

    for n, branch in enumerate("ABC"):
        land(landing, branch, "2025-12-07", "SDET1125.DBF", one(n))
    land(landing, "A", "2025-12-07", "SLS1125.DBF", one(9)[:-15])
    run()
    assert stored() == [("A", 0), ("B", 1), ("C", 2)]
    # A run that stops after storing, before anything is retired.
    land(landing, "A", "2025-12-14", "SDET1125.DBF", one(3))
    ingest.start_landing_ingest(spark, str(landing), *places, retire, str(archive)).awaitTermination()
    assert "SDET1125.DBF" in files_below(landing)
    run()
    assert stored() == [("A", 0), ("A", 3), ("B", 1), ("C", 2)]
    landed = ["SDET1125.DBF"] * 4 + ["SLS1125.DBF"]
    kept = {"off": landing, "archive": archive}.get(retire)
    assert files_below(landing) == (landed if retire == "off" else [])
    if kept:
        assert [f for f in files_below(kept) if not f.startswith(ingest.CLOSING)] == landed
    bad = [r.path.rsplit("/", 1)[1] for r in ingest.read_staged(spark, places[0], "undecodable_files").collect()]
    assert bad == ["SLS1125.DBF"]
