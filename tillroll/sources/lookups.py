"""The two shared mapping sheets, bound by position.

Each sheet starts with an unnamed index column, which is dropped. The group
sheet then has exactly two columns (page name, simple group); the center sheet
has eight, of which the first two (center name, simple center) are used. Any
other column count is an error rather than a silent shift of values. Text is
kept exactly: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table


class SheetLayoutError(ValueError):
    """A mapping sheet does not have the expected number of columns."""


def _by_position(sheet: DataFrame, expected: int, names: list[str]) -> DataFrame:
    data_cols = sheet.columns[1:]
    if len(data_cols) != expected:
        raise SheetLayoutError(
            f"expected an index column and {expected} data columns, found {len(data_cols)}: "
            f"{sheet.columns}")
    tmp = [f"_c{i}" for i in range(len(sheet.columns))]
    d = sheet.toDF(*tmp)
    return d.select(*[F.col(tmp[i + 1]).alias(n) for i, n in enumerate(names)])


def group_lookup(sheet: DataFrame) -> DataFrame:
    """Page name to simple group: (PAGE_NAME, Simple_group)."""
    return _by_position(sheet, 2, ["PAGE_NAME", "Simple_group"])


def center_lookup(sheet: DataFrame) -> DataFrame:
    """Center name to simple center: (RC_NAME, Simple_revcent)."""
    d = _by_position(sheet, 8, ["RC_NAME", "Simple_revcent", "_3", "_4", "_5", "_6", "_7", "_8"])
    return d.select("RC_NAME", "Simple_revcent")


def read_group_lookup(spark, root: str) -> DataFrame:
    return group_lookup(read_table(spark, root, "group_lookup"))


def read_center_lookup(spark, root: str) -> DataFrame:
    return center_lookup(read_table(spark, root, "center_lookup"))
