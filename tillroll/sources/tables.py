"""Readers for the staged tables.

Staged tables are Parquet; each lives at ``<root>/<name>.parquet`` (a file or a
folder of part files). Reads are lazy, so Catalyst prunes columns and pushes
filters on Branch, period and upload_date into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.latest import latest_upload
from tillroll.schemas import POS_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one staged table by name."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class PosTables:
    """The seven POS tables, each a DataFrame (all uploads, or one cut)."""

    bill_lines: DataFrame
    bills: DataFrame
    menu_items: DataFrame
    menu_pages: DataFrame
    page_types: DataFrame
    rev_centers: DataFrame
    pay_methods: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "PosTables":
        return cls(**{n: read_table(spark, root, n) for n in POS_TABLES})

    def latest(self, as_of=None) -> "PosTables":
        """Each table cut to the newest upload of every (Branch, period).

        With ``as_of`` only uploads on or before that date count, which rebuilds
        what a past run saw.
        """
        return PosTables(**{n: latest_upload(getattr(self, n), as_of=as_of) for n in POS_TABLES})

    def items(self):
        return [(n, getattr(self, n)) for n in POS_TABLES]


def read_latest(spark: SparkSession, root: str, as_of=None) -> PosTables:
    """Read the POS tables and keep the newest upload per (Branch, period)."""
    return PosTables.read(spark, root).latest(as_of=as_of)
