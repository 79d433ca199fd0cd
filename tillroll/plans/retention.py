"""Free the storage of uploads that newer ones have long superseded.

Reports use a month's newest upload, and the comparison of restated bills the one before it.
Older ones only take up space.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.publishing import run_concurrently
from tillroll.schemas import SCOPE, UPLOAD
from tillroll.sinks.versions import VersionedTable


def uploads_to_keep(table: DataFrame, keep: int) -> DataFrame:
    """Every upload of a table with its ``rows`` and whether it is among its (Branch, period)'s ``keep`` newest."""
    newest_first = Window.partitionBy(*SCOPE).orderBy(F.desc(UPLOAD))
    return (table.groupBy(*SCOPE, UPLOAD).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("kept", F.row_number().over(newest_first) <= keep))


def clean_superseded_uploads(tables: dict[str, VersionedTable], log: str, keep: int = 2) -> DataFrame:
    """Remove all but the ``keep`` newest uploads of every (Branch, period) from each stored table.

    Returns one row per table and upload found before the cleanup, and adds them to the log, a
    Parquet folder per cleanup. Only partitions with superseded uploads are rewritten, without
    these; then their former content leaves storage. After a stop at any point the tables hold
    every upload to keep, and the next cleanup does what was left to do.
    """
    if keep < 1:
        raise ValueError("the newest upload has to stay")
    spark = next(iter(tables.values())).spark
    path = f"{log.rstrip('/')}/cleanup={uuid.uuid4().hex}"
    found = reduce(DataFrame.unionByName, [uploads_to_keep(table.read(), keep).select(F.lit(name).alias("table"), "*")
                                           for name, table in tables.items()])
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    def clean(name: str) -> None:
        table = tables[name]
        # One row per branch and month.
        oldest = F.broadcast(found.where((F.col("table") == name) & F.col("kept"))
                             .groupBy(*SCOPE).agg(F.min(UPLOAD).alias("oldest")))

        def superseded(rows: DataFrame) -> DataFrame:
            return rows.join(oldest, [*SCOPE]).where(F.col(UPLOAD) < F.col("oldest"))

        if not superseded(table.read()).isEmpty():
            table.change(superseded(table.read()),
                         lambda rows: rows.join(oldest, [*SCOPE]).where(F.col(UPLOAD) >= F.col("oldest")))
        if not superseded(table.rows_in_storage()).isEmpty():
            table.free_replaced(superseded(table.rows_in_storage()))

    run_concurrently(clean, list(tables))
    return found
