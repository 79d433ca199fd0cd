"""Stored tables that jobs change in place, safely.

A table is cut into partitions: a bucket of ``Branch``, and further columns if its rows
have them (such as ``period``). A change rewrites only the partitions that it touches. Each
partition has two slots. The new content goes into the slot that isn't current, and becomes
current with a marker row that carries its version. So a job that stops half way has lost
nothing, a repeated one starts from what it started from before, and what a newer upload
replaced leaves storage one change later. Readers see the newest version of each partition;
one that takes longer than two changes of the same partition has to start again.

Versions are numbers that rise from 0, such as the batch ids of a stream.

There are far fewer partitions than rows, so lists of them are broadcast and the table's
rows are only shuffled once a change, to be written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sinks.slices import table_exists

BUCKET, SLOT, VERSION = "_bucket", "_slot", "_version"


class VersionedTable:
    """A table at ``path`` with the given row schema, partitioned by ``by`` and buckets of ``Branch``.

    The number of buckets must stay the same for the table's life.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: tuple[str, ...] = (), buckets: int = 16):
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets
        self.keys = [*by, BUCKET]

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64("Branch"), F.lit(self.buckets)).cast("int"))

    def _stored(self) -> DataFrame:
        extra = [T.StructField(BUCKET, T.IntegerType()), T.StructField(SLOT, T.IntegerType()),
                 T.StructField(VERSION, T.LongType())]
        schema = T.StructType([*self.schema.fields, *extra])
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _current(self, stored: DataFrame, before: int | None) -> DataFrame:
        """The slot of each partition's newest version (older than ``before``)."""
        markers = stored.where(F.col(VERSION) >= 0)
        if before is not None:
            markers = markers.where(F.col(VERSION) < before)
        return markers.groupBy(*self.keys).agg(F.max_by(SLOT, VERSION).alias(SLOT))

    def read(self) -> DataFrame:
        """The table's rows as of the newest version."""
        stored = self._stored()
        return (stored.where(F.col(VERSION).isNull()).join(F.broadcast(self._current(stored, None)), [*self.keys, SLOT], "left_semi")
                .select(*self.schema.fieldNames()))

    def rows_in_storage(self) -> DataFrame:
        """All rows that take up storage, also those that the last change of their partition replaced."""
        return self._stored().where(F.col(VERSION).isNull()).select(*self.schema.fieldNames())

    def last_version(self) -> int | None:
        return self._stored().agg(F.max(VERSION)).first()[0]

    def change(self, touched: DataFrame, change: Callable[[DataFrame], DataFrame], version: int | None = None) -> bool:
        """Replace the partitions of ``touched`` rows by what ``change`` makes of their present rows.

        Without a ``version`` the next one is taken. A version older than the stored one has
        been applied before, and changes nothing; nor does the stored one once what it replaced
        has been freed. Returns whether the table was changed.
        """
        last, lowest = self._stored().agg(F.max(VERSION), F.min(VERSION)).first()
        if version is None:
            version = 0 if last is None else last + 1
        elif last is not None and (version < last or version == last == -1 - lowest):
            return False
        stored = self._stored()
        touched = self.with_bucket(touched).select(*self.keys).distinct()
        slots = touched.join(F.broadcast(self._current(stored, version)), self.keys, "left")
        present = (stored.where(F.col(VERSION).isNull()).join(F.broadcast(slots), [*self.keys, SLOT], "left_semi")
                   .select(*self.schema.fieldNames()))
        slots = slots.withColumn(SLOT, F.lit(1) - F.coalesce(SLOT, F.lit(1)))
        rows = self.with_bucket(change(present).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))
        rows = rows.join(F.broadcast(slots), self.keys).withColumn(VERSION, F.lit(None).cast("long"))
        self._write(rows, slots.withColumn(VERSION, F.lit(version).cast("long")))
        return True

    def free_replaced(self, touched: DataFrame) -> None:
        """Take what the last change replaced out of storage, in the partitions of ``touched`` rows.

        Only a marker with a negative version stays in the slots that aren't current, so the
        last version can't be repeated any more.
        """
        stored = self._stored()
        touched = self.with_bucket(touched).select(*self.keys).distinct()
        slots = touched.join(F.broadcast(self._current(stored, None)), self.keys).withColumn(SLOT, F.lit(1) - F.col(SLOT))
        self._write(self.spark.createDataFrame([], stored.schema),
                    slots.withColumn(VERSION, F.lit(-1 - self.last_version()).cast("long")))

    def _write(self, rows: DataFrame, markers: DataFrame) -> None:
        (rows.unionByName(markers, allowMissingColumns=True).hint("rebalance", *self.keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.keys, SLOT).parquet(self.path))
