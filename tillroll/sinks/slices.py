"""Parquet tables kept by replacing whole (Branch, period) slices.

Uploads replace months: a newer upload of a branch's month supersedes every
row an older one contributed. A table kept that way is stored partitioned by
``period`` and a hash bucket of ``Branch`` (so the number of folders stays
bounded however many branches there are). Replacing slices rewrites only the
affected partitions with dynamic partition overwrite: their current rows minus
the replaced slices, plus the new rows.

Because the job reads the partitions it is about to overwrite, the combined
rows are checkpointed first (to the session's shared checkpoint folder), which
cuts the lineage to the files being replaced. Re-applying the same rows gives
the same table, so a replayed micro-batch after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import SCOPE, UPLOAD
from tillroll.session import checkpoint_dir

BUCKET = "_bucket"


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("Branch"), F.lit(buckets)).cast("int"))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:  # missing path or no files yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_slices(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current table without its storage bucket column (empty if absent)."""
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    d = spark.read.parquet(path).drop(BUCKET)
    if schema is not None:
        d = d.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return d


def newest_per_scope(rows: DataFrame, scope=SCOPE) -> DataFrame:
    """Within one batch, keep only the newest upload of each scope."""
    w = Window.partitionBy(*scope)
    newest = rows.select(*scope, UPLOAD).distinct().withColumn("_m", F.max(UPLOAD).over(w))
    keep = newest.where(F.col(UPLOAD) == F.col("_m")).drop("_m")
    return rows.join(keep, [*scope, UPLOAD], "left_semi")


def replace_slices(spark: SparkSession, path: str, rows: DataFrame, scope=SCOPE, buckets: int = 64,
                   newer_only: bool = False) -> DataFrame:
    """Replace the slices of ``rows`` in the table at ``path``.

    With ``newer_only`` a slice is replaced only when its upload_date is on or
    after the stored one (an older upload arriving late changes nothing), and
    within ``rows`` only the newest upload of each slice counts. Returns the
    slice keys that were applied.
    """
    checkpoint_dir(spark)
    incoming = newest_per_scope(rows, scope) if newer_only else rows
    exists = table_exists(spark, path)
    if newer_only and exists:
        stored = (spark.read.parquet(path).groupBy(*scope)
                  .agg(F.max(UPLOAD).alias("_stored")))
        offered = incoming.select(*scope, UPLOAD).distinct()
        winners = (offered.join(stored, list(scope), "left")
                   .where(F.col("_stored").isNull() | (F.col(UPLOAD) >= F.col("_stored")))
                   .select(*scope, UPLOAD))
        incoming = incoming.join(winners, [*scope, UPLOAD], "left_semi")
    new = with_bucket(incoming, buckets)
    keys = new.select(*scope).distinct()
    if exists:
        parts = new.select("period", BUCKET).distinct()
        old = spark.read.parquet(path).join(parts, ["period", BUCKET], "left_semi")
        kept = old.join(keys, list(scope), "left_anti")
        combined = kept.unionByName(new.select(*old.columns))
    else:
        combined = new
    combined = combined.checkpoint(eager=True)
    (combined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", BUCKET).parquet(path))
    return keys
