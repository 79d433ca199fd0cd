"""Row numbering and first-n rows per group.

``number_rows`` gives every row its 0-based position within its group in a
given order, as the exported files' index does. A window
``row_number() OVER (PARTITION BY group ORDER BY ...)`` would put a whole
group -- possibly a third of all rows for one branch -- into one task. Instead:

1. a global sort (range partitioning) splits even a hot group across many
   partitions, each sorted;
2. ``monotonically_increasing_id`` gives each row its position inside its
   partition (the partition index sits in the upper bits);
3. a small table of (group, partition, first id, row count) -- at most one row
   per group and partition -- yields, through a running sum over the
   partitions of each group, the number of the group's rows in earlier
   partitions;
4. joining that offset back gives the final number.

The sorted, tagged rows are checkpointed to the shared checkpoint folder, so
the offsets and the rows come from one materialised copy.

``carry_forward`` looks back to an earlier row of the group in the same way.

``first_rows`` keeps the first n rows of every group with ``row_number`` and a
filter, which Spark plans with a partial group limit before the shuffle, so
no task ever holds more than n rows per group from each input partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def _asc(c):
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _sorted_parts(df: DataFrame, keys) -> DataFrame:
    """Sort all rows and tag each with its partition and its place in it.

    The tagged rows are read twice (per partition and row by row); a reliable checkpoint
    makes both reads see the very same partitions and cuts the lineage before the join.
    """
    checkpoint_dir(df.sparkSession)
    return (df.orderBy(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def number_rows(df: DataFrame, group_cols, order_cols, name: str = "row_no") -> DataFrame:
    """Add ``name``: 0-based position of each row within ``group_cols``.

    ``order_cols`` are column names (ascending, nulls first) or Column sort
    expressions. Identical rows take consecutive numbers.
    """
    group_cols = list(group_cols)
    keys = [_asc(c) for c in group_cols] + [_asc(c) for c in order_cols]
    s = _sorted_parts(df, keys)
    stats = (s.groupBy(*group_cols, "_pid")
             .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy(*group_cols).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stats.select(*[F.col(c).alias("_g_" + c) for c in group_cols],
                           F.col("_pid").alias("_g_pid"), "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = [s[c].eqNullSafe(offsets["_g_" + c]) for c in group_cols] + [s["_pid"] == offsets["_g_pid"]]
    j = s.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    out = j.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
    return out.select(name, *df.columns)


def carry_forward(df: DataFrame, group_cols, order_cols, value, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows of the row's group.

    Groups are split over range partitions as in ``number_rows``. A window looks back inside
    each partition's part of a group; what came before it is carried over from a table with
    one row per group and partition.
    """
    group_cols = list(group_cols)
    s = _sorted_parts(df.withColumn("_own", value), [_asc(c) for c in [*group_cols, *order_cols]])
    parts = s.groupBy(*group_cols, "_pid").agg(
        F.max_by("_own", F.when(F.col("_own").isNotNull(), F.col("_mid"))).alias("_last"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*[F.col(c).alias("_g_" + c) for c in group_cols], F.col("_pid").alias("_g_pid"),
                          F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy(*group_cols, "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_inside", F.last("_own", ignorenulls=True).over(inside))
    same = [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in group_cols] + [F.col("_pid") == F.col("_g_pid")]
    return s.join(before, reduce(lambda a, b: a & b, same)).select(
        *df.columns, F.coalesce("_inside", "_before").alias(name))


def first_rows(df: DataFrame, group_cols, order_cols, n: int) -> DataFrame:
    """The first ``n`` rows of every group in the given order (ties counted apart)."""
    w = Window.partitionBy(*group_cols).orderBy(*[_asc(c) for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
