"""Helpers of the corpus operators: staged intermediates, skew-safe joins, components."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.session import checkpoint_dir

# A table of at most this many narrow rows (keys and numbers) is broadcast: some tens of MB.
BROADCAST_ROWS = 200_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder once and return it as read back.

    Cuts the lineage like ``checkpoint()``, keeps the columnar layout, and lets
    several later steps read the rows without computing them again. The files
    survive the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of many rows with one row per group, safe for groups of any size.

    ``groups`` is staged, has unique non-null ``keys`` and the number of its rows in
    ``size``. A small table of groups is broadcast. Of a large one, only groups that
    hold over a thousandth of all rows are (at most a thousand), so that no
    shuffled key carries more than that share.
    """
    n_groups, total = groups.agg(F.count(F.lit(1)), F.sum(size)).first()
    if n_groups <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), keys)
    hot = groups.where(F.col(size) > total / 1000)
    cold = groups.where(F.col(size) <= total / 1000)
    return rows.join(F.broadcast(hot), keys).unionByName(
        rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold, keys))


def _lowest(edges: DataFrame, at: str, other: str) -> DataFrame:
    """The smallest neighbour of each node in column ``at``, and how many edges it has."""
    return edges.groupBy(at).agg(F.min(other).alias("low"), F.count(F.lit(1)).alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``edges`` has long columns ``a`` and ``b``; self loops and repeats are allowed.
    Returns ``node`` and ``root`` for each node but the roots. Alternates large-star
    and small-star steps (each node's larger, then smaller, neighbours are linked to
    its smallest), which needs about log(n) rounds whatever the shape of the graph.
    """
    edges = staged(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "edges")
    before = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = staged(_lowest(both, "a", "b"), "lows")
        large = (join_groups(both, lows, ["a"], "degree").where("b > a")
                 .select(F.least("a", "low").alias("a"), "b").distinct())
        large = staged(large, "large-star")
        lows = staged(_lowest(large, "b", "a"), "lows")
        small = (join_groups(large, lows, ["b"], "degree").where("a != low")
                 .select(F.col("low").alias("a"), F.col("a").alias("b")))
        edges = staged(lows.select(F.col("low").alias("a"), "b").unionByName(small).distinct(), "small-star")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str):
    """Send a vocabulary file (a few MB) of the driver's machine to all executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def text_slices(column, limit: int):
    """Cut an Arrow column of texts into lists of about ``limit`` characters, one text at least.

    Yields each list with the place of its first text. Nulls become empty texts.
    """
    start, texts, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > limit:
            yield start, texts
            start, texts, size = i, [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts
