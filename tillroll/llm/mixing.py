"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.shared import join_groups, staged
from tillroll.operators.ordinal import number_rows
from tillroll.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are whole numbers of this fraction of a copy, so that prefix sums are exact.
UNIT = 2**32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_copies: int = 3) -> DataFrame:
    """Add ``target``: each source's part of all sizes by ``weight``, at most ``most_copies`` times its size.

    ``sources`` is staged and has ``source_size`` and ``weight``. What a source can't take is
    shared among the others by weight, until none is above its limit. Every round is one small
    aggregate, and only its totals reach the driver.
    """
    limit = F.col("source_size") * F.lit(most_copies)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weights or 1), 0
    while True:
        full = limit < F.col("weight") * F.lit(float(level))
        count, taken, weights = sources.agg(F.count_if(full), F.sum(F.when(full, limit)),
                                            F.sum(F.when(~full, F.col("weight")))).first()
        if count <= before or not weights:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(float(level)))
                                      .cast("double"))
        level, before = (total - taken) / weights, count


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn, sources by code point and null last."""
    place = F.pmod("place", F.lit(len(weights)))
    return (number_rows(sources, [], [F.col("source").asc_nulls_last()], "place")
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))).drop("place"))


def plan_mix(docs: DataFrame, weigh=cycled_weights, most_copies: int = 3, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             row_col: str | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    ``weigh`` adds a positive ``weight`` to the table of sources (``source``, ``source_size``,
    ``docs``). Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of its source), ``copies`` and ``taken`` (words,
    copies counted); with ``row_col`` also that column as ``row_key``.

    A source's documents stand in a line by size, each as long as its expected copies (target
    by source size). With one random offset for the source, a document is taken once for each
    whole number in its stretch. So no document is taken more than ``most_copies`` times, and
    the words taken of a source miss its target by less than its longest document has. The
    line is sorted over all tasks, and places in it come from per-partition offsets; no task
    holds a whole source.

    Null text has no words. Null is a source of its own. Documents without words may be taken
    too, and add nothing. Repeated rows and null ids are rows like any other. The same rows
    and seed give the same mix. Other columns are ignored.
    """
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), F.col(row_col or id_col).alias("row_key"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.monotonically_increasing_id().alias("line")), "sized")
    sources = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
                     "sources")
    sources = source_targets(staged(weigh(sources), "weighted-sources"), most_copies)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = staged(sources.select(
        F.col("source").isNull().alias("no_source"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("key"),
        "source_size", "target", "docs", F.floor(expected * UNIT).cast("decimal(18,0)").alias("stretch"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT)).cast("decimal(18,0)").alias("shift")), "stretches")
    placed = number_rows(rows, ["source"], ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id", "line"], "place")
    placed = join_groups(
        placed.withColumns({"no_source": F.col("source").isNull(), "key": F.coalesce(F.col("source").cast("string"), F.lit("")),
                            "place": F.col("place").cast("decimal(19,0)")}), sources, ["no_source", "key"], "docs")
    copies = F.expr(f"(shift + (place + 1) * stretch) div {UNIT} - (shift + place * stretch) div {UNIT}")
    return placed.withColumn("copies", copies).select(
        "doc_id", *(["row_key"] if row_col else []), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as ``plan_mix`` takes it, with all its columns."""
    key = "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    docs = staged(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    plan = plan_mix(docs, row_col=key, **options).where("copies > 0")
    copies = plan.select(F.col("row_key").alias(key), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return docs.join(copies.drop("copy"), key).drop(key)


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 1, 2 and 3 in turn."""
    return plan_mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
