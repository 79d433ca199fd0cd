"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.shared import join_groups, staged
from tillroll.sources.tables import read_table

# Size of the filters that tell shared lengths and prefixes from unique ones: 16 MB, in pages of 4 KB.
FILTER_BITS = 1 << 27
PAGE_BITS = 1 << 15


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _slot(keys: list[str]) -> Column:
    """The keys' place in the filter: one of its bits."""
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))


def _mark_shared(rows: DataFrame, candidates: Column, keys: list[str], name: str) -> DataFrame:
    """Add ``survives``: whether a row is a candidate whose keys another candidate may have too.

    The filter has one bit for every hash value of the keys, set if several rows hash to it. Its size is
    fixed, so it can be broadcast for a corpus of any size. Two different keys may meet at a bit; their
    rows then survive although they are unique, which the next step finds out. No shared key is missed.
    """
    slots = rows.where(candidates).groupBy(_slot(keys).alias("slot")).count().where("count > 1")
    pages = staged(slots.groupBy(F.floor(F.col("slot") / PAGE_BITS).alias("page"))
                   .agg(F.bitmap_construct_agg(F.col("slot") % PAGE_BITS).alias("bits")), name)
    placed = rows.withColumn("slot", _slot(keys)).withColumn("page", F.floor(F.col("slot") / PAGE_BITS))
    bit = F.col("slot") % PAGE_BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (placed.join(F.broadcast(pages), "page", "left").withColumn("survives", candidates & is_set)
            .drop("page", "slot", "bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 64, digest_all: bool = False, row_col: str | None = None) -> DataFrame:
    """Group rows of equal text (A-Z in either case) and mark the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text; null for rows
    that an earlier step has proved unique, unless ``digest_all``).

    Rows whose byte length no other row has are unique and leave first; of the others,
    those whose length and prefix hash no other row has; only what is left is hashed
    whole. Each step reads the texts in place and never shuffles them. What is shared is
    told by filters of a fixed size; in a huge corpus they let more unique rows through to
    the full hash, which decides them all the same.

    Null text counts as empty. Rows that repeat an id are one document: each is kept if
    the id is. A null id is smaller than any other; where a whole group has null ids,
    ``keep_id`` is null and all its rows are kept. Other columns are ignored.

    ``row_col`` names a column with a unique number for every row. It is returned as
    ``row_key``, and exactly one row of each group is kept: of those with the largest id,
    the one with the largest number.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(row_col or id_col).alias("row_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("n_bytes", F.octet_length("body"))
    rows = _mark_shared(rows, F.lit(True), ["n_bytes"], "shared-lengths")
    rows = rows.withColumn("prefix", F.when(
        F.col("survives"), F.xxhash64(lower_ascii(F.substring("body", 1, prefix_chars)))))
    rows = _mark_shared(rows, F.col("survives"), ["n_bytes", "prefix"], "shared-prefixes")
    own = ["row_key"] if row_col else []
    keep = F.max(F.struct("doc_id", "row_key")) if row_col else F.struct(F.max("doc_id").alias("doc_id"))
    digest = F.sha2(lower_ascii(F.col("body")), 256)
    hashed = staged(rows.select("doc_id", *own, "survives",
                                (digest if digest_all else F.when(F.col("survives"), digest)).alias("text_sha256")), "hashed")
    groups = staged(hashed.where("survives").groupBy("text_sha256")
                    .agg(keep.alias("keep"), F.count(F.lit(1)).alias("group_size")), "groups")
    grouped = join_groups(hashed.where("survives"), groups, ["text_sha256"], "group_size")
    unique = hashed.where("not survives").withColumns({"keep": F.struct("doc_id", *own), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(unique).select(
        "doc_id", *own, F.col("keep.doc_id").alias("keep_id"), "group_size",
        F.struct("doc_id", *own).eqNullSafe(F.col("keep")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups of all documents, with the digest of every text."""
    return exact_duplicates(read_table(spark, root, "documents"), digest_all=True)
