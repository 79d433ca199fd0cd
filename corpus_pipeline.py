"""Clean and pack a document corpus: language, exact copies, near copies, training sequences.

``run(spark, root)`` applies the stages to the ``documents`` table. Each stage takes the
documents that the one before it kept, written as Parquet in between, so a lost executor
costs at most one stage.

Ids may be null, repeated, or shared by different texts. A stage that drops documents therefore
numbers the rows first, in a column whose name the table doesn't have, and drops rows by that number.
Null texts count as empty ones. All columns of the table come back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import exact_dedup, language_id, packing, simhash
from tillroll.llm.shared import staged, tokenizer_file
from tillroll.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any text in a language: null, or not one letter.

    Where no labelled document is there to learn a language from, texts with a letter stay all the same.
    """
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The whole row goes along as the id, so nothing has to be stored and joined to find it again.
    key = _free_name(docs, "row")
    found = language_id.identify_languages(docs.withColumn(key, F.struct("*")), model, id_col=key)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc_id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id, one of them if it repeats."""
    docs, key = _numbered(docs)
    return _without(docs, key, exact_dedup.exact_duplicates(docs, row_col=key).where("not kept").select("row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that SimHash links connect; texts without a word are one group."""
    docs, key = _numbered(docs)
    return _without(docs, key, simhash.simhash_groups(docs, row_col=key).where("not kept").select("row_key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table doesn't have."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a stored number for every row, and the name of its column."""
    key = _free_name(docs, "row_key")
    return staged(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The documents whose number is not among the dropped ones, as they came."""
    return docs.join(dropped.toDF(key), key, "left_anti").drop(key)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
