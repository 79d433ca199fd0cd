"""Every operator and pipeline stage on empty tables, nulls, repeats, long texts and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (exact_dedup, html_text, language_id, license_scan, packing, piece_dropout, simhash,
                          token_counts, url_filter, vector_search)
from tillroll.llm.shared import tokenizer_file

BYTE_BPE, WORD_BPE, PIECES = map(tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
MODEL = language_id.train(["the cat and the dog"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5)

# Texts made up for these tests.
TEXTS = [None, "", " \n\t", "A plain text.", "A plain text.", "a PLAIN text.", "1234 !!!", "\x00\x1f odd \u2028 é 😀",
         "word " * 60_000, "x" * 200_000]

DOCUMENT_OPERATORS = {
    "token_counts": lambda d: token_counts.count_tokens(d, BYTE_BPE, chunk_chars=50_000),
    "language_id": lambda d: language_id.identify_languages(d, MODEL),
    "license_scan": license_scan.scan_licenses,
    "piece_dropout": lambda d: piece_dropout.encode_with_dropout(d, PIECES),
    "exact_dedup": exact_dedup.exact_duplicates,
    "simhash": simhash.simhash_groups,
}
CLASHING = ("body", "n_bytes", "fp", "node", "key", "kept", "row", "size", "label", "prefix", "n")


def documents(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table


def odd_rows():
    rows = [(i, t, None if i % 3 else "en", None, None) for i, t in enumerate(TEXTS)]
    return rows + [rows[3], rows[0], (None, "No id.", None, None, None), (None, None, None, None, None)]


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_one_row_for_each_document(spark, name):
    docs = documents(spark, odd_rows()).withColumns({c: F.lit("clash") for c in CLASHING})
    found = DOCUMENT_OPERATORS[name](docs)
    ids = lambda rows: sorted((r[0] is None, r[0]) if r[0] is not None else (True, 0) for r in rows)
    assert ids(found.select("doc_id").collect()) == ids(odd_rows())


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_empty_table(spark, name):
    assert DOCUMENT_OPERATORS[name](documents(spark, [])).collect() == []


def test_packing_keeps_every_id(spark):
    docs = documents(spark, odd_rows()).withColumns({c: F.lit("clash") for c in (*CLASHING, "piece", "filled", "offset")})
    found = packing.pack_documents(docs, WORD_BPE)
    assert found.where("piece = 0").count() == len(odd_rows())
    assert packing.pack_documents(documents(spark, []), WORD_BPE).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages(spark, tmp_path, name, stage):
    docs = documents(spark, odd_rows()).withColumn("extra", F.lit(1)).withColumn("key", F.lit("clash"))
    found = stage(spark, docs, str(tmp_path))
    assert found.count() > 0
    if name != "best_fit_packing":
        assert found.columns == docs.columns
    assert stage(spark, documents(spark, []), str(tmp_path)).count() == 0


def test_pages(spark):
    rows = [(1, None, None), (2, "no scheme", ""), (3, "http://A.net/x", "<p>text"), (3, "http://A.net/x", "<p>text"),
            (None, "http://a.net/x", "<div><p>" + "long " * 50_000), (5, "://", "<<<>>> & &#xZZ; </div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string") \
        .withColumns({c: F.lit("clash") for c in ("host", "path", "key", "text", "rule", "block", "id")})
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    for found in (html_text.extract_text(pages), url_filter.filter_urls(pages, rules)):
        assert found.count() == len(rows)
    none = pages.where("false")
    assert html_text.extract_text(none).collect() == url_filter.filter_urls(none, rules).collect() == []
    assert {r.verdict for r in url_filter.filter_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0]), (6, []),
            (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0]), (100, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("query", F.lit("clash"))
    vectors = table.withColumn("vector", vector_search.whole_numbers(F.col("embedding")))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, 7, 5 * 1024 ** 2), (0, 2, 7, 5 * 1024 ** 2), (0, 3, 100, 0), (100, 1, 0, 0), (100, 2, 7, 0), (100, 3, 7, 0)]
    assert vector_search.top_k(vectors.where("false"), vectors, 3).collect() == []
    assert vector_search.top_k(vectors, vectors.where("false"), 3).collect() == []
