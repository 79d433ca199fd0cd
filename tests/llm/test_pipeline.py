"""The corpus pipeline end to end."""

import corpus_pipeline
from tillroll.sources.tables import read_table


def test_pipeline_keeps_one_of_each(spark, odd):
    """Every text that is neither language-free nor a copy reaches the sequences."""
    docs = {r.doc_id: r.text for r in read_table(spark, odd, "documents").collect()}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, odd).select("doc_id").distinct().collect()}
    texts = [docs[i].lower() for i in kept]
    assert len(set(texts)) == len(texts)
    assert all(any(c.isalpha() for c in t) for t in texts)
    assert len(kept) > 0.8 * len({(t or "").lower() for t in docs.values()})


# Documents made up for these tests.
STORY = "the old harbour was quiet when the boats came home with {} and everybody in town went down to see them"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def kept_texts(spark, folder, rows):
    spark.createDataFrame([(i, t, lang, "a", len(t or "")) for i, t, lang in rows], SCHEMA) \
        .write.parquet(str(folder / "documents.parquet"))
    docs = read_table(spark, str(folder), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(folder)), name)
    return sorted((r.doc_id or 0, r.text) for r in docs.collect())


def test_texts_stay_without_language_labels(spark, tmp_path):
    rows = [(1, "Ein kurzer Satz.", None), (2, "Quite another sentence here", None), (3, None, None), (4, "12 !", None)]
    assert kept_texts(spark, tmp_path, rows) == [(1, "Ein kurzer Satz."), (2, "Quite another sentence here")]


def test_one_row_stays_of_repeated_missing_and_shared_ids(spark, tmp_path):
    loaded_twice, no_id, clean = "This row was loaded twice.", "Nobody gave this row an id.", "A clean text under a shared id."
    copy, near = "The same words under two ids.", [STORY.format(x) for x in ("herring", "herring\n")]
    rows = [(1, loaded_twice, "en")] * 2 + [(None, no_id, "en")] * 3 + [(2, clean, "en"), (2, "123", "en")]
    rows += [(3, copy, "en"), (4, copy, "en"), (3, "Something else that also has number three.", "en")]
    rows += [(None, near[0], "en"), (7, near[1], "en"), (7, near[1], "en")]
    assert kept_texts(spark, tmp_path, rows) == sorted([
        (1, loaded_twice), (0, no_id), (2, clean), (4, copy), (3, "Something else that also has number three."),
        (7, near[1])])
