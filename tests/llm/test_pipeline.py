import os

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_the_columns_and_most_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.dtypes == docs.dtypes
        assert 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept
    tokens = corpus_pipeline.encode_tokens(spark, docs, folder)
    assert {(r.doc_id, r.decoded) for r in tokens.collect()} == {(r.doc_id, r.text) for r in docs.collect()}


def test_run_stores_and_returns_tokens(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "ids", "decoded"] and found.count() > 100


def test_documents_without_language_labels_are_an_error(spark, folder):
    docs = spark.createDataFrame([(1, "A clean text.", None)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.identify_language(spark, docs, folder)
    assert corpus_pipeline.identify_language(spark, docs.limit(0), folder).count() == 0


def test_passages_are_cut_without_a_length_column(spark, folder):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, "New start. " + passage)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert found == {1: passage, 2: "New start. "}


def test_a_document_delivered_twice_stays_once(spark, folder):
    texts = {1: "the quick brown fox jumps over the lazy dog", 2: "an entirely different sentence about ships at sea", 3: None}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items() for _ in range(i)] + [(2, "a second text under the same id", "en")],
                                 "doc_id long, text string, lang string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == [
        (1, texts[1]), (2, "a second text under the same id"), (2, texts[2]), (3, "")]
