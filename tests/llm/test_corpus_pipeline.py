"""Stages of the corpus pipeline on small corpora made up for the tests."""

import corpus_pipeline


def test_a_corpus_without_labels_keeps_its_documents(spark):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 %%", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == set(rows[:2])


def test_contaminated_documents_without_an_id_are_dropped(spark, tmp_path):
    items = spark.createDataFrame([("a", "tiny item")], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "tiny item"), (None, "clean text"), (1, "tiny item"), (1, "clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "clean text"), (None, "clean text")]
