"""Held-out accuracy of the fitted models, and their behaviour on odd rows."""

import os

import numpy as np

from shoppulse.llm import language, quality_classifier, queries
from tests.llm.tables import documents, odd_rows


def test_quality_on_held_out_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(path, "labels.parquet")).select("doc_id", "quality")
    rows = queries.quality_scores(spark, path).where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    kept = np.mean([r.predicted for r in rows if r.quality == 1])
    assert right > 0.95 and kept > 0.97, (right, kept)


def test_language_of_held_out_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    langs = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_languages(spark, path).where("held_out").join(langs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def languages(spark):
    texts = {"en": "the house and the garden with their old trees", "de": "das Haus und der Garten mit ihren alten Bäumen",
             "ru": "дом и сад со старыми деревьями"}
    return language.fit_languages(documents(spark, [(i, t, k, "a") for i, (k, t) in enumerate(texts.items())]), switch=3.0)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, f"the house number {i}", "en", "a") for i in range(3000)]
    rows += [(None, f"la maison {i}", "fr", "a") for i in range(200)] + [(9000 + i, "das Haus", "de", "a") for i in range(3)]
    model = language.fit_languages(documents(spark, rows), max_fit_rows=50)
    assert model.languages == ["de", "en", "fr"] and model.predict("das Haus")[0] == "de"


def test_spans_of_a_mixed_text(spark):
    model = languages(spark)
    text = "the old house and the garden, das Haus und der Garten mit alten Bäumen; дом и сад"
    assert [(text[a:b], lang) for a, b, lang in model.spans(text)] == [
        ("the old house and the garden", "en"), ("das Haus und der Garten mit alten Bäumen", "de"), ("дом и сад", "ru")]


def test_short_cut_equals_the_full_search():
    rng = np.random.default_rng(1)
    model = language.LanguageModel(list("abc"), np.zeros((1, 3)), np.ones((1, 3), bool), switch=4.0)
    for _ in range(300):
        scores = rng.normal(0, 1, (rng.integers(1, 40), 3)) + rng.normal(0, 1, 3)
        def value(path):
            return scores[np.arange(len(path)), path].sum() - 4.0 * np.count_nonzero(np.diff(path))
        assert np.isclose(value(model.label(scores)), value(language.viterbi(scores, 4.0)))


def test_language_of_odd_rows(spark):
    got = language.predict_language(documents(spark, odd_rows()), languages(spark)).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(odd_rows())
    assert {by_id[i].lang_pred for i in (1, 2, 3)} == {"und"} and by_id[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.fit_languages(documents(spark, []))
    assert {r.lang_pred for r in language.predict_language(documents(spark, [(1, "some words")]), nothing).collect()} == {"und"}


def test_quality_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    for rows, scores in (([(4, 1), (6, 0), (6, 0), (None, 1), (2, None)], None), ([(4, 1)], {1.0}), ([(4, 0)], {0.0}), ([], {1.0})):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        got = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels))
        assert got.columns.count("score") == 1
        found = [r.score for r in got.collect()]
        assert len(found) == len(odd_rows()) and all(0 <= s <= 1 for s in found)
        assert scores is None or {round(s, 6) for s in found} == scores
