"""Languages of documents that the model has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.llm.language_id import fit_language_model, identify


def test_held_out_accuracy(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.where(~held_out), docs_per_language=60)
    rows = identify(documents.where(held_out & (F.char_length("text") > 100)), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_unseen_words_fall_back_to_their_letters(spark):
    rows = [(i, "strength through thinking nothing", "en") for i in range(5)] + [(9 + i, "größe über müßig fünf", "de") for i in range(5)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("thoughing")[0] == "en" and model.predict("ÜBERGRÖSSE müßte")[0] == "de"


def test_languages_may_have_any_name(spark):
    rows = [(i, word, lang) for i, (word, lang) in enumerate([("strength", "all"), ("müßig", "term"), ("acqua", "n_0")] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in identify(docs, fit_language_model(docs)).collect())


def test_odd_rows(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    rows = identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in rows if not (r.text or "").strip())
    assert identify(no_docs, fit_language_model(no_docs)).collect() == []
    assert fit_language_model(no_docs).predict("text") == ("und", 0.0)
