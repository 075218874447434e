"""Tests for language identification on held-out texts. The languages defined here are synthetic."""

import zlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pitchframe.llm import jobs, language
from pitchframe.llm.language import LanguageSettings, fit_languages, predict_languages
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

# The language "two" is written in two alphabets.
ALPHABETS = [("one", "abcdefgh"), ("two", "mnopqrst"), ("two", "αβγδεζηθ")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 2 + n, alphabet), lang)
        for lang, alphabet in ALPHABETS
        for n in range(120)
    ]
    return fit_languages(
        create_documents_df(spark, rows), LanguageSettings(sample_per_language=50)
    )


def collect_predictions(spark, model, texts):
    rows = (
        predict_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_identifies_every_language_cluster_at_any_text_length(spark, model):
    for num_words in (3, 100, 20_000):
        texts = [
            generate_text(999, num_words, alphabet).upper() for _, alphabet in ALPHABETS
        ]
        assert collect_predictions(spark, model, texts) == [
            (lang, False) for lang, _ in ALPHABETS
        ]


def test_rejects_outliers_and_marks_texts_without_letters_undetermined(spark, model):
    outlier, *non_alphabetic = collect_predictions(
        spark, model, [generate_text(0, 100, "жзийклмн"), None, "", "12 😀 _"]
    )
    assert outlier in (("one", True), ("two", True))
    assert non_alphabetic == [("und", True)] * 3


def test_job_meets_held_out_accuracy_and_keeps_clean_documents(spark, medium_dir):
    predictions = {
        row.doc_id: row for row in jobs.identify_languages(spark, medium_dir).collect()
    }
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir)}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert sum(
        predictions[doc_id].lang_pred == true_labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    clean_ids = [
        label["doc_id"] for label in read_rows(medium_dir, "labels") if label["quality"]
    ]
    assert not any(predictions[doc_id].rejected for doc_id in clean_ids)


def test_pruning_mislabeled_centroids_removes_most_errors(spark, medium_dir):
    docs = jobs.read_corpus(spark, medium_dir)
    noisy_label = F.when((F.col("lang") == "en") & (F.col("doc_id") % 5 == 0), "es")

    def count_errors():
        fitted_model = fit_languages(
            docs.withColumn("lang", F.coalesce(noisy_label, "lang"))
        )
        return predict_languages(docs, fitted_model).filter("lang <> lang_pred").count()

    with patch.object(language, "_calibrated", lambda model, *_: model):
        errors_without_pruning = count_errors()
    assert count_errors() < errors_without_pruning / 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "score", "rejected"
    )
    fitted_model = fit_languages(docs)
    corpora.assert_conflicting_columns_preserved(predict_languages(docs, fitted_model))
    assert predict_languages(docs, fitted_model).count() == len(make_edge_case_rows())
    filtered_docs = language.drop_unrecognized(docs, fitted_model)
    assert filtered_docs.columns == docs.columns
    ids = [row.doc_id for row in filtered_docs.filter("score = 'mine'").take(7)]
    assert ids == [1, 1, 2, 2, None, None, 6]


def test_learns_language_from_identical_texts(spark):
    docs = create_documents_df(spark, [(n, "only text", "xx") for n in range(500)])
    fitted_model = fit_languages(docs, LanguageSettings(sample_per_language=2))
    assert collect_predictions(spark, fitted_model, ["only text"]) == [("xx", False)]


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = fit_languages(create_documents_df(spark, []))
    assert collect_predictions(spark, empty_model, ["words", "1"]) == [
        ("und", False),
        ("und", True),
    ]
    assert collect_predictions(spark, empty_model, []) == []
