"""Test language identification on held-out texts, unknown scripts and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.language import drop_rejected, fit_language_model, identify_language
from tallyframe.llm.tables import DOCUMENTS
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import (
    SYLLABLES,
    documents,
    edge_case_documents,
    random_prose,
    words,
)
from tests.support import collect_values

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(11)
    languages = ["ka"] * 150 + ["ol"] * 30 + ["zh"] * 10
    rows = [
        (doc_id, random_prose(rng, 8, language), language)
        for doc_id, language in enumerate(languages)
    ]
    return create_local_dataframe(
        spark, SCHEMA, [*rows, *rows[:5], (None, None, "xx"), (7, "kari", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_rows=90)


def test_identifies_short_texts_in_rare_languages(spark, model):
    rng = random.Random(12)
    rows = [
        (0, " ".join(words(rng, 4, language)).upper(), language)
        for language in [*SYLLABLES] * 30
    ]
    predictions = identify_language(
        create_local_dataframe(spark, SCHEMA, rows), model
    ).collect()
    assert model.languages == ["ka", "ol", "zh"]
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_rejects_unknown_scripts(spark, model):
    docs = documents(
        spark, ["한국어 문장 입니다 " * 50, "Ελληνικό κείμενο", "kari tomu shiwa"]
    )
    assert collect_values(drop_rejected(docs, model), "doc_id") == [2]
    assert set(collect_values(identify_language(docs, model), "lang_pred")) <= set(
        model.languages
    )


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(training.repartition(5), max_rows=90)
    np.testing.assert_array_equal(refitted_model.embeddings, model.embeddings)


def test_rejection_meets_target_precision_for_similar_languages(spark):
    rng = random.Random(13)

    def make_dataset():
        rows = []
        for doc_id in range(2_000):
            language, shared_words = "ab"[doc_id % 2], words(
                rng, round(64 ** rng.random())
            )
            doc_words = [
                language * 3 if rng.random() < 0.2 else word for word in shared_words
            ]
            rows.append((doc_id, " ".join(doc_words), language))
        return create_local_dataframe(spark, SCHEMA, rows)

    fitted_model = fit_language_model(make_dataset(), max_false_rejections=0.5)
    predictions = identify_language(make_dataset(), fitted_model).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert is_correct[~predictions.rejected].mean() > 0.97 > is_correct.mean()
    assert predictions.rejected.mean() < 0.5
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)


def test_label_noise_does_not_cause_false_rejections(spark):
    rng = random.Random(14)
    languages = ["ka", "ol"] * 300
    texts = [random_prose(rng, 3, language) for language in languages]
    labels = [rng.choice([language] * 9 + ["ka", "ol"]) for language in languages]
    docs = create_local_dataframe(spark, SCHEMA, zip(range(600), texts, labels))
    assert drop_rejected(docs, fit_language_model(docs)).count() > 590


def test_texts_without_letters_are_undetermined(spark, model):
    docs = edge_case_documents(spark, "score", "rejected", "lang_pred")
    rows = identify_language(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert drop_rejected(docs, model).schema == docs.schema


def test_model_fitted_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123", None]).withColumn("lang", F.lit(None))
    for training_df in (docs, docs.limit(0)):
        assert collect_values(
            drop_rejected(docs, fit_language_model(training_df)), "doc_id"
        ) == [0]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions.join(DOCUMENTS.read(spark, medium_dir), "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.98
    assert rows.rejected.mean() < 0.01
