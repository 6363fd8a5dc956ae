"""Test the block-max index against brute-force search, and scores against held-out labels.

The "toxic" words here are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.block_max import BlockMaxIndex
from tallyframe.llm.tables import LABELS
from tallyframe.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import documents, edge_case_documents, words, write_corpus
from tests.support import assert_rows, collect_values

INSULTS = ["blurg", "snork", "fizzle", "grob"]


def labelled_rows(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        toxic = int(doc_id % 5 == 0)
        yield doc_id, " ".join(
            words(rng, 60) + rng.choices(INSULTS, k=2 * toxic)
        ), toxic


def random_unit_vectors(rng, count):
    vectors = rng.choice([0, 0, 0, 0, 0, 1, 2.5], (count, 12))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@pytest.fixture(scope="module")
def examples(spark):
    return create_local_dataframe(
        spark, "doc_id long, text string, toxic int", labelled_rows(1, 300)
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples, examples)


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_neighbours_match_brute_force_breaking_ties_by_lowest_index(k):
    rng = np.random.default_rng(10)
    vectors = random_unit_vectors(rng, 600)
    index = BlockMaxIndex(*vectors.nonzero(), vectors[vectors > 0], 12, block_size=4)
    for query in random_unit_vectors(rng, 100):
        cosines = (vectors @ query).round(12)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row]
        ]
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert list(neighbours) == expected
        np.testing.assert_allclose(similarities, cosines[expected])


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    weights = np.linspace(1, 0.1, 1000)
    index = BlockMaxIndex(np.arange(1000), np.zeros(1000, int), weights, 1, 10)
    scored = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda slices, query: scored.extend(slices) or original_score(slices, query),
    )
    assert list(index.nearest(np.array([0]), np.ones(1), 3)[0]) == [0, 1, 2]
    assert len(scored) == 3


def test_classifies_unseen_texts_and_reports_terms_and_neighbours(spark, model):
    rows = list(labelled_rows(2, 100))
    scored_df = score_toxicity(documents(spark, [text for _, text, _ in rows]), model)
    for row in scored_df.collect():
        assert abs(row.score - rows[row.doc_id][2]) < 0.1
        assert set(row.terms) == set(INSULTS) & set(row.text.split())
        assert all(
            neighbour.label == (neighbour.example % 5 == 0)
            for neighbour in row.neighbours
        )


def test_similarities_match_tf_idf_cosines_using_corpus_frequencies(examples, model):
    texts = collect_values(examples, "text")
    counts = np.array(
        [[text.split().count(term) for term in INSULTS] for text in texts]
    )
    vectors = np.where(counts, 1 + np.log(np.maximum(counts, 1)), 0)
    vectors *= 1 + np.log(301 / (1 + (counts > 0).sum(axis=0)))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for row in score_toxicity(examples.filter("toxic = 1"), model).collect():
        cosines = vectors @ vectors[row.doc_id]
        actual = [neighbour.similarity for neighbour in row.neighbours]
        np.testing.assert_allclose(actual, np.sort(cosines)[::-1][:15])
        np.testing.assert_allclose(
            actual, cosines[[neighbour.example for neighbour in row.neighbours]]
        )


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, examples):
    shared_text = " ".join(words(random.Random(3), 200))
    near_duplicates = [
        (1000 + i, f"{shared_text} grob snork {i}", 1) for i in range(200)
    ]
    train_df = examples.union(
        create_local_dataframe(spark, examples.schema, near_duplicates)
    )
    non_toxic_df = documents(
        spark, [text for _, text, toxic in labelled_rows(4, 100) if not toxic]
    )
    assert (
        max(
            collect_values(
                score_toxicity(non_toxic_df, fit_toxicity_model(train_df, train_df)),
                "score",
            )
        )
        < 0.5
    )


def test_edge_case_documents_score_low_with_and_without_examples(spark, model):
    docs = edge_case_documents(spark, "score", "terms", "label")
    unlabelled_df = docs.withColumn("toxic", F.lit(None).cast("int"))
    for fitted_model in (model, fit_toxicity_model(unlabelled_df, docs)):
        rows = score_toxicity(docs, fitted_model).collect()
        assert len(rows) == docs.count()
        assert all(0 <= row.score < 0.1 and row.neighbours == [] for row in rows)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows = list(labelled_rows(5, 120))
    docs = [(doc_id, text, None, None, None) for doc_id, text, _ in rows]

    def score_corpus(flipped_ids):
        labels = [
            (doc_id, 1, toxic ^ (doc_id in flipped_ids)) for doc_id, _, toxic in rows
        ]
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return queries.document_toxicity(spark, folder)

    baseline = score_corpus(set()).collect()
    assert_rows(
        score_corpus({row.doc_id for row in baseline if row.held_out}), baseline
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).filter("held_out")
    results = scored_df.join(LABELS.read(spark, large_dir), "doc_id").toPandas()
    positive_rates = results.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01
    assert results.score.mean() == pytest.approx(results.toxic.mean(), abs=0.02)
