"""Test quality signals against a Python reference and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.quality import (
    LabellingRule,
    fit_label_model,
    score_quality,
    compute_text_signals,
)
from tallyframe.llm.tables import LABELS
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    random_prose,
    words,
)
from tests.support import assert_rows

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_signals(text):
    tokens = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b\n", "a\t", "\n", "#é ", " \n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size)) for size in range(120)],
    ]
    expected = [
        (doc_id, *reference_signals(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        compute_text_signals(documents(spark, texts)).select("doc_id", *SIGNALS),
        expected,
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(2)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    signals = create_local_dataframe(
        spark, "a int, b int, c int, d int", votes.tolist()
    )
    model = fit_label_model(
        signals, [LabellingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_tolerates_one_failed_rule_but_not_several(spark):
    rng = random.Random(3)
    menus = [" | ".join(word * 2 for word in words(rng, 40)) for _ in range(10)]
    uppercase_text = random_prose(rng, 6).upper()
    texts = [uppercase_text, *menus, *[random_prose(rng, 6) for _ in range(60)]]
    first, *others = score_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert first.votes.count(-1) == 1 and first.good
    assert [row.good for row in others] == [False] * 10 + [True] * 60


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    scored = score_quality(
        documents(spark, [random_prose(rng, size) for size in range(3, 60)])
    )
    assert scored.filter("NOT good").isEmpty()


def test_scores_edge_case_rows_and_computes_signals_without_python_udfs(spark):
    docs = edge_case_documents(spark, "n_words", "words", "votes", "good")
    assert not re.search(
        "Python|Arrow", compute_text_signals(docs)._jdf.queryExecution().toString()
    )
    rows = score_quality(docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert not any(row.good for row in rows if row.n_words == 0)
    assert score_quality(docs.limit(0)).isEmpty()


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    labels = LABELS.read(spark, medium_dir)
    labelled_df = queries.document_quality(spark, medium_dir).join(labels, "doc_id")
    keep_rate_by_label = (
        labelled_df.filter("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1
    assert labelled_df.filter("base_failed AND kept").isEmpty()
