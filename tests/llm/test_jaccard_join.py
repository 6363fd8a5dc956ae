"""Test the LSH forest join against brute-force all-pairs Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm.components import connected_components
from tallyframe.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    find_jaccard_pairs,
)
from tallyframe.llm.lsh_forest import LSHForest
from tallyframe.llm.queries import near_duplicate_classes
from tallyframe.llm.tables import DOCUMENTS
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edge_case_documents, words
from tests.support import assert_rows, collect_values


def brute_force_similar_pairs(texts):
    def get_shingles(text):
        tokens = (text or "").lower().encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = {
        doc_id: shingles
        for doc_id, shingles in enumerate(map(get_shingles, texts))
        if shingles
    }
    for left, right in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            similarity := overlap
            / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
        ) >= 0.8:
            yield left, right, similarity


def reference_classes_and_pairs(texts):
    class_ids, pair_counts = list(range(len(texts))), [0] * len(texts)
    for left, right, _ in brute_force_similar_pairs(texts):
        low, high = sorted([class_ids[left], class_ids[right]])
        class_ids = [low if class_id == high else class_id for class_id in class_ids]
        pair_counts[left] += 1
        pair_counts[right] += 1
    return list(zip(itertools.count(), class_ids, pair_counts))


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = str(rng.random())
    return " ".join(edited)


@pytest.fixture(scope="module")
def texts():
    """Return shuffled texts for near-duplicate detection.

    Includes a large near-duplicate cluster, a long chain of overlapping texts, a pair with
    similarity exactly 0.8, duplicates and edge cases.
    """
    rng = random.Random(14)
    original = words(rng, 120)
    chain = words(rng, 300)
    pair = words(rng, 54)
    cluster = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(70)]
    windows = [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    pair_variants = [
        " ".join(pair),
        " ".join(pair[:44]),
        " ".join(pair[:43]),
        "\n".join(pair).upper(),
    ]
    return rng.sample(
        [*cluster, *windows, *pair_variants, *EDGE_CASE_TEXTS],
        99 + len(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize("block_bytes", [2**22, 30_000])
def test_classes_and_pair_counts_match_brute_force(spark, texts, block_bytes):
    joined = jaccard_join(documents(spark, texts), block_bytes=block_bytes)
    assert_rows(joined, reference_classes_and_pairs(texts))


def test_pairs_and_membership_cover_all_similar_pairs(spark, as_if_large, texts):
    pairs, membership = find_jaccard_pairs(documents(spark, texts), block_bytes=50_000)
    canonical_ids = dict(membership.collect())
    edges = {
        (*sorted([canonical_ids[a], canonical_ids[b]]), score)
        for a, b, score in brute_force_similar_pairs(texts)
    }
    assert_rows(pairs, [edge for edge in edges if edge[0] != edge[1]])


def test_sample_corpus_classes_match_brute_force(spark, small_dir):
    texts = collect_values(DOCUMENTS.read(spark, small_dir).orderBy("doc_id"), "text")
    assert_rows(
        near_duplicate_classes(spark, small_dir), reference_classes_and_pairs(texts)
    )


def test_prefix_length_decreases_to_meet_target_recall():
    rng = random.Random(15)
    originals = [words(rng, 54) for _ in range(300)]
    texts = pa.array(
        [" ".join(original[:size]) for original in originals for size in (54, 44)]
    )
    forests = [LSHForest(trees=8, recall=recall) for recall in (0.5, 0.9, 0.9999)]
    recalls = [
        len(forest.links(texts, np.arange(600)).first) / 300 for forest in forests
    ]
    assert [forest.meeting_prefix for forest in forests] == [10, 6, 1]
    assert 0.5 < recalls[0] < 0.7 and 0.87 < recalls[1] < recalls[2] == 1


@pytest.mark.parametrize("strangers", [0, 30, 60])
def test_similarities_are_exact_regardless_of_unrelated_text_count(strangers):
    rng = random.Random(17)
    original = words(rng, 150)
    texts = [
        apply_random_edits(rng, original[rng.randrange(9) :], rng.randrange(3))
        for _ in range(40)
    ]
    texts += [" ".join(words(rng, 30)) for _ in range(strangers)]
    edges = LSHForest().links(pa.array(texts), np.arange(len(texts)))
    assert sorted(zip(*edges)) == list(brute_force_similar_pairs(texts))


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(16).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in itertools.pairwise(nodes)]
    roots = connected_components(
        create_local_dataframe(spark, "node long, root long", [*edges, (91, 90)])
    )
    assert_rows(roots, [*[(node, 0) for node in range(1, 40)], (91, 90)])


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = edge_case_documents(spark, "origin", "stays", "words", "node")
    null_id_duplicate = docs.filter("doc_id = 8").withColumn(
        "doc_id", docs.doc_id + None
    )
    expected = {row for row in docs.collect() if row.doc_id != 4}
    assert_rows(drop_near_duplicates(docs.union(null_id_duplicate)), expected)


def test_duplicate_and_null_keys_are_treated_as_separate_rows(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A  b"), (5, "other"), (None, "alone")]
    joined = jaccard_join(
        create_local_dataframe(spark, "doc_id long, text string", rows)
    )
    assert_rows(
        joined, [(5, 5, 2), (5, 5, 2), (None, 5, 2), (5, 5, 0), (None, None, 0)]
    )
