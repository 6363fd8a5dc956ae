"""Tests that splits and folds are correctly sized, pseudorandom and deterministic by key."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyframe.errors import TooManyLevelsError
from tallyframe.operators import splitting
from tallyframe.settings import MAX_CLASSES
from tallyframe.sources.tables import create_local_dataframe
from tests import support
from tests.support import assert_rows

CLASS_SIZES = st.lists(st.integers(1, 10**12), min_size=1, max_size=5)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=200)
@given(CLASS_SIZES)
def test_split_quotas_sum_to_test_size_and_are_proportional_within_one_row(sizes):
    quotas = [
        test_quota for test_quota, _ in splitting.split_quotas(sizes, Fraction(1, 5))
    ]
    assert sum(quotas) == math.ceil(Fraction(sum(sizes), 5))
    assert all(
        abs(q - Fraction(sum(quotas) * n, sum(sizes))) < 1
        for q, n in zip(quotas, sizes)
    )


@settings(max_examples=200)
@given(CLASS_SIZES, st.integers(2, 7))
def test_fold_quotas_are_balanced_per_class_and_overall(sizes, num_folds):
    quotas = np.array(splitting.fold_quotas(sizes, num_folds))
    assert quotas.sum(axis=1).tolist() == sizes
    assert np.ptp(quotas, axis=1).max() <= 1 and np.ptp(quotas.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    "assign", [splitting.stratified_split, splitting.stratified_folds]
)
def test_assignment_depends_only_on_keys_and_seed(people, either_size, assign):
    df = people.select("key", "label")
    baseline = sorted(assign(df, "label", "key").collect())
    assert_rows(
        assign(df.repartition(5).sortWithinPartitions("label"), "label", "key"),
        baseline,
    )
    assert sorted(assign(df, "label", "key", seed=1).collect()) != baseline


def test_folds_are_balanced_when_classes_are_smaller_than_fold_count(spark):
    df = create_local_dataframe(
        spark, "key string, label string", [("a", "x"), ("b", "y"), ("c", None)]
    )
    folds_df = splitting.stratified_folds(df, "label", "key").select("fold")
    assert_rows(folds_df, [(0,), (1,), (2,)])


def test_hash_split_is_stable_when_rows_are_added(spark):
    original_df, extended_df = (
        splitting.hash_split(spark.range(size), "id") for size in (200, 900)
    )
    assert set(original_df.collect()) <= set(extended_df.collect())


@pytest.mark.parametrize(
    ("max_rows", "balanced", "sizes"),
    [(50, False, [45, 4, 1]), (50, True, [23, 24, 3]), (5_000, False, [900, 80, 3])],
)
def test_stratified_sample_allocates_max_rows_across_classes(
    spark, max_rows, balanced, sizes
):
    df = spark.range(983).selectExpr("id", "int(id >= 900) + int(id >= 980) AS label")
    sample_df = splitting.stratified_sample(df, "label", "id", max_rows, balanced)
    assert_rows(sample_df.groupBy("label").count(), enumerate(sizes))


@pytest.mark.parametrize("size", [3, 30_000])
def test_max_classes_is_enforced_regardless_of_input_size(spark, size):
    df = spark.range(size).selectExpr("id", "id % 3 AS label")
    with support.settings(spark, {MAX_CLASSES.key: "2"}), pytest.raises(
        TooManyLevelsError
    ):
        splitting.stratified_split(df, "label", "id")
