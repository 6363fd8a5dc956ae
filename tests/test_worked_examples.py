"""Operator tests on a small, hand-checkable dataset with ties, nulls and dotted column names."""

import math

import pytest
from tallyframe.operators import (
    association,
    boxes,
    cleaning,
    drift,
    preparation,
    profiling,
)
from tallyframe.sources.tables import create_local_dataframe
from tests.support import assert_rows

KEY, KIND, SIZE, LABEL = NAMES = "row.id", "iris.kind", "sepal.length", "is.large"
SCHEMA = f"`{KEY}` int, `{KIND}` string, `{SIZE}` double, `{LABEL}` int"


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (1, "b", 1, 0),
        (2, "b", 2, 1),
        (3, "a", None, 0),
        (4, "a", 3, 0),
        (5, None, 10, 1),
    ]
    return create_local_dataframe(spark, SCHEMA, [*rows, (6, "c", math.nan, 0)])


@pytest.fixture(scope="module")
def new(spark):
    return create_local_dataframe(
        spark, SCHEMA, [(7, None, None, 0), (8, "z", 4, 0), (9, "b", 8, 0)]
    )


def test_value_counts_break_ties_by_level(train):
    expected = [(KIND, "a", 2, 1), (KIND, "b", 2, 2), (KIND, "c", 1, 3)]
    assert_rows(profiling.value_counts(train, [KIND]), expected)


def test_group_means_skip_missing_values(train):
    means_df = profiling.group_means(train, [KIND], [SIZE]).drop("column_name")
    assert_rows(
        means_df, [("a", 1, 3.0), ("b", 2, 1.5), ("c", 0, None), (None, 1, 10.0)]
    )


def test_group_totals_break_ties_by_key(train):
    totals_df = profiling.ranked_group_totals(train.limit(5), [KIND], SIZE)
    assert_rows(totals_df, [(None, 1, 10.0, 1), ("a", 2, 3.0, 2), ("b", 2, 3.0, 3)])


def test_rank_associations_breaks_ties_by_input_order(train):
    ranked_df = association.rank_associations(train, [SIZE, KIND, KEY], LABEL)
    weakest_row = (KIND, 5, 1.875, math.sqrt(0.375), 1)
    assert_rows(ranked_df, [weakest_row, (SIZE, 5, 5.0, 1.0, 2), (KEY, 6, 6.0, 1.0, 3)])


def test_unknown_labels_sort_nulls_last(train):
    unknown_df = cleaning.find_unknown_labels(train, KIND, {"a": 0})
    assert_rows(unknown_df, [(1, "b", 2), (2, "c", 1), (3, None, 1)])


def test_impute_mode_breaks_ties_by_smallest_level(train, new):
    assert_rows(
        preparation.impute_mode(train, new, [KIND]).limit(1), [(7, "a", None, 0)]
    )


def test_impute_median_interpolates_for_even_count(train, new):
    imputed_df = preparation.impute_median(train, new, [SIZE])
    assert_rows(imputed_df.limit(2), [(7, None, 2.5, 0, 1), (8, "z", 4.0, 0, 0)])


def test_one_hot_encodes_missing_and_unseen_levels_as_all_zeros(train, new):
    expected = [(7, KIND, 3, None), (8, KIND, 3, None), (9, KIND, 3, 1)]
    assert_rows(preparation.one_hot(train, new, [KIND], KEY), expected)


def test_standardize_uses_population_stddev(train, new):
    scaled_df = preparation.standardize(train, new, [SIZE]).drop(KIND, LABEL)
    assert_rows(scaled_df, [(7, None), (8, 0.0), (9, 4 / math.sqrt(12.5))])


def test_balanced_weights_give_each_class_equal_total_weight(train):
    weights_df = preparation.balanced_weights(train, LABEL).drop(KEY, KIND, SIZE)
    assert_rows(weights_df, [(0, 0.75)] * 4 + [(1, 1.5)] * 2)


def test_missingness_bias_applies_continuity_correction(train):
    chi2 = 6 * (4 - 3) ** 2 / (1 * 5 * 2 * 4)
    with_nulls = (KIND, 1, 5, 1.0, 0.2, chi2, math.sqrt(chi2 / 6))
    without_nulls = (KEY, 0, 6, None, 1 / 3, None, None)
    assert_rows(
        association.missingness_bias(train, [KIND, KEY], LABEL),
        [with_nulls, without_nulls],
    )


def test_unseen_level_share_is_relative_to_all_new_rows(train, new):
    assert_rows(drift.find_unseen_levels(train, new, [KIND]), [(KIND, "z", 1, 1 / 3)])


def test_drift_tests_use_welch_t_test_and_cramers_v(train, new):
    t_stat = (6 - 4) / math.sqrt(8 / 2 + 50 / 3 / 4)
    v = math.sqrt(8 / 15)
    drift_df = drift.run_drift_tests(train, new, [KIND], [SIZE]).drop("p")
    assert_rows(drift_df, [(SIZE, 4, 2, t_stat, None), (KIND, 5, 2, None, v)])


def test_large_table_plans_support_dotted_column_names(train, as_if_large):
    assert boxes.compute_box_plot_stats(train, [LABEL], SIZE).count() == 2
