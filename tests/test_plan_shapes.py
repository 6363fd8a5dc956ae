"""Test that executed plans scan once, prune columns, push down filters and shuffle no raw rows."""

import re

import pytest

from tallyframe import queries
from tests.support import settings


def executed_plan(spark, query_name, data_dir):
    """Run a query and return its final physical plan after adaptive query execution."""
    df = queries.get_query(query_name)(spark, data_dir)
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_numeric_quartiles",
        "association_matrix",
        "classification_report",
        "correlation_matrix",
        "district_associations",
        "district_occupation_cramers_v",
        "district_welch_tests",
        "missingness_bias",
        "sales_reject_summary",
        "top_education_by_district",
    ],
)
def test_query_uses_single_scan_and_built_in_aggregates(spark, small_dir, name):
    plan = executed_plan(spark, name, small_dir)
    assert plan.count("FileScan") == 1
    assert "partial_" in plan
    assert not re.search("Python|CartesianProduct|NestedLoop|Window", plan)


@pytest.mark.parametrize(
    "name",
    [
        "balanced_weights",
        "hours_outlier_rows",
        "impute_medians",
        "one_hot_encode",
        "out_of_fold_features",
        "stratified_split",
        "weight_decile_rows",
    ],
)
def test_fitted_statistics_are_applied_without_shuffle(spark, small_dir, name):
    assert "ShuffleQueryStage" not in executed_plan(spark, name, small_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(spark, "binary_scores", small_dir)
    assert (
        "PushedFilters: [IsNotNull(model_name), In(actual, [0,1]), In(predicted, [0,1])]"
        in plan
    )
    assert "ReadSchema: struct<model_name:string,actual:int,predicted:int>" in plan
