"""Test row-wise cleaning, label encoding and record validation."""

import math

import pytest

from tallyframe.datasets import sales
from tallyframe.datasets.census import INCOME_CLASSES
from tallyframe.errors import MissingColumnsError, UnknownLabelsError
from tallyframe.operators import cleaning, validation
from tallyframe.queries.cleaning import income_label_encodings
from tallyframe.sources.tables import create_local_dataframe
from tests.support import assert_rows, single_column_df, collect_values


def test_conform_columns_trims_names_and_reports_missing_columns_sorted(spark):
    df = create_local_dataframe(spark, "` age ` int, extra int", [])
    assert cleaning.conform_columns(df, ["age"]).columns == ["age", "extra"]
    with pytest.raises(MissingColumnsError, match="Age, race, sex"):
        cleaning.conform_columns(df, ["sex", "age", "race", "Age"])


def test_encode_label_and_flag_equals_differ_on_trailing_dots_and_invalid_labels(spark):
    labels_df = single_column_df(
        spark, "string", [">50K", " >50K.", "<=50K", "other", None]
    )
    lenient_df = cleaning.encode_label(labels_df, "x", INCOME_CLASSES, strict=False)
    assert collect_values(lenient_df, "label") == [1, 1, 0, None, None]
    assert collect_values(cleaning.flag_equals(labels_df, "x", ">50K"), "flag") == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_strict_encoding_reports_unknown_labels(spark):
    labels_df = single_column_df(spark, "string", [">50K", None, "b.", "a", "b"])
    with pytest.raises(UnknownLabelsError) as exc_info:
        cleaning.encode_label(labels_df, "x", INCOME_CLASSES)
    assert exc_info.value.labels == ["a", "b", None]
    assert collect_values(
        cleaning.encode_label(labels_df.limit(1), "x", INCOME_CLASSES), "label"
    ) == [1]


def test_nan_is_treated_as_missing(spark):
    df = create_local_dataframe(
        spark, "id int, x double, y boolean", [(1, math.nan, True), (2, 0.5, True)]
    )
    assert_rows(cleaning.select_cohort(df, "y", True, "x"), [(0.5,)])
    features_df = cleaning.select_features(
        df, cleaning.ColumnRoles("id", [], ["x"], "y")
    )
    assert list(map(tuple, features_df.collect())) == [(1, None, 1), (2, 0.5, 1)]


def test_every_record_is_valid_or_reported_with_errors(spark):
    records_df = create_local_dataframe(
        spark,
        "id int, month string, region string, amount string, category string",
        [
            (1, "2025-01", " north", " 12e1 ", "tools"),
            (2, "soon", "south", "0.5", " "),
            (3, "", "south", "7", "tools"),
            (4, "2025-01", None, "0", None),
            (5, "2025-01", "south", "NaN", None),
        ],
    )
    assert_rows(
        validation.valid_records(records_df, sales.VALIDATION_RULES),
        [(1, "2025-01", " north", 120.0, "tools"), (2, "soon", "south", 0.5, None)],
    )
    assert collect_values(
        validation.invalid_records(records_df, sales.VALIDATION_RULES), "errors"
    ) == [
        "month:value_error",
        "region:value_error;amount:greater_than",
        "amount:float_parsing",
    ]
    assert_rows(
        validation.field_errors(records_df, sales.VALIDATION_RULES, ["id"]).filter(
            "id = 4"
        ),
        [
            (4, "region", "value_error", None, "region must not be blank"),
            (4, "amount", "greater_than", "0", "amount must be greater than 0"),
        ],
    )
    assert (
        collect_values(
            validation.failure_rates(records_df, sales.VALIDATION_RULES), "failure_rate"
        )
        == [0.2] * 4
    )
