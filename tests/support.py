"""Test helpers for building and comparing DataFrames."""

import math
from contextlib import contextmanager

import duckdb

from tallyframe.queries import sql
from tallyframe.sources.tables import create_local_dataframe

P_VALUE_COLUMNS = {"p", "t_p", "r_p"}


def single_column_df(spark, data_type, values):
    """Create a DataFrame with a single column named ``x``."""
    return create_local_dataframe(
        spark, f"x {data_type}", [(value,) for value in values]
    )


def collect_values(df, column):
    """Collect the values of one column or expression, in row order."""
    return [row[0] for row in df.select(column).collect()]


def write_files(folder, files):
    """Write UTF-8 files to a folder without newline translation and return the folder's path."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode("utf-8"))
    return str(folder)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` contains the expected rows, ignoring order and floating-point error."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(
        (tuple(map(_to_python_scalar, row)) for row in expected), key=_row_sort_key
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    abs_tolerances = [
        1e-300 if name in P_VALUE_COLUMNS else tolerance for name in df.columns
    ]
    for actual_row, expected_row in zip(actual, expected):
        fields = zip(actual_row, expected_row, abs_tolerances, strict=True)
        assert all(
            _is_close(*field) for field in fields
        ), f"{actual_row} != {expected_row}"


def reference_f1(actual, predicted):
    """Compute the F1 score of class 1 from two pandas Series of 0/1 labels."""
    return 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum())


def f1_gain_over_baseline(predictions):
    """Return the F1 of ``predicted`` against ``actual``, minus the F1 of always predicting 1."""
    return reference_f1(predictions.actual, predictions.predicted) - reference_f1(
        predictions.actual, predictions.actual.notna()
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_python_scalar(value):
    """Convert a NumPy scalar to the Python value Spark would return, treating NaN as null."""
    value = value.item() if hasattr(value, "item") else value
    return None if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        (value is None, value if isinstance(value, float) else 0) for value in row
    ]


def _is_close(actual, expected, abs_tol):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=abs_tol)
    return actual == expected
