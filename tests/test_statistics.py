"""Hand-checkable tests for profiling, correlations, hypothesis tests, associations and scores."""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import association, correlation, profiling
from tallyframe.sources.tables import create_local_dataframe
from tests.support import assert_rows

NUMBERS = ["score", "hours-a week", "label"]


def observations_from_counts(spark, counts):
    """Expand a contingency table into a DataFrame with one (a, b) row per observation."""
    rows = [
        (a, b)
        for a, row in enumerate(counts)
        for b, n in enumerate(row)
        for _ in range(n)
    ]
    return create_local_dataframe(spark, "a int, b int", rows)


def two_sample_df(spark, sample_a, sample_b):
    return create_local_dataframe(
        spark,
        "g int, x double",
        [(1, x) for x in sample_a] + [(0, x) for x in sample_b],
    )


def test_missing_counts_match_pandas(people, people_frame):
    null_counts = people_frame.isna().sum()
    assert_rows(
        profiling.missing_counts(people, people.columns),
        null_counts[null_counts > 0].items(),
    )


def test_contingency_table_includes_zero_count_cells(spark, either_size):
    contingency_df = profiling.contingency_table(
        observations_from_counts(spark, [[2, 0], [0, 1]]), "a", "b"
    )
    assert_rows(contingency_df, [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 1)])


def test_top_group_by_rate_breaks_ties_by_smallest_level(spark):
    top_df = profiling.top_group_by_rate(
        observations_from_counts(spark, [[3, 0], [2, 4], [1, 2]]), "a", "b"
    )
    assert_rows(top_df, [(1, 6, 2 / 3)])


def test_correlations_match_pandas(people, people_frame):
    expected = [(a, b, r) for (a, b), r in people_frame[NUMBERS].corr().stack().items()]
    assert_rows(correlation.correlation_matrix(people, NUMBERS).drop("n"), expected)


def test_constant_column_has_null_correlation_regardless_of_partitioning(people):
    df = people.withColumn("tenth", F.lit(0.1)).repartition(7)
    assert_rows(
        correlation.pairwise_correlations(df, ["key", "tenth"]),
        [("key", "tenth", 900, None)],
    )


def test_correlations_from_merged_moments_match_full_dataset(people):
    df = people.withColumns({"period": F.col("key") % 5, "score": F.col("score") + 1e8})
    moments_df = correlation.pair_moments(
        df, correlation.distinct_pairs(NUMBERS), ["period"]
    )
    merged_df = correlation.accumulate_moments(moments_df, "period").filter(
        "period = 4"
    )
    expected = correlation.pairwise_correlations(people, NUMBERS).collect()
    assert_rows(
        correlation.correlations_from_moments(merged_df), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("target_type", ["int", "boolean"])
@pytest.mark.parametrize(
    ("counts", "chi2", "v"),
    [
        ([[10, 20], [30, 15]], 6.752232, math.sqrt(6.752232 / 75)),
        ([[5, 5], [5, 6]], 0.0, 0.0),
        ([[5, 0], [0, 5], [0, 5]], 15.0, 1.0),
        ([[1, 2], [7, 14], [11, 22]], 0.0, 0.0),
        ([[3, 4]], 0.0, None),
        ([[3], [4]], 0.0, None),
        ([], None, None),
    ],
)
def test_chi_square_applies_yates_correction_only_to_2x2_tables(
    spark, target_type, counts, chi2, v
):
    df = observations_from_counts(spark, counts).withColumn(
        "b", F.col("b").cast(target_type)
    )
    result = association.cramers_v(df, "a", "b").first()
    assert (result.chi2, result.v) == pytest.approx((chi2, v))


def test_chi_square_does_not_overflow_on_large_counts(spark):
    df = spark.range(2_000_000).selectExpr("id % 2 AS a", "id % 2 AS b")
    result = association.chi_square(df, "a", "b").first()
    assert result.corrected
    assert result.chi2 == pytest.approx(4 * (500_000 - 0.5) ** 2 / 500_000, rel=1e-12)


def test_grouped_label_associations_match_cramers_v(people, either_size):
    expected_df = association.cramers_v(people, "colour", "label", ["group"]).select(
        "group", "n", "v"
    )
    actual_df = association.compute_label_associations(
        people, ["colour"], "label", ["group"]
    )
    assert_rows(actual_df.select("group", "n", "v"), expected_df.collect())


def test_association_matrix_detects_redundant_column(people):
    df = people.withColumn("copy", F.upper("colour"))
    cells = association.association_matrix(df, ["colour", "copy", "size"]).collect()
    v_by_pair = {(cell.column_a, cell.column_b): cell.v for cell in cells}
    assert len(cells) == 9
    assert all(
        0 <= value == v_by_pair[b, a] <= 1 for (a, b), value in v_by_pair.items()
    )
    assert (
        math.isclose(v_by_pair["colour", "copy"], 1)
        and v_by_pair["colour", "size"] < 0.2
    )
