"""Pearson correlations over pairwise complete rows, from moments that can be stored and merged."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.functions.numbers import clamp
from tallyframe.functions.sql_text import column, columns
from tallyframe.plans.grouping import aggregate_groups
from tallyframe.plans.reshaping import (
    Pair,
    melt_pairs,
    mirror_pairs,
    number_array,
    add_null_row_if_ungrouped,
)


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, column_a, column_b, n and r for every ordered pair, including the diagonal."""
    pairs = list(itertools.combinations_with_replacement(cols, 2))
    return mirror_pairs(correlations_from_moments(pair_moments(df, pairs, by), by))


def pairwise_correlations(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Like ``correlation_matrix``, but return each pair of distinct columns once, in input order."""
    pairs = distinct_pairs(cols)
    moments_df = aggregate_groups(
        df, by, lambda input_df: pair_moments(input_df, pairs, by), width=len(pairs)
    )
    return correlations_from_moments(moments_df, by)


def distinct_pairs(cols: Sequence[str]) -> list[Pair]:
    """Return each pair of distinct column names once, preserving input order."""
    return list(itertools.combinations(cols, 2))


def pair_moments(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Compute sufficient statistics for correlation over rows where both columns are present.

    A single scan returns ``by``, column_a, column_b, n, products (sum of products of deviations),
    and for each side s in a and b: mean_s, squares_s (sum of squared deviations), min_s and max_s.
    """
    agg_exprs = [
        "regr_count(_b, _a) AS n",
        "regr_sxy(_b, _a) AS products",
        *_moment_expressions("a", "b"),
        *_moment_expressions("b", "a"),
    ]
    melted = melt_pairs(add_null_row_if_ungrouped(df, by), pairs, number_array, by)
    return melted.aggregate(by, *map(F.expr, agg_exprs))


def merge_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``pair_moments`` of a few disjoint sets of rows into the moments of their union."""
    keys = [*by, "column_a", "column_b"]
    return _merge_moments_over_window(
        moments_df, Window.partitionBy(*columns(keys))
    ).dropDuplicates(keys)


def accumulate_moments(moments_df: DataFrame, period: str) -> DataFrame:
    """Compute cumulative ``pair_moments`` by merging each period with all earlier ones."""
    return _merge_moments_over_window(
        moments_df, Window.partitionBy("column_a", "column_b").orderBy(column(period))
    )


def correlations_from_moments(
    moments_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, column_a, column_b, n and r; r is null if either column is constant."""
    # Floating-point error can give a constant column a tiny variance, so check its range instead.
    both_vary = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    raw_r = F.try_divide("products", F.sqrt(F.col("squares_a") * F.col("squares_b")))
    clamped_r = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(
        clamp(raw_r, -1.0, 1.0)
    )
    r = F.when(both_vary, clamped_r).alias("r")
    return moments_df.select(*columns(by), "column_a", "column_b", "n", r)


def _merge_moments_over_window(moments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's moments with the pooled moments of its window frame (Chan et al., 1979)."""
    n = F.col("n")

    def window_sum(value: Column) -> Column:
        return F.sum(value).over(window)

    def merge_comoment(comoment_col: str, mean_x: Column, mean_y: Column) -> Column:
        mean_correction = F.try_divide(
            window_sum(n * mean_x) * window_sum(n * mean_y), window_sum(n)
        )
        return window_sum(F.col(comoment_col) + n * mean_x * mean_y) - mean_correction

    # Shift the means by the first non-null mean to avoid catastrophic cancellation on large values.
    reference_means = {
        side: F.first(f"mean_{side}", ignorenulls=True).over(window) for side in "ab"
    }
    shifted_df = moments_df.withColumns(
        {f"_{s}": F.col(f"mean_{s}") - reference_means[s] for s in "ab"}
    )
    pooled = {
        "n": window_sum(n),
        "products": merge_comoment("products", F.col("_a"), F.col("_b")),
    }
    for side in "ab":
        shifted_mean = F.col(f"_{side}")
        pooled[f"mean_{side}"] = F.try_divide(
            window_sum(n * F.col(f"mean_{side}")), window_sum(n)
        )
        pooled[f"squares_{side}"] = merge_comoment(
            f"squares_{side}", shifted_mean, shifted_mean
        )
        pooled[f"min_{side}"] = F.min(f"min_{side}").over(window)
        pooled[f"max_{side}"] = F.max(f"max_{side}").over(window)
    return shifted_df.withColumns(pooled).select(*columns(moments_df.columns))


def _moment_expressions(side: str, other_side: str) -> list[str]:
    value_expr = f"if(_{other_side} IS NULL, NULL, _{side})"
    return [
        f"avg({value_expr}) AS mean_{side}",
        f"regr_sxx(_{other_side}, _{side}) AS squares_{side}",
        f"min({value_expr}) AS min_{side}",
        f"max({value_expr}) AS max_{side}",
    ]
