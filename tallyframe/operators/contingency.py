"""Statistics for many sparse contingency tables at once, using only their non-empty cells.

With cell counts O, row totals R and column totals C, Pearson's statistic is
``n * (sum(O * O / (R * C)) - 1)``. Empty cells add nothing to the sum but are still accounted
for, so tables with millions of levels never need to be densified.

Both the by-pair and by-label query plans return one row per table with these columns:

* n, the number of rows with both values, and levels_a and levels_b, their distinct level counts;
* corrected, true for 2x2 tables, which use Yates' continuity correction;
* chi2, which is 0 if either column has a single level and null if there are no rows;
* v, Cramer's V without bias correction, which is null unless both columns have two or more levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import clamp
from tallyframe.functions.sql_text import column, columns
from tallyframe.plans.grouping import aggregate_groups
from tallyframe.plans.joins import null_safe_join
from tallyframe.plans.reshaping import (
    Pair,
    distinct_pair_columns,
    melt_levels,
    melt_pairs,
    text_array,
    add_null_row_if_ungrouped,
)

STATISTICS = ("n", "levels_a", "levels_b", "chi2", "corrected", "v")

# Values of chi2 / n below this are floating-point error and are treated as exact independence.
_ROUNDING_TOLERANCE = 4e-16


def contingency_stats_by_pair(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, column_a, column_b and the statistics for column pairs of any cardinality."""
    melted = melt_pairs(
        _with_row_weights(df, pairs, by), pairs, text_array, [*by, "_rows"]
    )
    group_keys = [*by, "_position"]
    cells_df = melted.rows.groupBy(*columns(group_keys), "_a", "_b").agg(
        F.expr("if(_a IS NULL OR _b IS NULL, NULL, sum(_rows)) AS _count")
    )
    totals_a_df = cells_df.groupBy(*columns(group_keys), "_a").agg(
        F.expr("sum(_count) AS _total_a")
    )
    totals_b_df = (
        null_safe_join(cells_df, totals_a_df, [*group_keys, "_a"])
        .groupBy(*columns(group_keys), "_b")
        .agg(
            F.expr("sum(_count) AS _total_b"),
            F.expr("sum(_count / _total_a * _count) AS _weighted"),
            F.expr("sum(_count / _total_a) AS _shares"),
            F.expr("min(_total_a) AS _smallest_a"),
        )
    )
    summary_df = totals_b_df.groupBy(*columns(group_keys)).agg(
        F.expr("zeroifnull(sum(_total_b)) AS n"),
        # The proportions within each level of a sum to 1, so their total is the level count.
        F.expr("zeroifnull(bigint(round(sum(_shares)))) AS levels_a"),
        F.expr("count(_total_b) AS levels_b"),
        F.expr("sum(_weighted / _total_b) - 1 AS _chi2_per_row"),
        F.expr("min(_smallest_a) AS _smallest_a"),
        F.expr("min(_total_b) AS _smallest_b"),
    )
    return _with_chi_square_stats(melted.with_names(summary_df))


def contingency_stats_by_label(
    df: DataFrame,
    cols: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return ``by``, column_name and the statistics of each column against a 0/1 or boolean label.

    Both class counts fit in one row per level, avoiding the join in ``contingency_stats_by_pair``.
    ``extra`` lists additional aggregates over those rows' level, row_count and positive_count.
    """

    def count_levels(input_df: DataFrame) -> DataFrame:
        return melt_levels(input_df, cols, [*by, "_label"]).aggregate(
            [*by, "level"],
            F.expr("if(level IS NULL, NULL, nullifzero(count(_label))) AS row_count"),
            F.expr("if(level IS NULL, NULL, sum(_label)) AS positive_count"),
        )

    labeled_df = add_null_row_if_ungrouped(
        df.withColumn("_label", column(label).cast("int")), by
    )
    counts_df = aggregate_groups(labeled_df, by, count_levels, width=len(cols))
    return contingency_stats_from_counts(counts_df, by, extra)


def contingency_stats_from_counts(
    counts_df: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``contingency_stats_by_label`` from each level's row_count and positive_count.

    row_count must be null for a level with no rows.
    """
    class_count_exprs = ("positive_count", "(row_count - positive_count)")
    class_totals = [F.expr(f"zeroifnull(sum({count}))") for count in class_count_exprs]
    chi2_terms = [
        F.expr(f"try_divide(sum({c} / row_count * {c}), sum({c}))")
        for c in class_count_exprs
    ]
    summary_df = counts_df.groupBy(*columns(by), "column_name").agg(
        F.expr("zeroifnull(sum(row_count)) AS n"),
        F.expr("count(row_count) AS levels_a"),
        sum((total > 0).cast("long") for total in class_totals).alias("levels_b"),
        (sum(chi2_terms) - 1).alias("_chi2_per_row"),
        F.expr("min(row_count) AS _smallest_a"),
        F.least(*class_totals).alias("_smallest_b"),
        *extra,
    )
    return _with_chi_square_stats(summary_df)


def _with_row_weights(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    """Add the ``_rows`` weight column.

    Categorical data is highly repetitive, so duplicate rows are pre-aggregated when they would
    otherwise be replicated across many pairs.
    """
    cols = distinct_pair_columns(pairs)
    if len(pairs) > len(cols):
        weighted_df = df.groupBy(columns([*by, *cols])).agg(F.count("*").alias("_rows"))
    else:
        weighted_df = df.withColumn("_rows", F.lit(1))
    return add_null_row_if_ungrouped(weighted_df, by)


def _with_chi_square_stats(summary_df: DataFrame) -> DataFrame:
    """Add chi2, corrected and v from the uncorrected _chi2_per_row and smallest marginal totals."""
    n = F.col("n").cast("double")
    chi2_per_row = F.col("_chi2_per_row")
    min_levels = F.least("levels_a", "levels_b")
    is_2x2 = F.expr("levels_a = 2 AND levels_b = 2")
    uncorrected_chi2 = F.when(
        chi2_per_row > _ROUNDING_TOLERANCE, n * chi2_per_row
    ).otherwise(0.0)

    # All four cells of a 2x2 table have the same absolute deviation from their expected counts,
    # and chi2 is that deviation squared, times the sum of the expected counts' reciprocals.
    p_a = F.col("_smallest_a") / n
    p_b = F.col("_smallest_b") / n
    reciprocal_sum = 1 / (n * p_a * (1 - p_a) * p_b * (1 - p_b))
    yates_chi2 = (
        F.greatest(F.sqrt(uncorrected_chi2 / reciprocal_sum) - 0.5, F.lit(0.0)) ** 2
        * reciprocal_sum
    )

    chi2 = (
        F.when(is_2x2, yates_chi2)
        .when(min_levels > 1, uncorrected_chi2)
        .when(n > 0, 0.0)
    )
    v = F.when(min_levels > 1, F.sqrt(F.col("chi2") / (n * (min_levels - 1))))
    stats_df = summary_df.withColumns({"chi2": chi2, "corrected": is_2x2})
    return stats_df.withColumn("v", clamp(v, 0.0, 1.0))
