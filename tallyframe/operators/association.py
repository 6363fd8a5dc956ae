"""Chi-square statistics and Cramer's V between categorical columns.

Yates' continuity correction is applied to 2x2 tables. V is not bias-corrected and is null if either
column has fewer than two levels. Any number of columns or pairs is computed in a single scan.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column, columns
from tallyframe.operators.contingency import (
    STATISTICS,
    contingency_stats_from_counts,
    contingency_stats_by_label,
    contingency_stats_by_pair,
)
from tallyframe.plans.reshaping import Pair, explode_rows, mirror_pairs


def chi_square(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the chi-square statistic over rows where both columns are non-null.

    Returns ``by``, n, levels_a, levels_b, chi2 and corrected. chi2 is 0 if either column has a
    single level, and null if there are no rows.
    """
    stats_df = compute_pair_associations(df, [(a, b)], by)
    return stats_df.select(
        *columns(by), "n", "levels_a", "levels_b", "chi2", "corrected"
    )


def cramers_v(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute Cramer's V, returning ``by``, n, levels_a, levels_b, chi2 and v.

    Pass the higher-cardinality column as ``a``.
    """
    stats_df = compute_pair_associations(df, [(a, b)], by)
    return stats_df.select(*columns(by), "n", "levels_a", "levels_b", "chi2", "v")


def association_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return column_a, column_b, n and v for every ordered pair; v is 1 on the diagonal."""
    return matrix_from_pairs(compute_pair_associations(df, triangular_pairs(cols)))


def rank_associations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Rank columns by association with ``target``, returning column_name, n, chi2, v and place.

    The weakest association ranks first and undefined ones last; ties keep the order of ``cols``.
    """
    return ranking_from_pairs(
        compute_pair_associations(df, [(name, target) for name in cols]), cols
    )


def triangular_pairs(cols: Sequence[str]) -> list[Pair]:
    """Return the column pairs in the upper triangle of a symmetric matrix, diagonal included."""
    return list(itertools.combinations_with_replacement(cols, 2))


def matrix_from_pairs(stats_df: DataFrame) -> DataFrame:
    """Build ``association_matrix`` from ``compute_pair_associations`` over ``triangular_pairs``."""
    v = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(F.col("v"))
    return mirror_pairs(stats_df.select("column_a", "column_b", "n", v.alias("v")))


def ranking_from_pairs(stats_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Build ``rank_associations`` from ``compute_pair_associations`` over column-target pairs."""
    # Round so that floating-point error does not break ties between equal associations.
    strength_order = F.round("v", 12).asc_nulls_last()
    input_order = F.array_position(F.lit(list(cols)), F.col("column_a"))
    rank = F.row_number().over(
        Window.partitionBy("column_b").orderBy(strength_order, input_order)
    )
    return stats_df.select(
        F.col("column_a").alias("column_name"),
        "n",
        _chi2_where_v_is_defined(),
        "v",
        rank.cast("long").alias("place"),
    )


def compute_pair_associations(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, column_a, column_b, n, levels_a, levels_b, chi2, corrected and v per pair.

    Avoids a join when all pairs have the same boolean column as their second element.
    """
    cols, (target, *other_targets) = zip(*pairs)
    if set(other_targets) <= {target} and dict(df.dtypes)[target] == "boolean":
        pair_name_cols = {"column_a": F.col("column_name"), "column_b": F.lit(target)}
        stats_df = contingency_stats_by_label(df, cols, target, by).withColumns(
            pair_name_cols
        )
    else:
        stats_df = contingency_stats_by_pair(df, pairs, by)
    return stats_df.select(*columns(by), "column_a", "column_b", *STATISTICS)


def compute_label_associations(
    df: DataFrame, cols: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's association with a 0/1 label.

    Returns ``by``, column_name, n, chi2 (null when v is null) and v.
    """
    stats_df = contingency_stats_by_label(df, cols, label, by)
    return stats_df.select(
        *columns(by), "column_name", "n", _chi2_where_v_is_defined(), "v"
    )


def missingness_bias(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Measure whether each column's null rate differs between the classes of a 0/1 label.

    Returns column_name, missing_count, present_count, rate_missing and rate_present (the positive
    rate among null and non-null rows, respectively), chi2 and v.
    """

    def build_level_aggs(level_name: str) -> list[Column]:
        is_level = F.col("level") == level_name
        row_count, positive_count = (
            F.sum(F.when(is_level, F.col(c))) for c in ("row_count", "positive_count")
        )
        return [
            F.zeroifnull(row_count).alias(f"{level_name}_count"),
            (positive_count / row_count).alias(f"rate_{level_name}"),
        ]

    def count_labels(label_col: Column) -> Column:
        return F.array(F.count(label_col), F.zeroifnull(F.sum(label_col)))

    # Count all columns' nulls in one wide aggregation, so only its single row has to be unpivoted.
    label_col = column(label).cast("int")
    null_counts = F.array(
        *[count_labels(F.when(column(name).isNull(), label_col)) for name in cols]
    )
    totals_df = df.agg(count_labels(label_col).alias("all"), null_counts.alias("gaps"))
    name_col = F.get(F.lit(list(cols)), "index").alias("column_name")
    count_templates = {"missing": "gap[{0}]", "present": "all[{0}] - gap[{0}]"}
    level_rows = explode_rows(
        {
            "level": level,
            "row_count": F.nullifzero(F.expr(template.format(0))),
            "positive_count": F.expr(template.format(1)),
        }
        for level, template in count_templates.items()
    )
    counts_df = totals_df.select(
        "all", F.posexplode("gaps").alias("index", "gap")
    ).select(name_col, level_rows)
    metric_cols = ["missing_count", "present_count", "rate_missing", "rate_present"]
    stats_df = contingency_stats_from_counts(
        counts_df, extra=[*build_level_aggs("missing"), *build_level_aggs("present")]
    )
    return stats_df.select("column_name", *metric_cols, _chi2_where_v_is_defined(), "v")


def _chi2_where_v_is_defined() -> Column:
    return F.expr("if(v IS NULL, NULL, chi2) AS chi2")
