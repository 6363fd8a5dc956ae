"""Data drift detection between a model's training data and the data to be scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import columns
from tallyframe.operators.contingency import contingency_stats_by_label
from tallyframe.operators.mean_tests import welch_ttest
from tallyframe.plans.reshaping import melt_levels


def find_unseen_levels(
    train: DataFrame, df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Return the categorical levels that occur in ``df`` but not in ``train``.

    Output columns: column_name, level, row_count and share (the fraction of all rows in ``df``).
    """
    return (
        melt_levels(_union_with_source_flag(train, df, cols), cols, ["_new"])
        .aggregate(
            ["level"], F.count("level").alias("row_count"), F.min("_new").alias("_new")
        )
        .filter((F.col("_new") == 1) & (F.col("row_count") > 0))
        .withColumn("share", F.col("row_count") / df.agg(F.count("*")).scalar())
        .select("column_name", "level", "row_count", "share")
    )


def run_drift_tests(
    train: DataFrame, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Test each column for drift, returning column_name, n_train, n_new, t_stat, p and v.

    Numeric columns use Welch's t-test (``df`` minus ``train``). Categorical columns use Cramer's V
    between the level and the source dataset.
    """
    combined_df = _union_with_source_flag(train, df, [*categorical, *numeric])
    numeric_drift = welch_ttest(combined_df, numeric, "_new", 1, 0).select(
        "column_name",
        F.col("n_second").alias("n_train"),
        F.col("n_first").alias("n_new"),
        "t_stat",
        "p",
    )
    n_new = F.zeroifnull(F.sum("positive_count")).alias("n_new")
    stats_df = contingency_stats_by_label(
        combined_df, categorical, "_new", extra=[n_new]
    )
    categorical_drift = stats_df.selectExpr(
        "column_name", "n - n_new AS n_train", "n_new", "v"
    )
    return numeric_drift.unionByName(categorical_drift, allowMissingColumns=True)


def _union_with_source_flag(
    train: DataFrame, df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    baseline_df = train.select(*columns(cols), F.lit(0).alias("_new"))
    return baseline_df.unionByName(df.select(*columns(cols), F.lit(1).alias("_new")))
