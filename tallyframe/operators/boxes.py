"""Box plot statistics and IQR-based outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column, columns
from tallyframe.operators.cleaning import drop_missing
from tallyframe.operators.quantiles import quartile_columns, summarize_numeric
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage

# Fences lie this many interquartile ranges below Q1 and above Q3 (Tukey, 1977).
IQR_MULTIPLIER = 1.5


def compute_box_plot_stats(
    df: DataFrame, by: Sequence[str], col: str, accuracy: int | None = None
) -> DataFrame:
    """Return ``by``, value_count, q1, median, q3, whisker_low, whisker_high and outlier_count.

    Each whisker ends at the most extreme value within its fence, but never inside the box. If
    ``accuracy`` is set, the quartiles are approximate and the rest is exact given those quartiles.
    """
    distributions_df, values_df = summarize_numeric(
        drop_missing(df, [col]), [col], 4, by, accuracy
    )
    agg_exprs = [
        "sum(copies) AS value_count",
        "max(q1) AS q1",
        "max(median) AS median",
        "max(q3) AS q3",
        "least(min(value) FILTER (WHERE value >= _lower), max(q1)) AS whisker_low",
        "greatest(max(value) FILTER (WHERE value <= _upper), max(q3)) AS whisker_high",
        "sum(if(value < _lower OR value > _upper, copies, 0)) AS outlier_count",
    ]
    joined_df = lookup_join(values_df, _compute_fences(distributions_df, by), by)
    return joined_df.groupBy(*columns(by)).agg(*map(F.expr, agg_exprs))


def find_outliers(
    df: DataFrame, by: Sequence[str], col: str, accuracy: int | None = None
) -> DataFrame:
    """Return rows strictly outside their group's fences, with side ('low' or 'high') and fence."""
    non_null_df = drop_missing(df, [col])
    fences_df = _compute_fences(
        summarize_numeric(non_null_df, [col], 4, by, accuracy).distributions, by
    )
    value = column(col)
    lower = F.col("_lower")
    upper = F.col("_upper")
    joined_df = lookup_join(
        non_null_df, fences_df.select(*columns(by), lower, upper), by
    )
    return joined_df.filter(~value.between(lower, upper)).select(
        *columns(df.columns),
        F.when(value < lower, "low").otherwise("high").alias("side"),
        F.when(value < lower, lower).otherwise(upper).alias("fence"),
    )


def _compute_fences(distributions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        raise ValueError("A box plot needs at least one grouping column")
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    quartiles_df = distributions_df.select(*columns(by), *quartile_columns())
    return stage(
        quartiles_df.withColumns(
            {"_lower": q1 - fence_offset, "_upper": q3 + fence_offset}
        )
    )
