"""Exact and approximate quantiles, computed together with the mean and dispersion.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead derives exact quantiles from a table of value counts, whose running sums are computed in
parallel, so neither a very large group nor a heavily skewed value is handled by a single task.

When ``accuracy`` is set, quantiles come from a single-pass sketch whose relative rank error is at
most ``1 / accuracy``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column, columns
from tallyframe.plans.ordering import with_running_sums
from tallyframe.plans.reshaping import (
    MeltedTable,
    melt_numbers,
    add_null_row_if_ungrouped,
)
from tallyframe.plans.staging import stage

# Bounds a quantile's rank error to 0.02 percent of the row count.
SKETCH_ACCURACY = 5_000


class NumericSummary(NamedTuple):
    """Per-column ``distributions``, plus the underlying ``values`` for further aggregation.

    ``values`` has the grouping columns, column_name, value, copies (the number of rows with this
    value) and positives (the sum of their labels). For exact quantiles it is the staged table of
    value counts, so whiskers or bins can be computed without rescanning the input.
    """

    distributions: DataFrame
    values: DataFrame


def summarize_numeric(
    df: DataFrame,
    cols: Sequence[str],
    num_bins: int,
    by: Sequence[str] = (),
    accuracy: int | None = None,
    label: str | None = None,
) -> NumericSummary:
    """Summarize ``cols`` in one scan, with one ``distributions`` row per group and column.

    Its columns are ``by``, column_name, missing_count, value_count, mean, squares (the sum of
    squared deviations) and edges: the ``num_bins + 1`` linearly interpolated quantiles that divide
    the values into equal-frequency bins, from the minimum to the maximum.
    """
    if num_bins < 1:
        raise ValueError("parts must be at least 1")
    if accuracy is None:
        counts = stage(count_values(df, cols, by, label))
        return NumericSummary(exact_distributions(counts, num_bins, by), counts)
    melted = _melt_values(df, cols, by, label)
    return NumericSummary(
        _approx_distributions(melted, num_bins, by, accuracy), melted.named()
    )


def describe_numeric(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Return ``by``, column_name, value_count, mean, std (sample), q1, median and q3."""
    std = F.expr("if(value_count > 1, sqrt(squares / (value_count - 1)), NULL) AS std")
    return summarize_numeric(df, cols, 4, by, accuracy).distributions.select(
        *columns(by), "column_name", "value_count", "mean", std, *quartile_columns()
    )


def quartile_columns() -> list[Column]:
    """Return expressions for q1, median and q3 of a distribution with four bins."""
    return [
        F.expr(f"edges[{i}] AS {name}")
        for i, name in enumerate(("q1", "median", "q3"), 1)
    ]


def count_values(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), label: str | None = None
) -> DataFrame:
    """Build ``NumericSummary.values`` with one row per distinct value, including null."""
    count_cols = ["copies", "positives"] if label else ["copies"]
    sums = [F.sum(name).alias(name) for name in count_cols]
    return _melt_values(df, cols, by, label).aggregate([*by, "value"], *sums)


def exact_distributions(
    staged_counts: DataFrame, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``NumericSummary.distributions`` from the staged output of ``count_values``."""
    keys = [*by, "column_name"]
    measures = {
        "count": F.expr("if(value IS NULL, 0, copies)"),
        "sum": F.expr("copies * value"),
    }
    mean = "try_divide(sum_total, count_total)"
    return (
        with_running_sums(staged_counts, keys, ["value"], measures)
        .groupBy(*columns(keys))
        .agg(
            F.expr("zeroifnull(sum(if(value IS NULL, copies, 0))) AS missing_count"),
            F.expr("max(count_total) AS value_count"),
            F.expr(f"max({mean}) AS mean"),
            F.expr(f"sum(copies * (value - {mean}) * (value - {mean})) AS squares"),
            F.array(*[_exact_quantile(i, num_bins) for i in range(num_bins + 1)]).alias(
                "edges"
            ),
        )
    )


def _melt_values(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], label: str | None
) -> MeltedTable:
    count_cols = {"copies": F.lit(1)} | ({"positives": column(label)} if label else {})
    padded_df = add_null_row_if_ungrouped(df.withColumns(count_cols), by)
    return melt_numbers(padded_df, cols, [*by, *count_cols])


def _exact_quantile(edge_index: int, num_bins: int) -> Column:
    """Build the aggregate for quantile ``edge_index / num_bins``, locating it with integer math.

    In floating point, 0.7 * 90 falls just short of 63 and would move a value into the wrong bin.
    """
    scaled_position = f"(count_total - 1) * {edge_index}"
    lower = f"max(if(count_before * {num_bins} <= {scaled_position}, value, NULL))"
    upper = (
        f"max(if((count_before - 1) * {num_bins} <= {scaled_position}, value, NULL))"
    )
    remainder = f"((max(count_total) - 1) * {edge_index} % {num_bins})"
    interpolated = f"{lower} + ({upper} - {lower}) * {remainder} / {num_bins}"
    return F.expr(f"if({remainder} = 0 OR {upper} = {lower}, {lower}, {interpolated})")


def _approx_distributions(
    melted: MeltedTable, num_bins: int, by: Sequence[str], accuracy: int
) -> DataFrame:
    quantiles = F.percentile_approx(
        "value", [i / num_bins for i in range(num_bins + 1)], accuracy
    )
    inner_edges = [quantiles[i] for i in range(1, num_bins)]
    return melted.aggregate(
        by,
        F.expr("count(copies) - count(value) AS missing_count"),
        F.expr("count(value) AS value_count"),
        F.expr("avg(value) AS mean"),
        F.expr("var_pop(value) * count(value) AS squares"),
        F.array(F.min("value"), *inner_edges, F.max("value")).alias("edges"),
    )
