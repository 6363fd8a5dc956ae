"""Report metrics in a single long-format table: section, subject, metric and value."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import round_half_even
from tallyframe.functions.sql_text import column
from tallyframe.operators.correlation import correlation_matrix
from tallyframe.operators.mean_tests import welch_ttest
from tallyframe.operators.profiling import top_group_from_rates
from tallyframe.operators.quantiles import describe_numeric
from tallyframe.plans.reshaping import explode_rows
from tallyframe.plans.staging import stage

SUMMARY_METRICS = ("mean", "std", "q1", "median", "q3")


def figures(
    df: DataFrame, section: str, subject: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``df`` into one report row per input row and entry in ``metrics``."""
    metric_rows = explode_rows(
        {"metric": name, "value": value.cast("double")}
        for name, value in metrics.items()
    )
    return df.select(
        F.lit(section).alias("section"),
        subject.cast("string").alias("subject"),
        metric_rows,
    )


def matrix_to_metrics(matrix: DataFrame, section: str, value: Column) -> DataFrame:
    """Convert each cell of a (column_a, column_b) matrix to a report row."""
    return matrix.select(
        F.lit(section).alias("section"),
        F.col("column_a").alias("subject"),
        F.col("column_b").alias("metric"),
        value.alias("value"),
    )


def combine_metrics(*sections: DataFrame) -> DataFrame:
    """Union the report sections into one DataFrame."""
    return functools.reduce(DataFrame.unionByName, sections)


def group_label_stats(df: DataFrame, group: str, label: str) -> DataFrame:
    """Stage all_rows, row_count (labelled rows), positives and rate per level, including null."""
    stats_df = df.groupBy(column(group)).agg(
        F.count("*").alias("all_rows"),
        F.count(column(label)).alias("row_count"),
        F.sum(column(label)).alias("positives"),
        F.avg(column(label)).alias("rate"),
    )
    return stage(stats_df)


def analysis_report(
    df: DataFrame,
    numeric: Sequence[str],
    group: str,
    label: str,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Compute report metrics for a 0/1 label (1 is 'high', 0 is 'low'), rounded for display.

    The sections are 'overview', 'summary', 'correlation', 'ttest' and 'top_<group>'. The first and
    last are derived from ``group_label_stats``; pass ``tallies`` to reuse a precomputed result.
    """
    tallies = group_label_stats(df, group, label) if tallies is None else tallies
    overview = tallies.selectExpr(
        "zeroifnull(sum(all_rows)) AS row_count",
        "try_divide(100 * sum(positives), sum(row_count)) AS positive_percent",
    )

    def round_col(name: str, digits: int) -> Column:
        return round_half_even(F.col(name), digits)

    overview_metrics = {
        "rows": F.col("row_count"),
        "high_percent": round_col("positive_percent", 1),
    }
    summary_metrics = {name: round_col(name, 2) for name in SUMMARY_METRICS}
    ttest_metrics = {
        "t": round_col("t_stat", 2),
        "p": F.col("p"),
        "mean_high": round_col("mean_first", 1),
        "mean_low": round_col("mean_second", 1),
        "significant": F.col("significant"),
    }
    top_metrics = {"high_rate": F.col("rate")}
    subject = F.col("column_name")
    return combine_metrics(
        figures(overview, "overview", F.lit("all"), overview_metrics),
        figures(describe_numeric(df, numeric), "summary", subject, summary_metrics),
        matrix_to_metrics(
            correlation_matrix(df, numeric), "correlation", round_col("r", 3)
        ),
        figures(welch_ttest(df, numeric, label, 1, 0), "ttest", subject, ttest_metrics),
        figures(
            top_group_from_rates(tallies, group),
            f"top_{group}",
            column(group),
            top_metrics,
        ),
    )
