"""Job that measures relationships between census columns for a four-panel dashboard."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.datasets import census
from tallyframe.operators.association import (
    matrix_from_pairs,
    triangular_pairs,
    compute_pair_associations,
    ranking_from_pairs,
)
from tallyframe.operators.boxes import compute_box_plot_stats
from tallyframe.operators.cleaning import conform_columns, drop_missing
from tallyframe.operators.correlation import correlation_matrix
from tallyframe.operators.reporting import combine_metrics, figures, matrix_to_metrics
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.staging import stage
from tallyframe.sources.releases import publish

# Columns ranked by their association with income, listed in tie-break order.
RANKED_COLUMNS = (
    "relationship",
    "marital_status",
    "education",
    "occupation",
    "sex",
    "workclass",
    "race",
    "native_country",
)
PAIRED_COLUMNS = tuple(
    name for name in census.CATEGORICAL_COLUMNS if name != "native_country"
)


def publish_relationships(records: DataFrame, output: str) -> DataFrame:
    """Apply lenient cleaning, then publish and return ``panels`` (panel, subject, metric, value).

    The panels are 'correlation' (between numeric measures), 'income' (categorical columns ranked
    by association with income), 'pairs' (pairwise association, to reveal redundant categorical
    columns) and 'hours_box' (box plot statistics of working hours by sex).
    """
    cleaned = census.clean_leniently(conform_columns(records, census.COLUMNS))
    builders = [
        partial(build, cleaned)
        for build in (
            _build_correlation_panel,
            _build_association_panels,
            _build_hours_panel,
        )
    ]
    panels = combine_metrics(*run_concurrently(records.sparkSession, builders))
    return publish(output, panels=panels.withColumnRenamed("section", "panel"))[
        "panels"
    ]


def _build_correlation_panel(cleaned: DataFrame) -> DataFrame:
    return matrix_to_metrics(
        correlation_matrix(cleaned, census.MEASURE_COLUMNS), "correlation", F.col("r")
    )


def _build_association_panels(cleaned: DataFrame) -> DataFrame:
    """Build both Cramer's V panels ('income' and 'pairs') from a single scan."""
    pairs = [(name, "income") for name in RANKED_COLUMNS] + triangular_pairs(
        PAIRED_COLUMNS
    )
    associations = stage(compute_pair_associations(cleaned, pairs))
    is_income_pair = F.col("column_b") == "income"
    ranking = ranking_from_pairs(associations.filter(is_income_pair), RANKED_COLUMNS)
    metrics = {"v": F.col("v"), "place": F.col("place")}
    return combine_metrics(
        figures(ranking, "income", F.col("column_name"), metrics),
        matrix_to_metrics(
            matrix_from_pairs(associations.filter(~is_income_pair)), "pairs", F.col("v")
        ),
    )


def _build_hours_panel(cleaned: DataFrame) -> DataFrame:
    box_stats = compute_box_plot_stats(
        drop_missing(cleaned, ["sex"]), ["sex"], "hours_per_week"
    )
    metrics = {
        **{name: F.col(name) for name in ("q1", "median", "q3")},
        "low": F.col("whisker_low"),
        "high": F.col("whisker_high"),
        "outliers": F.col("outlier_count"),
    }
    return figures(box_stats, "hours_box", F.col("sex"), metrics)
