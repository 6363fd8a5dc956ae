"""Correlations, hypothesis tests and associations between census columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets import census
from tallyframe.jobs.variable_relationships import RANKED_COLUMNS
from tallyframe.operators import association, correlation
from tallyframe.operators.cleaning import clean_strings
from tallyframe.operators.mean_tests import point_biserial


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of numeric columns from pairwise-complete rows."""
    return correlation.correlation_matrix(
        census.RECORDS.read(spark, data_dir), census.NUMERIC_COLUMNS
    )


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test of high vs. low earners for each numeric column."""
    records_df = census.with_label(census.RECORDS.read(spark, data_dir))
    return census.compute_income_gap_tests(records_df, census.NUMERIC_COLUMNS, "label")


def point_biserial_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's point-biserial correlation with income, and its p-value."""
    records_df = census.with_label(census.RECORDS.read(spark, data_dir))
    return point_biserial(records_df, "label", census.NUMERIC_COLUMNS)


def sex_income_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic for the independence of sex and income class."""
    return association.chi_square(
        _read_with_income_class(spark, data_dir), "sex", "is_high"
    ).withColumnsRenamed({"levels_a": "sex_levels", "levels_b": "label_levels"})


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of cleaned categorical columns.

    A value near 1 indicates a redundant feature.
    """
    cleaned_df = clean_strings(
        census.RECORDS.read(spark, data_dir), census.CATEGORICAL_COLUMNS
    )
    return association.association_matrix(cleaned_df, census.CATEGORICAL_COLUMNS)


def income_association_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cleaned categorical columns by association with the income class, weakest first."""
    return association.rank_associations(
        _read_with_income_class(spark, data_dir), RANKED_COLUMNS, "is_high"
    )


def _read_with_income_class(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = census.clean_strictly(census.RECORDS.read(spark, data_dir))
    return cleaned_df.withColumn("is_high", F.col("label") == 1)
