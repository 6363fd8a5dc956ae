"""Queries that clean the census data and compare strict and lenient cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets import census
from tallyframe.functions.text import clean_text
from tallyframe.jobs.census_loading import build_feature_table
from tallyframe.operators import association
from tallyframe.operators.cleaning import (
    clean_strings,
    select_cohort,
    find_unknown_labels,
)
from tallyframe.operators.profiling import positive_rates
from tallyframe.sources.releases import resolve_output_folder


def census_clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the census string columns and replace '?' with null."""
    return clean_strings(
        census.RECORDS.read(spark, data_dir).select("record_id", *census.TEXT_COLUMNS)
    )


def income_label_encodings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode income as 0/1 under both cleaning modes. If ``strict``, fail on unknown values."""
    encoded_df = census.with_high_income_flag(
        census.with_label(census.RECORDS.read(spark, data_dir), strict)
    )
    return encoded_df.select(
        "record_id",
        F.col("label").alias("strict_label"),
        F.col("high").alias("lenient_flag"),
    )


def income_unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted income values that match neither class, with their counts."""
    return find_unknown_labels(
        census.RECORDS.read(spark, data_dir), "income", census.INCOME_CLASSES
    )


def income_cohort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population weights of the high-income cohort."""
    records_df = census.with_label(census.RECORDS.read(spark, data_dir))
    return select_cohort(records_df, "label", 1, "fnlwgt", keep=["record_id"])


def census_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table of labelled records: key, cleaned categoricals, numerics, label."""
    records_df = census.RECORDS.read_as_stored(spark, data_dir)
    return build_feature_table(records_df, resolve_output_folder(spark, output))


def cleaning_recipe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count and high-income rate per work class under strict and lenient cleaning."""
    records_df = census.RECORDS.read(spark, data_dir)
    strict_df = census.filter_labelled(records_df).select(
        F.lit("strict").alias("recipe"),
        clean_text("workclass").alias("workclass"),
        F.col("label").alias("high"),
    )
    lenient_df = census.clean_leniently(records_df).select(
        F.lit("lenient").alias("recipe"), "workclass", "high"
    )
    rates_df = positive_rates(
        strict_df.unionByName(lenient_df), ["recipe", "workclass"], "high"
    )
    return rates_df.withColumnsRenamed(
        {"positive_count": "high_count", "rate": "high_rate"}
    )


def missingness_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feature's missingness is associated with income.

    If it is, dropping rows with missing values would bias an analysis.
    """
    cleaned_df = census.clean_strictly(census.RECORDS.read(spark, data_dir))
    bias_df = association.missingness_bias(
        cleaned_df, census.NUMERIC_COLUMNS + census.CATEGORICAL_COLUMNS, "label"
    )
    return bias_df.withColumnsRenamed(
        {"rate_missing": "high_rate_missing", "rate_present": "high_rate_present"}
    )
