"""Per-district versions of the report's analyses, for districts of any size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.datasets import census
from tallyframe.operators.association import cramers_v, compute_label_associations
from tallyframe.operators.cleaning import clean_strings, drop_missing
from tallyframe.operators.correlation import pairwise_correlations
from tallyframe.operators.profiling import top_group_by_rate
from tallyframe.operators.quantiles import describe_numeric

_DISTRICT_KEY = ("district_id",)


def district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's row count, high-income percentage and statistics per measure."""
    cleaned_df = census.clean_leniently(_read_records_with_district(spark, data_dir))
    # Summarise the flag as an extra measure to get the row count and rate from the same scan.
    summary_df = describe_numeric(
        cleaned_df, [*census.MEASURE_COLUMNS, "high"], _DISTRICT_KEY
    )
    is_flag = F.col("column_name") == "high"
    row_count, high_rate = (
        F.max(F.when(is_flag, F.col(name))).over(Window.partitionBy(*_DISTRICT_KEY))
        for name in ("value_count", "mean")
    )
    return summary_df.select(
        *_DISTRICT_KEY,
        "column_name",
        row_count.alias("row_count"),
        (high_rate * 100).alias("high_percent"),
        *["value_count", "mean", "std", "q1", "median", "q3"],
    ).filter(~is_flag)


def district_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests of high vs. low earners per district.

    The p-values are not corrected for multiple comparisons.
    """
    cleaned_df = census.clean_leniently(_read_records_with_district(spark, data_dir))
    return census.compute_income_gap_tests(
        cleaned_df, census.MEASURE_COLUMNS, "high", _DISTRICT_KEY
    )


def district_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measures in each district."""
    cleaned_df = census.clean_leniently(_read_records_with_district(spark, data_dir))
    return pairwise_correlations(cleaned_df, census.MEASURE_COLUMNS, _DISTRICT_KEY)


def district_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cleaned categorical column's association with income class per district."""
    cleaned_df = census.clean_strictly(_read_records_with_district(spark, data_dir))
    return compute_label_associations(
        cleaned_df, census.CATEGORICAL_COLUMNS, "label", _DISTRICT_KEY
    )


def top_education_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education level with the highest high-income rate in each district."""
    cleaned_df = census.clean_leniently(_read_records_with_district(spark, data_dir))
    return top_group_by_rate(
        cleaned_df, "education", "high", _DISTRICT_KEY
    ).withColumnRenamed("rate", "high_rate")


def district_occupation_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V between district and occupation."""
    cleaned_df = clean_strings(
        _read_records_with_district(spark, data_dir), ["occupation"]
    )
    return cramers_v(cleaned_df, "district_id", "occupation").withColumnsRenamed(
        {"levels_a": "district_levels", "levels_b": "occupation_levels"}
    )


def _read_records_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(census.RECORDS.read(spark, data_dir), _DISTRICT_KEY)
