"""Census profiling queries: counts, summary statistics, rates and binning."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import census
from tallyframe.operators.binning import binned_rate, linear_trend, quantile_bins
from tallyframe.operators.boxes import find_outliers
from tallyframe.operators.cleaning import clean_strings, drop_missing, normalise_label
from tallyframe.operators.profiling import (
    contingency_table,
    group_means,
    missing_counts,
    overview,
    rate_by_group,
    value_counts,
)
from tallyframe.operators.quantiles import SKETCH_ACCURACY, describe_numeric


def census_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census size and the high-income percentage among labelled records."""
    records_df = census.with_label(census.RECORDS.read_as_stored(spark, data_dir))
    return overview(records_df, "label").withColumnRenamed(
        "positive_percent", "high_percent"
    )


def census_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or '?' values per census column, omitting columns that have none."""
    return missing_counts(
        clean_strings(census.RECORDS.read(spark, data_dir)), census.COLUMNS
    )


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned values of each string column, sorted by descending frequency."""
    cleaned_df = clean_strings(
        census.RECORDS.read(spark, data_dir), census.CATEGORICAL_COLUMNS
    )
    return value_counts(
        cleaned_df.withColumn("income", normalise_label("income")), census.TEXT_COLUMNS
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of each numeric column."""
    return describe_numeric(
        census.RECORDS.read(spark, data_dir), census.NUMERIC_COLUMNS
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per numeric column in one pass, shuffling only sketches."""
    records_df = census.RECORDS.read(spark, data_dir)
    return describe_numeric(
        records_df, census.NUMERIC_COLUMNS, accuracy=SKETCH_ACCURACY
    ).drop("mean", "std")


def income_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric column by income class."""
    labelled_df = census.filter_labelled(census.RECORDS.read(spark, data_dir))
    return group_means(labelled_df, ["label"], census.NUMERIC_COLUMNS)


def income_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-income rate per categorical level after lenient cleaning, lowest first."""
    cleaned_df = census.clean_leniently(census.RECORDS.read(spark, data_dir))
    return rate_by_group(
        cleaned_df, census.CATEGORICAL_COLUMNS, "high"
    ).withColumnRenamed("rate", "high_rate")


def occupation_country_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate respondents by occupation and native country, including zero-count cells."""
    crosstab_cols = ("occupation", "native_country")
    return contingency_table(
        clean_strings(census.RECORDS.read(spark, data_dir), crosstab_cols),
        *crosstab_cols
    )


def weight_decile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's exact population weight decile and its bin edges."""
    weights_df = census.RECORDS.read(spark, data_dir).select("record_id", "fnlwgt")
    return quantile_bins(weights_df, "fnlwgt")


def binned_income_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-income rate by decile of each numeric column and fit a linear trend."""
    labelled_df = census.filter_labelled(census.RECORDS.read(spark, data_dir))
    bins_df = binned_rate(labelled_df, census.NUMERIC_COLUMNS, "label")
    trend_df = linear_trend(
        bins_df, "mean_value", "positive_percent", by=["column_name"]
    )
    return trend_df.withColumnsRenamed(
        {"positive_percent": "high_percent", "fitted": "trend_percent"}
    )


def approx_weight_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-income rate by approximate decile of population weight."""
    labelled_df = census.filter_labelled(census.RECORDS.read(spark, data_dir))
    bins_df = binned_rate(
        labelled_df, ["fnlwgt"], "label", accuracy=SKETCH_ACCURACY
    ).drop("column_name")
    return bins_df.withColumnsRenamed(
        {"mean_value": "mean_weight", "positive_percent": "high_percent"}
    )


def hours_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents whose weekly hours fall outside the box plot whiskers for their sex."""
    records_df = drop_missing(
        census.RECORDS.read(spark, data_dir), ["native_country", "sex"]
    )
    hours_df = records_df.select("record_id", "sex", "hours_per_week")
    return find_outliers(hours_df, ["sex"], "hours_per_week")
