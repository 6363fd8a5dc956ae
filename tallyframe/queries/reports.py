"""Queries that publish census reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import census
from tallyframe.datasets.census_files import LINES, parse_deliveries, readable_rows
from tallyframe.jobs.income_report import publish_education_rates, publish_report
from tallyframe.jobs.variable_relationships import publish_relationships
from tallyframe.jobs.weight_analysis import publish_weight_analysis
from tallyframe.sources.releases import resolve_output_folder


def income_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the income report: overview, summary, correlations, tests and top education level."""
    records_df = census.RECORDS.read_as_stored(spark, data_dir)
    return publish_report(records_df, resolve_output_folder(spark, output))


def income_by_education_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish high-income rates by education level, lowest first, from CSV files with headers."""
    records_df = readable_rows(
        parse_deliveries(LINES.read(spark, data_dir).filter("headed"))
    )
    return publish_education_rates(records_df, resolve_output_folder(spark, output))


def variable_relationships_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish correlations, categorical associations (with income and pairwise) and hours by sex."""
    records_df = census.RECORDS.read_as_stored(spark, data_dir)
    return publish_relationships(records_df, resolve_output_folder(spark, output))


def weight_analysis_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the population weight vs. income analysis: two tests, decile rates and trend line."""
    records_df = census.RECORDS.read_as_stored(spark, data_dir)
    return publish_weight_analysis(records_df, resolve_output_folder(spark, output))
