"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import census, sales
from tallyframe.datasets.audits import AUDITS
from tallyframe.jobs.income_classifier import train_logistic
from tallyframe.sources.releases import (
    get_current_release,
    find_latest_release,
    resolve_output_folder,
)
from tallyframe.streaming import audits as audit_streams
from tallyframe.streaming import census as census_streams
from tallyframe.streaming import sales as sales_streams
from tallyframe.streaming.sinks import await_all


def stream_sales_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming sales entries and return each entry's status with its amount or errors."""
    output = resolve_output_folder(spark, output)
    await_all(
        sales_streams.start_validation(sales.ENTRIES.stream(spark, data_dir), output)
    )
    results_df = sales_streams.read_validation_outcomes(spark, output)
    return results_df.select("entry_id", "accepted", "amount", "errors")


def stream_sales_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly totals by region and category from a stream with late and duplicate sales."""
    output = resolve_output_folder(spark, output)
    await_all(sales_streams.start_totals(sales.RECORDS.stream(spark, data_dir), output))
    return get_current_release(spark, output).read_table(sales_streams.TOTALS_TABLE)


def stream_sales_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest JSON uploads into the sales records table and return the per-upload ingestion log."""
    output = resolve_output_folder(spark, output)
    files_df = sales.JSON_FILES.stream(spark, data_dir)
    await_all(sales_streams.start_json_ingest(files_df, output, key="upload_id"))
    reader = spark.read.schema(
        "upload_id long, record_count long, total long, status string"
    )
    upload_log_df = reader.parquet(f"{output}/{sales_streams.UPLOADS}")
    return upload_log_df.select("upload_id", "status", "record_count", "total")


def stream_weekly_income_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute high-income rates by education level and interview week, including late records."""
    output = resolve_output_folder(spark, output)
    await_all(
        census_streams.start_weekly_rates(
            census.RECORDS.stream(spark, data_dir), output
        )
    )
    return get_current_release(spark, output).read_table(census_streams.RATES)


def stream_welch_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the report's Welch's t-tests incrementally, reading each record only once."""
    output = resolve_output_folder(spark, output)
    await_all(
        census_streams.start_welch_tests(census.RECORDS.stream(spark, data_dir), output)
    )
    return get_current_release(spark, output).read_table(census_streams.TESTS)


def stream_intake_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the intake stream with a logistic regression model, training it first if absent."""
    output = resolve_output_folder(spark, output)
    model_dir = f"{output}/classifier"
    if not find_latest_release(spark, model_dir):
        train_logistic(census.RECORDS.read(spark, data_dir), model_dir)
    intake_df = census.INTAKE.stream(spark, data_dir)
    await_all(census_streams.start_scoring(intake_df, model_dir, output))
    return spark.read.parquet(f"{output}/{census_streams.PREDICTIONS}")


def stream_daily_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion counts, accuracy and F1 from deduplicated audits."""
    output = resolve_output_folder(spark, output)
    await_all(audit_streams.start_daily_scores(AUDITS.stream(spark, data_dir), output))
    return get_current_release(spark, output).read_table(audit_streams.SCORES)
