"""Queries that load, validate, aggregate and summarise sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets import sales
from tallyframe.functions.dates import month_number, utc_date
from tallyframe.jobs.sales_loading import load_json_files
from tallyframe.jobs.sales_totals import (
    publish_json_file_totals,
    publish_record_totals,
    publish_valid_entry_totals,
)
from tallyframe.jobs.sales_validation import (
    export_validation_errors,
    export_valid_entries,
    validate_files,
)
from tallyframe.operators.binning import linear_trend
from tallyframe.operators.boxes import compute_box_plot_stats
from tallyframe.operators.cleaning import drop_missing
from tallyframe.operators.profiling import sum_by_group
from tallyframe.operators.quantiles import SKETCH_ACCURACY
from tallyframe.operators.validation import failure_rates
from tallyframe.sources.releases import resolve_output_folder


def sales_json_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load typed records from all parseable JSON uploads, numbered within each file."""
    files_df = sales.JSON_FILES.read(spark, data_dir)
    return load_json_files(
        files_df, resolve_output_folder(spark, output), key="upload_id"
    )


def sales_validation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the sales CSV files and return each row's status with its fields or errors."""
    results_df = validate_files(
        sales.CSV_LINES.read(spark, data_dir), resolve_output_folder(spark, output)
    )
    return results_df.select("file_id", "row_no", "accepted", *sales.FIELDS, "errors")


def sales_valid_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the entries that pass all validation rules to CSV and read them back."""
    return export_valid_entries(
        sales.ENTRIES.read(spark, data_dir), resolve_output_folder(spark, output)
    )


def sales_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all validation errors and their invalid inputs to JSON and read them back."""
    return export_validation_errors(
        sales.ENTRIES.read(spark, data_dir), resolve_output_folder(spark, output)
    )


def sales_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation failure rates by rule, field and UTC entry date."""
    entries_df = sales.ENTRIES.read(spark, data_dir).withColumn(
        "entry_date", utc_date("entered_at")
    )
    return failure_rates(entries_df, sales.VALIDATION_RULES, by=["entry_date"])


def sales_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish total sales by region and category, largest first."""
    return publish_record_totals(
        sales.RECORDS.read(spark, data_dir), resolve_output_folder(spark, output)
    )


def sales_json_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish total sales by region and category directly from the JSON uploads."""
    return publish_json_file_totals(
        sales.JSON_FILES.read(spark, data_dir), resolve_output_folder(spark, output)
    )


def sales_validated_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the totals of valid entries by month, region and category."""
    return publish_valid_entry_totals(
        sales.ENTRIES.read(spark, data_dir), resolve_output_folder(spark, output)
    )


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly totals and fit a linear trend to them."""
    records_df = drop_missing(sales.RECORDS.read(spark, data_dir), ["region", "amount"])
    totals_df = sum_by_group(records_df, ["region", "month"], "amount")
    points_df = drop_missing(
        totals_df.withColumn("x", month_number(F.col("month"))), ["x"]
    )
    return linear_trend(points_df, "x", "total", by=["region"]).select(
        "region", "month", "total", "slope", F.col("fitted").alias("trend_total")
    )


def sales_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of sale amounts by region."""
    records_df = drop_missing(sales.RECORDS.read(spark, data_dir), ["region"])
    return compute_box_plot_stats(records_df, ["region"], "amount")


def approx_sales_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of amounts by region and category from approximate quartiles."""
    group_cols = ["region", "category"]
    records_df = drop_missing(sales.RECORDS.read(spark, data_dir), group_cols)
    return compute_box_plot_stats(records_df, group_cols, "amount", SKETCH_ACCURACY)
