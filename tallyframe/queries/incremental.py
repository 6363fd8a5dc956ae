"""Incrementally updated results. Each query replays its source table as two loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets import census, sales
from tallyframe.functions.dates import utc_date
from tallyframe.jobs.incremental_correlations import ingest_records
from tallyframe.jobs.incremental_sales import ingest_lines
from tallyframe.sources.releases import resolve_output_folder


def incremental_sales_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum valid sales by month and region, ingesting the older CSV files and then all files."""
    lines_df = sales.CSV_LINES.read(spark, data_dir)
    output = resolve_output_folder(spark, output)
    cutoff_file_id = lines_df.agg(F.avg("file_id")).collect()[0][0]
    ingest_lines(lines_df.filter(F.col("file_id") <= cutoff_file_id), output)
    return ingest_lines(lines_df, output)


def incremental_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cumulative correlations by month, with a backfill and then a latest-month load.

    Each month of the table is ingested as a separate file.
    """
    records_df = census.RECORDS.read(spark, data_dir)
    output = resolve_output_folder(spark, output)
    month = F.trunc(utc_date("collected_at"), "month")
    batches_df = records_df.withColumn("file_id", month).filter(
        F.isnotnull("collected_at")
    )
    latest_month = batches_df.agg(F.max("file_id")).collect()[0][0]
    ingest_records(batches_df.filter(F.col("file_id") < latest_month), output)
    return ingest_records(batches_df, output)
