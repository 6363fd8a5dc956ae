"""Incrementally update the history of the income report's correlations as census files arrive.

Each release stores ten ``moments`` rows per UTC month of collected_at. These are sufficient
statistics, so the month's raw records are not needed again. New records, including late-arriving
ones, are merged into the moments for their own month. The ``history`` table of cumulative
correlations through each month is then rebuilt from the moments alone.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import census
from tallyframe.functions.dates import utc_month
from tallyframe.jobs.loaded_files import FILES_PER_RUN, merge_new_files, merge_new_rows
from tallyframe.operators import correlation
from tallyframe.operators.cleaning import drop_missing
from tallyframe.sources.releases import Release, get_current_release

_MONTH_COLUMN = "through_month"


def ingest_records(records: DataFrame, output: str) -> DataFrame:
    """Merge records whose file_id has not been loaded yet and return the correlation history."""
    merge_new_rows(records, output, _merge)
    return get_current_release(records.sparkSession, output).read_table("history")


def ingest_folder(
    spark: SparkSession, folder: str, output: str, files_per_run: int = FILES_PER_RUN
) -> None:
    """Ingest new Parquet files from ``folder`` in batches of ``files_per_run``."""
    merge_new_files(spark, folder, spark.read.parquet, output, _merge, files_per_run)


def _merge(records: DataFrame, previous: Release | None, release: Release) -> None:
    cleaned_df = drop_missing(census.clean_leniently(records), ["collected_at"])
    with_month_df = cleaned_df.withColumn(_MONTH_COLUMN, utc_month("collected_at"))
    moments = correlation.pair_moments(
        with_month_df,
        correlation.distinct_pairs(census.MEASURE_COLUMNS),
        [_MONTH_COLUMN],
    )
    if previous:
        combined_moments = moments.unionByName(previous.read_table("moments"))
        moments = correlation.merge_moments(combined_moments, [_MONTH_COLUMN])
    cumulative_moments = correlation.accumulate_moments(
        release.write_table("moments", moments), _MONTH_COLUMN
    )
    release.write_table(
        "history",
        correlation.correlations_from_moments(cumulative_moments, [_MONTH_COLUMN]),
    )
