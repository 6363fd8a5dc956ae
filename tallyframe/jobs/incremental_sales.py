"""Incrementally aggregate monthly sales totals by region, counting each CSV file exactly once.

Each release stores the ``totals`` table. Invalid lines from each run are appended to a
``quarantine`` folder alongside the releases, so they are retained when old releases expire.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets import sales
from tallyframe.jobs.loaded_files import (
    FILES_PER_RUN,
    LOADED_FILES_TABLE,
    merge_new_files,
    merge_new_rows,
)
from tallyframe.jobs.sales_totals import TOTALS_TABLE, aggregate_sales
from tallyframe.operators.validation import invalid_records, valid_records
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.sources.releases import Release, get_current_release

_GROUP_KEYS = ("month", "region")


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Merge files not yet loaded and return the totals. ``lines`` must contain complete files."""
    merge_new_rows(lines, output, partial(_merge, output))
    return get_current_release(lines.sparkSession, output).read_table(TOTALS_TABLE)


def add_folder(
    spark: SparkSession, folder: str, output: str, files_per_run: int = FILES_PER_RUN
) -> None:
    """Ingest new files from ``folder`` in batches of ``files_per_run``."""
    read_fn = partial(sales.read_csv_lines, spark)
    merge_new_files(
        spark, folder, read_fn, output, partial(_merge, output), files_per_run
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the invalid lines of all loaded files, excluding aborted runs to avoid duplicates."""
    committed_runs = (
        get_current_release(spark, output)
        .read_table(LOADED_FILES_TABLE)
        .select("run")
        .distinct()
    )
    return lookup_join(
        spark.read.parquet(f"{output}/quarantine"), committed_runs, ["run"]
    )


def _merge(
    output: str, lines: DataFrame, previous: Release | None, release: Release
) -> None:
    entries = sales.parse_entries(lines)
    totals_df = aggregate_sales(
        valid_records(entries, sales.VALIDATION_RULES), _GROUP_KEYS
    )
    if previous:
        grouped_totals = totals_df.unionByName(
            previous.read_table(TOTALS_TABLE)
        ).groupBy(*_GROUP_KEYS)
        totals_df = grouped_totals.agg(
            *[F.sum(name).alias(name) for name in ("sale_count", "total")]
        )
    invalid_df = invalid_records(entries, sales.VALIDATION_RULES)
    write_tasks = [
        partial(release.write_table, TOTALS_TABLE, totals_df),
        partial(invalid_df.write.parquet, f"{output}/quarantine/run={release.name}"),
    ]
    run_concurrently(release.spark, write_tasks)
