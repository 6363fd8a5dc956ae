"""Sales aggregation jobs. Each job publishes and returns the ``totals`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.datasets import sales
from tallyframe.operators.cleaning import conform_columns
from tallyframe.operators.profiling import ranked_group_totals, sum_by_group
from tallyframe.operators.validation import invalid_records, valid_records
from tallyframe.plans.staging import cached
from tallyframe.sources.json_files import (
    explode_records,
    parse_record_arrays,
    unreadable_files,
)
from tallyframe.sources.releases import publish

TOTALS_TABLE = "totals"


def aggregate_sales(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return the sale_count and total amount of each group."""
    return sum_by_group(df, keys, "amount").withColumnRenamed("row_count", "sale_count")


def publish_record_totals(records: DataFrame, output: str) -> DataFrame:
    """Aggregate typed sales records by region and category, ranked by descending total."""
    records = conform_columns(records, ["region", "category", "amount"])
    totals = ranked_group_totals(records, ["region", "category"], "amount")
    sorted_totals = totals.withColumnRenamed("row_count", "sale_count").orderBy("place")
    return publish(output, totals=sorted_totals)[TOTALS_TABLE]


def publish_json_file_totals(files: DataFrame, output: str) -> DataFrame:
    """Aggregate uploaded sales by region and category; unreadable files go to ``quarantine``."""
    parsed = parse_record_arrays(files, sales.JSON_RECORD_SCHEMA)
    totals = aggregate_sales(explode_records(parsed, []), ["region", "category"])
    sorted_totals = totals.orderBy(F.desc_nulls_last("total"), "region", "category")
    with cached(parsed):
        return publish(
            output, totals=sorted_totals, quarantine=unreadable_files(parsed)
        )[TOTALS_TABLE]


def publish_valid_entry_totals(entries: DataFrame, output: str) -> DataFrame:
    """Aggregate valid entries by month, region and category; invalid ones go to ``quarantine``."""
    entries = conform_columns(entries, sales.FIELDS)
    totals = aggregate_sales(
        valid_records(entries, sales.VALIDATION_RULES), ["month", "region", "category"]
    )
    return publish(
        output,
        totals=totals,
        quarantine=invalid_records(entries, sales.VALIDATION_RULES),
    )[TOTALS_TABLE]
