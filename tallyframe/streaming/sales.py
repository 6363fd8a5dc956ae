"""Streaming sales jobs: validation, running totals and JSON file ingestion."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets import sales
from tallyframe.filesystem import HadoopPath
from tallyframe.jobs.sales_totals import TOTALS_TABLE, aggregate_sales
from tallyframe.jobs.sales_validation import (
    ACCEPTED,
    REJECTED,
    union_validation_results,
)
from tallyframe.operators.validation import invalid_records, valid_records
from tallyframe.sources.exports import (
    CSV_OPTIONS,
    JSON_OPTIONS,
    read_rejects_json,
    read_valid_csv,
)
from tallyframe.sources.json_files import explode_records, parse_record_arrays
from tallyframe.sources.text_files import list_empty_files
from tallyframe.streaming.deduplication import deduplicate_stream, state_on_disk
from tallyframe.streaming.sinks import append_files, append_tables, upsert_table

RECORDS = "records"
UPLOADS = "uploads"


def start_validation(
    entries: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid entries to ``accepted`` as CSV and invalid entries to ``rejected`` as JSON."""
    entries = entries.select("entry_id", *sales.FIELDS)
    accepted_writer = valid_records(entries, sales.VALIDATION_RULES).writeStream.format(
        "csv"
    )
    rejected_writer = invalid_records(
        entries, sales.VALIDATION_RULES
    ).writeStream.format("json")
    return [
        append_files(
            accepted_writer.options(**CSV_OPTIONS), output, ACCEPTED, interval
        ),
        append_files(
            rejected_writer.options(**JSON_OPTIONS), output, REJECTED, interval
        ),
    ]


def read_validation_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the current accepted and rejected output of ``start_validation``, one row per entry."""
    accepted_schema = (
        "entry_id long, month string, region string, amount double, category string"
    )
    return union_validation_results(
        read_valid_csv(spark, f"{output}/{ACCEPTED}", accepted_schema),
        read_rejects_json(
            spark, f"{output}/{REJECTED}", "entry_id long, errors string"
        ),
    )


def start_totals(
    records: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert sales totals by month, region and category into ``totals``.

    Sales are deduplicated by sale_id. There is no watermark, so late data is never dropped.
    """
    keys = ["month", "region", "category"]
    deduplicated = deduplicate_stream(
        records.select("sale_id", *keys, "amount"), "sale_id"
    )
    with state_on_disk(records.sparkSession):
        return [
            upsert_table(
                aggregate_sales(deduplicated, keys),
                keys,
                output,
                TOTALS_TABLE,
                interval,
            )
        ]


def start_json_ingest(
    files: DataFrame,
    output: str,
    interval: str | None = None,
    key: str = "file",
    folder: str | None = None,
) -> list[StreamingQuery]:
    """Append each file's parsed records to ``records`` and one row per file to the ``uploads`` log.

    The log has ``key``, status, record_count and total. Its ``status=unreadable`` partitions serve
    as the quarantine and are the only ones that retain the raw content. File streams skip empty
    files, so pass the source ``folder`` to log those as well.
    """

    def build_writers(parsed: DataFrame) -> dict[str, DataFrameWriter]:
        uploads = parsed
        if folder:
            empty_files = _unlogged_empty_files(
                parsed.sparkSession, folder, f"{output}/{UPLOADS}"
            )
            uploads = parsed.unionByName(empty_files, allowMissingColumns=True)
        return {
            RECORDS: explode_records(parsed, [key]).write,
            UPLOADS: _build_upload_log(uploads, key).write.partitionBy("status"),
        }

    parsed = parse_record_arrays(files.select(key, "content"), sales.JSON_RECORD_SCHEMA)
    return [append_tables(parsed, build_writers, output, UPLOADS, interval)]


def _build_upload_log(parsed: DataFrame, key: str) -> DataFrame:
    is_readable = F.col("records").isNotNull()
    total = F.aggregate(
        "records.amount",
        F.lit(None).cast("long"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )
    return parsed.select(
        key,
        F.when(is_readable, F.size("records"))
        .otherwise(0)
        .cast("long")
        .alias("record_count"),
        total.alias("total"),
        "content",
        F.when(is_readable, "loaded").otherwise("unreadable").alias("status"),
    )


def _unlogged_empty_files(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    empty_files = list_empty_files(spark, folder)
    if not HadoopPath(spark, log_path).exists():
        return empty_files
    return empty_files.join(
        spark.read.schema("file string").parquet(log_path), "file", "left_anti"
    )
