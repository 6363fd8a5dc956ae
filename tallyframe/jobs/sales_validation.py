"""Jobs that split sales into accepted and rejected records. Invalid rows never fail a run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.datasets import sales
from tallyframe.operators.validation import (
    TextRule,
    invalid_records,
    field_errors,
    valid_records,
)
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.sources.exports import (
    read_rejects_json,
    read_valid_csv,
    write_rejects_json,
    write_valid_csv,
)
from tallyframe.sources.releases import Release, new_release

ACCEPTED = "accepted"
REJECTED = "rejected"


def validate_files(lines: DataFrame, output: str) -> DataFrame:
    """Validate the CSV files and route each data line to exactly one of two outputs.

    Publishes ``accepted`` as CSV and ``rejected`` as JSON. Both include the file and row number,
    and rejected rows also have an error message. Returns both outputs combined by
    ``union_validation_results``.
    """
    return union_validation_results(
        *_publish_accepted_and_rejected(sales.parse_entries(lines), output)
    )


def validate_multiline_files(lines: DataFrame, output: str) -> DataFrame:
    """Like ``validate_files``, but quoted fields may span lines. Input must be split on LF only.

    Returns file_id, row_no, start_line, category (null if blank), accepted and message.
    """
    accepted, rejected = _publish_accepted_and_rejected(
        sales.parse_multiline_entries(lines), output
    )
    results = accepted.drop("amount").unionByName(rejected, allowMissingColumns=True)
    return results.select(
        "file_id",
        "row_no",
        "start_line",
        TextRule("category").value().alias("category"),
        F.isnull("message").alias("accepted"),
        "message",
    )


def export_valid_entries(entries: DataFrame, output: str) -> DataFrame:
    """Publish valid entries to the ``accepted`` CSV directory and return the written rows."""
    valid_df = valid_records(entries, sales.VALIDATION_RULES).select(
        "entry_id", *sales.FIELDS
    )
    with new_release(entries.sparkSession, output) as release:
        return _write_accepted(valid_df, release)


def export_validation_errors(entries: DataFrame, output: str) -> DataFrame:
    """Publish field-level errors to the ``rejected`` JSON directory and return the written rows."""
    with new_release(entries.sparkSession, output) as release:
        return _write_rejected(
            field_errors(entries, sales.VALIDATION_RULES, ["entry_id"]), release
        )


def union_validation_results(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union both outputs, keeping the fields of accepted rows and the errors of rejected rows."""
    passed = accepted.withColumn("accepted", F.lit(True))
    failed = rejected.drop(*sales.FIELDS).withColumn("accepted", F.lit(False))
    return passed.unionByName(failed, allowMissingColumns=True)


def _publish_accepted_and_rejected(entries: DataFrame, output: str) -> list[DataFrame]:
    """Publish the accepted and rejected entries, and return both as read back from storage."""
    with new_release(entries.sparkSession, output) as release:
        write_tasks = [
            partial(
                _write_accepted, valid_records(entries, sales.VALIDATION_RULES), release
            ),
            partial(
                _write_rejected,
                invalid_records(entries, sales.VALIDATION_RULES),
                release,
            ),
        ]
        return run_concurrently(release.spark, write_tasks)


def _write_accepted(rows: DataFrame, release: Release) -> DataFrame:
    write_valid_csv(rows, release.path(ACCEPTED))
    return read_valid_csv(release.spark, release.path(ACCEPTED), rows.schema)


def _write_rejected(rows: DataFrame, release: Release) -> DataFrame:
    write_rejects_json(rows, release.path(REJECTED))
    return read_rejects_json(release.spark, release.path(REJECTED), rows.schema)
