"""Sales datasets: typed records, unvalidated manual entries, and uploaded CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from tallyframe.functions.csv import split_fields
from tallyframe.operators.validation import NumberRule, TextRule
from tallyframe.plans.reshaping import with_columns_evaluated_once
from tallyframe.sources.csv_records import assemble_records
from tallyframe.sources.tables import Table, build_schema
from tallyframe.sources.text_files import read_lines

# Validation rules for a sale, listed in the field order of a sales CSV file.
VALIDATION_RULES = (
    TextRule("month"),
    TextRule("region"),
    NumberRule("amount", greater_than=0),
    TextRule("category", required=False),
)
FIELDS = tuple(rule.name for rule in VALIDATION_RULES)

JSON_RECORD_SCHEMA = build_schema(
    region=StringType(), category=StringType(), amount=LongType(), month=StringType()
)

RECORDS = Table(
    "sales_records",
    build_schema(
        sale_id=LongType(),
        **{field.name: field.dataType for field in JSON_RECORD_SCHEMA},
        booked_at=TimestampType(),
    ),
)
ENTRIES = Table(
    "sales_entries",
    build_schema(
        entry_id=LongType(),
        **dict.fromkeys(FIELDS, StringType()),
        entered_at=TimestampType(),
    ),
)
CSV_LINES = Table(
    "sales_csv_lines",
    build_schema(
        line_id=LongType(), file_id=LongType(), line_no=LongType(), line=StringType()
    ),
)
JSON_FILES = Table(
    "sales_json_files",
    build_schema(
        upload_id=LongType(),
        file_name=StringType(),
        content=StringType(),
        exported_at=TimestampType(),
    ),
)


def read_csv_lines(
    spark: SparkSession, *paths: str, line_end: str | None = None
) -> DataFrame:
    """Read sales CSV files as one row per line: file_id (the file path), line_no and line."""
    return read_lines(spark, *paths, line_end=line_end).withColumnRenamed(
        "file", "file_id"
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into file_id, row_no (1-based, excluding the header) and four string fields.

    Missing fields are null and extra fields are ignored.
    """
    return _parse_entry_fields(lines, "line_no", "line")


def parse_multiline_entries(lines: DataFrame) -> DataFrame:
    """Like ``parse_entries``, but allow quoted fields to span lines and add start_line."""
    return _parse_entry_fields(
        assemble_records(lines, ["file_id"]), "record_no", "record", "start_line"
    )


def _parse_entry_fields(
    records: DataFrame, number_col: str, text_col: str, *extra_cols: str
) -> DataFrame:
    fields = split_fields(F.col(text_col), skip_spaces=False)
    return with_columns_evaluated_once(
        records.filter(F.col(number_col) != 1), {"_fields": fields}
    ).select(
        "file_id",
        (F.col(number_col) - 1).alias("row_no"),
        *extra_cols,
        *[F.get("_fields", index).alias(name) for index, name in enumerate(FIELDS)],
    )
