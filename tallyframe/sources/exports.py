"""CSV and JSON exports that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, preserve whitespace, and write nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_OPTIONS = {"encoding": "UTF-8", "ignoreNullFields": "false"}


def write_valid_csv(df: DataFrame, path: str) -> None:
    """Write valid rows to a new folder of UTF-8 CSV files with headers."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_valid_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_valid_csv``, including multiline values."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def write_rejects_json(df: DataFrame, path: str) -> None:
    """Write rejected rows to a new folder of UTF-8 JSON Lines files."""
    df.write.options(**JSON_OPTIONS).json(path)


def read_rejects_json(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_rejects_json``."""
    return spark.read.schema(schema).json(path)
