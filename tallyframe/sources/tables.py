"""Batch and streaming readers for Parquet tables with a declared schema."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tallyframe.filesystem import HadoopPath, require_input

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``<name>.parquet``, either a single file or a folder."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path in ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema stored in its files."""
        return read_parquet(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream."""
        return stream_parquet(spark, self.path(data_dir), self.schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; raise ``MissingInputError`` if it does not exist."""
    return spark.read.parquet(require_input(spark, path))


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that limits files per micro-batch and accepts new files of any age.

    By default, Spark would skip a file that is moved in with a timestamp more than a week old.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or folder."""
    if HadoopPath(spark, require_input(spark, path)).is_file():
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream(spark, files_per_batch).schema(schema).parquet(path)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
