"""Versioned job outputs that are published atomically.

Each job run writes its tables to a new version folder, such as ``<output>/v000001``, and writes a
success marker as its last step. The latest complete version is the job's current output. A rerun
therefore replaces all tables together, an interrupted run leaves the output unchanged, and files
are never deleted during a read. Each output supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.errors import MissingInputError
from tallyframe.filesystem import HadoopPath
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.staging import get_shared_folder

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Release:
    """The tables and documents written by one job run."""

    spark: SparkSession
    folder: str

    @property
    def name(self) -> str:
        """The version folder name, unique among the runs of this output."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of the table or document ``name``."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def write_document(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        HadoopPath(self.spark, self.path(name)).create_file(text)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path(name))


@contextmanager
def new_release(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the next release and commit it as the current one if the block exits without error."""
    release = _release_for_version(
        spark, output, max(_list_versions(spark, output), default=0) + 1
    )
    yield release
    release.write_document(_SUCCESS_MARKER, "")


def publish(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish independent tables as a new release and return the written tables by name."""
    with new_release(next(iter(tables.values())).sparkSession, output) as release:
        return release.write_tables(**tables)


def find_latest_release(spark: SparkSession, output: str) -> Release | None:
    """Return the latest complete release, or None if there is none."""
    for version in sorted(_list_versions(spark, output), reverse=True):
        release = _release_for_version(spark, output, version)
        if HadoopPath(spark, release.path(_SUCCESS_MARKER)).exists():
            return release
    return None


def get_current_release(spark: SparkSession, output: str) -> Release:
    """Return the latest complete release; raise ``MissingInputError`` if no run has finished."""
    release = find_latest_release(spark, output)
    if release is None:
        raise MissingInputError(output)
    return release


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique folder path on shared storage."""
    return output or f"{get_shared_folder(spark)}/tallyframe-output-{uuid.uuid4().hex}"


def _release_for_version(spark: SparkSession, output: str, version: int) -> Release:
    return Release(spark, f"{output.rstrip('/')}/v{version:06d}")


def _list_versions(spark: SparkSession, output: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, HadoopPath(spark, output).child_names())
    return [int(match[1]) for match in matches if match]
