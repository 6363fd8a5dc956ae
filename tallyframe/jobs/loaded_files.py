"""Manifest of the files that an incremental job has already loaded.

The manifest is the ``loaded_files`` table (file_id, run) in each release, so it is committed
atomically with the results derived from those files. An aborted run changes neither and is safe to
retry.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.joins import lookup_join
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.staging import stage, staging_scope
from tallyframe.sources.releases import Release, find_latest_release, new_release
from tallyframe.sources.text_files import list_files

LOADED_FILES_TABLE = "loaded_files"
FILES_PER_RUN = 10_000

# Callback that writes the next release from the new files' rows and the previous release, if any.
MergeFunction = Callable[[DataFrame, Release | None, Release], None]

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def merge_new_rows(df: DataFrame, output: str, merge_fn: MergeFunction) -> None:
    """Merge rows whose file_id has not been loaded yet. ``df`` must contain complete files."""
    previous = find_latest_release(df.sparkSession, output)
    with staging_scope(df.sparkSession):
        new_files = stage(_filter_new_files(df.select("file_id").distinct(), previous))
        if previous is None:
            _merge_and_publish(df, new_files, previous, output, merge_fn)
        elif not new_files.isEmpty():
            _merge_and_publish(
                lookup_join(df, new_files, ["file_id"]),
                new_files,
                previous,
                output,
                merge_fn,
            )


def merge_new_files(
    spark: SparkSession,
    folder: str,
    read_fn: Callable[..., DataFrame],
    output: str,
    merge_fn: MergeFunction,
    files_per_run: int = FILES_PER_RUN,
) -> None:
    """Read new files with ``read_fn`` and merge them in batches. Loaded files are not reopened."""
    with staging_scope(spark):
        source_files = stage(
            list_files(spark, folder).withColumnRenamed("file", "file_id")
        )
        while True:
            with staging_scope(spark):
                previous = find_latest_release(spark, output)
                new_files = stage(
                    _filter_new_files(source_files, previous)
                    .orderBy("path")
                    .limit(files_per_run)
                )
                paths = [
                    _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", row.path)
                    for row in new_files.collect()
                ]
                if not paths:
                    return
                _merge_and_publish(
                    read_fn(*paths),
                    new_files.select("file_id"),
                    previous,
                    output,
                    merge_fn,
                )


def _filter_new_files(files: DataFrame, previous: Release | None) -> DataFrame:
    if previous is None:
        return files
    return files.join(previous.read_table(LOADED_FILES_TABLE), "file_id", "left_anti")


def _merge_and_publish(
    df: DataFrame,
    new_files: DataFrame,
    previous: Release | None,
    output: str,
    merge_fn: MergeFunction,
) -> None:
    with new_release(df.sparkSession, output) as release:
        manifest = new_files.withColumn("run", F.lit(release.name))
        manifest = (
            manifest.unionByName(previous.read_table(LOADED_FILES_TABLE))
            if previous
            else manifest
        )
        write_manifest = partial(release.write_table, LOADED_FILES_TABLE, manifest)
        run_concurrently(
            release.spark, [partial(merge_fn, df, previous, release), write_manifest]
        )
