"""Stage intermediate tables on shared storage and check their size.

Staging materializes a table once, truncates its lineage, survives executor loss and allows column
pruning on later reads.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tallyframe.errors import TooManyLevelsError
from tallyframe.filesystem import HadoopPath
from tallyframe.functions.sql_text import column
from tallyframe.settings import Limit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_BYTES_PER_FIELD = 8

_scope_folder: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return spark.sparkContext.getCheckpointDir()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the application's staging folder, which is deleted on exit."""
    return f"{_staging_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The files are deleted when the enclosing ``staging_scope`` exits or, outside any scope, when
    the application ends.
    """
    scope_folder = _scope_folder.get()
    path = (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_staging_path(df.sparkSession)
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within the block when it exits."""
    folder = new_staging_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        HadoopPath(spark, folder).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fits_within_bytes(
    materialized_df: DataFrame, limit: Limit, by: Sequence[str] = ()
) -> bool:
    """Check that the estimated bytes of a materialized table, or of each group, fit ``limit``."""
    sizes_df = materialized_df.groupBy(*map(column, by)).agg(
        F.sum(_estimate_row_bytes(materialized_df.schema)).alias("_bytes")
    )
    return sizes_df.filter(
        F.col("_bytes") > limit.value(materialized_df.sparkSession)
    ).isEmpty()


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooManyLevelsError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyLevelsError(f"Too many {description}")
    return rows


@functools.cache
def _staging_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/tallyframe-staging-{uuid.uuid4().hex}"
    HadoopPath(spark, folder).create_temporary_folder()
    return folder


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(_BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(column(field.name))))
    return size
