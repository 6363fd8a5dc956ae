"""Helpers for running vectorized code on a text column in Spark tasks, in chunks of a few MiB."""

import ctypes
import functools
import gc
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tallyframe
from tallyframe.filesystem import HadoopPath
from tallyframe.functions.sql_text import column
from tallyframe.plans.staging import new_staging_path

MEBIBYTE = 1024 * 1024
CHUNK_BYTES = 2 * MEBIBYTE
BATCH_BYTES = 4 * MEBIBYTE
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps an array of texts to result columns, each with one row per text.
TextFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def apply_text_udf(
    docs: DataFrame,
    text: str,
    func: TextFunction,
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the schema ``schema_ddl``.

    Only the text column is sent to the Python workers.
    """
    ship_library(docs.sparkSession)
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Reference cycles may be keeping a previous operator's models and caches alive.
        gc.collect()
        for texts in batches:
            release_memory()
            for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
                yield pa.StructArray.from_arrays(func(texts[chunk_slice]), schema.names)
        release_memory()

    return process_batches(sanitize_text(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Several copies of each batch are held off-heap, and Spark's default batch size allows tens of
    megabytes of text. A text that exceeds the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_struct_fields(docs: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named struct fields as top-level columns, overwriting columns of the same name."""
    return docs.withColumns({name: struct_col[name] for name in names})


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``chunk_bytes``; a larger text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to executors so that they can import it.

    Does nothing if the library was imported from an archive, which executors already have.
    """
    package_dir = Path(tallyframe.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_staging_path(spark)}.zip"
    HadoopPath(spark, path).create_file(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
