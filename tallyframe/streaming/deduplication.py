"""Streaming deduplication that handles arbitrarily late duplicates."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``. There is no watermark, so keys stay in state forever.

    A streaming ``dropDuplicates`` shuffles every duplicate to its key's partition. Each Arrow batch
    is therefore deduplicated before the shuffle, which limits the skew caused by a retry storm.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a store is configured.

    The state of ``deduplicate_stream`` would outgrow the default on-heap state store.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
