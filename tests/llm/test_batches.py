"""Test that texts reach Python UDFs untruncated, in size-limited Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyframe.llm import batches
from tests.support import settings


def test_batch_bytes_are_limited_without_truncating_texts(spark):
    spark.conf.unset(batches.BATCH_BYTES_CONFIG_KEY)
    typical_size = 100_000
    max_size = 2 * batches.BATCH_BYTES
    size = F.when(F.col("id") == 0, max_size).otherwise(typical_size)
    docs = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), size).alias("text")
    )

    def measure_sizes(texts):
        sizes = pc.binary_length(texts).to_numpy().astype(int)
        return [sizes, np.full(len(sizes), sizes.sum())]

    size_struct = batches.apply_text_udf(
        docs, "text", measure_sizes, "own long, batch long", chunk_bytes=2**30
    )
    first, *others = (
        batches.with_struct_fields(docs, size_struct, "own", "batch")
        .drop("text")
        .collect()
    )
    assert first.own == max_size and [row.own for row in others] == [typical_size] * 199
    assert max(row.batch for row in others) <= batches.BATCH_BYTES + typical_size


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {batches.BATCH_BYTES_CONFIG_KEY: "1000"}):
        batches.limit_arrow_batch_size(spark)
        assert spark.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "1000"


def test_chunking_does_not_split_texts():
    texts = pa.array(["ab", "", "cd", "longer", "e"])
    assert [
        texts[chunk_slice].to_pylist()
        for chunk_slice in batches.iter_chunk_slices(texts, 4)
    ] == [
        ["ab", "", "cd"],
        ["longer"],
        ["e"],
    ]
