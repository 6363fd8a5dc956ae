"""Size-limited sharding using extendible hashing (Fagin et al., 1979).

A bucket contains the rows whose key hashes share a bit prefix. All rows start in one bucket, and a
bucket is split on its next bit only if it exceeds the byte limit. Shards that still fit therefore
stay stable as the corpus grows. A shard id is a leading 1 bit followed by the prefix: shard 1 is
the whole corpus, and shard ``n`` splits into ``2n`` and ``2n + 1``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm.batches import MEBIBYTE
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage
from tallyframe.sources.releases import new_release

SHARD_BYTES = 64 * MEBIBYTE

_HASH_BITS = 60

# Size buckets this many bits deeper than a uniform distribution needs; this usually saves a pass.
_SPARE_BITS = 2


def write_shards(
    docs: DataFrame,
    output: str,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Publish the ``shards`` table, as Parquet partitioned by shard, and its ``directory``.

    Returns both tables as read back from storage. The texts are shuffled once. Every row is
    written, including duplicates and nulls, and all columns are preserved except an existing shard
    column, which is replaced. Empty input produces no shards.
    """
    spark = docs.sparkSession
    with new_release(spark, output) as release:
        directory = release.write_table(
            "directory", build_shard_directory(docs, max_bytes, key, text)
        )
        sharded_docs = assign_shards(docs, directory, key)
        # Unlike a repartition, a rebalance splits an oversized shard across several tasks.
        sharded_docs.hint("rebalance", "shard").write.parquet(
            release.path("shards"), partitionBy="shard"
        )
    return (
        spark.read.schema(sharded_docs.schema).parquet(release.path("shards")),
        directory,
    )


def build_shard_directory(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per non-empty shard: shard, depth (prefix bits), n_rows, n_bytes, oversized.

    A row's size is the UTF-8 byte length of its text, or 0 for null. ``max_bytes`` is inclusive.
    Rows with the same key, including null, always share a shard. If they alone exceed the limit,
    as one very long text can, they get a dedicated shard that is marked oversized.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    text_bytes = F.zeroifnull(F.octet_length(column(text))).alias("n_bytes")
    rows = stage(docs.select(_hash_key(key).alias("address"), text_bytes))
    exceeds_limit = F.col("n_bytes") > max_bytes
    needs_split = exceeds_limit & F.col("divisible")

    depth = 0
    buckets = stage(_compute_bucket_sizes(rows, depth, depth))
    directory = buckets.filter(~needs_split)
    pending = buckets.filter(needs_split)
    while largest_bytes := pending.agg(F.max("n_bytes")).first()[0]:
        sharded_rows = rows.withColumn(
            "shard", F.shiftright("address", _HASH_BITS - depth)
        )
        pending_rows = lookup_join(sharded_rows, pending.select("shard"), ["shard"])
        next_depth = min(
            depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS
        )
        buckets = stage(_compute_bucket_sizes(pending_rows, depth, next_depth))
        children = buckets.filter(needs_split).selectExpr(
            "explode(array(2 * shard, 2 * shard + 1)) shard"
        )
        directory = directory.unionByName(
            buckets.filter(~needs_split).join(children, "shard", "semi")
        )
        depth = next_depth
        pending = buckets.filter(needs_split & (F.col("depth") == next_depth))
    return directory.select(
        "shard", "depth", "n_rows", "n_bytes", exceeds_limit.alias("oversized")
    )


def assign_shards(
    docs: DataFrame, directory: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add a shard column using a stored ``directory``, which must be built from the same rows.

    Each row is exploded into one hash prefix per directory depth. There are only a few distinct
    depths, and exactly one of the prefixes matches a shard.
    """
    depths = [row.depth for row in directory.select("depth").distinct().collect()] or [
        0
    ]
    prefixes = F.array(
        *[F.shiftright(_hash_key(key), _HASH_BITS - depth) for depth in depths]
    )
    candidates = docs.drop("shard").select(
        F.struct("*").alias("row"), F.explode(prefixes).alias("shard")
    )
    return lookup_join(candidates, directory.select("shard"), ["shard"]).select(
        "row.*", "shard"
    )


def _hash_key(key: str) -> Column:
    """Return a 1 bit followed by the key's MD5 prefix, a hash that other tools can reproduce."""
    digest = F.md5(F.coalesce(column(key).cast("string"), F.lit("")))
    return F.conv(F.concat(F.lit("1"), digest.substr(1, _HASH_BITS // 4)), 16, 10).cast(
        "long"
    )


def _compute_bucket_sizes(rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute bucket sizes at each depth in the inclusive range, rolled up from ``max_depth``."""
    leaf_buckets = rows.groupBy(
        F.shiftright("address", _HASH_BITS - max_depth).alias("cell")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    return (
        leaf_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            F.expr(f"shiftright(cell, {max_depth} - depth)").alias("shard"), "depth"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            (F.min("lowest") < F.max("highest")).alias("divisible"),
        )
    )
