"""Skew-safe joins between a large table and a per-key lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column, columns
from tallyframe.plans.staging import fits_within_bytes, stage
from tallyframe.settings import BROADCAST_BYTES, JOIN_KEY_ROWS

# Only the most frequent keys are salted, which bounds the size of their broadcast. Any other key
# holds less than 1 / _MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null keys treated as equal, as in a groupBy. Keeps the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` with a staged lookup table that has one row per key.

    The lookup table's size is checked first. A small one is broadcast to avoid shuffling ``df``;
    a large one uses a shuffle join in which the hot keys of ``df`` are salted.
    """
    if fits_within_bytes(lookup_df, BROADCAST_BYTES):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    rows_per_task = JOIN_KEY_ROWS.value(df.sparkSession)
    key_hash = F.xxhash64(*columns(keys)).alias("_key_hash")
    hot_keys = stage(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_pieces"))
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"))
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    # Salt by input partition ID: it spreads out even identical rows and, unlike a random number,
    # stays the same when a task is retried.
    salt_count = F.coalesce("_pieces", F.lit(1))
    row_salt = F.pmod(F.spark_partition_id(), salt_count).alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    salted_df = with_salt_count(df).select(*columns(df.columns), row_salt)
    replicated_df = with_salt_count(lookup_df).select(
        *columns(lookup_df.columns), all_salts
    )
    # Without the hint, Spark might still broadcast the lookup table based on its compressed size.
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
