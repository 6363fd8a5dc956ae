"""Skew-safe aggregation of many columns over high-cardinality grouping keys.

Partial aggregation shuffles at least one row per melted column for every group in a partition. If
a group has only a row or two per partition, that is several times more rows than the input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import columns, identifier

# Maximum number of groups treated as large, which bounds the keys collected to the driver. Any
# other group holds at most about 1 / _MAX_LARGE_GROUPS of the rows.
_MAX_LARGE_GROUPS = 1_000

# Approximate cost of rescanning a row, relative to the cost of shuffling it.
_SCAN_COST = 0.25

# A task that aggregates whole groups holds up to four hash tables (partial and final, for two
# consecutive aggregations) whereas a scan task holds one, so use four times as many tasks.
_TASKS_PER_PARTITION = 4


def aggregate_groups(
    df: DataFrame,
    by: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    width: int,
) -> DataFrame:
    """Apply ``aggregate_fn``, which melts each row into ``width`` rows and aggregates per group.

    Group sizes are estimated first. If the savings justify another scan, small groups are
    repartitioned by key before melting, so their aggregation needs no further shuffle. Large
    groups still use partial aggregation, so no task receives all rows of a hot key.
    """
    if not by or df.isStreaming or not _has_hash_safe_keys(df, by):
        return aggregate_fn(df)
    key_hash = f"xxhash64({', '.join(map(identifier, by))})"
    stats = _estimate_group_stats(df, key_hash)
    if not _should_repartition(stats, width):
        return aggregate_fn(df)

    def repartition_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.repartition(
            stats.partitions * _TASKS_PER_PARTITION, *columns(by)
        )

    if not stats.large:
        return aggregate_fn(repartition_by_key(df))
    is_large = F.expr(
        f"{key_hash} IN ({', '.join(str(group['item']) for group in stats.large)})"
    )
    return aggregate_fn(repartition_by_key(df.filter(~is_large))).unionByName(
        aggregate_fn(df.filter(is_large))
    )


def _has_hash_safe_keys(df: DataFrame, by: Sequence[str]) -> bool:
    """Return False if any key contains a map or a collated (e.g. case-insensitive) string."""
    return not any(
        "collate" in dtype or "map<" in dtype
        for _, dtype in df.select(columns(by)).dtypes
    )


def _estimate_group_stats(df: DataFrame, key_hash: str) -> Row:
    """Return rows, partitions, pieces (group-partition pairs) and large (top-k item and count).

    The last two are estimates from fixed-size sketches. They affect the plan, not the result.
    """
    keys_df = df.selectExpr(f"{key_hash} AS _key", "spark_partition_id() AS _partition")
    return keys_df.selectExpr(
        "count(*) AS rows",
        "max(_partition) + 1 AS partitions",
        "approx_count_distinct(xxhash64(_key, _partition)) AS pieces",
        f"approx_top_k(_key, {_MAX_LARGE_GROUPS}) AS large",
    ).first()


def _should_repartition(stats: Row, width: int) -> bool:
    """Return whether small groups have far fewer rows than partial aggregation would shuffle."""
    large_counts = [group["count"] for group in stats.large]
    small_rows = stats.rows - sum(large_counts)
    small_partials = stats.pieces - sum(
        min(count, stats.partitions) for count in large_counts
    )
    return small_partials * width - small_rows > stats.rows * _SCAN_COST
