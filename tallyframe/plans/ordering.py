"""Running sums and row numbers within groups of any size.

A window partitioned by group processes each group in a single task, so it is used only when a size
check shows that every group is small. Otherwise the table is range-partitioned by its sort order;
each partition is summed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column, columns
from tallyframe.plans.joins import null_safe_join
from tallyframe.plans.staging import fits_within_bytes, stage
from tallyframe.settings import SORTED_GROUP_BYTES

Order = Sequence[Column | str]
Measures = Mapping[str, Column]


def with_running_sums(
    staged_df: DataFrame, by: Sequence[str], order_by: Order, measures: Measures
) -> DataFrame:
    """Add a running sum and a group total for each measure ``m`` to a staged DataFrame.

    ``m_before`` is the sum over the group's preceding rows and ``m_total`` over the whole group.
    ``order_by`` must uniquely order the rows of a group, so aggregate tied rows first.
    """
    order_by = [column(key) if isinstance(key, str) else key for key in order_by]
    if fits_within_bytes(staged_df, SORTED_GROUP_BYTES, by):
        return _window_sums(staged_df, by, order_by, measures)
    return _range_partitioned_sums(staged_df, by, order_by, measures)


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Order, name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    counted_df = with_running_sums(stage(df), by, order_by, {"_rows": F.lit(1)})
    return counted_df.select(
        *columns(df.columns), (F.col("_rows_before") + 1).alias(name)
    )


def _window_sums(
    df: DataFrame, by: Sequence[str], order_by: Order, measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*columns(by)).orderBy(*order_by)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.zeroifnull(F.sum(measure).over(frame))
            for name, measure in measures.items()
            for suffix, frame in frames.items()
        }
    )


def _range_partitioned_sums(
    df: DataFrame, by: Sequence[str], order_by: Order, measures: Measures
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitioning before reading it twice.
    partitioned_df = df.repartitionByRange(*columns(by), *order_by)
    staged_df = stage(partitioned_df.withColumn("_range", F.spark_partition_id()))
    keys = [*by, "_range"]
    offsets = _range_partition_offsets(staged_df, by, measures)
    sum_cols = [
        f"{name}_{suffix}" for name in measures for suffix in ("before", "total")
    ]
    local_sums = _window_sums(staged_df, keys, order_by, measures)
    global_sums = [
        (F.col(name) + F.zeroifnull(f"{name}_shift")).alias(name) for name in sum_cols
    ]
    return null_safe_join(local_sums, F.broadcast(offsets), keys, "left").select(
        *columns(df.columns), *global_sums
    )


def _range_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Return each multi-partition group's sums over the preceding and over all other partitions.

    Only the first and last group in a range partition can span partitions, so the result has at
    most two rows per partition.
    """
    subtotals = partitioned_df.groupBy(*columns(by), "_range").agg(
        *[
            F.zeroifnull(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        ]
    )
    subtotal_measures = {"_pieces": F.lit(1)} | {name: F.col(name) for name in measures}
    return (
        _window_sums(subtotals, by, ["_range"], subtotal_measures)
        .filter("_pieces_total > 1")
        .select(
            *columns(by),
            "_range",
            *[F.expr(f"{name}_before AS {name}_before_shift") for name in measures],
            *[
                F.expr(f"{name}_total - {name} AS {name}_total_shift")
                for name in measures
            ],
        )
    )
