"""Data profiling: counts, means, rates and totals for a table and its groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import as_measure
from tallyframe.functions.sql_text import column, columns
from tallyframe.operators.cleaning import drop_missing
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordering import with_row_number
from tallyframe.plans.reshaping import first_per_group, melt_levels, melt_numbers
from tallyframe.plans.staging import stage


def overview(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return row_count, column_count (excluding the label), labelled_count and positive_percent."""
    return df.groupBy(*columns(by)).agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns) - 1).alias("column_count"),
        F.count(column(label)).alias("labelled_count"),
        F.avg(column(label) * 100).alias("positive_percent"),
    )


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return column_name and missing_count for each column that contains a null or NaN."""
    dtypes = dict(df.dtypes)
    values = {
        c: as_measure(c) if dtypes[c] in ("float", "double") else column(c)
        for c in cols
    }
    counts = df.agg(
        *[F.count_if(value.isNull()).alias(c) for c, value in values.items()]
    )
    unpivoted = counts.unpivot([], columns(cols), "column_name", "missing_count")
    return unpivoted.filter(F.col("missing_count") > 0)


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return column_name, level and row_count for every non-missing level, unordered."""
    counts = melt_levels(df, cols).aggregate(["level"], F.count("*").alias("row_count"))
    return counts.filter(F.isnotnull("level")).select(
        "column_name", "level", "row_count"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``level_counts`` plus place, each level's rank in its column by descending count."""
    return with_row_number(
        level_counts(df, cols), ["column_name"], [F.desc("row_count"), "level"]
    )


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Average each column per group, returning ``by``, column_name, value_count and mean."""
    return melt_numbers(df, cols, by).aggregate(
        by, F.count("value").alias("value_count"), F.avg("value").alias("mean")
    )


def positive_rates(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return ``keys``, row_count, positive_count and rate for a 0/1 label, including null keys."""
    return df.groupBy(*columns(keys)).agg(
        F.count(column(label)).alias("row_count"),
        F.count_if(column(label) == 1).alias("positive_count"),
        F.avg(column(label)).alias("rate"),
    )


def rate_by_group(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Return each non-missing level's positive rate: column_name, level, row_count, rate, place.

    place is the rank within the column by ascending rate, with ties broken by level.
    """
    rates = melt_levels(df, cols, [label]).aggregate(
        ["level"],
        F.count(column(label)).alias("row_count"),
        F.avg(column(label)).alias("rate"),
    )
    level_rates = rates.select("column_name", "level", "row_count", "rate")
    return rank_by_rate(level_rates, "level", ["column_name"])


def rank_by_rate(rates: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank the non-missing levels in ``rates`` by ascending rate, adding a place column."""
    return with_row_number(
        drop_missing(rates, [group]), by, [F.asc_nulls_last("rate"), group]
    )


def top_group_by_rate(
    df: DataFrame, group: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the level of ``group`` with the highest positive rate: ``by``, group, row_count, rate.

    Ties are broken by the smallest level.
    """
    return top_group_from_rates(
        positive_rates(df, [*by, group], label), group, by
    ).drop("positive_count")


def top_group_from_rates(
    rates: DataFrame, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the ``top_group_by_rate`` row from precomputed per-level rates."""
    valid_rates = drop_missing(rates, [group, "rate"])
    return first_per_group(valid_rates, by, [-F.col("rate"), column(group)])


def sum_by_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``keys``, row_count and total for each group, unordered and including null keys."""
    return df.groupBy(*columns(keys)).agg(
        F.count("*").alias("row_count"), F.sum(column(value)).alias("total")
    )


def ranked_group_totals(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``sum_by_group`` plus place, the rank by descending total, then key, nulls last."""
    order_by = [
        F.desc_nulls_last("total"),
        *[column(key).asc_nulls_last() for key in keys],
    ]
    return with_row_number(sum_by_group(df, keys, value), [], order_by)


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``a``, ``b`` and row_count for every pair of observed levels, with 0 for empty cells.

    The result has one row per cell, so it suits low-cardinality columns. The association
    operators never materialize empty cells and support any cardinality.
    """
    key_cols = columns([a, b])
    cells = stage(
        drop_missing(df, [a, b]).groupBy(key_cols).agg(F.count("*").alias("row_count"))
    )
    b_levels = stage(
        with_row_number(cells.select(column(b)).distinct(), [], [b], "_slot")
    )
    b_index = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(b_levels.count())))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    grid = (
        cells.select(column(a))
        .distinct()
        .repartition(parallelism)
        .withColumn("_slot", b_index)
    )
    zeros = lookup_join(grid, b_levels, ["_slot"]).select(
        *key_cols, F.lit(0).alias("row_count")
    )
    return (
        cells.unionByName(zeros)
        .groupBy(key_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )
