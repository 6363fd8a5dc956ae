"""Feature preprocessing: fit statistics on training data and apply them to any DataFrame.

A fitted mode, median, mean or standard deviation is one value per column and is embedded in the
query plan as a literal, so applying it is a simple projection.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyframe.functions.numbers import as_measure
from tallyframe.functions.sql_text import column
from tallyframe.functions.text import map_lookup
from tallyframe.operators.profiling import level_counts
from tallyframe.operators.quantiles import (
    count_values,
    exact_distributions,
    summarize_numeric,
)
from tallyframe.operators.splitting import NUM_FOLDS
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordering import with_row_number
from tallyframe.plans.reshaping import first_per_group, melt_levels
from tallyframe.plans.staging import collect_with_limit, stage
from tallyframe.settings import MAX_CLASSES


@dataclass(frozen=True)
class Scaling:
    """A column's median, plus its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    deviation: float

    @classmethod
    def from_distribution(cls, row: Row) -> "Scaling":
        """Derive the imputed column's moments from the observed ones, without another scan."""
        min_value, median, max_value = row.edges
        if min_value == max_value:
            return cls(median, median, 1.0)
        row_count = row.value_count + row.missing_count
        missing_rate = row.missing_count / row_count
        delta = median - row.mean
        variance = (
            row.squares / row_count + missing_rate * (1 - missing_rate) * delta * delta
        )
        return cls(median, row.mean + missing_rate * delta, math.sqrt(variance))

    def apply(self, value: Column) -> Column:
        """Impute nulls in ``value`` with the median, then standardize it."""
        return (F.coalesce(value, F.lit(self.median)) - self.mean) / self.deviation


def fit_modes(train: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent level of each column, breaking ties by the smallest level."""
    order_by = [-F.col("row_count"), F.col("level")]
    modes = first_per_group(level_counts(train, cols), ["column_name"], order_by)
    return dict.fromkeys(cols) | dict(modes.select("column_name", "level").collect())


def fit_medians(
    train: DataFrame, cols: Sequence[str], accuracy: int | None = None
) -> dict[str, float | None]:
    """Return the median of each column: exact by default, approximate if ``accuracy`` is set."""
    distributions = summarize_numeric(train, cols, 2, accuracy=accuracy).distributions
    return dict(distributions.select("column_name", F.col("edges")[1]).collect())


def fit_scalings(train: DataFrame, cols: Sequence[str]) -> dict[str, Scaling]:
    """Fit a ``Scaling`` for each column that has a non-missing value, in the order of ``cols``."""
    stats = {
        row.column_name: row
        for row in summarize_numeric(train, cols, 2).distributions.collect()
    }
    return {
        name: Scaling.from_distribution(stats[name])
        for name in cols
        if stats[name].value_count
    }


def impute_mode(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute missing categorical values in ``df`` with the training modes."""
    modes = fit_modes(train, cols)
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(modes[name])) for name in cols}
    )


def impute_median(
    train: DataFrame, df: DataFrame, cols: Sequence[str], accuracy: int | None = None
) -> DataFrame:
    """Impute missing numeric values in ``df`` with the training medians and add filled_count."""
    medians = fit_medians(train, cols, accuracy)
    values = {name: as_measure(name) for name in cols}
    imputed = {name: F.coalesce(values[name], F.lit(medians[name])) for name in cols}
    null_flags = [
        values[name].isNull().cast("int") for name in cols if medians[name] is not None
    ]
    return df.withColumns({**imputed, "filled_count": sum(null_flags, F.lit(0))})


def standardize(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardize with the training mean and population standard deviation (1 if that is 0)."""
    values = {name: as_measure(name) for name in cols}

    def mean_and_stddev(value: Column) -> Column:
        stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(1.0)
        return F.array(F.avg(value), stddev)

    stats = zip(cols, train.agg(*map(mean_and_stddev, values.values())).collect()[0])
    return df.withColumns(
        {name: (values[name] - mean) / scale for name, (mean, scale) in stats}
    )


def one_hot(
    train: DataFrame, df: DataFrame, cols: Sequence[str], key: str
) -> DataFrame:
    """One-hot encode ``df``, with one row per vector: ``key``, column_name, width and hot_index.

    Indices are zero-based and follow each column's sorted training levels. hot_index is null (an
    all-zero vector) for a missing or unseen level. There is no limit on cardinality.
    """
    train_levels = level_counts(train, cols).drop("row_count")
    indexed_levels = stage(with_row_number(train_levels, ["column_name"], ["level"]))
    widths = dict.fromkeys(cols, 0) | dict(
        indexed_levels.groupBy("column_name").count().collect()
    )
    melted_df = melt_levels(df, cols, [key]).named()
    return lookup_join(
        melted_df, indexed_levels, ["column_name", "level"], "left"
    ).select(
        column(key),
        "column_name",
        map_lookup(F.col("column_name"), widths).alias("width"),
        (F.col("place") - 1).cast("int").alias("hot_index"),
    )


def scale_out_of_fold(
    df: DataFrame, cols: Sequence[str], fold: str = "fold", k: int = NUM_FOLDS
) -> DataFrame:
    """Impute and scale each row with the ``Scaling`` of the other folds, all fitted in one scan."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), column(fold))
    counts = stage(
        count_values(df, cols, [fold])
        .withColumn("held_out", F.explode(other_folds))
        .groupBy("held_out", "column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    fold_stats = (
        exact_distributions(counts, 2, ["held_out"]).filter("value_count > 0").collect()
    )

    scaled = dict.fromkeys(cols, F.lit(None).cast("double"))
    for row in fold_stats:
        name = row.column_name
        value = Scaling.from_distribution(row).apply(as_measure(name))
        scaled[name] = F.when(column(fold) == row.held_out, value).otherwise(
            scaled[name]
        )
    return df.withColumns(scaled)


def count_rows_by_class(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count of each non-null class."""
    max_classes = MAX_CLASSES.value(df.sparkSession)
    description = f"classes for {MAX_CLASSES.key}"
    class_counts = collect_with_limit(
        df.groupBy(column(label)).count(), max_classes, description
    )
    return {
        class_label: count
        for class_label, count in class_counts
        if class_label is not None
    }


def class_weight(label: str, class_counts: Mapping[Any, int]) -> Column:
    """Return total rows / (classes * rows in class), giving every class the same total weight."""
    total = sum(class_counts.values())
    weights = {
        class_label: total / (len(class_counts) * n)
        for class_label, n in class_counts.items()
    }
    return map_lookup(column(label), weights) if weights else F.lit(None).cast("double")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a weight column containing each row's ``class_weight``."""
    return df.withColumn("weight", class_weight(label, count_rows_by_class(df, label)))
