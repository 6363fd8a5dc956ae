"""Table-backed equivalent of ``fit_preprocessor`` for columns of any cardinality.

A feature space is a release of two tables: ``levels`` (column_name, level, feature_index), where a
null level maps to the column's mode, and ``numbers`` (column_name, feature_index and the
``Scaling`` fields). Rows are encoded with a join, so the levels are never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import as_measure
from tallyframe.functions.sql_text import column
from tallyframe.operators.cleaning import clean_strings
from tallyframe.operators.preparation import Scaling, fit_scalings
from tallyframe.operators.profiling import level_counts
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordering import with_row_number
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.reshaping import explode_rows, first_per_group, melt_levels
from tallyframe.plans.staging import staging_scope
from tallyframe.sources.releases import get_current_release, publish
from tallyframe.sources.tables import create_local_dataframe

_NUMERIC_STATS_SCHEMA = "column_name string, feature_index int, median double, mean double, deviation double"


def fit_feature_space(
    train_df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], folder: str
) -> None:
    """Publish feature indices for each categorical column's levels, then the numeric columns."""
    spark = train_df.sparkSession
    counts_df = level_counts(clean_strings(train_df, categorical), categorical)
    sort_keys = [
        F.array_position(F.lit(list(categorical)), F.col("column_name")),
        "level",
    ]
    with staging_scope(spark):
        indexed_df, scalings = run_concurrently(
            spark,
            [
                lambda: with_row_number(counts_df, [], sort_keys),
                lambda: fit_scalings(train_df, numeric),
            ],
        )
        modes_df = first_per_group(
            indexed_df, ["column_name"], [-F.col("row_count"), F.col("level")]
        )
        levels_df = indexed_df.unionByName(
            modes_df.drop("level"), allowMissingColumns=True
        ).selectExpr("column_name", "level", "int(place - 1) AS feature_index")
        indexed_scalings = enumerate(scalings.items(), indexed_df.count())
        numeric_rows = [
            (name, index, *astuple(scaling))
            for index, (name, scaling) in indexed_scalings
        ]
        publish(
            folder,
            levels=levels_df,
            numbers=create_local_dataframe(spark, _NUMERIC_STATS_SCHEMA, numeric_rows),
        )


def encode_sparse_features(df: DataFrame, key: str, folder: str) -> DataFrame:
    """Encode ``df`` as (``key``, feature_index, value) rows, omitting one-hot zeros."""
    release = get_current_release(df.sparkSession, folder)
    levels_df = release.read_table("levels")
    categorical = [
        row.column_name for row in levels_df.filter(F.isnull("level")).collect()
    ]
    melted_df = melt_levels(clean_strings(df, categorical), categorical, [key]).named()
    one_hot_df = lookup_join(melted_df, levels_df, ["column_name", "level"]).select(
        column(key), "feature_index", F.lit(1.0).alias("value")
    )
    scaled_features = [
        {"feature_index": index, "value": Scaling(*scaling).apply(as_measure(name))}
        for name, index, *scaling in release.read_table("numbers").collect()
    ]
    return (
        one_hot_df.unionByName(df.select(column(key), explode_rows(scaled_features)))
        if scaled_features
        else one_hot_df
    )
