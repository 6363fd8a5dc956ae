"""Test that small, scattered groups shuffle raw rows and large ones partial aggregates, with equal results."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe import queries
from tallyframe.plans.grouping import aggregate_groups
from tests.support import assert_rows, settings

ROW_COUNT = 12_000


def make_keyed_df(spark, key_expr, num_rows=30_000, num_partitions=6):
    """Create a DataFrame with an ``id`` and a key computed by the SQL expression ``key_expr``."""
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id", f"{key_expr} AS `the.key`"
    )


def totals(rows):
    return rows.groupBy("`the.key`").agg(F.count("*"), F.sum("id"))


def shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return row_counts


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_is_shuffled_as_one_row_per_partition(spark, hot_key):
    input_df = make_keyed_df(spark, f"if(id % 5 = 0, {hot_key}, id)")
    result_df = aggregate_groups(input_df, ["the.key"], totals, width=10)
    assert_rows(result_df, totals(input_df).collect())
    row_counts = shuffle_row_counts(result_df)
    assert len(row_counts) == 2
    assert sum(row_counts) == 24_000 + 6


@pytest.mark.parametrize(
    "key",
    [
        "nullif(id, 1)",
        "CASE WHEN id % 5 = 0 THEN -1 WHEN id > 2 THEN id END",
        "CASE WHEN id % 5 = 0 THEN 0.0d WHEN id = 1 THEN -0.0d ELSE id END",
        "CASE WHEN id % 5 = 0 THEN 'a' WHEN id = 1 THEN 'A' ELSE string(id) END COLLATE UTF8_LCASE",
        "map('a', id)",
    ],
)
def test_groups_are_never_split(spark, key):
    input_df = make_keyed_df(spark, key)
    assert_rows(
        aggregate_groups(input_df, ["the.key"], totals, width=10),
        totals(input_df).collect(),
    )


@pytest.mark.parametrize(
    ("key", "size"), [("id % 12", 30_000), ("id DIV 20", 30_000), ("id", 0)]
)
def test_low_cardinality_or_clustered_keys_use_partial_aggregation(spark, key, size):
    input_df = make_keyed_df(spark, key, size)
    assert aggregate_groups(input_df, ["the.key"], totals, width=10).sameSemantics(
        totals(input_df)
    )


def test_shuffle_partition_count_scales_with_input(spark):
    def count_shuffle_partitions(input_partitions):
        input_df = make_keyed_df(
            spark, "id", 5_000 * input_partitions, input_partitions
        )
        result_df = aggregate_groups(input_df, ["the.key"], totals, width=10)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert count_shuffle_partitions(20) == 5 * count_shuffle_partitions(4)
