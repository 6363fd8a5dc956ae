"""Test that ranking and joins give the same rows at any size and spread hot keys across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyframe.errors import TooManyLevelsError
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordering import with_row_number, with_running_sums
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.staging import (
    collect_with_limit,
    fits_within_bytes,
    get_shared_folder,
    stage,
)
from tallyframe.settings import BROADCAST_BYTES
from tallyframe.sources.tables import create_local_dataframe
from tests.support import assert_rows, single_column_df, settings


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_follow_sort_order_within_each_group(
    people, people_frame, either_size
):
    numbered_df = with_row_number(people, ["group"], [F.desc("label"), "key"])
    sorted_frame = people_frame.sort_values(["label", "key"], ascending=[False, True])
    row_numbers = sorted_frame.groupby("group", dropna=False).cumcount() + 1
    assert_rows(numbered_df.select("key", "place"), zip(sorted_frame.key, row_numbers))


def test_running_sums_return_preceding_sum_and_group_total(
    people, people_frame, either_size
):
    summed_df = with_running_sums(
        stage(people), ["group"], ["key"], {"hits": F.col("label")}
    )
    labels = people_frame.groupby("group", dropna=False).label
    expected = zip(
        people_frame.key, labels.cumsum() - people_frame.label, labels.transform("sum")
    )
    assert_rows(summed_df.select("key", "hits_before", "hits_total"), expected)


def test_ranking_spreads_single_large_group_across_tasks(spark, as_if_large):
    numbered_df = with_row_number(spark.range(20_000), [], ["id"]).filter(
        "place = id + 1"
    )
    assert numbered_df.count() == 20_000
    assert largest_task_share(numbered_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_loses_no_rows(
    spark, people, people_frame, either_size, how
):
    notes = {"big": "hot", None: "no group", "g1": "rare", "absent": "unused"}
    lookup_df = stage(
        create_local_dataframe(spark, "group string, note string", notes.items())
    )
    expected = [
        (key, notes.get(group))
        for key, group in zip(people_frame.key, people_frame.group)
    ]
    assert_rows(
        lookup_join(people, lookup_df, ["group"], how).select("key", "note"),
        [row for row in expected if row[1] or how == "left"],
    )


def test_lookup_join_spreads_duplicate_hot_key_rows_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 8_000, 1, 32).select(F.lit("hot").alias("x"))
    joined_df = lookup_join(
        duplicates_df, stage(single_column_df(spark, "string", ["hot"])), ["x"]
    )
    assert joined_df.count() == 8_000
    assert largest_task_share(joined_df) < 0.3


def test_size_check_uses_uncompressed_size(spark):
    compressible_df = stage(
        spark.range(1_000).selectExpr("id % 4 AS part", "repeat('x', 2000) AS text")
    )
    with settings(spark, {BROADCAST_BYTES.key: "1000000"}):
        assert not fits_within_bytes(compressible_df, BROADCAST_BYTES)
        assert fits_within_bytes(compressible_df, BROADCAST_BYTES, by=["part"])


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file for file in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyLevelsError):
        collect_with_limit(spark.range(4), 3, "ids")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])
