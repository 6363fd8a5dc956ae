"""Helpers to improve cluster utilization for small inputs and short Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Outcome = TypeVar("Outcome")

_MAX_THREADS = 6

# Spark creates an input split for every core once a scan has at least this many bytes per core.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work; never shuffle large ones."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Outcome]]
) -> list[Outcome]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_local_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
