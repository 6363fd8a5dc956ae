"""Streaming sinks that append files or upsert rows."""

import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.filesystem import HadoopPath
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.plans.staging import cached
from tallyframe.sources.releases import Release, find_latest_release, new_release

# Readers of an upserted table have this many micro-batches to finish before their release is deleted.
RETAINED_RELEASES = 20


def append_files(
    writer: DataStreamWriter, output: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending to ``<output>/<name>``; Spark's file sink log makes writes exactly-once."""
    return _start_query(
        writer.option("path", f"{output}/{name}"), output, name, interval
    )


def append_tables(
    stream: DataFrame,
    build_writers: Callable[[DataFrame], Mapping[str, DataFrameWriter]],
    output: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending to several Parquet tables in ``output``, computing each micro-batch once.

    Each batch is written to a hidden staging folder and then renamed to ``batch=<batch_id>``. On
    file systems with atomic folder renames, replaying a batch after a restart is idempotent.
    """
    spark = stream.sparkSession

    def write_if_absent(table: str, writer: DataFrameWriter, partition: str) -> None:
        if not HadoopPath(spark, f"{output}/{table}/{partition}").exists():
            staging_path = f"{output}/{table}/_{uuid.uuid4().hex}"
            writer.parquet(staging_path)
            HadoopPath(spark, staging_path).rename(partition)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            table_writers = build_writers(batch).items()
            run_concurrently(
                spark,
                [
                    partial(write_if_absent, *item, f"batch={batch_id}")
                    for item in table_writers
                ],
            )

    return _start_query(
        stream.writeStream.foreachBatch(write_batch), output, name, interval
    )


def upsert_table(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: str,
    name: str,
    interval: str | None = None,
    initial: DataFrame | None = None,
) -> StreamingQuery:
    """Start upserting a streaming aggregate into the table ``name`` of the current release.

    Each micro-batch contains the full values of the groups that changed, so replaying it after a
    restart is idempotent. ``initial`` seeds the table if no release exists yet.
    """
    update_writer = aggregate.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(_BatchUpserter(keys, output, name, initial))
    return _start_query(writer, output, name, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


@dataclass
class _BatchUpserter:
    """Merges each micro-batch of updated rows into the existing table and publishes the result.

    Retention cleanup deletes only releases written by the current run.
    """

    keys: Sequence[str]
    output: str
    name: str
    initial: DataFrame | None
    written: deque[Release] = field(default_factory=deque)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        previous_release = find_latest_release(spark, self.output)
        existing = (
            previous_release.read_table(self.name) if previous_release else self.initial
        )
        merged = updates if existing is None else self._merge(existing, updates)
        with new_release(spark, self.output) as release:
            release.write_table(self.name, merged)

        self.written.append(release)
        if len(self.written) > RETAINED_RELEASES:
            HadoopPath(spark, self.written.popleft().folder).remove()

    def _merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        # A union reads the batch once; an anti-join would run its stateful operators twice.
        combined = existing.withColumn("_new", F.lit(0)).unionByName(
            updates.withColumn("_new", F.lit(1))
        )
        latest_values = [
            F.max_by(c, "_new").alias(c) for c in updates.columns if c not in self.keys
        ]
        return combined.groupBy(*self.keys).agg(*latest_values)


def _start_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output}/_checkpoints/{name}"
    )
