"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest

from tallyframe import queries
from tallyframe.cli import main
from tallyframe.datasets import census, sales
from tallyframe.datasets.audits import AUDITS
from tallyframe.sources.releases import get_current_release
from tallyframe.sources.tables import stream_parquet
from tallyframe.streaming.sales import read_validation_outcomes, start_totals
from tests import awkward_data
from tests.support import assert_rows, write_files

# Modification time for late-arriving files, moved into a directory long after they were written.
OLD_TIMESTAMP = 10**9

STREAMS = {
    "stream_sales_validation": sales.ENTRIES,
    "stream_sales_totals": sales.RECORDS,
    "stream_sales_json_ingest": sales.JSON_FILES,
    "stream_weekly_income_rates": census.RECORDS,
    "stream_welch_tests": census.RECORDS,
    "stream_daily_model_scores": AUDITS,
}


def test_validation_command_routes_every_entry(spark, small_dir, output):
    assert main(["stream-sales-validation", sales.ENTRIES.path(small_dir), output]) == 0
    entries_df = sales.ENTRIES.read(spark, small_dir).select("entry_id")
    assert_rows(
        read_validation_outcomes(spark, output).select("entry_id"), entries_df.collect()
    )


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path, output):
    source_path = str(tmp_path / "sales.parquet")
    awkward_data.write_table(
        source_path, sales.RECORDS, [(1, "r", "c", 5, "m", None)] * 50_000
    )
    [query] = start_totals(
        stream_parquet(spark, source_path, sales.RECORDS.schema), output
    )
    query.awaitTermination()
    state_metrics = [
        operator.customMetrics for operator in query.lastProgress.stateOperators
    ]
    assert (
        0
        < sum(metrics.get("numDroppedDuplicateRows", 0) for metrics in state_metrics)
        < 50
    )
    assert_rows(
        get_current_release(spark, output).read_table("totals"), [("m", "r", "c", 1, 5)]
    )


def test_json_files_are_ingested_incrementally(spark, tmp_path, output):
    # The empty and truncated uploads are synthetic test data.
    files = {
        "a.json": 'x = [{"amount": 2},\n{"amount": 3}]',
        "b.json": "",
        "c.json": '[{"am',
    }
    for name, text in files.items():
        assert (
            main(
                [
                    "stream-sales-json",
                    write_files(tmp_path / "in", {name: text}),
                    output,
                ]
            )
            == 0
        )
    records_df = spark.read.parquet(f"{output}/records")
    assert_rows(records_df.select("record_no", "amount"), [(1, 2), (2, 3)])
    assert_rows(
        spark.read.parquet(f"{output}/uploads").drop("file"),
        [
            (2, 5, None, 0, "loaded"),
            (0, None, "", 1, "unreadable"),
            (0, None, '[{"am', 2, "unreadable"),
        ],
    )
