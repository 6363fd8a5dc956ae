"""Tests for readers, exports and releases using files on disk. Malformed files are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import LongType, StringType
from tallyframe.datasets.sales import JSON_RECORD_SCHEMA
from tallyframe.sources import exports
from tallyframe.sources.csv_inference import read_inferred_csv
from tallyframe.sources.json_files import read_json_records
from tallyframe.sources.releases import (
    get_current_release,
    find_latest_release,
    new_release,
)
from tallyframe.sources.tables import build_schema, create_local_dataframe
from tallyframe.sources.text_files import read_lines
from tests.awkward_data import BOM, LEVELS
from tests.support import assert_rows, settings, collect_values, write_files

SCHEMA = build_schema(hours_per_week=LongType(), job=StringType())


def test_lines_are_numbered_across_splits(spark, tmp_path, either_size):
    text = "".join(f"{number}\r\n" for number in range(1, 501))
    input_dir = write_files(tmp_path / "in", {"a b.txt": BOM + text, "b.txt": "1\n2"})
    (tmp_path / "in" / "c.txt.gz").write_bytes(gzip.compress(text.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_lines(spark, input_dir).collect()
    assert len(lines) == 1_002
    assert all(row.line == str(row.line_no) for row in lines)


def test_csv_schema_is_inferred_from_all_values_in_all_files(spark, tmp_path):
    files = {
        "a.csv": "sepal.length, id, code, void, ID, line_no\n1, +07, 5, NA, a, 9\n",
        "b.csv": "code,sepal.length,id\n12d,2.5e0\t,9007199254740993\n",
    }
    df = read_inferred_csv(spark, write_files(tmp_path / "in", files)).drop(
        "file", "line_no"
    )
    assert df.schema.simpleString() == (
        "struct<code:string,sepal.length:double,id:bigint,void:string,ID_5:string,line_no_6:bigint>"
    )
    assert_rows(
        df, [("5", 1.0, 7, None, "a", 9), ("12d", 2.5, 2**53 + 1, None, None, None)]
    )


def test_json_reader_parses_arrays_and_raises_or_quarantines_malformed_files(
    spark, tmp_path, output
):
    files = {
        "plain.json": '[{"region": "a", "amount": 1},\n {"region": "b", "amount": "many"}]',
        "assigned.json": f'{BOM}sales = [{{"month": "2025-01", "amount": 3}}]\n',
        "cut.json": '[{"amount": 1}, {"amo',
        "no bytes.json": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    with pytest.raises(SparkRuntimeException, match="Not one JSON array"):
        read_json_records(spark, input_dir, JSON_RECORD_SCHEMA).collect()
    df = read_json_records(spark, input_dir, JSON_RECORD_SCHEMA, quarantine=output)
    expected = [
        (1, "a", None, 1, None),
        (2, "b", None, None, None),
        (1, None, None, 3, "2025-01"),
    ]
    assert_rows(df.drop("file"), expected)
    quarantined = collect_values(
        get_current_release(spark, output).read_table("files"), "content"
    )
    assert sorted(quarantined) == ["", files["cut.json"]]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (exports.write_valid_csv, exports.read_valid_csv),
        (exports.write_rejects_json, exports.read_rejects_json),
    ],
)
def test_exports_round_trip(spark, output, write, read):
    texts = [
        *filter(None, LEVELS),
        None,
        '"',
        '""',
        "\\",
        "end\r",
        "\r",
        "\n",
        f"{BOM}x",
        "a\0b",
    ]
    rows = [(index, text, index / 7, text) for index, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, "id long, first string, amount double, last string", rows
    )
    write(df, output)
    assert_rows(read(spark, output, df.schema), rows)


def test_new_release_becomes_current_only_on_success(spark, output):
    def publish(num_rows, fail=False):
        with new_release(spark, output) as release:
            release.write_table("rows", spark.range(num_rows))
            if fail:
                raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(1, fail=True)
    assert find_latest_release(spark, output) is None
    publish(2)
    with pytest.raises(InterruptedError):
        publish(3, fail=True)
    assert get_current_release(spark, output).read_table("rows").count() == 2
    publish(4)
    assert get_current_release(spark, output).read_table("rows").count() == 4
