"""Job that loads uploaded JSON sales files into a single table of records."""

from pyspark.sql import DataFrame

from tallyframe.datasets import sales
from tallyframe.plans.staging import cached
from tallyframe.sources.json_files import (
    explode_records,
    parse_record_arrays,
    unreadable_files,
)
from tallyframe.sources.releases import publish


def load_json_files(files: DataFrame, output: str, key: str = "file") -> DataFrame:
    """Publish and return the ``records`` table, writing unreadable files to ``quarantine``.

    Each record includes its source file's ``key`` and its position in that file.
    """
    parsed = parse_record_arrays(files, sales.JSON_RECORD_SCHEMA)
    records = explode_records(parsed, [key])
    with cached(parsed):
        return publish(output, records=records, quarantine=unreadable_files(parsed))[
            "records"
        ]
