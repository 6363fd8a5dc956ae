"""Data profiling for CSV files with an unknown schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyframe.sources.csv_inference import profile_columns
from tallyframe.sources.releases import publish


def publish_profile(lines: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    """Publish and return the ``profile`` table of each file's column types, sizes and means.

    Lines with more fields than their header are written to ``quarantine``.
    """
    profile_df, quarantine_df = profile_columns(lines, keys)
    return publish(output, profile=profile_df, quarantine=quarantine_df)["profile"]
