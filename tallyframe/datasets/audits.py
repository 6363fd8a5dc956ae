"""Prediction audits: income predictions paired with the ground-truth labels observed later."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from tallyframe.operators.cleaning import drop_missing
from tallyframe.sources.tables import Table, build_schema

AUDITS = Table(
    "prediction_audits",
    build_schema(
        audit_id=LongType(),
        model_name=StringType(),
        district_id=LongType(),
        actual=IntegerType(),
        predicted=IntegerType(),
        scored_at=TimestampType(),
    ),
)


def filter_attributed_audits(audits: DataFrame) -> DataFrame:
    """Drop audits with a missing model_name."""
    return drop_missing(audits, ["model_name"])
