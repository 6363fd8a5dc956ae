"""Streaming census jobs: weekly rates, incremental Welch tests and scoring of new respondents."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.datasets import census
from tallyframe.functions.dates import utc_week_start
from tallyframe.models.scoring import load_model, persist_model, predict
from tallyframe.operators.cleaning import drop_missing
from tallyframe.operators.profiling import positive_rates
from tallyframe.sources.releases import find_latest_release
from tallyframe.sources.tables import create_local_dataframe
from tallyframe.streaming.sinks import append_files, upsert_table

RATES = "rates"
TESTS = "tests"
PREDICTIONS = "predictions"


def start_weekly_rates(
    records: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the high-income rate by interview week and education into ``rates``.

    There is no watermark, so a late record still counts toward its event-time week. The state is
    one row of counts per week and education level.
    """
    keys = ["week_start", "education"]
    cleaned = drop_missing(
        census.clean_leniently(records), ["education", "collected_at"]
    )
    with_week = cleaned.withColumn("week_start", utc_week_start("collected_at"))
    rates = positive_rates(with_week, keys, "high")
    renamed = rates.withColumnsRenamed(
        {"positive_count": "high_count", "rate": "high_rate"}
    )
    return [upsert_table(renamed, keys, output, RATES, interval)]


def start_welch_tests(
    records: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the report's Welch t-tests into ``tests``, using a few running moments per measure."""

    def compute_tests(df: DataFrame) -> DataFrame:
        return census.compute_income_gap_tests(
            census.clean_leniently(df), census.MEASURE_COLUMNS, "high"
        )

    initial_results = compute_tests(
        create_local_dataframe(records.sparkSession, records.schema, [])
    )
    return [
        upsert_table(
            compute_tests(records),
            ["column_name"],
            output,
            TESTS,
            interval,
            initial_results,
        )
    ]


def start_scoring(
    intake: DataFrame, model_dir: str, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Score new respondents and append intake_id, probability and predicted to ``predictions``.

    The first run pins the current model by copying it from ``model_dir`` to ``output``. Restarts
    use that copy, so publishing a newer model does not change the stream's predictions.
    """
    scored = predict(_load_pinned_model(intake.sparkSession, model_dir, output), intake)
    writer = scored.select("intake_id", "probability", "predicted").writeStream.format(
        "parquet"
    )
    return [append_files(writer, output, PREDICTIONS, interval)]


def _load_pinned_model(
    spark: SparkSession, model_dir: str, output: str
) -> PipelineModel:
    pinned_dir = f"{output}/pinned"
    if find_latest_release(spark, pinned_dir):
        return load_model(spark, pinned_dir)
    return persist_model(spark, load_model(spark, model_dir), pinned_dir)
