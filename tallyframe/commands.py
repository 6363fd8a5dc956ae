"""Job entry points. Each takes a SparkSession and its input and output paths.

``tallyframe.cli`` exposes each function as a subcommand and its parameters as CLI arguments.
"""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyframe import queries
from tallyframe.datasets import census, sales
from tallyframe.datasets.audits import AUDITS
from tallyframe.datasets.census_files import (
    check_headers,
    read_census_csv,
    read_delivery_lines,
)
from tallyframe.jobs import (
    census_loading,
    csv_profile,
    income_classifier,
    income_report,
    incremental_correlations,
    incremental_sales,
    sales_loading,
    sales_totals,
    sales_validation,
    variable_relationships,
    weight_analysis,
)
from tallyframe.models.classifiers import BOUNDED, MAX_TRAINING_ROWS
from tallyframe.sources.releases import publish
from tallyframe.sources.tables import read_parquet, stream_parquet
from tallyframe.sources.text_files import (
    read_lines,
    read_whole_files,
    stream_whole_files,
)
from tallyframe.streaming import audits as audit_streams
from tallyframe.streaming import census as census_streams
from tallyframe.streaming import sales as sales_streams
from tallyframe.streaming.sinks import await_all

CensusFormat = Literal["csv", "parquet"]


def check_census_headers(spark: SparkSession, source: str) -> None:
    """Validate census CSV headers, failing with a sorted list of any missing required columns."""
    check_headers(read_delivery_lines(spark, source), strict=True)


def load_census(
    spark: SparkSession, source: str, output: str, headerless: str | None = None
) -> None:
    """Parse census CSV deliveries into typed rows, falling back to their headerless copies."""
    census_loading.load_as_delivered(
        read_delivery_lines(spark, source, headerless), output
    )


def load_census_strictly(
    spark: SparkSession, source: str, output: str, headerless: str | None = None
) -> None:
    """Load census CSV deliveries into a cleaned, labelled table, rejecting invalid deliveries."""
    census_loading.load_strictly(read_delivery_lines(spark, source, headerless), output)


def load_census_leniently(spark: SparkSession, source: str, output: str) -> None:
    """Load census CSV files that have a header row, applying lenient cleaning."""
    census_loading.load_leniently(read_delivery_lines(spark, source), output)


def build_features(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Build the feature table for the income models from census records."""
    records = _read_census(spark, source, output, source_format, strict=True)
    census_loading.build_feature_table(records, output)


def report_education_rates(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Publish the high-income rate for each education level."""
    records = _read_census(spark, source, output, source_format)
    income_report.publish_education_rates(records, output)


def report_income(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Publish the income report as tables and as Markdown."""
    income_report.publish_report(
        _read_census(spark, source, output, source_format), output
    )


def report_relationships(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Publish the correlations and associations between census columns."""
    records = _read_census(spark, source, output, source_format)
    variable_relationships.publish_relationships(records, output)


def report_weights(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Publish the analysis of population weight versus income."""
    records = _read_census(spark, source, output, source_format)
    weight_analysis.publish_weight_analysis(records, output)


def train_classifier(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: CensusFormat = "csv",
    headerless: str | None = None,
    quarantine_unknown: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> None:
    """Run model selection for the income classifier, then save and evaluate the chosen model."""
    records = _read_census(
        spark, source, output, source_format, headerless, strict=True
    )
    training_config = replace(BOUNDED, max_training_rows=max_training_rows)
    income_classifier.train_classifier(
        records, output, quarantine_unknown, training=training_config
    )


def train_logistic(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Fit a logistic regression income classifier on all labelled records and save it."""
    records = _read_census(spark, source, output, source_format, strict=True)
    income_classifier.train_logistic(records, output)


def score_intake(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Score a Parquet table of new respondents with a saved classifier."""
    income_classifier.score_intake(read_parquet(spark, source), model, output)


def evaluate_deliveries(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    headerless: str | None = None,
) -> None:
    """Evaluate a saved classifier separately on each labelled census CSV delivery."""
    lines = read_delivery_lines(spark, source, headerless)
    income_classifier.evaluate_on_deliveries(lines, model, output)


def rank_columns(
    spark: SparkSession, source: str, output: str, source_format: CensusFormat = "csv"
) -> None:
    """Rank the census columns by feature importance for the income classifier."""
    records = _read_census(spark, source, output, source_format, strict=True)
    income_classifier.rank_columns(records, output)


def add_census_files(spark: SparkSession, source: str, output: str) -> None:
    """Merge new census Parquet files from a folder into the correlation history."""
    incremental_correlations.ingest_folder(spark, source, output)


def profile_csv(spark: SparkSession, source: str, output: str) -> None:
    """Profile CSV files that have a header row: inferred types, sizes, missing values and means."""
    csv_profile.publish_profile(read_lines(spark, source), ["file"], output)


def validate_sales(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> None:
    """Validate sales CSV files, writing accepted rows as CSV and rejected rows as JSON."""
    if multiline:
        lines = sales.read_csv_lines(spark, source, line_end="\n")
        sales_validation.validate_multiline_files(lines, output)
    else:
        sales_validation.validate_files(sales.read_csv_lines(spark, source), output)


def load_sales_json(spark: SparkSession, source: str, output: str) -> None:
    """Load JSON sales files into a single table of records."""
    sales_loading.load_json_files(read_whole_files(spark, source), output)


def total_sales(spark: SparkSession, source: str, output: str) -> None:
    """Aggregate a Parquet table of sales by region and category."""
    sales_totals.publish_record_totals(read_parquet(spark, source), output)


def total_sales_json(spark: SparkSession, source: str, output: str) -> None:
    """Aggregate JSON sales files by region and category."""
    sales_totals.publish_json_file_totals(read_whole_files(spark, source), output)


def total_sales_entries(spark: SparkSession, source: str, output: str) -> None:
    """Validate a Parquet table of manually entered sales and aggregate the valid rows."""
    sales_totals.publish_valid_entry_totals(read_parquet(spark, source), output)


def add_sales_files(spark: SparkSession, source: str, output: str) -> None:
    """Merge new sales CSV files from a folder into the stored monthly totals."""
    incremental_sales.add_folder(spark, source, output)


def stream_sales_validation(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Validate sales entries streamed from a Parquet folder."""
    entries = stream_parquet(spark, source, sales.ENTRIES.schema)
    await_all(sales_streams.start_validation(entries, output, interval))


def stream_sales_totals(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Update monthly totals from sales records streamed from a Parquet folder."""
    records = stream_parquet(spark, source, sales.RECORDS.schema)
    await_all(sales_streams.start_totals(records, output, interval))


def stream_sales_json(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Ingest JSON sales files as they arrive in a folder."""
    files = stream_whole_files(spark, source)
    await_all(sales_streams.start_json_ingest(files, output, interval, folder=source))


def stream_income_rates(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Update weekly high-income rates from census records streamed from a Parquet folder."""
    records = stream_parquet(spark, source, census.RECORDS.schema)
    await_all(census_streams.start_weekly_rates(records, output, interval))


def stream_welch_tests(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Update the report's Welch t-tests from census records streamed from a Parquet folder."""
    records = stream_parquet(spark, source, census.RECORDS.schema)
    await_all(census_streams.start_welch_tests(records, output, interval))


def stream_scoring(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score respondents streamed from a Parquet folder with a saved classifier."""
    intake = stream_parquet(spark, source, census.INTAKE.schema)
    await_all(census_streams.start_scoring(intake, model, output, interval))


def stream_model_scores(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Update daily model metrics from prediction audits streamed from a Parquet folder."""
    audits = stream_parquet(spark, source, AUDITS.schema)
    await_all(audit_streams.start_daily_scores(audits, output, interval))


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a data folder and publish the result under the query's name."""
    publish(output, **{name: queries.get_query(name)(spark, data_dir)})


def _read_census(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: CensusFormat,
    headerless: str | None = None,
    strict: bool = False,
) -> DataFrame:
    if source_format == "parquet":
        return read_parquet(spark, source)
    return read_census_csv(spark, source, headerless, strict, f"{output}/overlong")
