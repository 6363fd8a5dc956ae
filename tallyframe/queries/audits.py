"""Evaluation metrics for the audited models' income class predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.datasets.audits import AUDITS, filter_attributed_audits
from tallyframe.datasets.census import INCOME_CLASSES
from tallyframe.operators import evaluation
from tallyframe.operators.cleaning import drop_missing
from tallyframe.plans.reshaping import first_per_group

_OUTCOME_COLUMNS = ("actual", "predicted")
_SCORE_COLUMNS = ("model_name", "case_count", "accuracy", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    return evaluation.confusion_matrix(
        _read_audits(spark, data_dir), *_OUTCOME_COLUMNS, by=["model_name"]
    )


def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and F1 score for the high-income class."""
    scores_df = evaluation.binary_scores(
        _read_audits(spark, data_dir), *_OUTCOME_COLUMNS, by=["model_name"]
    )
    return scores_df.select(*_SCORE_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, accuracy and averages."""
    return evaluation.classification_report(
        _read_audits(spark, data_dir),
        *_OUTCOME_COLUMNS,
        names=list(INCOME_CLASSES),
        by=["model_name"]
    )


def district_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the best high-income F1 per district, breaking ties by model name."""
    audits_df = drop_missing(_read_audits(spark, data_dir), ["district_id"])
    scores_df = evaluation.binary_scores(
        audits_df, *_OUTCOME_COLUMNS, by=["district_id", "model_name"]
    )
    sort_keys = [-F.col("f1"), F.col("model_name")]
    return first_per_group(
        scores_df.select("district_id", *_SCORE_COLUMNS), ["district_id"], sort_keys
    )


def _read_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_attributed_audits(AUDITS.read(spark, data_dir))
