"""Drop-column feature importance: the increase in loss when refitting without each column."""

from dataclasses import replace
from functools import partial

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame

from tallyframe.errors import InputError
from tallyframe.models.classifiers import (
    ALL_ROWS,
    Logistic,
    Training,
    TrainingSet,
    training_set,
)
from tallyframe.models.newton import Solution, predictions
from tallyframe.models.preprocessing import FEATURES, feature_names
from tallyframe.operators.cleaning import ColumnRoles
from tallyframe.operators.evaluation import binary_scores
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.sources.tables import create_local_dataframe

FULL_MODEL = "none"

# Use a tight tolerance: an uninformative column's loss increase is a small difference between
# two large minima.
_LOGISTIC_REGRESSION = Logistic(tolerance=1e-8)

_IMPORTANCE_SCHEMA = "left_out string, feature_count int, objective double, rise double, f1 double, place int"


def compute_column_importance(
    train_df: DataFrame, roles: ColumnRoles, training: Training = ALL_ROWS
) -> DataFrame:
    """Return one row for the full logistic regression (``FULL_MODEL``) and one per dropped column.

    ``objective`` is the minimized regularized loss, ``rise`` is its increase over the full model,
    and ``f1`` is the training F1 score for class 1. ``place`` ranks columns by descending ``rise``,
    breaking ties by name. Both redundant and uninformative columns have a ``rise`` near 0. Features
    are preprocessed once and shared by all fits.
    """
    spark = train_df.sparkSession
    cols = [*roles.categorical, *roles.numeric]
    with training_set(train_df, roles, training) as prepared:
        full_solution = (
            _LOGISTIC_REGRESSION.solve(prepared.packed) if prepared.packed else None
        )
        fit_tasks = [
            partial(_fit_without_column, prepared, full_solution, name)
            for name in [None, *cols]
        ]
        (full_count, full_loss, full_f1), *reduced_fits = run_concurrently(
            spark, fit_tasks
        )

    rows = [
        (name, count, loss, loss - full_loss, f1)
        for name, (count, loss, f1) in zip(cols, reduced_fits)
    ]
    ranked = enumerate(sorted(rows, key=lambda row: (-row[3], row[0])), 1)
    baseline_row = (FULL_MODEL, full_count, full_loss, 0.0, full_f1, None)
    return create_local_dataframe(
        spark,
        _IMPORTANCE_SCHEMA,
        [baseline_row, *[(*row, rank) for rank, row in ranked]],
    )


def _fit_without_column(
    prepared: TrainingSet, whole: Solution | None, name: str | None
) -> tuple[int, float, float]:
    """Fit without column ``name`` and return the feature count, objective and F1 score.

    For packed rows, warm-start from ``whole``, the full model's solution.
    """
    features = enumerate(feature_names(prepared.preprocessor))
    selected_indices = [
        index
        for index, feature in features
        if not (name and f"{feature}=".startswith(f"{name}="))
    ]
    if not selected_indices:
        raise InputError(f"No column but {name} has values")
    if whole:
        solution = (
            _LOGISTIC_REGRESSION.solve(
                prepared.packed, selected_indices, whole.coefficients
            )
            if name
            else whole
        )
        predictions_df = predictions(prepared.packed, solution.coefficients)
        return (
            len(selected_indices),
            solution.objective,
            binary_scores(predictions_df, "label", "prediction").first().f1,
        )
    df = prepared.rows.withColumnRenamed(FEATURES, "all_features")
    df = VectorSlicer(
        inputCol="all_features", outputCol=FEATURES, indices=selected_indices
    ).transform(df)
    model = _LOGISTIC_REGRESSION.fit(replace(prepared, rows=df)).stages[-1]
    scores = binary_scores(model.transform(df), "label", "prediction").first()
    return (
        len(selected_indices),
        prepared.size * model.summary.objectiveHistory[-1],
        scores.f1,
    )
