"""Feature preprocessing for training on census records and scoring intake (new) records."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.datasets import census
from tallyframe.models.feature_space import encode_sparse_features, fit_feature_space
from tallyframe.operators import preparation, splitting
from tallyframe.operators.cleaning import clean_strings
from tallyframe.operators.drift import run_drift_tests, find_unseen_levels
from tallyframe.operators.quantiles import SKETCH_ACCURACY
from tallyframe.sources.releases import resolve_output_folder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled records 80/20 deterministically, preserving class proportions exactly."""
    return splitting.stratified_split(_labels(spark, data_dir), "label", "record_id")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records roughly 80/20 by hash, so assignments stay stable as the census grows."""
    return splitting.hash_split(_labels(spark, data_dir), "record_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled records to three deterministic, stratified cross-validation folds."""
    return splitting.stratified_folds(_labels(spark, data_dir), "label", "record_id")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both income classes the same total weight."""
    return preparation.balanced_weights(_labels(spark, data_dir), "label")


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the numeric features of labelled records using out-of-fold statistics."""
    labelled_df = census.filter_labelled(census.RECORDS.read(spark, data_dir))
    folds_df = splitting.stratified_folds(labelled_df, "label", "record_id")
    numeric_df = folds_df.select("record_id", "label", "fold", *census.NUMERIC_COLUMNS)
    return preparation.scale_out_of_fold(numeric_df, census.NUMERIC_COLUMNS)


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the categorical intake columns and impute missing values with the census modes."""
    imputed_df = preparation.impute_mode(
        *_read_cleaned_train_and_intake(spark, data_dir), census.CATEGORICAL_COLUMNS
    )
    return imputed_df.select("intake_id", *census.CATEGORICAL_COLUMNS)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric intake values with the exact census medians."""
    imputed_df = preparation.impute_median(
        *_read_train_and_intake(spark, data_dir), census.NUMERIC_COLUMNS
    )
    return imputed_df.select("intake_id", *census.NUMERIC_COLUMNS)


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric intake values with approximate medians and count the imputations."""
    imputed_df = preparation.impute_median(
        *_read_train_and_intake(spark, data_dir),
        census.NUMERIC_COLUMNS,
        SKETCH_ACCURACY
    )
    return imputed_df.select("intake_id", *census.NUMERIC_COLUMNS, "filled_count")


def standardize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric intake columns using the census mean and standard deviation."""
    scaled_df = preparation.standardize(
        *_read_train_and_intake(spark, data_dir), census.NUMERIC_COLUMNS
    )
    return scaled_df.select("intake_id", *census.NUMERIC_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical intake columns using the levels seen in the census."""
    return preparation.one_hot(
        *_read_cleaned_train_and_intake(spark, data_dir),
        census.CATEGORICAL_COLUMNS,
        "intake_id"
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the preprocessing, then return the intake feature vectors, one row per entry."""
    train_df, intake_df = _read_train_and_intake(spark, data_dir)
    output = resolve_output_folder(spark, output)
    fit_feature_space(
        train_df, census.CATEGORICAL_COLUMNS, census.NUMERIC_COLUMNS, output
    )
    return encode_sparse_features(intake_df, "intake_id", output)


def intake_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intake levels that are absent from the census and therefore ignored by models."""
    return find_unseen_levels(
        *_read_cleaned_train_and_intake(spark, data_dir), census.CATEGORICAL_COLUMNS
    )


def intake_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for distribution drift between the census and intake data."""
    drift_df = run_drift_tests(
        *_read_cleaned_train_and_intake(spark, data_dir),
        census.CATEGORICAL_COLUMNS,
        census.NUMERIC_COLUMNS
    )
    return drift_df.withColumnsRenamed({"n_train": "n_census", "n_new": "n_intake"})


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.filter_labelled(census.RECORDS.read(spark, data_dir)).select(
        "record_id", "label"
    )


def _read_train_and_intake(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the training (census) and intake DataFrames."""
    return [census.RECORDS.read(spark, data_dir), census.INTAKE.read(spark, data_dir)]


def _read_cleaned_train_and_intake(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        clean_strings(df, census.CATEGORICAL_COLUMNS)
        for df in _read_train_and_intake(spark, data_dir)
    ]
