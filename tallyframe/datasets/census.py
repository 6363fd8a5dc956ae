"""Census dataset: one row per respondent, with income class as the target variable.

There are two cleaning modes, which keep different rows.

* *Strict* cleaning is used for models. It trims strings, treats '?' as missing, leaves nulls for
  imputation and accepts only the two known income labels.
* *Lenient* cleaning is used for reports. It leaves strings as stored, drops rows with no country,
  fills missing workclass and occupation with 'Unknown' and treats anything other than an exact
  '>50K' as low income.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from tallyframe.operators.cleaning import (
    ColumnRoles,
    clean_strings,
    conform_columns,
    drop_missing,
    encode_label,
    fill_missing,
    flag_equals,
    select_features,
)
from tallyframe.operators.mean_tests import welch_ttest
from tallyframe.sources.tables import Table, build_schema

# Column names in a census file, in the order used by headerless files.
FILE_COLUMNS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education-num",
    "marital-status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital-gain",
    "capital-loss",
    "hours-per-week",
    "native-country",
    "income",
)
COLUMNS = tuple(name.replace("-", "_") for name in FILE_COLUMNS)
NUMERIC_COLUMNS = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
TEXT_COLUMNS = tuple(name for name in COLUMNS if name not in NUMERIC_COLUMNS)
CATEGORICAL_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "income")

# Numeric columns used in reports. fnlwgt is a population weight, not a respondent attribute.
MEASURE_COLUMNS = (
    "age",
    "education_num",
    "hours_per_week",
    "capital_gain",
    "capital_loss",
)

# The two income labels and their class indices.
LOW_INCOME, HIGH_INCOME = "<=50K", ">50K"
INCOME_CLASSES = {LOW_INCOME: 0, HIGH_INCOME: 1}

COLUMN_ROLES = ColumnRoles(
    key="record_id",
    categorical=CATEGORICAL_COLUMNS,
    numeric=NUMERIC_COLUMNS,
    label="label",
)

_COLUMN_TYPES = {
    name: LongType() if name in NUMERIC_COLUMNS else StringType() for name in COLUMNS
}
FILE_SCHEMA = build_schema(**_COLUMN_TYPES)

RECORDS = Table(
    "census_records",
    build_schema(
        record_id=LongType(),
        district_id=LongType(),
        **_COLUMN_TYPES,
        collected_at=TimestampType(),
    ),
)
INTAKE = Table(
    "census_intake",
    build_schema(
        intake_id=LongType(),
        district_id=LongType(),
        **{name: dtype for name, dtype in _COLUMN_TYPES.items() if name != "income"},
        collected_at=TimestampType(),
    ),
)


def with_label(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``label``: 1 for high income, 0 for low, otherwise null (or an error if ``strict``)."""
    return encode_label(records, "income", INCOME_CLASSES, strict=strict)


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the rows with a known income class, adding the ``label`` column."""
    return drop_missing(with_label(records), ["label"])


def filter_unlabelled(records: DataFrame) -> DataFrame:
    """Return the rows with a missing or unknown income class, unchanged."""
    return with_label(records).filter(F.col("label").isNull()).drop("label")


def clean_strictly(records: DataFrame) -> DataFrame:
    """Apply strict cleaning: keep the labelled rows and clean their categorical columns."""
    return clean_strings(filter_labelled(records), CATEGORICAL_COLUMNS)


def with_high_income_flag(records: DataFrame) -> DataFrame:
    """Add ``high``: 1 if the raw income value exactly matches ``HIGH_INCOME``, otherwise 0."""
    return flag_equals(records, "income", HIGH_INCOME, "high")


def clean_leniently(records: DataFrame) -> DataFrame:
    """Apply lenient cleaning and add the ``high`` flag.

    native_country is missing at random, so dropping those rows introduces no bias. workclass and
    occupation are missing more often for low earners, so those rows must be kept.
    """
    filtered_df = drop_missing(records, ["native_country"])
    return with_high_income_flag(fill_missing(filtered_df, ["workclass", "occupation"]))


def select_training_rows(records: DataFrame) -> DataFrame:
    """Select the key, features and label of the labelled rows. Fails if a column is missing.

    Strings are left as is because each model cleans its own input.
    """
    return select_features(
        filter_labelled(conform_columns(records, [COLUMN_ROLES.key, *COLUMNS])),
        COLUMN_ROLES,
    )


def build_feature_table(records: DataFrame) -> DataFrame:
    """Return the training rows with categorical columns cleaned as a model would clean them."""
    return clean_strings(select_training_rows(records), CATEGORICAL_COLUMNS)


def compute_income_gap_tests(
    df: DataFrame, cols: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch t-tests of high minus low earners, suffixing group statistics _high and _low."""
    ttest_df = welch_ttest(df, cols, label, first=1, second=0, by=by)
    high_renames = {"n_first": "n_high", "mean_first": "mean_high"}
    low_renames = {"n_second": "n_low", "mean_second": "mean_low"}
    return ttest_df.withColumnsRenamed(high_renames | low_renames)
