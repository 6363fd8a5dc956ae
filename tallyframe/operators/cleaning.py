"""Row-level cleaning of column names, whitespace, missing values and class labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyframe.errors import MissingColumnsError, UnknownLabelsError
from tallyframe.functions.numbers import as_measure
from tallyframe.functions.sql_text import column, columns, identifier, literal
from tallyframe.functions.text import (
    MISSING_MARKERS,
    WHITESPACE,
    clean_text,
    clean_text_sql,
    map_lookup,
)
from tallyframe.plans.ordering import with_row_number
from tallyframe.sources.releases import new_release, resolve_output_folder

_MAX_LABELS_IN_MESSAGE = 50


@dataclass(frozen=True)
class ColumnRoles:
    """A model's key, feature and label columns. ``key`` is unique and ``label`` is 0 or 1."""

    key: str
    categorical: Sequence[str]
    numeric: Sequence[str]
    label: str


def conform_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Trim column names and raise ``MissingColumnsError`` if any required column is missing."""
    trimmed_names = [name.strip(WHITESPACE) for name in df.columns]
    if missing_cols := [name for name in required if name not in trimmed_names]:
        raise MissingColumnsError(missing_cols)
    return df.toDF(*trimmed_names)


def clean_strings(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    null_tokens: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Trim ``cols`` (all string columns by default) and replace missing-value markers with null."""
    if cols is None:
        cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: clean_text(name, null_tokens) for name in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``."""
    float_cols = _get_float_columns(df)
    for name in cols:
        # Unlike DataFrame.dropna, a plain null check is pushed down into the scan.
        df = df.filter(
            (as_measure(name) if name in float_cols else column(name)).isNotNull()
        )
    return df


def fill_missing(
    df: DataFrame, cols: Sequence[str], value: str = "Unknown"
) -> DataFrame:
    """Fill nulls in categorical columns with ``value`` so that they form a separate level."""
    return df.fillna(value, subset=list(map(identifier, cols)))


def flag_equals(
    df: DataFrame, col: str, positive: Any, output: str = "flag"
) -> DataFrame:
    """Add ``output``: 1 where ``col`` equals ``positive``, otherwise 0 (including nulls)."""
    return df.withColumn(output, column(col).eqNullSafe(positive).cast("int"))


def normalise_label(col: str) -> Column:
    """Strip surrounding whitespace and trailing dots from a label; missing labels become null."""
    return F.expr(f"trim(TRAILING '.' FROM {clean_text_sql(identifier(col))})")


def encode_label(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, int],
    output: str = "label",
    strict: bool = True,
) -> DataFrame:
    """Add ``output`` by looking up the ``normalise_label`` form of ``col`` in ``mapping``.

    If ``strict``, labels are validated eagerly and any unknown or missing label raises
    ``UnknownLabelsError``. Otherwise such labels are encoded as null.
    """
    if strict:
        require_known_labels(df, col, mapping)
    return df.withColumn(output, _map_label_to_class(col, mapping))


def find_unknown_labels(
    df: DataFrame, col: str, mapping: Mapping[str, int]
) -> DataFrame:
    """Return the distinct unmapped labels as place (sort order, nulls last), col and row_count."""
    numbered_df = with_row_number(
        _count_unknown_labels(df, col, mapping), [], [column(col).asc_nulls_last()]
    )
    return numbered_df.select("place", column(col), "row_count")


def require_known_labels(
    df: DataFrame, col: str, mapping: Mapping[str, int], output: str | None = None
) -> None:
    """If any labels are unmapped, publish them all and then raise ``UnknownLabelsError``.

    They are written to ``unknown_labels`` in ``output``, by default a new folder on shared storage.
    """
    if df.filter(_map_label_to_class(col, mapping).isNull()).isEmpty():
        return
    with new_release(
        df.sparkSession, resolve_output_folder(df.sparkSession, output)
    ) as release:
        unknown_df = release.write_table(
            "unknown_labels", find_unknown_labels(df, col, mapping)
        )
    sample_labels = [
        row[col] for row in unknown_df.orderBy("place").take(_MAX_LABELS_IN_MESSAGE)
    ]
    raise UnknownLabelsError(
        sample_labels, unknown_df.count(), release.path("unknown_labels")
    )


def select_cohort(
    df: DataFrame, label: str, value: Any, col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``col`` from rows where ``label`` is ``value`` and ``col`` is present."""
    return drop_missing(df.filter(column(label) == value), [col]).select(
        columns([*keep, col])
    )


def select_features(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the model input: key, categorical and numeric features, and an integer label."""
    df = conform_columns(
        df, [roles.key, *roles.categorical, *roles.numeric, roles.label]
    )
    float_cols = _get_float_columns(df)
    numeric_cols = [
        as_measure(c).alias(c) if c in float_cols else column(c) for c in roles.numeric
    ]
    label = column(roles.label).cast("int").alias(roles.label)
    return df.select(*columns([roles.key, *roles.categorical]), *numeric_cols, label)


def _map_label_to_class(col: str, mapping: Mapping[str, int]) -> Column:
    # Nearly all labels are already clean, so look up the raw value first to avoid trimming.
    trimmed = F.expr(
        f"trim(TRAILING '.' FROM btrim({identifier(col)}, {literal(WHITESPACE)}))"
    )
    return F.coalesce(map_lookup(column(col), mapping), map_lookup(trimmed, mapping))


def _count_unknown_labels(
    df: DataFrame, col: str, mapping: Mapping[str, int]
) -> DataFrame:
    unknown_df = df.filter(_map_label_to_class(col, mapping).isNull())
    return unknown_df.groupBy(normalise_label(col).alias(col)).agg(
        F.count("*").alias("row_count")
    )


def _get_float_columns(df: DataFrame) -> set[str]:
    return {name for name, dtype in df.dtypes if dtype in ("float", "double")}
