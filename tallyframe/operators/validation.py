"""Record validation: declarative field rules that separate typed, valid rows from rejected rows.

Row-level validation uses only projections and filters, so it needs no shuffle and also works on
streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_decimal
from tallyframe.functions.sql_text import column, columns
from tallyframe.functions.text import is_not_blank, map_lookup
from tallyframe.plans.reshaping import explode_rows, with_columns_evaluated_once

# Error codes reported for validation failures.
VALUE_ERROR = "value_error"
FLOAT_PARSING = "float_parsing"
GREATER_THAN = "greater_than"


class FieldRule(Protocol):
    """A rule that parses and validates the string column ``name``."""

    name: str

    def value(self) -> Column:
        """Return the field's typed value, or null if it is missing or cannot be parsed."""

    def failure(self, value: Column) -> Column:
        """Return the error code of the first check that the typed ``value`` fails, or null."""

    def messages(self) -> dict[str, str]:
        """Return the error message for each error code."""


@dataclass(frozen=True)
class TextRule:
    """A string field, passed through unchanged. Blanks fail if ``required``, else become null."""

    name: str
    required: bool = True

    def value(self) -> Column:
        return F.when(is_not_blank(self.name), column(self.name))

    def failure(self, value: Column) -> Column:
        return F.when(F.lit(self.required) & value.isNull(), VALUE_ERROR)

    def messages(self) -> dict[str, str]:
        return {VALUE_ERROR: f"{self.name} must not be blank"}


@dataclass(frozen=True)
class NumberRule:
    """A finite decimal number above ``greater_than``, parsed as a double."""

    name: str
    greater_than: float = float("-inf")

    def value(self) -> Column:
        return parse_decimal(self.name)

    def failure(self, value: Column) -> Column:
        return F.when(value.isNull(), FLOAT_PARSING).when(
            value <= self.greater_than, GREATER_THAN
        )

    def messages(self) -> dict[str, str]:
        return {
            FLOAT_PARSING: f"{self.name} must be a finite decimal number",
            GREATER_THAN: f"{self.name} must be greater than {self.greater_than:g}",
        }


def valid_records(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return the rows that pass every rule, with validated fields typed and others unchanged."""
    valid_df = _apply_rules(df, rules).filter(~F.col("_failed"))
    typed_df = valid_df.withColumns({rule.name: _typed_value(rule) for rule in rules})
    return typed_df.select(*columns(df.columns))


def invalid_records(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return the rows that fail any rule, with their raw values plus errors and message columns.

    errors lists each failure as 'field:code', joined by ';'. message describes each failure and
    quotes the input value.
    """

    def format_error(rule: FieldRule) -> Column:
        code = _failure_code(rule)
        raw_value = F.coalesce(column(rule.name), F.lit(""))
        format_args = (
            F.lit(rule.name),
            code,
            map_lookup(code, rule.messages()),
            raw_value,
        )
        return F.when(
            code.isNotNull(), F.format_string("%s:%s: %s, but is '%s'", *format_args)
        )

    errors = F.concat_ws(
        ";", *[F.concat(F.lit(f"{rule.name}:"), _failure_code(rule)) for rule in rules]
    )
    message = F.concat_ws("; ", *map(format_error, rules))
    invalid_df = _apply_rules(df, rules).filter("_failed")
    return invalid_df.select(
        *columns(df.columns), errors.alias("errors"), message.alias("message")
    )


def field_errors(
    df: DataFrame, rules: Sequence[FieldRule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per invalid field: ``keys``, field_name, rule, input_value and message."""
    field_results = explode_rows(
        {
            "field_name": rule.name,
            "rule": _failure_code(rule),
            "input_value": column(rule.name),
            "message": map_lookup(_failure_code(rule), rule.messages()),
        }
        for rule in rules
    )
    invalid_df = _apply_rules(df, rules).filter("_failed")
    return invalid_df.select(*columns(keys), field_results).filter(F.isnotnull("rule"))


def failure_rates(
    df: DataFrame, rules: Sequence[FieldRule], by: Sequence[str] = ()
) -> DataFrame:
    """Count failures per check: ``by``, field_name, rule, failure_count and failure_rate.

    The rate is relative to all rows in the group. Checks with no failures in a group are omitted.
    """
    checks = [(rule, code) for rule in rules for code in rule.messages()]
    counts = F.array(
        *[F.count_if(_failure_code(rule) == code) for rule, code in checks]
    )
    check_results = explode_rows(
        {
            "field_name": rule.name,
            "rule": code,
            "failure_count": F.get("_counts", index),
        }
        for index, (rule, code) in enumerate(checks)
    )
    return (
        _apply_rules(df, rules)
        .groupBy(*columns(by))
        .agg(F.count("*").alias("_rows"), counts.alias("_counts"))
        .select(*columns(by), "_rows", check_results)
        .filter("failure_count > 0")
        .withColumn("failure_rate", F.expr("failure_count / _rows"))
        .drop("_rows")
    )


def _apply_rules(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Add a typed column for each field and a _failed flag."""
    typed_cols = {f"_typed_{rule.name}": rule.value() for rule in rules}
    has_failure = F.coalesce(*map(_failure_code, rules)).isNotNull()
    return with_columns_evaluated_once(df, typed_cols).withColumn(
        "_failed", has_failure
    )


def _typed_value(rule: FieldRule) -> Column:
    return column(f"_typed_{rule.name}")


def _failure_code(rule: FieldRule) -> Column:
    return rule.failure(_typed_value(rule))
