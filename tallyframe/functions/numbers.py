"""Numeric parsing, casting and rounding that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import identifier
from tallyframe.functions.text import trim

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nan_to_null_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({identifier(name)} AS DOUBLE), NULL)"


def as_measure(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(nan_to_null_sql(name))


def parse_decimal(name: str) -> Column:
    """Trim and parse decimal or scientific notation as a finite double; null if invalid.

    A plain cast is too permissive: it accepts 'NaN', 'Infinity', '12d' and hexadecimal floats.
    """
    trimmed = trim(name)
    parsed = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < math.inf), parsed)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [low, high]. Unlike least and greatest, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, digits: int) -> Column:
    """Round like NumPy: scale, round to the nearest integer (ties to even) and scale back."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0  # Adding zero normalises -0.0 to 0.0.
