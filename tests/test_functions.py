"""Test column expressions against Python's text, CSV and number handling."""

import csv
import itertools
import math
import sys
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tallyframe.functions.dates import month_number, utc_date, utc_month, utc_week_start
from tallyframe.functions.numbers import parse_decimal, round_half_even
from tallyframe.functions.sql_text import literal
from tallyframe.functions.text import WHITESPACE, clean_text, is_not_blank, trim
from tests.support import single_column_df, settings, collect_values

CHARACTERS = (
    " \t\xa0\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}?a\xe9\N{HANGUL SYLLABLE GA}"
)
TEXTS = st.text(CHARACTERS, max_size=4)
CSV_LINES = st.text('",, a\t', min_size=1, max_size=10)


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert list(WHITESPACE) == spaces


@given(st.lists(TEXTS, min_size=60, max_size=60))
def test_trimming_matches_python_strip(spark, texts):
    df = single_column_df(spark, "string", texts).select(
        trim("x"), clean_text("x"), is_not_blank("x")
    )
    stripped = [text.strip() for text in texts]
    assert list(map(tuple, df.collect())) == [
        (text, None if text == "?" else text, text != "") for text in stripped
    ]


def test_clean_text_accepts_custom_null_markers(spark):
    df = single_column_df(spark, "string", ["?", " NA", "NA", None])
    assert collect_values(df, clean_text("x", ["NA", "-"])) == ["?", None, None, None]
    assert collect_values(df, clean_text("x", [])) == ["?", "NA", "NA", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_accepts_only_finite_decimals(spark, ansi):
    valid_cases = {" 12\xa0": 12.0, "+1.": 1.0, "-.5": -0.5, "12e-1": 1.2, "0": 0.0}
    invalid_cases = dict.fromkeys(
        ["", ".", "1,2", "12d", "0x1p3", "NaN", "Infinity", "1e999", "1 2", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = collect_values(
            single_column_df(spark, "string", valid_cases | invalid_cases),
            parse_decimal("x"),
        )
    assert parsed == list((valid_cases | invalid_cases).values())


def test_rounding_matches_numpy(spark):
    numbers = [0.125, 0.135, 1.015, -2.675, -0.001]
    rounded = collect_values(
        single_column_df(spark, "double", numbers), round_half_even(F.col("x"), 2)
    )
    assert rounded == np.round(numbers, 2).tolist()
    assert math.copysign(1, rounded[-1]) == 1


def test_calendar_periods_use_utc(spark):
    sunday_night_df = single_column_df(
        spark, "timestamp", [datetime(2025, 8, 31, 23, tzinfo=timezone.utc)]
    )
    periods = sunday_night_df.select(
        utc_date("x"), utc_week_start("x"), utc_month("x")
    ).first()
    assert tuple(periods) == (date(2025, 8, 31), date(2025, 8, 25), "2025-08")


def test_month_number_is_null_for_malformed_months(spark):
    months_df = single_column_df(
        spark, "string", ["2025-01", "2025-13", "2025/03", "2025-1", "2025-01\n"]
    )
    assert collect_values(months_df, month_number(F.col("x"))) == [
        24301,
        None,
        None,
        None,
        None,
    ]


def test_literal_escapes_quotes_and_variable_substitution(spark):
    text = "it's \\ ${spark.app.name} \n"
    assert collect_values(spark.range(1), F.expr(literal(text))) == [text]
