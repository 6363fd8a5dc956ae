"""Trimming and missing-value handling for string columns.

Expressions are built as SQL strings so that a saved model can embed the same cleaning logic.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import identifier, literal

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings treated as missing values after trimming.
MISSING_MARKERS = ("?",)


def clean_text_sql(expr: str, null_tokens: Sequence[str] = MISSING_MARKERS) -> str:
    """Return SQL that trims Unicode whitespace from ``expr``, then maps ``null_tokens`` to null.

    Trimming with a character set is slow, and most values don't need it. As a fast path, a value is
    returned unchanged unless its first or last byte could belong to whitespace or a null token.
    """
    first_bytes = {token.encode()[:1] for token in [*WHITESPACE, *null_tokens]}
    last_bytes = {char.encode()[-1:] for char in WHITESPACE}
    may_need_cleaning = (
        f"{_byte_in_sql(expr, 1, first_bytes)} OR {_byte_in_sql(expr, -1, last_bytes)}"
    )
    cleaned = f"btrim({expr}, {literal(WHITESPACE)})"
    if null_tokens:
        cleaned = f"if({cleaned} IN ({', '.join(map(literal, null_tokens))}), NULL, {cleaned})"
    return f"if({may_need_cleaning}, {cleaned}, {expr})"


def trim(name: str) -> Column:
    """Trim all leading and trailing Unicode whitespace, not just U+0020."""
    return clean_text(name, null_tokens=())


def clean_text(name: str, null_tokens: Sequence[str] = MISSING_MARKERS) -> Column:
    """Trim the column, then replace ``null_tokens`` with null."""
    return F.expr(clean_text_sql(identifier(name), null_tokens))


def is_not_blank(name: str) -> Column:
    """Return whether the value contains a non-whitespace character; false for null."""
    return F.coalesce(trim(name) != "", F.lit(False))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte-order mark (BOM)."""
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small, non-empty Python mapping, returning null if it is not found."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def _byte_in_sql(expr: str, position: int, byte_values: set[bytes]) -> str:
    byte_expr = f"substring(CAST({expr} AS BINARY), {position}, 1)"
    return f"contains(X'{b''.join(sorted(byte_values)).hex()}', {byte_expr})"
