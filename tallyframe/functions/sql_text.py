"""Safe quoting of SQL identifiers and string literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name, which may contain hyphens, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply ``column`` to each name."""
    return [column(name) for name in names]


def literal(text: str) -> str:
    """Hex-encode a SQL string literal so quotes, backslashes and ${variable} aren't interpreted."""
    return f"CAST(X'{text.encode('utf-8').hex()}' AS STRING)"
