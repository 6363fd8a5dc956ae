"""Reshape DataFrames to long format so one scan and aggregation can cover many columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import as_measure
from tallyframe.functions.sql_text import columns, identifier

Pair = tuple[str, str]


@dataclass(frozen=True)
class MeltedTable:
    """A long-format table with one row per input row and melted column (or column pair).

    ``_position`` is the index of the source column or pair. Grouping by this integer is about
    twice as fast as grouping by name. ``names`` maps each output column that replaces
    ``_position`` to its values, indexed by position.
    """

    rows: DataFrame
    names: Mapping[str, Sequence[str]]

    def aggregate(self, keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Group by ``keys`` and position, returning the keys, name columns and aggregates."""
        return self.with_names(
            self.rows.groupBy(*columns(keys), "_position").agg(*aggregates)
        )

    def named(self) -> DataFrame:
        """Return the melted rows with ``_position`` replaced by the name columns."""
        return self.with_names(self.rows)

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace ``_position`` with the name columns in a DataFrame derived from ``rows``."""
        select_cols = columns(df.columns)
        position_idx = df.columns.index("_position")
        select_cols[position_idx : position_idx + 1] = [
            F.get(F.lit(list(values)), "_position").alias(name)
            for name, values in self.names.items()
        ]
        return df.select(select_cols)


def melt_numbers(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> MeltedTable:
    """Melt numeric columns into ``column_name`` and a double ``value``, retaining ``keep``."""
    values = F.posexplode(number_array(cols)).alias("_position", "value")
    return MeltedTable(df.select(*columns(keep), values), {"column_name": cols})


def melt_levels(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> MeltedTable:
    """Melt categorical columns into ``column_name`` and a string ``level``, retaining ``keep``."""
    levels = F.posexplode(text_array(cols)).alias("_position", "level")
    return MeltedTable(df.select(*columns(keep), levels), {"column_name": cols})


def melt_pairs(
    df: DataFrame,
    pairs: Sequence[Pair],
    to_array: Callable[[Sequence[str]], Column],
    keep: Sequence[str] = (),
) -> MeltedTable:
    """Melt column pairs into column_a, column_b and their values _a and _b, retaining ``keep``."""
    cols = distinct_pair_columns(pairs)
    names_by_side = dict(zip("ab", zip(*pairs)))

    def lookup_value(names: Sequence[str]) -> Column:
        return F.get(
            "_values", F.get(F.lit([cols.index(name) for name in names]), "_position")
        )

    value_cols = [
        lookup_value(names).alias(f"_{side}") for side, names in names_by_side.items()
    ]
    melted_df = (
        df.select(*columns(keep), to_array(cols).alias("_values"))
        .withColumn("_position", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))))
        .select(*columns(keep), "_position", *value_cols)
    )
    return MeltedTable(
        melted_df, {f"column_{side}": names for side, names in names_by_side.items()}
    )


def distinct_pair_columns(pairs: Sequence[Pair]) -> list[str]:
    """Return the distinct column names in ``pairs``, in order of first appearance."""
    return list(dict.fromkeys(name for pair in pairs for name in pair))


def number_array(cols: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, converting NaN to null."""
    return F.array(*map(as_measure, cols))


def text_array(cols: Sequence[str]) -> Column:
    """Cast columns of any type to strings and combine them into an array."""
    return F.array(*[F.expr(f"CAST({identifier(name)} AS STRING)") for name in cols])


def add_null_row_if_ungrouped(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append an all-null row if ``by`` is empty.

    Aggregate functions ignore the nulls, but the row ensures one result row per melted column
    even for empty input, matching the behaviour of a global aggregation.
    """
    if by:
        return df
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an expression that explodes each input row into ``rows`` of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def mirror_pairs(df: DataFrame) -> DataFrame:
    """Expand one triangle of a symmetric (column_a, column_b) matrix into the full matrix."""
    col_a = F.col("column_a")
    col_b = F.col("column_b")
    permutations = F.array(
        F.struct(col_a, col_b),
        F.struct(col_b.alias("column_a"), col_a.alias("column_b")),
    )
    other_cols = [name for name in df.columns if name not in ("column_a", "column_b")]
    mirrored_df = df.select(
        *columns(other_cols), F.inline(F.array_distinct(permutations))
    )
    return mirrored_df.select(*columns(df.columns))


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add columns whose expressions are evaluated only once per row.

    With ``withColumns``, Spark would inline the expressions into every filter that uses them.
    """
    return df.select("*", explode_rows([expressions]))


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, ordered ascending by the ``order`` expressions.

    Uses an aggregation so that each task shuffles one row per group instead of sorting all rows.
    """
    value_cols = [name for name in df.columns if name not in by]
    sort_keys = [
        expr.alias(f"_order_{position}") for position, expr in enumerate(order)
    ]
    sort_struct = F.struct(*sort_keys, *columns(value_cols))
    first_df = df.groupBy(*columns(by)).agg(F.min(sort_struct).alias("_first"))
    fields = [F.col("_first")[name].alias(name) for name in value_cols]
    return first_df.filter(F.col("_first").isNotNull()).select(*columns(by), *fields)
