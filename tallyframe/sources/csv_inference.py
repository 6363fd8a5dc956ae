"""Schema inference for CSV files with headers, using all values of each column.

A column is 'bigint' if every value is a 64-bit integer, else 'double' if every value is a finite
decimal number, else 'string'. Spaces and tabs around a number are ignored. Unlike Spark's built-in
inference, this uses each file's own header and never parses 'Infinity' or '12d' as a number.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyframe.functions.csv import split_fields
from tallyframe.functions.numbers import DECIMAL_PATTERN
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.reshaping import with_columns_evaluated_once
from tallyframe.plans.staging import collect_with_limit, stage
from tallyframe.sources import csv_files
from tallyframe.sources.tables import build_schema
from tallyframe.sources.text_files import read_lines

NULL_TOKENS = (*csv_files.NULL_TOKENS, "NaN")

# Ordered from narrowest to widest, which is also alphabetical order.
_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

# Far more columns than Spark can plan; reaching this limit means the files have no headers.
_MAX_COLUMNS = 100_000


def profile_columns(
    lines: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a column profile for each file, and the lines that have too many fields.

    ``lines`` has ``keys``, line_no and line. The profile has ``keys``, column_no (1-based),
    column_name, inferred_type (null if the column has no values), row_count, missing_count and mean
    (numeric columns only). Empty lines and lines with too many fields are not counted as rows.
    """
    flagged_lines = lines.withColumn("headed", F.lit(True))
    profile, overlong_rows = _profile_with_layouts(
        flagged_lines, stage(csv_files.file_layouts(flagged_lines, keys)), keys
    )
    return profile, overlong_rows.select(*lines.columns)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder like ``read_csv``, inferring the schema from the data.

    Each column gets its widest type across all files, so no value is lost, and defaults to string
    if it has no values. A name that collides with an earlier column or a reserved name such as
    line_no is suffixed with its column number.
    """
    lines = read_lines(spark, path).withColumn("headed", F.lit(True))
    layouts = stage(
        _deduplicate_column_names(
            csv_files.file_layouts(lines, ["file"]), lines.columns
        )
    )
    columns = (
        _profile_with_layouts(lines, layouts, ["file"])[0]
        .groupBy(F.translate("column_name", "-", "_"))
        .agg(F.min("column_no"), F.min("column_name"), F.max("inferred_type"))
    )
    column_specs = sorted(
        row[1:] for row in collect_with_limit(columns, _MAX_COLUMNS, "column names")
    )
    schema = build_schema(
        **{name: _TYPES[type_name or "string"] for _, name, type_name in column_specs}
    )
    parsed = csv_files.parse_lines(lines, layouts, ["file"], schema, NULL_TOKENS)
    return csv_files.whole_rows(parsed, schema)


def _profile_with_layouts(
    lines: DataFrame, layouts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    widths = layouts.select(*keys, F.size("names").alias("width"))
    rows = lookup_join(csv_files.data_lines(lines), widths, keys)
    rows = with_columns_evaluated_once(rows, {"fields": split_fields(F.col("line"))})
    has_extra_fields = F.size("fields") > F.col("width")

    cells = rows.filter(~has_extra_fields).select(
        *keys, F.posexplode("fields").alias("index", "field")
    )
    text = F.when(~F.col("field").isin(*NULL_TOKENS), F.btrim("field", F.lit(" \t")))
    cells = cells.withColumn("text", text).withColumn(
        "number",
        F.when(F.col("text").rlike(DECIMAL_PATTERN), F.col("text").try_cast("double")),
    )
    is_finite = F.abs("number") < math.inf
    is_integer = (
        is_finite
        & F.col("text").rlike("^[^.eE]*$")
        & F.col("text").try_cast("long").isNotNull()
    )
    column_stats = cells.groupBy(*keys, "index").agg(
        F.count("*").alias("cells"),
        F.count("text").alias("values"),
        F.count_if(is_integer).alias("integers"),
        F.count_if(is_finite).alias("numbers"),
        F.avg("number").alias("mean"),
    )

    columns = layouts.select(*keys, F.posexplode("names").alias("index", "column_name"))
    # Every row has at least one cell, so the maximum cell count per file equals its row count.
    row_count = F.zeroifnull(F.max("cells").over(Window.partitionBy(*keys)))
    value_count = F.nullifzero("values")
    is_numeric = F.col("numbers") == value_count
    numeric_type = F.when(F.col("integers") == value_count, "bigint").when(
        is_numeric, "double"
    )
    profile = columns.join(column_stats, [*keys, "index"], "left").select(
        *keys,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        numeric_type.when(~is_numeric, "string").alias("inferred_type"),
        row_count.alias("row_count"),
        (row_count - F.zeroifnull("values")).alias("missing_count"),
        F.when(is_numeric, F.col("mean")).alias("mean"),
    )
    return profile, rows.filter(has_extra_fields)


def _deduplicate_column_names(
    layouts: DataFrame, reserved_names: Sequence[str]
) -> DataFrame:
    reserved_names = [*reserved_names, "overlong", ""]
    normalized_names = F.transform(
        "names", lambda name: F.lower(F.translate(name, "-", "_"))
    )
    all_names = F.concat(F.lit(reserved_names), normalized_names)

    def suffix_if_duplicate(name: Column, index: Column) -> Column:
        position = len(reserved_names) + index + 1
        is_first = (
            F.array_position(all_names, F.element_at(all_names, position)) == position
        )
        return F.when(is_first, name).otherwise(F.concat_ws("_", name, index + 1))

    return layouts.withColumn("names", F.transform("names", suffix_if_duplicate))
