"""Read files containing one JSON array of flat records, with an optional prefix like 'sales = '."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyframe.functions.text import BYTE_ORDER_MARK
from tallyframe.plans.reshaping import with_columns_evaluated_once
from tallyframe.sources.releases import publish
from tallyframe.sources.tables import build_schema
from tallyframe.sources.text_files import read_whole_files

_PREAMBLE_PATTERN = rf"(?U)\A{BYTE_ORDER_MARK}?(?:\s*+[A-Za-z0-9_]++\s*+=\s*+)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_record_arrays(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each row's ``content`` into a ``records`` array of typed structs.

    If the content is exactly one complete JSON array of objects, ``content`` is set to null;
    otherwise it is preserved and ``records`` is null. Missing keys and values that do not match
    their declared type become null. Keys that are not in ``schema`` are ignored.
    """
    # Spark ignores anything after the first JSON value. To detect trailing data, wrap the content
    # in an array followed by a random sentinel, which the content cannot forge. The content is a
    # single value only if the sentinel is the second element.
    sentinel = uuid.uuid4().hex
    string_schema = build_schema(
        **dict.fromkeys([*schema.names, sentinel], StringType())
    )
    envelope_schema = build_schema(
        **{sentinel: ArrayType(ArrayType(string_schema))}, malformed=StringType()
    )
    body = F.regexp_replace("content", _PREAMBLE_PATTERN, "")
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), body, F.lit(f',[{{"{sentinel}":"end"}}]]}}')
    )
    parsed = with_columns_evaluated_once(
        files, {"_file": F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)}
    )

    items, trailer = (F.get(F.col("_file")[sentinel], index) for index in (0, 1))
    is_complete = F.isnull("_file.malformed") & F.get(trailer, 0)[sentinel].isNotNull()
    raw_records = F.from_json(body, "array<string>")
    records = F.zip_with(
        items, raw_records, lambda item, raw_json: _record(item, raw_json, schema)
    )
    is_readable = is_complete & F.forall(items, F.isnotnull)
    typed = with_columns_evaluated_once(
        parsed, {"records": F.when(is_readable, records)}
    ).drop("_file")
    return typed.withColumn("content", F.when(F.isnull("records"), F.col("content")))


def explode_records(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record: the file's ``keys``, record_no (1-based) and the record's fields."""
    exploded = parsed.select(*keys, F.posexplode("records").alias("_index", "_record"))
    return exploded.select(*keys, (F.col("_index") + 1).alias("record_no"), "_record.*")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that are not a JSON array of objects, with their raw content."""
    return parsed.filter(F.col("records").isNull()).drop("records")


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, quarantine: str | None = None
) -> DataFrame:
    """Read the JSON files at ``path`` into file, record_no and the columns of ``schema``.

    An unreadable or empty file raises an error when it is evaluated. If a ``quarantine`` folder is
    given, such files are published there as the ``files`` table instead.
    """
    parsed = parse_record_arrays(read_whole_files(spark, path), schema)
    if quarantine:
        publish(quarantine, files=unreadable_files(parsed))
    else:
        error_message = F.format_string("Not one JSON array of objects: %s", "file")
        parsed = parsed.withColumn(
            "records", F.coalesce("records", F.raise_error(error_message))
        )
    return explode_records(parsed, ["file"])


def _record(string_fields: Column, raw_json: Column, schema: StructType) -> Column:
    """Build a typed struct, parsing non-string fields separately so a bad value nulls only itself."""

    def parse_field(field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        struct = (
            string_fields if is_string else F.from_json(raw_json, StructType([field]))
        )
        return struct[field.name].alias(field.name)

    return F.struct(*map(parse_field, schema))
