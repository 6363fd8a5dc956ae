"""Table definitions and schemas for a text corpus."""

from pyspark.sql.types import IntegerType, LongType, StringType

from tallyframe.sources.tables import Table, build_schema

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()

DOCUMENTS = Table(
    "documents",
    build_schema(doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG),
)
LABELS = Table("labels", build_schema(doc_id=_LONG, quality=_INT, toxic=_INT))
BENCHMARK = Table("benchmark", build_schema(item_id=_LONG, text=_TEXT))
CONVERSATIONS = Table(
    "conversations", build_schema(conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT)
)
