r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Adjacent turns with the same role are merged into one message:

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Every control token starts with ``<|``. Within a text, that sequence is escaped as ``<\|``, and a
sequence that already contains backslashes gets one more. This prevents a text from injecting a turn
and keeps the escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm.batches import sanitize_text

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"
ROLE_LINE_FEED = "<|lf|>"

TURNS_PER_PIECE = 1024


def format_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_role: str = "assistant",
    turns_per_piece: int = TURNS_PER_PIECE,
) -> DataFrame:
    """Format each conversation, returning key, piece, part, n_messages, formatted and loss_spans.

    loss_spans holds the start and end offsets (0-based code points, end exclusive) of every
    ``loss_role`` text in formatted. To avoid collecting an unbounded conversation in one task, turn
    numbers are bucketed into pieces of ``turns_per_piece``. A piece that exceeds that many rows
    because of duplicate turn numbers is split into parts. Each part is one output row and a
    self-contained transcript. Most conversations produce only piece 0, part 0.

    Turns are ordered by turn number, then role, then text, and duplicate rows are preserved. A null
    turn is treated as 0, a null role or text as empty, and all null keys as one conversation. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    turn_number = F.zeroifnull(column(turn)).alias("turn")
    entry = F.struct(
        turn_number,
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    piece = _piece_index(turn, turns_per_piece)
    row_number = F.row_number().over(
        Window.partitionBy("key", "piece").orderBy("entry")
    )
    messages = (
        turns.select(
            column(key).alias("key"), piece.alias("piece"), entry.alias("entry")
        )
        .withColumn("part", F.floor((row_number - 1) / turns_per_piece))
        .groupBy("key", "piece", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .withColumn("messages", _merge_adjacent_turns(F.col("turns")))
    )
    segments = F.flatten(
        F.transform(
            "messages", lambda message: _build_message_segments(message, loss_role)
        )
    )
    return messages.withColumn("segments", segments).select(
        F.col("key").alias(key),
        "piece",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(F.col("segments")).alias("loss_spans"),
    )


def find_split_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    turns_per_piece: int = TURNS_PER_PIECE,
) -> DataFrame:
    """Return the keys that ``format_conversations`` splits across rows, without reading text."""
    pieces = turns.select(
        column(key).alias("key"), _piece_index(turn, turns_per_piece).alias("piece")
    )
    is_split = (F.min("piece") < F.max("piece")) | (F.count("*") > turns_per_piece)
    split_keys = pieces.groupBy("key").agg(is_split.alias("divided")).filter("divided")
    return split_keys.select(F.col("key").alias(key))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the unescaped role and text of each turn."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.substr(header, F.lit(len(MESSAGE_START) + 1))
        role = _unescape(F.replace(role, F.lit(ROLE_LINE_FEED), F.lit("\n"))).alias(
            "role"
        )
        texts = F.split(
            F.substr(message, F.length(header) + 2), re.escape(TURN_SEPARATOR)
        )
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    messages = F.array_remove(F.split(formatted, re.escape(MESSAGE_END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans in order, without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: _unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )
    return F.array_join(texts, "")


def _piece_index(turn: str, turns_per_piece: int) -> Column:
    return F.floor(F.zeroifnull(column(turn)) / turns_per_piece)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding a role and its consecutive texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        is_same_role = last.role.eqNullSafe(turn.role)
        texts = F.array_append(
            F.when(is_same_role, last.texts).otherwise(F.array()), turn.text
        )
        preceding = F.slice(messages, 1, F.size(messages) - is_same_role.cast("int"))
        return F.array_append(
            preceding, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _build_message_segments(message: Column, loss_role: str) -> Column:
    """Build the text segments of a message, each flagged with whether it counts toward the loss."""

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def build_turn_segments(text: Column, index: Column) -> Column:
        prefix = F.when(index == 0, header).otherwise(TURN_SEPARATOR)
        return F.array(
            make_segment(prefix), make_segment(_escape(text), message.role == loss_role)
        )

    role = F.replace(_escape(message.role), F.lit("\n"), F.lit(ROLE_LINE_FEED))
    header = F.concat(F.lit(MESSAGE_START), role, F.lit("\n"))
    body = F.flatten(F.transform(message.texts, build_turn_segments))
    return F.array_append(body, make_segment(F.lit(MESSAGE_END)))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc.end + F.length(segment.text)
        extended_spans = F.array_append(
            acc.spans, F.struct(acc.end.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.loss, extended_spans).otherwise(acc.spans)
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>").alias("spans")
    return F.aggregate(
        segments, F.struct(F.lit(0).alias("end"), empty_spans), accumulate_spans
    ).spans


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")
