"""Assemble multiline CSV records in parallel, without reading a whole file in one task.

Whether a line ends inside quotes depends on whether it starts inside them. Each line is therefore
evaluated for both start states, and the transitions are composed in a two-level prefix scan: first
within blocks of lines, then across the small number of blocks in each file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.functions.csv import ends_inside_quotes
from tallyframe.functions.text import strip_byte_order_mark
from tallyframe.plans.ordering import with_running_sums
from tallyframe.plans.staging import stage

_LINES_PER_BLOCK = 100_000


def assemble_records(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group lines into CSV records: ``keys``, record_no (1-based), start_line and record.

    ``lines`` has ``keys``, line_no and line, and must have been split on LF only. Line breaks
    inside quotes are then preserved, and a record's trailing CR is dropped. An unclosed quote
    extends to the end of its file.
    """
    line = F.col("line")
    line_without_bom = F.when(
        F.col("line_no") == 1, strip_byte_order_mark(line)
    ).otherwise(line)
    flagged_lines = stage(
        _with_record_ends(
            lines.select(*keys, "line_no", line_without_bom.alias("line")), keys
        )
    )
    numbered = with_running_sums(
        flagged_lines, keys, ["line_no"], {"records": F.col("ends_record")}
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    return numbered.groupBy(
        *keys, (F.col("records_before") + 1).alias("record_no")
    ).agg(
        F.min("line_no").alias("start_line"),
        F.regexp_replace(text, r"\r\z", "").alias("record"),
    )


def _with_record_ends(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ends_record: 1 if the line ends outside quotes, else 0."""
    block_keys = [*keys, "block"]
    transitions = lines.withColumns(
        {
            "block": F.floor(F.col("line_no") / _LINES_PER_BLOCK),
            "from_outside": ends_inside_quotes(F.col("line")).cast("long"),
            "from_inside": ends_inside_quotes(F.concat(F.lit('"'), "line")).cast(
                "long"
            ),
        }
    )
    line_states = _accumulate_quote_state(
        transitions, Window.partitionBy(*block_keys).orderBy("line_no")
    )

    file_window = Window.partitionBy(*keys).orderBy("block")
    end_states = [
        F.max_by(name, "line_no").alias(name)
        for name in ("from_outside", "from_inside")
    ]
    block_states = _accumulate_quote_state(
        line_states.groupBy(*block_keys).agg(*end_states), file_window
    )
    start_states = block_states.select(
        *block_keys, F.lag("from_outside").over(file_window).alias("begins_inside")
    )
    ends_record = F.expr(
        "1 - if(begins_inside = 1, from_inside, from_outside) AS ends_record"
    )
    return line_states.join(start_states, block_keys).select(
        *lines.columns, ends_record
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state (1 for inside quotes) at each row, for both start states.

    A transition preserves the state, flips it, or resets it to a fixed value. The cumulative state
    is therefore the value of the last reset, flipped once for every flip since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    with_flips = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(window)
    start_states = {"from_outside": F.lit(0), "from_inside": F.lit(1)}
    end_states = {
        name: (F.coalesce(last_reset, start) + flips) % 2
        for name, start in start_states.items()
    }
    return with_flips.withColumns(end_states).drop("flips")
